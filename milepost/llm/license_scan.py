"""Detect short license notices with fuzzy matching.

A notice that allows k errors is split into k + 1 seeds, so any match must contain at least one seed exactly. A single
Aho-Corasick pass finds all seeds, and bounded-error matching runs only on a small window around each one.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from milepost.llm.arrays import lengths_to_offsets
from milepost.llm.frames import Columns, annotate
from milepost.llm.words import ALPHANUMERIC, Words


class Notice(NamedTuple):
    """A phrase that identifies a license. If `max_errors` is 0, it must match on word boundaries."""

    label: str
    phrase: str
    max_errors: int = 0


# Labels that are also prefixes of their licenses' SPDX identifiers.
_SPDX_FAMILIES = (
    "mit",
    "apache-2",
    "gpl",
    "lgpl",
    "agpl",
    "gfdl",
    "mpl",
    "epl",
    "bsd",
    "isc",
    "unlicense",
    "cc0",
)

# Standard wording of common notices. Each error limit is below the edit distance to any other notice.
NOTICES = (
    Notice("mit", "under the MIT license", 2),
    Notice(
        "mit",
        "permission is hereby granted, free of charge, to any person obtaining a copy",
        6,
    ),
    Notice("apache-2", "Apache License, Version 2", 2),
    Notice("apache-2", "apache.org/licenses/LICENSE-2.0", 2),
    Notice("gpl", "GNU General Public License", 2),
    Notice("lgpl", "GNU Lesser General Public License", 2),
    Notice("agpl", "GNU Affero General Public License", 2),
    Notice("gfdl", "GNU Free Documentation License", 2),
    Notice("mpl", "Mozilla Public License", 2),
    Notice("epl", "Eclipse Public License", 2),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice(
        "unlicense", "free and unencumbered software released into the public domain", 5
    ),
    Notice("cc0", "CC0 1.0 Universal", 1),
    Notice("cc-by", "Creative Commons Attribution 4.0 International", 3),
    Notice("cc-by", "CC BY 4.0"),
    Notice("cc-by-sa", "under CC BY-SA", 1),
    Notice("cc-by-sa", "Creative Commons Attribution-ShareAlike", 3),
    Notice("cc-by-nc", "under CC BY-NC", 1),
    Notice("cc-by-nc", "Creative Commons Attribution-NonCommercial", 3),
    Notice("cc-by-nd", "under CC BY-ND", 1),
    Notice("all-rights-reserved", "all rights reserved", 2),
    *(Notice(label, f"SPDX-License-Identifier: {label}") for label in _SPDX_FAMILIES),
)

_MATCH_SCHEMA = "label: string, notice: int, edits: int, first_word: long, last_word: long, start: long, stop: long"
_RESULT_SCHEMA = f"n_words long, matches array<struct<{_MATCH_SCHEMA}>>, score double"


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Scan each full text for `notices` and add `n_words`, `matches` and `score`.

    Texts and phrases are normalised to alphanumeric words separated by single spaces, with A-Z lowercased. An error is
    a character insertion, deletion or substitution. Each match has a label, an index into `notices`, an edit count,
    zero-based first and last word indices, and the half-open character span of those words in the original text.
    A match is dropped if it overlaps one with a different label and fewer edits.

    `score` is the best match's fraction of unedited characters, or 0 if nothing matches, as for null and empty texts.

    See `milepost.llm` for handling of very long texts, duplicate rows, null ids, empty tables and name collisions.
    """
    matcher = _NoticeMatcher(notices)

    def process_batch(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"], ALPHANUMERIC, lower=True)
        matches, scores = [], []
        for row, normalised_text in enumerate(
            words.joined().cast(pa.string()).to_pylist()
        ):
            row_matches = matcher.find(normalised_text)
            matches.append(
                _map_to_original_offsets(
                    row_matches, notices, normalised_text, words, row
                )
                if row_matches
                else []
            )
            scores.append(
                max(
                    (
                        1 - match.edits / len(matcher.phrases[match.notice])
                        for match in row_matches
                    ),
                    default=0.0,
                )
            )
        return {"n_words": words.counts, "matches": matches, "score": scores}

    return annotate(docs, process_batch, _RESULT_SCHEMA)


class _NoticeMatch(NamedTuple):
    start: int
    stop: int
    notice: int
    edits: int


class _NoticeMatcher:
    """Finds notices in normalised text."""

    def __init__(self, notices: Sequence[Notice]):
        phrases = Words(
            pa.array([notice.phrase for notice in notices], pa.string()),
            ALPHANUMERIC,
            lower=True,
        )
        self.notices = notices
        self.phrases = phrases.joined().cast(pa.string()).to_pylist()
        self.patterns = []
        self.automaton = ahocorasick.Automaton()
        seeds = defaultdict(list)
        for notice_index, (phrase, (_, _, max_errors)) in enumerate(
            zip(self.phrases, notices)
        ):
            if not 0 <= 2 * max_errors < len(phrase):
                raise ValueError(f"{phrase!r} is too short for {max_errors} errors")
            self.patterns.append(
                regex.compile(
                    f"(?:{regex.escape(phrase)}){{e<={max_errors}}}", regex.BESTMATCH
                )
            )
            seed_offsets = [
                len(phrase) * part // (max_errors + 1) for part in range(max_errors + 2)
            ]
            for start, stop in zip(seed_offsets, seed_offsets[1:]):
                seeds[phrase[start:stop]].append((notice_index, stop))
        for seed, occurrences in seeds.items():
            self.automaton.add_word(seed, occurrences)
        self.automaton.make_automaton()

    def find(self, text: str) -> list[_NoticeMatch]:
        """Return matches sorted by position, dropping any that overlap one with a different label and fewer edits."""
        candidate_starts = defaultdict(set)
        for end_index, occurrences in self.automaton.iter(text) if self.notices else ():
            for notice_index, seed_stop in occurrences:
                candidate_starts[notice_index].add(end_index + 1 - seed_stop)
        matches = sorted(
            match
            for notice_index, starts in candidate_starts.items()
            for match in self._verify(text, notice_index, starts)
        )
        suppressed, overlapping = set(), []
        for match in matches:
            overlapping = [
                earlier for earlier in overlapping if earlier.stop > match.start
            ]
            for earlier in overlapping:
                if (
                    self.notices[earlier.notice].label
                    != self.notices[match.notice].label
                    and earlier.edits != match.edits
                ):
                    suppressed.add(match if match.edits > earlier.edits else earlier)
            overlapping.append(match)
        return [match for match in matches if match not in suppressed]

    def _verify(
        self, text: str, notice_index: int, starts: set[int]
    ) -> Iterator[_NoticeMatch]:
        """Yield the best match near each candidate start. Starts within the error tolerance count as one candidate."""
        length = len(self.phrases[notice_index])
        max_errors = self.notices[notice_index].max_errors
        last_match_start = None
        for start in sorted(starts):
            stop = start + length
            if not max_errors:
                if text[max(start - 1, 0) : start] in ("", " ") and text[
                    stop : stop + 1
                ] in ("", " "):
                    yield _NoticeMatch(start, stop, notice_index, 0)
            elif last_match_start is None or start > last_match_start + 2 * max_errors:
                window_start = max(start - max_errors, 0)
                if match := self.patterns[notice_index].search(
                    text[window_start : stop + max_errors]
                ):
                    last_match_start = window_start + match.start()
                    yield _NoticeMatch(
                        last_match_start,
                        window_start + match.end(),
                        notice_index,
                        sum(match.fuzzy_counts),
                    )


def _map_to_original_offsets(
    matches: list[_NoticeMatch],
    notices: Sequence[Notice],
    normalised_text: str,
    words: Words,
    row: int,
) -> list[tuple]:
    """Map matches in the normalised text to word indices and character offsets in the original."""
    word_offsets = lengths_to_offsets(
        [len(word) + 1 for word in normalised_text.split(" ")]
    )
    first_word = (
        np.searchsorted(word_offsets, [match.start + 1 for match in matches], "right")
        - 1
    )
    last_word = np.maximum(
        np.searchsorted(word_offsets, [match.stop for match in matches]) - 1, first_word
    )

    byte_base = words.text_starts[row]
    word_base = words.offsets[row]
    char_offsets = lengths_to_offsets(
        words.data[byte_base : words.text_starts[row + 1]] & 0xC0 != 0x80
    )
    start = char_offsets[words.starts[word_base + first_word] - byte_base]
    stop = char_offsets[words.stops[word_base + last_word] - byte_base]
    spans = np.column_stack([first_word, last_word, start, stop]).tolist()
    return [
        (notices[match.notice].label, match.notice, match.edits, *span)
        for match, span in zip(matches, spans)
    ]
