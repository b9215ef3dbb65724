"""Tests for seed-based license matching against a full edit-distance computation."""

import random

import pytest

from milepost.llm.__main__ import main
from milepost.llm.license_scan import Notice, scan_licenses
from milepost.sources.tables import table_path
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    alphanumeric,
    collect_by_id,
    create_documents,
    read_table_rows,
    get_ngrams,
)

PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}


def compute_min_edit_distance(phrase: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for phrase_char in phrase:
        prev_row, row = row, [row[0] + 1]
        for position, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[position] + (phrase_char != text_char),
                    prev_row[position + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def test_finds_all_matches_within_max_edit_distance(spark):
    rng = random.Random(0)
    phrase = PHRASES["mit"]
    texts = []
    # The notices are deliberately corrupted for the test.
    for _ in range(600):
        chars = list(phrase)
        for _ in range(rng.randrange(6)):
            position = rng.randrange(len(chars))
            chars[position : position + rng.randrange(2)] = rng.choices(
                "é ste", k=rng.randrange(2)
            )
        texts.append(
            rng.choice(["", "under the ", "x"])
            + "".join(chars)
            + rng.choice(["", " license", "d"])
        )
    results = collect_by_id(
        scan_licenses(create_documents(spark, texts), [Notice("mit", phrase, 3)])
    )
    for doc_id, text in enumerate(texts):
        edits = min((match["edits"] for match in results[doc_id]["matches"]), default=4)
        assert edits == min(
            compute_min_edit_distance(phrase, " ".join(alphanumeric(text))), 4
        ), text


def test_spans_index_original_text_and_closest_notice_is_selected(spark):
    text = "😀 Voilà: Under  the\nMIT-Licence! Also under CC BY-ND; all rights reserved, ALL RIGHTS RESERVED"
    row = collect_by_id(scan_licenses(create_documents(spark, [text])))[0]
    assert [
        (
            match["label"],
            match["edits"],
            match["first_word"],
            text[match["start"] : match["stop"]],
        )
        for match in row["matches"]
    ] == [
        ("mit", 1, 2, "Under  the\nMIT-Licence"),
        ("cc-by-nd", 0, 7, "under CC BY-ND"),
        ("all-rights-reserved", 0, 11, "all rights reserved"),
        ("all-rights-reserved", 0, 14, "ALL RIGHTS RESERVED"),
    ]
    assert (row["n_words"], row["score"]) == (17, 1.0)


def test_rejects_notice_too_short_for_allowed_edits(spark):
    with pytest.raises(ValueError, match="too short"):
        scan_licenses(create_documents(spark, []), [Notice("bsd", "BSD", 2)])


def test_cli_job_counts_exact_matches(spark, given_data, tmp_path):
    texts = [row["text"] for row in read_table_rows(given_data, "documents")]
    texts += [
        None,
        "",
        "cc by nc",
        "CC-BY-NC cc_by_nc, Apache License (Version 2)",
        "acc by nc",
        "cc by ncé",
        "cc by cc by nc",
    ]
    create_documents(spark, texts).write.parquet(table_path(str(tmp_path), "documents"))
    expected = []
    for doc_id, words in enumerate(map(alphanumeric, texts)):
        matches = [
            (start, label)
            for label, phrase in PHRASES.items()
            for start, ngram in enumerate(get_ngrams(words, len(phrase.split())))
            if " ".join(ngram) == phrase
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    main(["license_notices", str(tmp_path), str(tmp_path)])
    rows = collect_tuples(spark.read.parquet(str(tmp_path / "license_notices")))
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(
        set(row[5].split(",")) - {""} <= set(row[6].split(","))
        and (row[7] > 0) == bool(row[6])
        for row in rows
    )


def test_short_identifiers_require_exact_match(spark):
    expected_labels = {
        "// SPDX-License-Identifier: Apache-2.0": ["apache-2"],
        "# SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl"],
        "SPDX-License-Identifier: MITRE": [],
        "Photo: CC BY 4.0": ["cc-by"],
    }
    rows = collect_by_id(scan_licenses(create_documents(spark, expected_labels)))
    assert {
        row["text"]: [match["label"] for match in row["matches"]]
        for row in rows.values()
    } == expected_labels
