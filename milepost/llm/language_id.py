"""Identify languages with a bidirectional gated recurrent network that labels every byte of a text.

Each text is split into consecutive segments that are processed in parallel, so a long text needs no more recurrent
steps than a short one. The per-byte probabilities are then averaged over the whole text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from milepost.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    sums,
)
from milepost.llm.frames import Columns, annotate
from milepost.llm.recurrent import PAD, Network, train
from milepost.llm.training import expected_rank, may_rank_within

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_SEGMENT_BYTES = 64
# Segments per inference batch; small enough for each step's arrays to stay in cache.
_LANES = 1024
_EXCERPT_BYTES = 1024
_BATCH_SIZE = 96
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language label of each output class."""

    languages: tuple[str, ...]
    network: Network

    def identify(self, docs: DataFrame, *, with_positions: bool = False) -> DataFrame:
        """Add `lang_pred`, its mean probability `score`, and `probabilities`, a map from language to probability.

        Null texts and texts without letters are labelled `und`, with all probabilities 0. `with_positions` also adds
        `position_labels`: one byte per UTF-8 byte of the text, holding the predicted language's index in `languages`.

        See `milepost.llm` for handling of very long texts, duplicate rows, null ids, empty tables and name collisions.
        """

        def process_batch(batch: pa.RecordBatch) -> Columns:
            mean_probs, position_labels = self._label(batch["text"], with_positions)
            has_letter = (
                pc.match_substring_regex(batch["text"], _LETTER_PATTERN)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            mean_probs = np.clip(mean_probs, 0, 1) * has_letter[:, None]
            languages = np.array(self.languages, object)
            offsets = np.arange(len(mean_probs) + 1, dtype=np.int32) * len(languages)
            return {
                "lang_pred": np.where(
                    has_letter, languages[mean_probs.argmax(axis=1)], UNDETERMINED
                ),
                "score": mean_probs.max(axis=1),
                "probabilities": pa.MapArray.from_arrays(
                    offsets, np.tile(languages, len(mean_probs)), mean_probs.ravel()
                ),
                "position_labels": position_labels,
            }

        schema = "lang_pred string, score double, probabilities map<string, double>"
        return annotate(
            docs,
            process_batch,
            schema + (", position_labels binary" if with_positions else ""),
        )

    def _label(
        self, texts: pa.Array, with_positions: bool
    ) -> tuple[np.ndarray, pa.Array | None]:
        """Return each text's mean probabilities and, optionally, the most likely language of each byte."""
        data, offsets = get_bytes_and_offsets(texts)
        lengths = np.diff(offsets)
        segment_offsets = lengths_to_offsets(-(-lengths // _SEGMENT_BYTES))
        segments = np.full((segment_offsets[-1], _SEGMENT_BYTES), PAD, np.int16)
        segments.reshape(-1)[
            concat_ranges(segment_offsets[:-1] * _SEGMENT_BYTES, lengths)
        ] = data

        prob_sums = np.zeros((len(segments), len(self.languages)))
        byte_labels = np.zeros(segments.shape, np.uint8)
        for start in range(0, len(segments), _LANES):
            symbols = np.ascontiguousarray(segments[start : start + _LANES].T)
            probabilities = self.network.label(symbols)
            prob_sums[start : start + _LANES] = (
                (probabilities * (symbols != PAD)).sum(axis=1).T
            )
            if with_positions:
                byte_labels[start : start + _LANES] = probabilities.argmax(axis=0).T
        mean_probs = sums(prob_sums, segment_offsets) / np.maximum(lengths, 1)[:, None]
        return mean_probs, (
            to_binary_array(offsets, byte_labels[segments != PAD])
            if with_positions
            else None
        )


def fit_language_identifier(
    docs: DataFrame,
    language_column: str = "lang",
    *,
    max_examples: int = 8_000,
    hidden_size: int = 8,
    n_steps: int = 200,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train on a random 1 KiB excerpt from each of up to `max_examples` documents, sampled evenly across languages.

    Rows with a null language or no letters are ignored. If no rows remain, the model predicts `und` for every text.
    """
    labelled_df = docs.select(
        col(language_column).cast("string").alias("language"), "text"
    )
    examples = _sample_by_language(
        labelled_df.filter(
            col("language").isNotNull() & col("text").rlike(_LETTER_PATTERN)
        ),
        max_examples,
        seed,
    )
    languages, class_ids = np.unique(
        np.array(examples["language"].to_pylist(), object), return_inverse=True
    )
    rng = np.random.default_rng(seed)
    network = Network.initial(hidden_size, max(len(languages), 1), rng)
    if len(languages) > 1:
        train(
            network,
            _generate_training_batches(
                examples["excerpt"].combine_chunks(), class_ids, rng
            ),
            n_steps,
        )
    return LanguageIdentifier(tuple(languages) or (UNDETERMINED,), network)


def _sample_by_language(
    labelled_df: DataFrame, max_examples: int, seed: int
) -> pa.Table:
    """Take a sample balanced across languages by ranking rows on a hash scaled by their language's row count."""
    language_counts = (
        labelled_df.groupBy("language")
        .count()
        .orderBy("language")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    group_size = create_map(
        *(lit(value) for row in language_counts or [("", 0)] for value in row)
    )[col("language")]
    text_hash = xxhash64(lit(seed), "text")
    start = (
        pmod(
            text_hash, greatest(octet_length("text") - _EXCERPT_BYTES + 1, lit(1))
        ).cast("int")
        + 1
    )
    excerpt = substring(col("text").cast("binary"), start, lit(_EXCERPT_BYTES))
    ranked_df = labelled_df.select(
        expected_rank(text_hash, group_size).alias("rank"),
        "language",
        excerpt.alias("excerpt"),
    )
    ranked_df = ranked_df.filter(may_rank_within(col("rank"), max_examples))
    # Duplicate texts share a rank and count once. Only the ranks are shuffled to find the sample cutoff.
    top_ranks_df = (
        ranked_df.select("rank", "language")
        .distinct()
        .orderBy("rank")
        .limit(max_examples)
    )
    sampled_df = ranked_df.filter(
        col("rank") <= top_ranks_df.agg(F.max("rank")).first()[0]
    )
    return (
        sampled_df.distinct().orderBy("rank", "language").limit(max_examples).toArrow()
    )


def _generate_training_batches(
    excerpts: pa.Array, class_ids: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield batches of random segments indefinitely, sampling each language with equal probability."""
    data, offsets = get_bytes_and_offsets(excerpts)
    weights = 1 / np.bincount(class_ids)[class_ids]
    while True:
        rows = rng.choice(len(class_ids), _BATCH_SIZE, p=weights / weights.sum())
        stops = offsets[rows + 1]
        starts = rng.integers(
            offsets[rows],
            np.maximum(stops - _SEGMENT_BYTES, offsets[rows]),
            endpoint=True,
        )
        positions = starts + np.arange(_SEGMENT_BYTES)[:, None]
        yield np.where(
            positions < stops, data.take(positions, mode="clip").astype(np.int16), PAD
        ), class_ids[rows]
