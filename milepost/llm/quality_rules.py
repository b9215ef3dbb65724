"""Assess document quality with count-based rules and a logistic regression on hashed word and character n-grams.

The regression is trained on shards of a bounded sample, one task per shard, and the shard weights are averaged. A
held-out fold is used to calibrate the probabilities. Scoring is a single pass over Arrow batches, with no shuffle.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from milepost.llm.arrays import (
    distinct_per_sequence,
    lengths_to_offsets,
    lengths_to_parent_indices,
    sums,
    window_ranks,
    window_starts,
)
from milepost.llm.frames import Columns, annotate, apply_arrow_udf, iter_chunks, settle
from milepost.llm.training import (
    fit_platt,
    sample_labelled_documents,
    minimize,
    sigmoid,
)
from milepost.llm.words import NON_WHITESPACE, Words, get_non_blank_lines, ngram_hashes

SYMBOLS = b"#*$%&|<>"
WORD_ORDERS = (1, 2)
CHARACTER_ORDERS = (2, 3)

# Each n-gram order has its own hash table with 2**_TABLE_BITS buckets.
_TABLE_BITS = 16
_N_WEIGHTS = (len(WORD_ORDERS) + len(CHARACTER_ORDERS)) << _TABLE_BITS
_SHARD_EXAMPLES = 2_000
_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
_STARTS_WORD_CHARACTER = bytes(
    NON_WHITESPACE[byte] and not 0x80 <= byte < 0xC0 for byte in range(256)
)
_RESULT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, probability double, kept boolean"""


@dataclass(frozen=True)
class Thresholds:
    """Limits on word count, repeated-word percentage and model probability that a document must meet to be kept."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


@dataclass(frozen=True)
class NgramModel:
    """A linear model with one weight per hash bucket. `slope` and `intercept` map its score to log odds of label 1."""

    weights: np.ndarray
    intercept: float
    slope: float = 1.0

    def log_odds(self, texts: pa.Array, words: Words) -> np.ndarray:
        """Return the log odds for each text in a batch. `words` is the tokenised form of `texts`."""
        return (
            self.slope
            * _apply_weights(_extract_ngram_features(texts, words), self.weights)
            + self.intercept
        )


def apply_quality_rules(
    docs: DataFrame, model: NgramModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add exact counts over each full text, the model's `probability`, and the `base_failed` and `kept` flags.

    Words are split on ASCII whitespace. `word_chars` counts their code points and `n_symbols` counts characters in
    `SYMBOLS`. `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts words
    covered by a trigram that occurs more than once in the text. Null and empty texts count 0 and fail `min_words`.

    See `milepost.llm` for the handling of very long texts, duplicate rows, null ids, empty tables and name clashes.
    """

    def evaluate_chunk(chunk: pa.RecordBatch) -> Columns:
        texts = chunk["text"]
        words = Words(texts)
        n_repeat_words = _count_repeated_words(words)
        is_repetitive = (
            100 * n_repeat_words > thresholds.max_repeat_percent * words.counts
        )
        base_failed = (words.counts < thresholds.min_words) | is_repetitive
        probability = sigmoid(model.log_odds(texts, words))
        return {
            "n_words": words.counts,
            "word_chars": _count_bytes(words, _STARTS_WORD_CHARACTER),
            "n_symbols": _count_bytes(words, _IS_SYMBOL),
            "n_dup_lines": [
                len(lines) - len(set(lines)) for lines in get_non_blank_lines(texts)
            ],
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "probability": probability,
            "kept": ~base_failed & (probability >= thresholds.min_probability),
        }

    return annotate(docs, evaluate_chunk, _RESULT_SCHEMA)


def fit_ngram_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    *,
    max_examples: int = 10_000,
    penalty: float = 1e-6,
    steps: int = 40,
) -> NgramModel:
    """Fit the model on at most `max_examples` documents labelled in `labels` (`doc_id` and a 0/1 column).

    With no training examples, every probability is 0.5. Calibration is skipped if the held-out fold lacks a class.
    """
    examples = settle(
        sample_labelled_documents(docs, labels, label_column, max_examples)
    )
    training = examples.filter("fold != 0")
    n_shards = math.ceil(training.count() / _SHARD_EXAMPLES)
    if not n_shards:
        return NgramModel(np.zeros(_N_WEIGHTS), 0.0)

    def fit_shard(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "solution": [
                    _fit_logistic(shard.sort_by("doc_hash"), penalty, steps).tobytes()
                ]
            }
        )

    shard_params = training.groupBy(pmod("doc_hash", lit(n_shards))).applyInArrow(
        fit_shard, "solution binary"
    )
    params = np.mean(
        [np.frombuffer(row.solution) for row in shard_params.collect()], axis=0
    )
    model = NgramModel(params[:-1], params[-1])

    margin_col = apply_arrow_udf(
        partial(_compute_margins, model), "margin double", "text"
    )["margin"]
    held_out = examples.filter("fold = 0").select(margin_col, "label").toArrow()
    margins, true_labels = (column.to_numpy() for column in held_out.columns)
    if len(set(true_labels)) < 2:
        return model
    slope, shift = fit_platt(margins, true_labels)
    return replace(model, slope=slope, intercept=slope * model.intercept + shift)


def _compute_margins(model: NgramModel, chunk: pa.RecordBatch) -> Columns:
    return {"margin": model.log_odds(chunk["text"], Words(chunk["text"]))}


def _count_bytes(words: Words, lookup_table: bytes) -> np.ndarray:
    flags = words.data.tobytes().translate(lookup_table)
    starts = words.text_starts.tolist()
    return np.array(
        [flags.count(1, start, stop) for start, stop in zip(starts, starts[1:])]
    )


def _count_repeated_words(words: Words, width: int = 3) -> np.ndarray:
    starts, counts = window_starts(words.offsets, width)
    doc_window_keys = window_ranks(words.symbols(), width)[starts] * len(
        counts
    ) + lengths_to_parent_indices(counts)
    _, group_ids, group_sizes = np.unique(
        doc_window_keys, return_inverse=True, return_counts=True
    )
    is_covered = np.zeros(len(words.starts), bool)
    is_covered[starts[group_sizes[group_ids] > 1, None] + np.arange(width)] = True
    return sums(is_covered, words.offsets)


def _extract_ngram_features(
    texts: pa.Array, words: Words
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return (hash buckets of all texts, per-text offsets, per-text feature values) for each n-gram order.

    Values are normalised by text length so that length does not bias the score. Word n-grams are deduplicated within
    each text, which lets the model detect low lexical diversity.
    """
    features, hashes = [], words.hashes()
    for order in WORD_ORDERS:
        ngrams, counts = ngram_hashes(hashes, words.offsets, order)
        distinct_ngrams, offsets = distinct_per_sequence(ngrams, counts)
        buckets = (distinct_ngrams >> np.uint64(64 - _TABLE_BITS)).astype(np.uint16)
        features.append((buckets, offsets, 1 / np.maximum(counts, 1)))

    # Pad each text with spaces so that every character has an n-gram that does not cross into the next text.
    padding = " " * (max(CHARACTER_ORDERS) - 1)
    padded = [padding + (text or "") for text in texts.to_pylist()]
    code_points = np.frombuffer(
        ("".join(padded) + padding).encode("utf-32-le"), np.uint32
    )
    offsets = lengths_to_offsets([len(text) for text in padded])
    rolling_hashes = np.zeros(offsets[-1], np.uint32)
    for order in range(1, max(CHARACTER_ORDERS) + 1):
        rolling_hashes = (
            rolling_hashes + code_points[order - 1 :][: len(rolling_hashes)]
        ) * np.uint32(0x9E3779B1)
        if order in CHARACTER_ORDERS:
            features.append(
                (
                    (rolling_hashes >> (32 - _TABLE_BITS)).astype(np.uint16),
                    offsets,
                    1 / np.diff(offsets),
                )
            )
    return features


def _apply_weights(features: list[tuple], weights: np.ndarray) -> np.ndarray:
    tables = weights.reshape(len(features), -1)
    return sum(
        sums(table.take(buckets), offsets) * values
        for table, (buckets, offsets, values) in zip(tables, features)
    )


def _fit_logistic(examples: pa.Table, penalty: float, steps: int) -> np.ndarray:
    """Return the weights followed by the intercept. Uses balanced class weights; calibration restores the prior."""
    text_batches = [chunk["text"] for chunk in iter_chunks(examples.to_batches())]
    feature_batches = [
        _extract_ngram_features(texts, Words(texts)) for texts in text_batches
    ]
    labels = examples["label"].to_numpy()
    splits = lengths_to_offsets([len(texts) for texts in text_batches])[1:-1]
    sample_weights = 0.5 / np.where(labels == 1, labels.sum(), (1 - labels).sum())

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        logits = (
            np.concatenate(
                [_apply_weights(features, weights) for features in feature_batches]
            )
            + params[-1]
        )
        errors = sample_weights * (sigmoid(logits) - labels)
        gradient = np.append(penalty * weights, errors.sum())
        for features, batch_errors in zip(feature_batches, np.split(errors, splits)):
            for table, (buckets, offsets, values) in zip(
                gradient[:-1].reshape(len(features), -1), features
            ):
                table += np.bincount(
                    buckets,
                    np.repeat(batch_errors * values, np.diff(offsets)),
                    len(table),
                )
        return (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + penalty / 2 * weights @ weights,
            gradient,
        )

    return minimize(compute_loss_and_gradient, np.zeros(_N_WEIGHTS + 1), steps)
