"""Score document quality by kernel ridge regression on document statistics.

Random Fourier features approximate a Gaussian kernel, which reduces the fit to a small linear system. Each partition
computes partial sums of the normal equations per fold. These sums yield both the final weights and an out-of-fold
score for every example. The out-of-fold scores are used to fit an isotonic calibration curve.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, stddev_pop

from milepost.llm.arrays import (
    get_bytes_and_offsets,
    mark_run_starts,
    distinct_per_sequence,
    to_list_array,
    lengths_to_parent_indices,
    sums,
)
from milepost.llm.frames import (
    Columns,
    annotate,
    apply_arrow_udf,
    flat_map_chunks,
    settle,
)
from milepost.llm.training import N_FOLDS, fit_isotonic, sample_labelled_documents
from milepost.llm.words import Words, get_non_blank_lines, ngram_hashes

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "prose_marks": _PROSE_PUNCTUATION,
    "exclamations": "!?",
    "symbols": "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION + "!?"
    ),
    "white_space": string.whitespace,
}
_BYTE_CLASS_MATRIX = np.array(
    [
        [chr(byte) in members for members in _BYTE_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)
STATISTICS = (
    *_BYTE_CLASSES,
    *(
        "log_words",
        "log_word_length",
        "short_words",
        "distinct_words",
        "distinct_trigrams",
        "stutters",
    ),
    *("log_line_words", "distinct_lines", "sentence_lines"),
)
# Limits the data collected to the driver: one set of partial sums per partition and fold.
_FIT_PARTITIONS = 8


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per full text: log sizes and byte, word or line ratios. Empty texts yield 0."""
    data, offsets = get_bytes_and_offsets(texts)
    histograms = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    words = Words(texts)
    doc_lines = get_non_blank_lines(texts)
    hashes = words.hashes()
    lengths = words.stops - words.starts
    trigrams, n_trigrams = ngram_hashes(hashes, words.offsets, 3)
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum([len(lines) for lines in doc_lines], 1)
    n_repeated_trigrams = n_trigrams - np.diff(
        distinct_per_sequence(trigrams, n_trigrams)[1]
    )
    n_sentence_lines = [
        sum(line.rstrip().endswith((b".", b"!", b"?")) for line in lines)
        for lines in doc_lines
    ]
    stats_by_name = {
        **dict(
            zip(
                _BYTE_CLASSES,
                (histograms @ _BYTE_CLASS_MATRIX).T / np.maximum(np.diff(offsets), 1),
            )
        ),
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log1p(sums(lengths, words.offsets) / n_words),
        "short_words": sums(lengths <= 3, words.offsets) / n_words,
        "distinct_words": np.diff(distinct_per_sequence(hashes, words.counts)[1])
        / n_words,
        "distinct_trigrams": (words.counts - n_repeated_trigrams) / n_words,
        "stutters": sums(
            ~mark_run_starts(hashes, lengths_to_parent_indices(words.counts)),
            words.offsets,
        )
        / n_words,
        "log_line_words": np.log1p(words.counts / n_lines),
        "distinct_lines": [len(set(lines)) for lines in doc_lines] / n_lines,
        "sentence_lines": n_sentence_lines / n_lines,
    }
    return np.column_stack([stats_by_name[name] for name in STATISTICS])


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier feature map that approximates a Gaussian kernel on standardised statistics, plus a bias term.

    Inputs are clipped to the training range, because a kernel model reverts to the mean far from its training data.
    """

    low: np.ndarray
    high: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, low, high, stddev, bandwidth: float, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample random frequencies and phases for statistics with the given ranges and standard deviations."""
        rng = np.random.default_rng(seed)
        length_scales = bandwidth * np.maximum(stddev, 0.02)
        frequencies = (
            rng.normal(size=(len(length_scales), n_features)) / length_scales[:, None]
        )
        return cls(low, high, frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos(
            np.clip(statistics, self.low, self.high) @ self.frequencies + self.phases
        )
        return np.column_stack(
            [cosines * np.sqrt(2 / len(self.phases)), np.ones(len(statistics))]
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model: the feature map, ridge weights and knots of the calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add `score` (probability of label 1) and `predicted` (1 if `score >= threshold`). Null text counts as empty.

        See `milepost.llm` for the handling of very long texts, duplicate rows, null ids, empty tables and name clashes.
        """

        def score_chunk(chunk: pa.RecordBatch) -> Columns:
            raw_scores = (
                self.features(compute_document_statistics(chunk["text"])) @ self.weights
            )
            scores = np.interp(raw_scores.round(9), self.knots, self.probabilities)
            return {
                "score": scores,
                "predicted": (scores >= threshold).astype(np.int32),
            }

        return annotate(docs, score_chunk, "score double, predicted int")


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    *,
    max_examples: int = 50_000,
    n_features: int = 256,
    bandwidth: float = 5.0,
    penalty: float = 0.05,
    seed: int = 0,
) -> QualityClassifier:
    """Fit the classifier on at most `max_examples` documents labelled in `labels` (`doc_id` and a 0/1 column).

    `bandwidth` is the kernel width in standard deviations. If only one class is present, every score equals its label.
    If there are no training examples, every score is 0.5.
    """
    sample = sample_labelled_documents(docs, labels, label_column, max_examples)
    statistics_col = apply_arrow_udf(
        _compute_chunk_statistics, "statistics array<double>", "text"
    )["statistics"]
    examples = settle(
        sample.select("label", "fold", statistics_col.alias("statistics"))
    )
    features = FourierFeatures.draw(
        *_compute_scaling_statistics(examples), bandwidth, n_features, seed
    )
    fold_equations = _build_normal_equations(examples, features)
    total = fold_equations.sum(axis=0)
    if not total.any():
        return QualityClassifier(
            features, np.zeros(n_features + 1), np.zeros(1), np.full(1, 0.5)
        )

    def solve_ridge(equations: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            equations[:, :-1] + penalty * np.eye(n_features + 1), equations[:, -1]
        )

    oof_weights = np.array([solve_ridge(total - fold) for fold in fold_equations])

    def score_out_of_fold(chunk: pa.RecordBatch) -> Columns:
        return {
            "raw": (
                features(_to_statistics_matrix(chunk))
                * oof_weights[chunk["fold"].to_numpy()]
            ).sum(axis=1)
        }

    oof_scores = examples.select(
        apply_arrow_udf(score_out_of_fold, "raw double", "statistics", "fold")["raw"],
        "label",
    ).toArrow()
    return QualityClassifier(
        features,
        solve_ridge(total),
        *fit_isotonic(*(column.to_numpy() for column in oof_scores.columns)),
    )


def _compute_chunk_statistics(chunk: pa.RecordBatch) -> Columns:
    offsets = np.arange(chunk.num_rows + 1) * len(STATISTICS)
    return {
        "statistics": to_list_array(
            offsets, compute_document_statistics(chunk["text"]).ravel()
        )
    }


def _to_statistics_matrix(chunk: pa.RecordBatch) -> np.ndarray:
    return chunk["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))


def _compute_scaling_statistics(examples: DataFrame) -> np.ndarray:
    stat_cols = [col("statistics")[i] for i in range(len(STATISTICS))]
    summary = examples.agg(
        *(array(*map(agg_func, stat_cols)) for agg_func in (F.min, F.max, stddev_pop))
    ).first()
    return np.nan_to_num(np.array(list(summary), float))


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return the augmented matrix `[X^T X | X^T y]` of each fold, for features X and labels y."""
    shape = (N_FOLDS, len(features.phases) + 1, len(features.phases) + 2)

    def sum_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(shape)
        for chunk in chunks:
            design = np.column_stack(
                [features(_to_statistics_matrix(chunk)), chunk["label"]]
            )
            folds = chunk["fold"].to_numpy()
            for fold, total in enumerate(totals):
                total += design[folds == fold, :-1].T @ design[folds == fold]
        yield {"sums": [totals.tobytes()]}

    partial_sums = flat_map_chunks(
        examples.coalesce(_FIT_PARTITIONS), sum_partition, "sums binary"
    ).collect()
    return sum(
        (np.frombuffer(row.sums).reshape(shape) for row in partial_sums),
        np.zeros(shape),
    )
