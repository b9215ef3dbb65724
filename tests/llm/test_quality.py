"""Tests for both quality models on held-out labels, and for rule counts against a pure Python reference."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import collect_set

from milepost.llm.quality_classifier import FourierFeatures, fit_quality_classifier
from milepost.llm.quality_rules import apply_quality_rules, fit_ngram_model
from milepost.llm.queries import quality_scores, quality_verdicts, training_labels
from milepost.llm.training import (
    fit_isotonic,
    fit_platt,
    sample_labelled_documents,
    sigmoid,
)
from tests.comparing import assert_same_rows, create_dataframe, collect_tuples
from tests.llm.corpora import (
    blank_separated,
    collect_by_id,
    create_documents,
    read_table_rows,
    get_ngrams,
)

LABEL_SCHEMA = "doc_id long, quality int"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def read_held_out_labels(data_dir: str) -> dict[int, int]:
    return {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(data_dir, "labels")
        if is_held_out(row["doc_id"])
    }


def compute_expected_counts(text: str | None) -> tuple:
    words = blank_separated(text)
    lines = [line for line in (text or "").split("\n") if blank_separated(line)]
    trigram_counts = Counter(get_ngrams(words, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(get_ngrams(words, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_classifier_predicts_held_out_labels(spark, larger_data):
    predictions = collect_by_id(quality_scores(spark, larger_data))
    true_labels = read_held_out_labels(larger_data)
    assert (
        np.mean(
            [
                predictions[doc_id]["predicted"] == label
                for doc_id, label in true_labels.items()
            ]
        )
        >= 0.97
    )
    for doc_id, row in predictions.items():
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        assert row["held_out"] == is_held_out(doc_id)
    assert not any(
        is_held_out(doc_id)
        for doc_id, *_ in collect_tuples(training_labels(spark, larger_data))
    )


def test_rules_match_reference_counts_and_held_out_labels(spark, larger_data):
    results = collect_by_id(quality_verdicts(spark, larger_data))
    for row in read_table_rows(larger_data, "documents"):
        assert tuple(
            results[row["doc_id"]][name] for name in COUNT_COLUMNS
        ) == compute_expected_counts(row["text"])
    assert not any(row["kept"] and row["base_failed"] for row in results.values())
    true_labels = {
        doc_id: label
        for doc_id, label in read_held_out_labels(larger_data).items()
        if not results[doc_id]["base_failed"]
    }
    assert (
        np.mean(
            [results[doc_id]["kept"] == label for doc_id, label in true_labels.items()]
        )
        >= 0.97
    )


def test_rule_counts_on_edge_case_texts_with_untrained_model(spark):
    rng = random.Random(1)
    fragments = ["a", "b ", "é😀", "<#", " ", "\n", "\n", "\r", "\xa0", "\x0c"]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(250))) for _ in range(200)),
    ]
    docs = create_documents(spark, texts)
    result = apply_quality_rules(
        docs, fit_ngram_model(docs, create_dataframe(spark, [], LABEL_SCHEMA))
    )
    expected = [
        (*compute_expected_counts(text), 0.5, not compute_expected_counts(text)[-1])
        for text in texts
    ]
    assert (
        collect_tuples(
            result.orderBy("doc_id").select(*COUNT_COLUMNS, "probability", "kept")
        )
        == expected
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(0, 1)], 1.0), ([(0, 0), (1, 0), (2, None)], 0.0)],
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = create_documents(spark, ["Some words.", "", None])
    scored_df = fit_quality_classifier(
        docs, create_dataframe(spark, labels, LABEL_SCHEMA)
    ).score(docs)
    assert collect_tuples(scored_df.select(collect_set("score"))) == [([score],)]


def test_sample_is_bounded_and_excludes_invalid_or_conflicting_labels(spark):
    docs = create_documents(
        spark,
        [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, None), (None, "d"), (5, "e")],
    )
    labels = create_dataframe(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 0), (None, 1), (5, 7), (6, 1)],
        LABEL_SCHEMA,
    )
    assert_same_rows(
        collect_tuples(
            sample_labelled_documents(docs, labels, "quality", 9).select(
                "text", "label"
            )
        ),
        [("a", 1.0), (None, 0.0)],
    )
    assert sample_labelled_documents(docs, labels, "quality", 1).count() == 1


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    features = FourierFeatures.draw(
        np.full(3, -9), np.full(3, 9), np.ones(3), 2.0, 20_000, seed=1
    )(points)[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_isotonic_regression_pools_violators_and_platt_scaling_recovers_sigmoid():
    knots, values = fit_isotonic(
        np.array([1.0, 2, 3, 3, 4, 5]), np.array([0.0, 1, 0, 1, 0, 1])
    )
    assert np.interp([1, 2, 3, 4, 5], knots, values).tolist() == [0, 0.5, 0.5, 0.5, 1]
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    assert fit_platt(
        margins, 1.0 * (rng.random(20_000) < sigmoid(3 * margins - 1))
    ) == pytest.approx((3, -1), abs=0.1)
