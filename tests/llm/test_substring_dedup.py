"""Tests for substring deduplication against a brute-force index of all n-grams."""

import hashlib
import random

import pytest

from milepost.llm.queries import repeated_substrings
from milepost.llm.substring_dedup import remove_repeated_substrings
from milepost.session import temporary_settings
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    blank_separated,
    create_documents,
    generate_random_words,
    read_table_rows,
    get_ngrams,
)
from tests.plans import plan_of


def deduplicate_substrings_brute_force(
    rows: list[tuple], ngram_size: int
) -> list[list[str]]:
    min_doc_id_by_ngram = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(blank_separated(text), ngram_size):
            min_doc_id_by_ngram[ngram] = min(
                min_doc_id_by_ngram.get(ngram, doc_id), doc_id
            )
    results = []
    for doc_id, text in rows:
        words = blank_separated(text)
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(words, ngram_size))
            if min_doc_id_by_ngram[ngram] < doc_id
        ]
        duplicate_positions = {
            start + offset for start in starts for offset in range(ngram_size)
        }
        results.append(
            [
                word
                for position, word in enumerate(words)
                if position not in duplicate_positions
            ]
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, **options
) -> None:
    result = remove_repeated_substrings(
        create_documents(spark, rows).repartition(3), window, **options
    )
    actual = [
        (doc_id, blank_separated(text), n_words - n_removed)
        for doc_id, text, n_words, n_removed, _ in collect_tuples(result)
    ]
    assert_same_rows(
        actual,
        [
            (row[0], words, len(words))
            for row, words in zip(
                rows, deduplicate_substrings_brute_force(rows, window)
            )
        ],
    )


@pytest.mark.parametrize(("window", "minimiser_words"), [(1, 1), (7, 2), (9, 9)])
def test_matches_brute_force_with_small_vocabulary_and_batches(
    spark, window, minimiser_words
):
    rng = random.Random(window)
    fragments = ["a ", "b\n", "A\t ", "é "]
    rows = [
        (rng.randrange(50), "".join(rng.choices(fragments, k=rng.randrange(80))))
        for _ in range(60)
    ]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        assert_matches_brute_force(
            spark, rows + rows[:5], window, minimiser_words=minimiser_words
        )


def test_deduplicates_passage_in_varied_contexts_and_many_exact_copies(spark):
    rng = random.Random(2)
    passage = generate_random_words(rng, 60)
    duplicate_text = " ".join(generate_random_words(rng, 120))
    texts = [
        " ".join(
            [*generate_random_words(rng, 30), *passage, *generate_random_words(rng, 30)]
        )
        for _ in range(700)
    ]
    texts += [duplicate_text] * 400 + [text[40:] for text in texts[:20]]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, list(enumerate(texts)), 50, bucket_size=10)


def test_preserves_whitespace_and_repeats_within_same_doc_id(spark):
    rows = [
        (5, " x\ta b  c\ny\n"),
        (1, "a b c a b c"),
        (1, "a b c d"),
        (None, "b c d e"),
        (9, "a b"),
    ]
    assert_same_rows(
        collect_tuples(
            remove_repeated_substrings(create_documents(spark, rows), 3).selectExpr(
                "doc_id", "text", "removed_spans.start"
            )
        ),
        [
            (5, " x\ty\n", [1]),
            (1, "a b c a b c", []),
            (1, "a b c d", []),
            (None, "e", [0]),
            (9, "a b", []),
        ],
    )


def test_job_matches_brute_force_and_shuffles_texts_once(spark, larger_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(larger_data, "documents")
    ]
    expected = [
        (
            doc_id,
            len(blank_separated(text)),
            len(blank_separated(text)) - len(retained_words),
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for (doc_id, text), retained_words in zip(
            rows, deduplicate_substrings_brute_force(rows, 50)
        )
    ]
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = repeated_substrings(spark, larger_data).drop("removed_spans")
        assert_same_rows(collect_tuples(result), expected)
    assert "ReusedExchange" in plan_of(result)
