"""Test the prefix-filtered join against a brute-force comparison of every window at every position."""

import hashlib
import random
from collections import defaultdict

import pytest

from milepost.llm import decontamination
from milepost.llm.decontamination import find_contamination
from milepost.llm.queries import benchmark_overlap
from tests.comparing import assert_same_rows, create_dataframe, collect_tuples
from tests.llm.corpora import (
    alphanumeric,
    create_documents,
    generate_random_words,
    read_table_rows,
    get_ngrams,
)
from tests.plans import plan_of

ITEM_SCHEMA = "item_id long, text string"


def find_contamination_brute_force(
    texts: dict, items: list[tuple], window_size: int
) -> list[tuple]:
    inverted_index, results = defaultdict(set), []
    for item_id, text in items:
        words = alphanumeric(text)
        for window in get_ngrams(words, min(window_size, len(words))) if words else ():
            inverted_index[window].add(item_id)
    lengths = set(map(len, inverted_index))
    for doc_id, text in texts.items():
        words = alphanumeric(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start, window in enumerate(get_ngrams(words, length)):
                if window in inverted_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= inverted_index[window] - {None}
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(hit_positions),
                sorted(item_ids),
                bool(hit_positions),
            )
        )
    return results


@pytest.mark.parametrize(("window", "shingle", "per_pass"), [(10, 5, 10**6), (6, 2, 8)])
def test_matches_brute_force_for_all_item_lengths(spark, window, shingle, per_pass):
    rng = random.Random(window)

    def generate_text(length: int) -> str:
        return "".join(
            rng.choices(["a ", "A-", "b.\n", "é ", "É_"], [4, 2, 6, 1, 1], k=length)
        )

    items = [
        (index % 12, generate_text(length))
        for index, length in enumerate([4, 5, 6, 7, 9, 10, 11, 14, 20] * 2)
    ]
    items += [(20, None), (21, "?!"), (22, "Z9"), (23, "É É"), (None, "no id")]
    texts = [
        None,
        "",
        "z9",
        "x No id",
        "z9z9 É",
        *(generate_text(rng.randrange(60)) for _ in range(120)),
    ]
    result = find_contamination(
        create_documents(spark, texts),
        create_dataframe(spark, items, ITEM_SCHEMA),
        window,
        shingle,
        shingles_per_pass=per_pass,
    )
    assert_same_rows(
        collect_tuples(result.drop("text")),
        find_contamination_brute_force(dict(enumerate(texts)), items, window),
    )


def test_lower_containment_threshold_allows_partial_matches(spark):
    words = generate_random_words(random.Random(0), 10)
    changes = [(), (0,), (3, 9), (0, 1), (1, 4, 7)]
    texts = [
        " ".join(
            "other" if position in changed else word
            for position, word in enumerate(words)
        )
        for changed in changes
    ]
    docs = create_documents(spark, [*texts, " ".join(words[1:])])
    benchmark = create_dataframe(spark, [(1, " ".join(words))], ITEM_SCHEMA)
    result = find_contamination(docs, benchmark, shingle_words=1, min_containment=0.8)
    assert [
        n_hit for (n_hit,) in collect_tuples(result.orderBy("doc_id").select("n_hit"))
    ] == [10, 10, 10, 10, 0, 0]


def test_empty_benchmark_flags_no_documents(spark):
    result = find_contamination(
        create_documents(spark, ["a b"]), create_dataframe(spark, [], ITEM_SCHEMA)
    )
    assert collect_tuples(result) == [(0, "a b", 2, 0, [], [], False)]


def test_benchmark_overlap_matches_brute_force_without_python_udfs(
    spark, larger_data, monkeypatch
):
    intermediate_dfs = []
    original_settle = decontamination.settle
    monkeypatch.setattr(
        decontamination,
        "settle",
        lambda df: intermediate_dfs.append(df) or original_settle(df),
    )
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(larger_data, "documents")
    }
    items = [
        (row["item_id"], row["text"])
        for row in read_table_rows(larger_data, "benchmark")
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, n_words, n_hit, _, item_ids, is_contaminated in find_contamination_brute_force(
            texts, items, 10
        )
    ]
    result = benchmark_overlap(spark, larger_data)
    assert_same_rows(collect_tuples(result), expected)
    plans = "".join(map(plan_of, [*intermediate_dfs, result]))
    assert not any(
        operator in plans
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
