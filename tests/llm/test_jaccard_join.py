"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from milepost.llm import jaccard_join
from milepost.llm.components import connected_components
from milepost.llm.jaccard_join import (
    drop_near_duplicates,
    group_near_duplicates,
    link_near_duplicates,
    prefix_signatures,
)
from milepost.llm.queries import near_duplicate_groups
from tests.comparing import assert_same_rows, create_dataframe, collect_tuples
from tests.llm.corpora import (
    ASCII_LOWER,
    blank_separated,
    create_documents,
    generate_random_words,
    read_table_rows,
    get_ngrams,
)


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def group_near_duplicates_brute_force(
    texts: dict[int, str], threshold_pct: int = 75, shingle_words: int = 5
) -> list[tuple]:
    words_by_doc = {
        doc_id: blank_separated((text or "").translate(ASCII_LOWER))
        for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: (
            set(get_ngrams(words, min(shingle_words, len(words)))) if words else set()
        )
        for doc_id, words in words_by_doc.items()
    }

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    groups = find_connected_components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if is_similar(*map(shingles.get, pair))
        ),
    )
    return [(doc_id, len(shingles[doc_id]), groups[doc_id]) for doc_id in shingles]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = generate_random_words(
            rng, rng.randrange(2)
        )
    return words


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(3, 4), Fraction(1)])
def test_similar_sets_share_signature_with_sufficient_overlap_bound(threshold):
    rng = random.Random(0)
    for _ in range(1500):
        union = [rng.getrandbits(64) for _ in range(rng.randrange(1, 150))]
        arities = sorted(
            rng.choices([1, 2, 3], [rng.random() ** 4 for _ in range(3)], k=len(union))
        )
        symmetric_diff = rng.sample(
            union[: rng.choice([len(union), len(union) // 2 + 1])],
            int((1 - threshold) * len(union)),
        )
        split_index = rng.randint(0, len(symmetric_diff))
        signatures = []
        for excluded in (symmetric_diff[:split_index], symmetric_diff[split_index:]):
            tokens, classes = zip(
                *(pair for pair in zip(union, arities) if pair[0] not in excluded)
            )
            signatures.append(
                prefix_signatures(len(tokens), tokens, classes, threshold)
            )
        overlap_bounds = [
            min(signatures[0][shared], signatures[1][shared])
            for shared in signatures[0].keys() & signatures[1].keys()
        ]
        assert max(overlap_bounds) >= len(union) - len(symmetric_diff)


@pytest.mark.parametrize(
    ("percent", "width", "class_limits"), [(75, 5, (2, 6)), (50, 1, (1,))]
)
def test_groups_match_brute_force_near_threshold(spark, percent, width, class_limits):
    rng = random.Random(percent)
    boilerplate = generate_random_words(rng, 12)
    texts = [None, "", " ", "One two", "one\tTWO", "É", "é"]
    for length in (3, 9, 20, 45, 130):
        variants = [boilerplate[: length // 2] + generate_random_words(rng, length)]
        for _ in range(30):
            variants.append(
                apply_random_edits(
                    rng,
                    rng.choice(variants),
                    rng.randrange(2 + 2 * length // (width * width)),
                )
            )
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    result = group_near_duplicates(
        create_documents(spark, texts), percent / 100, width, class_limits
    )
    assert_same_rows(
        collect_tuples(result.drop("text")),
        group_near_duplicates_brute_force(dict(enumerate(texts)), percent, width),
    )


def test_join_finds_all_similar_pairs_of_distinct_sets(spark):
    rng = random.Random(5)
    original = generate_random_words(rng, 40)
    sets = [
        frozenset(apply_random_edits(rng, original, rng.randrange(16)))
        for _ in range(300)
    ]
    representatives = [sets.index(word_set) for word_set in sets]
    members, edges = link_near_duplicates(
        create_documents(spark, map(" ".join, sets)),
        shingle_words=1,
        class_limits=(3, 275),
    )
    assert_same_rows(
        collect_tuples(members.select("doc_id", "representative")),
        enumerate(representatives),
    )
    pairs = combinations(sorted(set(representatives)), 2)
    scored_pairs = [
        (left, right, len(sets[left] & sets[right]) / len(sets[left] | sets[right]))
        for left, right in pairs
    ]
    assert_same_rows(
        collect_tuples(edges), [pair for pair in scored_pairs if pair[2] >= 0.75]
    )


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    rng = random.Random(4)
    original = generate_random_words(rng, 150)
    pair_counts = []
    verify = jaccard_join._verify

    def count_and_verify(pairs, *args):
        pair_counts.append(
            pairs.selectExpr("node", "other.node AS partner").distinct().count()
        )
        return verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verify", count_and_verify)
    texts = [" ".join(apply_random_edits(rng, original, 2)) for _ in range(1200)]
    assert collect_tuples(drop_near_duplicates(create_documents(spark, texts))) == [
        (0, texts[0])
    ]
    assert sum(pair_counts) < 20 * len(texts)


def test_threshold_is_inclusive_and_one_row_per_group_is_kept(spark):
    rows = [
        (4, "a b c d"),
        (4, "a b c d"),
        (9, "a b c"),
        (None, "a b c"),
        (2, "a b x"),
        (None, "y"),
        (5, ""),
        (6, ""),
    ]
    deduplicated = drop_near_duplicates(create_documents(spark, rows), shingle_words=1)
    assert_same_rows(collect_tuples(deduplicated), [(4, "a b c d"), *rows[4:]])


def test_connected_components_of_path_and_star_graphs(spark):
    edges = [(node, node + 1) for node in range(200)] + [
        (1000, node) for node in range(700, 900)
    ]
    labels = dict(
        collect_tuples(
            connected_components(create_dataframe(spark, edges, "a long, b long"))
        )
    )
    assert len(labels) == 402 and len(set(labels.values())) == 2
    assert all(labels[src] == labels[dst] for src, dst in edges)


def test_near_duplicate_groups_job_matches_brute_force(spark, given_data):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(given_data, "documents")
    }
    assert_same_rows(
        collect_tuples(near_duplicate_groups(spark, given_data)),
        group_near_duplicates_brute_force(texts),
    )
