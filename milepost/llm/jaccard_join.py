"""Group near-duplicate documents by the Jaccard similarity of their shingle sets, using token-combination prefix filtering.

Tokens (shingles) are sorted by the number of sets that contain them and bucketed into frequency classes. A set's
prefix is indexed by single tokens in the rarest class, pairs in the next and triples in the third. Combinations are
much more selective than individual frequent tokens, at the cost of extending the prefix by k - 1 tokens for each
token group that uses k-combinations. Similar sets always share a signature, and every candidate pair is verified.

Grouping needs only the connected components, so pairs already known to be connected are skipped. This keeps the cost
of a large group of near-duplicates linear in its size.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    first,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from milepost.llm.arrays import (
    distinct_per_sequence,
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    window_hashes,
)
from milepost.llm.components import connected_components, relabel
from milepost.llm.frames import (
    DOC_KEY,
    Columns,
    apply_arrow_udf,
    flat_map_chunks,
    with_doc_key,
    settle,
    valid_utf8_text,
    with_results,
)
from milepost.llm.words import Words
from milepost.operators.joins import null_safe_join

CLASS_LIMITS = (64, 16384)

# Each frequency class gets one group per roughly this many tokens in the set. Tokens are combined only within a group.
_TOKENS_PER_GROUP = 8
# Sets that share a signature are compared in blocks of about this size, so the work can be spread across tasks.
_BLOCK_SIZE = 256
# Leader rounds continue while the number of unresolved pairs per index entry exceeds this limit.
_PAIRS_PER_ENTRY = 4

_INDEX_ENTRY_SCHEMA = (
    "signature long, node long, size long, reach long, centrality long"
)
_IS_FIRST = "doc_order = first.doc_order AND doc_hash = first.doc_hash"
_IS_OUTSIDE_LEADER_COMPONENT = "component != leader.component"


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    class_limits: Sequence[int] = CLASS_LIMITS,
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the smallest id in the document's connected component (its own if unmatched).

    Each document is represented by its distinct shingles of `shingle_words` words, with A-Z lowercased, compared by
    64-bit hash; a shorter text is one shingle. Two documents are linked if their similarity is at least `threshold`. A
    text with no words has an empty set and is never linked. `component_id` is null only if all ids in the group are null.

    Tokens that appear in more sets than the first of `class_limits` are indexed in pairs, those above the second in
    triples, and so on. The limits affect performance only, never the result.

    See `milepost.llm` for the handling of very long texts, duplicate rows, null ids, empty tables and name collisions.
    """
    return _with_group(
        docs,
        _find_groups(_index_corpus(docs, threshold, shingle_words, class_limits)),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    class_limits: Sequence[int] = CLASS_LIMITS,
) -> DataFrame:
    """Deduplicate to one row per `group_near_duplicates` group, keeping the smallest id and breaking ties by hash."""
    representative_keys = (
        _find_groups(_index_corpus(docs, threshold, shingle_words, class_limits))
        .filter(_IS_FIRST)
        .select(DOC_KEY)
    )
    return with_results(
        docs,
        with_doc_key(docs).dropDuplicates(DOC_KEY).join(representative_keys, DOC_KEY),
        {},
    )


def link_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    class_limits: Sequence[int] = CLASS_LIMITS,
) -> tuple[DataFrame, DataFrame]:
    """Run the full similarity join.

    Returns the documents with `n_shingles` and `representative` added, and all links between representatives.
    A representative is the smallest id among documents with identical shingle sets. Each link has `first_id`,
    `second_id` and `similarity`. Unlike grouping, the output is quadratic in the number of distinct sets in a group.
    """
    corpus = _index_corpus(docs, threshold, shingle_words, class_limits)
    groups = _assign_group_representatives(corpus.profiles, corpus.members)
    entries = _filter_unresolved_entries(corpus.index, corpus.threshold)
    links = _verify(_generate_remaining_pairs(entries), corpus.sets, corpus.threshold)
    representative_ids = groups.filter(_IS_FIRST).select("component", "first.doc_id")
    links = links.join(representative_ids.toDF("a", "one"), "a").join(
        representative_ids.toDF("b", "other"), "b"
    )
    return (
        _with_group(docs, groups, "representative"),
        links.selectExpr(
            "least(one, other) AS first_id",
            "greatest(one, other) AS second_id",
            "similarity",
        ).distinct(),
    )


class _IndexedCorpus(NamedTuple):
    """A corpus indexed with one node per distinct candidate set.

    Each node starts as its own `component`. `members` maps document rows to these components.
    """

    threshold: Fraction
    profiles: DataFrame
    members: DataFrame
    sets: DataFrame
    index: DataFrame


def _index_corpus(
    docs: DataFrame, threshold: float, shingle_words: int, class_limits: Sequence[int]
) -> _IndexedCorpus:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must lie in (0, 1], and shingle_words must be positive"
        )
    threshold = Fraction(threshold).limit_denominator(10_000)
    profiles = _profile_documents(with_doc_key(docs), threshold, shingle_words)
    candidate_docs = profiles.filter("digest IS NOT NULL")
    nodes = settle(
        candidate_docs.groupBy("digest").agg(
            F.min("row").alias("node"), first("tokens").alias("tokens")
        )
    )
    members = null_safe_join(
        candidate_docs,
        nodes.selectExpr("digest", "node AS component"),
        ["digest"],
        "inner",
    )

    sets = _order_tokens_by_frequency(
        nodes.selectExpr("node", "bigint(size(tokens)) AS size", "tokens"), threshold
    )
    generate_entries = partial(
        _generate_index_entries, threshold=threshold, class_limits=sorted(class_limits)
    )
    index = settle(
        flat_map_chunks(sets, generate_entries, _INDEX_ENTRY_SCHEMA)
    ).withColumn("component", col("node"))
    return _IndexedCorpus(
        threshold, profiles, members.drop("tokens", "digest", "row"), sets, index
    )


def _find_groups(corpus: _IndexedCorpus) -> DataFrame:
    members = corpus.members
    for component_mapping in _merge_linked_sets(
        corpus.index, corpus.sets, corpus.threshold
    ):
        members = relabel(members, "component", component_mapping)
    return _assign_group_representatives(corpus.profiles, members)


def _assign_group_representatives(profiles: DataFrame, members: DataFrame) -> DataFrame:
    """Return `n_shingles`, a nullable `component` and `first` (the group representative's key and id) per `DOC_KEY`."""
    members = settle(members)
    doc_struct = struct(*DOC_KEY, "doc_id")
    representatives = members.groupBy("component").agg(F.min(doc_struct).alias("first"))
    singletons = profiles.filter("digest IS NULL").withColumn("first", doc_struct)
    assignments = null_safe_join(
        members, representatives, ["component"], "inner"
    ).unionByName(singletons, allowMissingColumns=True)
    return settle(
        assignments.select(*DOC_KEY, "n_shingles", "component", "first").distinct()
    )


def _with_group(docs: DataFrame, groups: DataFrame, name: str) -> DataFrame:
    results = {"n_shingles": col("n_shingles"), name: col("first.doc_id")}
    return with_results(docs, with_doc_key(docs).join(groups, DOC_KEY), results)


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text and their offsets. Short texts are padded to one shingle."""
    words = Words(texts, lower=True)
    offsets = lengths_to_offsets(words.counts + shingle_words - 1)
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    shingle_counts = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    return distinct_per_sequence(
        window_hashes(padded_hashes, shingle_words)[
            concat_ranges(offsets[:-1], shingle_counts)
        ].view(np.int64),
        shingle_counts,
    )


def _profile_documents(
    rows: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Compute a row id and shingle count per row, plus the shingle set and its digest for potential near-duplicates."""

    def profile_chunk(chunk: pa.RecordBatch) -> Columns:
        tokens, offsets = _build_shingle_sets(chunk["text"], shingle_words)
        sets = np.split(tokens, offsets[1:-1])
        digests = [
            (
                hashlib.blake2b(token_set, digest_size=16).digest()
                if len(token_set)
                else None
            )
            for token_set in sets
        ]
        return {"tokens": to_list_array(offsets, tokens), "digest": digests}

    candidate_text = when(isnull("size"), valid_utf8_text()).alias("text")
    profile = apply_arrow_udf(
        profile_chunk, "tokens array<long>, digest binary", candidate_text
    )
    return settle(
        rows.join(
            _find_unique_prefix_docs(rows, threshold, shingle_words), DOC_KEY, "left"
        )
        .select(*DOC_KEY, "doc_id", "size", profile.alias("set"))
        .selectExpr(
            *DOC_KEY,
            "doc_id",
            "set.*",
            "bigint(coalesce(size, size(set.tokens))) AS n_shingles",
        )
        .withColumn("row", monotonically_increasing_id())
    )


def _find_unique_prefix_docs(
    rows: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Return the keys and set sizes of documents whose prefix tokens appear in no other document.

    This holds for most documents, and proving it requires counting only a fraction of the hash range slightly larger
    than the prefix fraction. Counts within that range are exact. Documents with inconclusive counts are not pruned.
    """
    sample_fraction = min(1, (1 - threshold) * Fraction(3, 2))
    max_hash = math.floor(sample_fraction * (2**64 - 1)) - 2**63

    def sample_tokens(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            tokens, offsets = _build_shingle_sets(chunk["text"], shingle_words)
            sizes = np.diff(offsets)
            is_sampled = tokens <= max_hash
            doc_indices = lengths_to_parent_indices(sizes)[is_sampled]
            yield {
                "token": tokens[is_sampled],
                "size": sizes[doc_indices],
                **{name: chunk[name].take(doc_indices) for name in DOC_KEY},
            }

    return settle(
        flat_map_chunks(
            rows.select(*DOC_KEY, valid_utf8_text()),
            sample_tokens,
            "token long, doc_order long, doc_hash long, size int",
        )
        .groupBy("token")
        .agg(
            *(F.min(name).alias(name) for name in (*DOC_KEY, "size")),
            count("*").alias("n_holders"),
        )
        .filter("n_holders = 1")
        .groupBy(*DOC_KEY, "size")
        .count()
        .filter(
            f"(size - count) * {threshold.denominator}L < size * {threshold.numerator}L"
        )
        .drop("count")
    )


def _order_tokens_by_frequency(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep each set's shared `tokens` and their `frequencies`, dropping sets with too few to meet the threshold."""
    postings = sets.select("node", "size", explode("tokens").alias("token"))
    frequencies = settle(
        postings.groupBy("token")
        .agg(count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    return settle(
        postings.join(frequencies, "token")
        .repartition("node")
        .groupBy("node", "size")
        .agg(
            collect_list("token").alias("tokens"),
            collect_list("frequency").alias("frequencies"),
        )
        .filter(
            f"size(tokens) * {threshold.denominator}L >= size * {threshold.numerator}L"
        )
    )


def _generate_index_entries(
    chunks: Iterator[pa.RecordBatch], threshold: Fraction, class_limits: list[int]
) -> Iterator[Columns]:
    """Yield each set's index entries. `centrality` is high for sets of frequent tokens, such as the source of many copies."""
    # Limit the number of groups so that every set has enough tokens to extend its prefix.
    group_size = max(
        _TOKENS_PER_GROUP,
        math.floor(math.comb(len(class_limits) + 1, 2) / threshold) + 1,
    )
    for chunk in chunks:
        nodes = chunk["node"].to_numpy()
        sizes = chunk["size"].to_numpy()
        signatures_per_set, centralities = [], []
        for size, tokens, frequencies in zip(
            sizes.tolist(), chunk["tokens"], chunk["frequencies"]
        ):
            tokens = tokens.values.to_numpy().view(np.uint64)
            frequencies = frequencies.values.to_numpy()
            order = np.lexsort((tokens, frequencies))
            arities = 1 + np.searchsorted(class_limits, frequencies[order])
            signatures_per_set.append(
                prefix_signatures(
                    size,
                    tokens[order].tolist(),
                    arities.tolist(),
                    threshold,
                    group_size,
                )
            )
            centralities.append(int(1024 * np.log(frequencies[order]).sum() / size))
        set_indices = lengths_to_parent_indices(
            [len(signatures) for signatures in signatures_per_set]
        )
        tie_breakers = mix64(nodes.view(np.uint64)) >> np.uint64(17)
        yield {
            "signature": np.array(
                [
                    signature
                    for signatures in signatures_per_set
                    for signature in signatures
                ],
                np.uint64,
            ).view(np.int64),
            "reach": [
                max_overlap
                for signatures in signatures_per_set
                for max_overlap in signatures.values()
            ],
            "node": nodes[set_indices],
            "size": sizes[set_indices],
            "centrality": (
                (np.array(centralities) << 47) + tie_breakers.view(np.int64)
            )[set_indices],
        }


def prefix_signatures(
    size: int,
    tokens: list[int],
    arities: list[int],
    threshold: Fraction,
    group_size: int = _TOKENS_PER_GROUP,
) -> dict[int, int]:
    """Map each prefix signature of a set to its `reach`: the maximum overlap with a set that shares no earlier signature.

    `size` is the full set size, and `tokens` are the tokens shared with other sets, rarest first. `arities` gives the
    number of tokens per signature for each token's frequency class. The number of groups depends on the size of the
    smaller set in a pair, rounded down to a power of two, so signatures are generated for each power that is possible
    for a matching set of equal or smaller size.
    """
    signatures: dict[int, int] = {}
    min_partner_size = math.ceil(threshold * size)
    for exponent in range(min_partner_size.bit_length() - 1, size.bit_length()):
        n_groups = 2**exponent // group_size
        min_overlap = math.ceil(
            threshold / (1 + threshold) * (size + max(min_partner_size, 2**exponent))
        )
        max_overlap = len(tokens)
        groups = defaultdict(list)
        for token, arity in zip(tokens, arities):
            if max_overlap < min_overlap:
                break
            if arity == 1 or not n_groups:
                new_signatures = (token,)
            else:
                group_tokens = groups[arity, token % n_groups]
                new_signatures = [
                    (token + sum(combination)) % 2**64
                    for combination in combinations(group_tokens, arity - 1)
                ]
                group_tokens.append(token)
            for signature in new_signatures:
                if signatures.get(signature, 0) < max_overlap:
                    signatures[signature] = max_overlap
            max_overlap -= bool(new_signatures)
    return signatures


def _merge_linked_sets(
    index: DataFrame, sets: DataFrame, threshold: Fraction
) -> Iterator[DataFrame]:
    """Yield component mappings, to be applied in order, until no links remain between components.

    Each round compares a signature's most central set (its leader) with its other sets, then removes the leader's
    entry. Signatures whose sets are all connected are dropped. Once further rounds are no longer worth their cost,
    all remaining pairs are verified.
    """
    pair_budget = _PAIRS_PER_ENTRY * index.count()
    prev_n_pairs = None
    index = index.withColumn("component", col("node"))
    while True:
        index = _filter_unresolved_entries(index, threshold)
        unmerged_entries = index.filter(_IS_OUTSIDE_LEADER_COMPONENT)
        n_pairs = unmerged_entries.agg(F.sum(col("n_entries").cast("double"))).first()[
            0
        ]
        if not n_pairs:
            return
        is_last_round = prev_n_pairs is not None and (
            n_pairs <= pair_budget or n_pairs > prev_n_pairs / 2
        )
        pairs = (
            _generate_remaining_pairs(index)
            if is_last_round
            else unmerged_entries.withColumnRenamed("leader", "other")
        )
        links = _verify(pairs, sets, threshold)
        index = index.filter("node != leader.node").drop("leader", "n_entries")
        prev_n_pairs = n_pairs
        if not links.isEmpty():
            component_mapping = connected_components(links)
            index = relabel(index, "component", component_mapping)
            yield component_mapping
        if is_last_round:
            return


def _filter_unresolved_entries(index: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep entries whose signature spans multiple components, and add the signature's `leader`.

    Entries that cannot meet the threshold even against the signature's smallest set are pruned.
    """
    leader_fields = ("node", "component", "size", "reach")
    unresolved_signatures = (
        index.groupBy("signature")
        .agg(
            struct(
                *(max_by(name, "centrality").alias(name) for name in leader_fields)
            ).alias("leader"),
            count("*").alias("n_entries"),
            F.min("size").alias("smallest"),
            (F.min("component") < F.max("component")).alias("open"),
        )
        .filter("open")
    )
    entries = null_safe_join(index, unresolved_signatures, ["signature"], "inner")
    can_meet_threshold = _meets_jaccard_threshold(
        col("reach"), col("size") + col("smallest"), threshold
    )
    return settle(entries.filter(can_meet_threshold).drop("smallest", "open"))


def _generate_remaining_pairs(index: DataFrame) -> DataFrame:
    """Pair entries outside their leader's component with entries of all other components, joining on signature and block."""
    n_blocks = ceil(col("n_entries") / _BLOCK_SIZE)
    blocks = index.select(
        "signature",
        pmod(xxhash64("node"), n_blocks).alias("block"),
        struct("node", "component", "size", "reach").alias("other"),
    )
    return (
        index.filter(_IS_OUTSIDE_LEADER_COMPONENT)
        .withColumn("block", explode(sequence(lit(0), n_blocks - 1)))
        .join(blocks, ["signature", "block"])
        .filter("other.component = leader.component OR other.component < component")
    )


def _verify(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the candidate pairs that meet the threshold, as components `a` and `b` with their exact `similarity`."""
    candidates = (
        pairs.withColumn("total", col("size") + col("other.size"))
        .filter(
            _meets_jaccard_threshold(
                least("reach", "other.reach"), col("total"), threshold
            )
        )
        .selectExpr(
            "node",
            "other.node AS partner",
            "component AS a",
            "other.component AS b",
            "total",
        )
        .distinct()
    )
    overlap = F.size(array_intersect("tokens", "partner_tokens"))
    return settle(
        candidates.join(sets.select("node", "tokens"), "node")
        .join(sets.selectExpr("node AS partner", "tokens AS partner_tokens"), "partner")
        .filter(_meets_jaccard_threshold(overlap, col("total"), threshold))
        .select("a", "b", (overlap / (col("total") - overlap)).alias("similarity"))
    )


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets with the given overlap and summed size meet the threshold, using integer arithmetic."""
    return (
        overlap.cast("long") * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )
