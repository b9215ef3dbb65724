"""Detect benchmark contamination in documents with a prefix-filtered set join, using only Spark SQL.

Each window of a benchmark item is treated as a set of shingles, ordered by corpus frequency. Only the prefix (the
rarest shingles, at least one of which must appear in any match) is joined to the corpus. Each candidate gives a start
position for the window and, if it is within the document's bounds, is verified against the words at that position.
The search never shuffles the text column; texts are joined to the results only if the caller selects them.
"""

import math
import string
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    expr,
    size,
    sort_array,
    struct,
)

from milepost.functions.quoting import sql_literal
from milepost.llm.frames import DOC_KEY, with_doc_key, settle, with_results
from milepost.operators.joins import null_safe_join

# A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
_WORD_PATTERN = sql_literal(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_WORDS_SQL = f"regexp_extract_all(translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), {_WORD_PATTERN}, 0)"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    min_containment: float = 1.0,
    shingles_per_pass: int = 4_000_000,
) -> DataFrame:
    """Flag the words in each document that are covered by a matching window from `benchmark` (`item_id`, `text`).

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. It matches a span of
    the same length that contains at least `min_containment` of its shingles at the same offsets; by default, all words
    must match. Texts and items with no words never match. Items with a null id flag words but are not listed.

    Adds `n_words`, `n_hit`, `hit_words` (sorted, zero-based positions), `item_ids` (distinct and sorted) and
    `contaminated`. Each pass broadcasts up to about `shingles_per_pass` hashes; larger benchmarks need multiple passes.

    See `milepost.llm` for the handling of very long texts, duplicate rows, null ids, empty tables and name collisions.
    """
    if (
        not 0 < min_containment <= 1
        or min(window_words, shingle_words, shingles_per_pass) < 1
    ):
        raise ValueError(
            "min_containment must lie in (0, 1], and all sizes must be positive"
        )
    shingle_words = min(shingle_words, window_words)
    windows = settle(_extract_windows(benchmark, window_words))
    tokens = settle(
        _shingle_windows(
            windows, shingle_words, Fraction(min_containment).limit_denominator(10_000)
        )
    )
    keyed_docs = with_doc_key(docs)
    postings = _build_postings(
        keyed_docs, tokens, window_words, shingle_words, shingles_per_pass
    )

    matches = _verify(
        postings.join(_select_prefix_shingles(tokens, postings), "shingle")
    )
    hits = matches.join(windows, "window").select(
        *DOC_KEY, "n_words", "span", "item_id"
    )
    hits_by_doc = settle(
        hits.unionByName(
            postings.filter("position = 0").select(*DOC_KEY, "n_words"),
            allowMissingColumns=True,
        )
        .groupBy(*DOC_KEY, "n_words")
        .agg(
            collect_set("span").alias("spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .withColumn(
            "covered",
            expr("flatten(transform(spans, span -> sequence(span.first, span.last)))"),
        )
        .selectExpr(
            *DOC_KEY,
            "n_words",
            "item_ids",
            "sort_array(array_distinct(covered)) AS hit_words",
        )
    )
    hit_words = expr("coalesce(hit_words, array())")
    results = {
        "n_words": expr("coalesce(n_words, 0L)"),
        "n_hit": size(hit_words).cast("long"),
        "hit_words": hit_words,
        "item_ids": expr("coalesce(item_ids, array())"),
        "contaminated": size(hit_words) > 0,
    }
    return with_results(docs, keyed_docs.join(hits_by_doc, DOC_KEY, "left"), results)


def _shingle_hash_sql(words_col: str, position: str, width: int) -> str:
    """Return a SQL expression that hashes up to `width` words starting at `position`."""
    return f"xxhash64({', '.join(f'get({words_col}, {position} + {offset})' for offset in range(width))})"


def _extract_windows(benchmark: DataFrame, width: int) -> DataFrame:
    starts_sql = f"sequence(1, greatest(size(words) - {width} + 1, 1))"
    return (
        benchmark.selectExpr("item_id", f"{_WORDS_SQL} AS words")
        .filter("array_size(words) > 0")
        .selectExpr(
            "item_id",
            f"explode(transform({starts_sql}, start -> slice(words, start, {width}))) AS window",
        )
        .distinct()
    )


def _shingle_windows(
    windows: DataFrame, width: int, min_containment: Fraction
) -> DataFrame:
    """Explode each distinct window into shingles, with their offsets and the number of mismatches allowed."""
    max_mismatch_ratio = 1 - min_containment
    return (
        windows.select("window")
        .distinct()
        .selectExpr("window", f"least(size(window), {width}) AS width")
        .selectExpr("*", "explode(sequence(0, size(window) - width)) AS offset")
        .selectExpr(
            "*",
            f"{_shingle_hash_sql('window', 'offset', width)} AS shingle",
            f"(size(window) - width + 1) * {max_mismatch_ratio.numerator} DIV {max_mismatch_ratio.denominator} AS may_lack",
        )
    )


def _build_postings(
    rows: DataFrame,
    tokens: DataFrame,
    window_words: int,
    shingle_words: int,
    shingles_per_pass: int,
) -> DataFrame:
    """Return every corpus position that matches a benchmark shingle, with the surrounding words.

    Position 0 of each document is always included, with a null shingle if unmatched, to carry its word count.
    """
    shingles = tokens.select("shingle").distinct()
    n_shingles, widths = tokens.agg(
        count_distinct("shingle"), collect_set("width")
    ).first()
    probe_exprs = [
        _shingle_hash_sql("words", "position", width)
        for width in sorted({shingle_words, *widths})
    ]
    corpus_shingles = (
        rows.selectExpr(*DOC_KEY, f"{_WORDS_SQL} AS words")
        .selectExpr(
            "*", "explode(sequence(0, greatest(size(words) - 1, 0))) AS position"
        )
        .withColumn(
            "probe",
            expr(
                f"explode(array({', '.join(probe_exprs)}))"
                if len(probe_exprs) > 1
                else probe_exprs[0]
            ),
        )
    )
    margin = window_words - shingle_words
    context_sql = f"slice(words, greatest(position - {margin}, 0) + 1, least(position, {margin}) + {window_words})"

    def scan_corpus(shingle_batch: DataFrame) -> DataFrame:
        return settle(
            corpus_shingles.join(
                broadcast(shingle_batch), col("probe") == col("shingle"), "left"
            )
            .filter("shingle IS NOT NULL OR position = 0")
            .selectExpr(
                *DOC_KEY,
                "shingle",
                "position",
                "array_size(words) AS n_words",
                f"least(position, {margin}) AS n_before",
                f"IF(shingle IS NULL, NULL, {context_sql}) AS nearby",
            )
        )

    n_passes = max(math.ceil(n_shingles / shingles_per_pass), 1)
    pass_results = [
        scan_corpus(shingles.filter(f"pmod(shingle, {n_passes}) = {bucket}"))
        for bucket in range(n_passes)
    ]
    return reduce(DataFrame.union, pass_results)


def _select_prefix_shingles(tokens: DataFrame, postings: DataFrame) -> DataFrame:
    """Select each window's prefix: the `may_lack + 1` shingles that generate the fewest candidates."""
    corpus_counts = postings.groupBy("shingle").agg(count("*").alias("n_places"))
    benchmark_counts = tokens.groupBy("shingle").agg(count("*").alias("n_windows"))
    frequencies = benchmark_counts.join(corpus_counts, "shingle", "left").fillna(
        {"n_places": 0}
    )
    return settle(
        null_safe_join(tokens, frequencies, ["shingle"], "inner")
        .groupBy("window", "width", "may_lack")
        .agg(
            sort_array(
                collect_list(struct("n_places", "n_windows", "shingle", "offset"))
            ).alias("ordered")
        )
        .selectExpr(
            "window",
            "width",
            "may_lack",
            "inline(slice(ordered, 1, int(may_lack) + 1))",
        )
        .filter("n_places > 0")
    )


def _verify(candidates: DataFrame) -> DataFrame:
    """Keep candidates that are within the document's bounds and have at most `may_lack` mismatched shingles."""
    doc_shingle_sql = "slice(nearby, n_before - offset + start, width)"
    mismatches_sql = f"filter(sequence(1, size(window) - width + 1), start -> {doc_shingle_sql} != slice(window, start, width))"
    span = expr(
        "struct(position - offset AS first, position - offset + size(window) - 1 AS last)"
    )
    return candidates.withColumn("span", span).filter(
        f"CASE WHEN span.first >= 0 AND span.last < n_words THEN size({mismatches_sql}) <= may_lack END"
    )
