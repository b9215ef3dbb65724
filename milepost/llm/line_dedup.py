"""Deduplicate runs of lines by winnowing over line hashes.

Each window of `min_run` lines selects its minimum hash as a fingerprint, so two identical runs of that length are
guaranteed to share one. Positions are joined on fingerprint, and each match is extended left and right using the
neighbouring hashes stored in the same row. Extension stops at `min_run` lines, since the next window's fingerprint
covers what follows; adjacent matches together cover the whole duplicate run.

A line can be a whole paragraph, and a text can be shorter than a window. Long lines and short texts are therefore
fingerprinted as standalone runs, independently of the windows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    explode,
    expr,
    sort_array,
    struct,
)

from milepost.functions.quoting import sql_literal
from milepost.llm.frames import (
    DOC_KEY,
    hint_shuffle_hash,
    with_doc_key,
    settle,
    with_results,
)
from milepost.operators.joins import null_safe_join

_LINES_SQL = r"split(text, '\n')"
_WHITESPACE = sql_literal(" \t\r\f\v")


def remove_repeated_lines(
    docs: DataFrame, min_run: int = 2, min_words: int = 50
) -> DataFrame:
    """Remove from `text` every run of at least `min_run` lines that also occurs earlier in the corpus.

    Single duplicate lines of at least `min_words` whitespace-separated words are also removed, as are the lines of a
    fully duplicated text of any length. Other isolated duplicates, such as a one-line header or footer, are kept.

    Occurrences are ordered by document id, then by document hash to break ties, then by line position. A run that
    overlaps its own first occurrence is not a duplicate. Lines are compared by 64-bit hash after trimming whitespace.
    Blank lines are skipped and never removed.

    Adds `n_lines` and `removed_lines`, the sorted zero-based positions of the removed lines. Null and empty texts
    have no lines and are left unchanged.

    See `milepost.llm` for handling of very long texts, duplicate rows, null ids, empty tables and name collisions.
    """
    if min_run < 1 or min_words < 1:
        raise ValueError("min_run and min_words must be positive")
    keyed_df = with_doc_key(docs)
    fingerprints_df = settle(_winnow(keyed_df, min_run, min_words))
    duplicates_df = settle(
        _find_repeated_runs(
            _extend_matches(_find_duplicate_fingerprints(fingerprints_df), min_run)
        )
    )

    # Pass the lines as a lambda argument to split the text once. With a column, a later filter could re-split it per line.
    retain_lines_sql = "lines -> transform(array_except(sequence(0, size(lines) - 1), removed), position -> lines[position])"
    results = {
        "text": expr(
            rf"IF(removed IS NULL, text, array_join(transform(array({_LINES_SQL}), {retain_lines_sql})[0], '\n'))"
        ),
        "n_lines": expr(f"IF(text != '', size({_LINES_SQL}), 0L)"),
        "removed_lines": expr("coalesce(removed, array())"),
    }
    return with_results(
        docs, keyed_df.join(hint_shuffle_hash(duplicates_df), DOC_KEY, "left"), results
    )


def _winnow(keyed_df: DataFrame, window: int, min_words: int) -> DataFrame:
    """Return fingerprints for window minima (with `window - 1` lines on each side), long lines and short texts."""
    trimmed_sql = f"transform({_LINES_SQL}, (line, position) -> struct(position, btrim(line, {_WHITESPACE}) AS content))"
    min_words_pattern = sql_literal(rf"\A(?:\S++\s++){{{min_words - 1}}}+\S")
    hash_line_sql = f"line -> struct(line.position, xxhash64(line.content) AS hash, line.content RLIKE {min_words_pattern} AS long)"
    hashes_sql = f"slice(lines, start, {window}).hash"
    min_positions_sql = f"""
        array_distinct(transform(
            IF(size(lines) >= {window}, sequence(1, size(lines) - {window} + 1), array()),
            start -> start - 1 + int(array_position({hashes_sql}, array_min({hashes_sql})))))"""
    context_sql = f"slice(lines, greatest(pick - {window} + 1, 1), least(pick, {window}) + {window} - 1)"
    hashed_lines_sql = f"transform(filter({trimmed_sql}, line -> line.content != ''), {hash_line_sql}) AS lines"
    winnowed_sql = f"transform({min_positions_sql}, pick -> struct(lines[pick - 1].hash AS fingerprint, {context_sql} AS around))"
    long_lines_sql = "transform(filter(lines, line -> line.long), line -> array(line))"
    short_text_sql = (
        f"IF(size(lines) BETWEEN 1 AND {window - 1}, array(lines), array())"
    )
    standalone_sql = f"transform({long_lines_sql} || {short_text_sql}, run -> struct(xxhash64(run.hash) AS fingerprint, run AS around))"
    return keyed_df.selectExpr(*DOC_KEY, hashed_lines_sql).selectExpr(
        *DOC_KEY, f"inline({winnowed_sql} || {standalone_sql})"
    )


def _find_duplicate_fingerprints(fingerprints_df: DataFrame) -> DataFrame:
    """Return the rows whose fingerprint occurs more than once."""
    duplicate_keys_df = (
        fingerprints_df.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    return null_safe_join(fingerprints_df, duplicate_keys_df, ["fingerprint"], "inner")


def _extend_matches(matches_df: DataFrame, min_run: int) -> DataFrame:
    """Expand each match into every run of `min_run` lines that contains it.

    Shorter standalone runs have no context lines and are left unchanged.
    """
    starts_sql = f"sequence(1, greatest(size(around) - {min_run} + 1, 1))"
    runs_sql = f"transform({starts_sql}, start -> slice(around, start, {min_run}))"
    extended_df = matches_df.selectExpr(*DOC_KEY, f"explode({runs_sql}) AS run")
    return settle(
        extended_df.selectExpr(
            *DOC_KEY, "run.hash AS hashes", "run.position AS positions"
        )
    )


def _find_repeated_runs(runs_df: DataFrame) -> DataFrame:
    """Return, per document, the line positions of runs that start after their first occurrence ends."""
    first_ends_df = runs_df.groupBy("hashes").agg(
        F.min(struct(*DOC_KEY, array_max("positions").alias("line"))).alias("end")
    )
    return (
        null_safe_join(runs_df, first_ends_df, ["hashes"], "inner")
        .filter(struct(*DOC_KEY, array_min("positions").alias("line")) > col("end"))
        .select(*DOC_KEY, explode("positions").alias("position"))
        .groupBy(DOC_KEY)
        .agg(sort_array(collect_set("position")).alias("removed"))
    )
