"""Drop incomplete, blank and duplicate rows, and count the dropped rows.

Rows are compared exactly, with null-safe equality. Most are distinct, so they are shuffled before aggregation and no
task has to hold everything it scans. Only heavily duplicated rows are pre-aggregated, so even a row that makes up much
of a table costs just one shuffled row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, when, xxhash64

from milepost.functions.quoting import identifier
from milepost.functions.text import hash_row
from milepost.operators.joins import SAMPLE_FRACTION
from milepost.operators.partitioning import ROWS_PER_TASK, deal_out
from milepost.schemas import SOURCE_FILE

CLEANING_COUNTS = ("rows_in", "blank_rows", "repeated_rows", "rows_kept")


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without predicate pushdown, for conditions on expensive columns or on very many columns.

    The optimizer pushes a filter down by inlining the column expressions, which parses each cell several
    times. It also derives 2^n constraints from a filter on n columns that are later renamed, and runs out of
    memory at 32 columns. Filtering with a generator that emits each row once or not at all avoids both problems.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def drop_incomplete_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null in any of `columns` (default: all columns), using `filter_without_pushdown`."""
    return filter_without_pushdown(
        df,
        F.expr(
            " AND ".join(
                f"{identifier(name)} IS NOT NULL" for name in columns or df.columns
            )
        ),
    )


def is_blank(columns: Sequence[str]) -> Column:
    """Check whether all of `columns` are null, ignoring the source file column. Whitespace does not count as null."""
    null_checks = [
        f"{identifier(name)} IS NULL" for name in columns if name != SOURCE_FILE
    ]
    return F.expr(" AND ".join(null_checks) or "true")


def drop_blank_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows that are null in all of `columns` (default: all columns), ignoring the source file column."""
    return filter_without_pushdown(df, ~is_blank(columns or df.columns))


def drop_repeated_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows. If there is a source file column, rows from different files are not duplicates."""
    return (
        df.distinct() if df.isStreaming else _count_row_occurrences(df).drop("_copies")
    )


def clean_rows(df: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Drop blank and duplicate rows. The action that runs this populates `observation` without an extra pass."""
    if observation is None:
        return drop_repeated_rows(drop_blank_rows(df))
    row_counts = _count_row_occurrences(df).withColumn("_blank", is_blank(df.columns))
    return filter_without_pushdown(
        row_counts.observe(observation, *cleaning_measures()), F.expr("NOT _blank")
    ).drop("_blank", "_copies")


def summarize_distinct_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Return only `columns`, the `_blank` flag and the occurrence count `_copies` for each distinct row."""
    derived_columns = [
        is_blank(df.columns).alias("_blank"),
        hash_row(df.columns).alias("_fingerprint"),
    ]
    return _count_by_group(df, [*derived_columns, *columns]).drop("_fingerprint")


def cleaning_measures() -> list[Column]:
    """Build the `CLEANING_COUNTS` aggregates over `summarize_distinct_rows`. The last three sum to the first."""
    expressions = (
        "_copies",
        "IF(_blank, _copies, 0)",
        "IF(_blank, 0, _copies - 1)",
        "IF(_blank, 0, 1)",
    )
    return [
        F.expr(f"zeroifnull(sum({expr})) AS {name}")
        for name, expr in zip(CLEANING_COUNTS, expressions)
    ]


def count_cleaning(df: DataFrame) -> DataFrame:
    """Compute the `CLEANING_COUNTS` as a single-row DataFrame."""
    return summarize_distinct_rows(df).agg(*cleaning_measures())


def _count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in `_copies`.

    Sampling is only used to size the shuffle and detect heavily duplicated rows; it does not affect the result.
    """
    columns = [identifier(name) for name in df.columns]
    row_hash = xxhash64(*columns)
    sample_counts = _count_by_group(
        df.sample(SAMPLE_FRACTION, seed=1), [row_hash.alias("_hash")]
    )
    hot_hashes_expr = F.expr(
        f"collect_list(_hash) FILTER (WHERE _copies > {ROWS_PER_TASK * SAMPLE_FRACTION})"
    )
    n_sampled, hot_hashes = sample_counts.agg(
        F.expr("zeroifnull(sum(_copies))"), hot_hashes_expr
    ).first()
    partial_counts = df.withColumn("_copies", lit(1))
    if hot_hashes:
        is_hot = row_hash.isin(hot_hashes)
        partial_counts = filter_without_pushdown(partial_counts, ~is_hot).union(
            _count_by_group(filter_without_pushdown(df, is_hot), columns)
        )
    repartitioned = deal_out(partial_counts, n_sampled / SAMPLE_FRACTION, *columns)
    return repartitioned.groupBy(*columns).agg(F.expr("sum(_copies) AS _copies"))


def _count_by_group(df: DataFrame, group_columns: Sequence[Column | str]) -> DataFrame:
    return df.groupBy(*group_columns).agg(F.expr("count(*) AS _copies"))
