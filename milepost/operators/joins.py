"""Null-safe equi-joins that handle data skew.

Both sides use the same join key names, and the result keeps the left side's key columns. Neither side gets a
broadcast hint: Spark broadcasts a side only if it finds it small enough.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr, lit

from milepost.functions.quoting import identifier
from milepost.operators.partitioning import deal_out
from milepost.sources.storage import checkpoint_with_metrics

# A key with more rows or joined pairs than this is hot, and is split into salt buckets of about this size.
ROWS_PER_SALT_BUCKET = 100_000
# Broadcasting this many keys takes under 100 MB. Above this limit, Spark chooses the join strategy.
MAX_BROADCAST_KEYS = 1_000_000
# Fraction of rows sampled to estimate key frequencies. Results never depend on the estimate.
SAMPLE_FRACTION = 0.02


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on null-safe keys. The right side should have few rows per key; the left side may be skewed.

    Null-safe keys give each side its own shuffle directly below the join. Adaptive query execution needs
    that plan shape to split a skewed left partition across tasks.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(
            f"{identifier(key)} <=> {identifier(right_aliases[key])}" for key in keys
        )
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def find_unmatched_rows(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in `keys`, which must be distinct and contain only the key columns.

    Uses an outer join and a filter because the optimizer would push an anti join below the key parsing and
    deduplication steps, which should run first.
    """
    flagged_df = null_safe_join(
        rows, keys.withColumn("_met", lit(True)), keys.columns, "left"
    )
    return flagged_df.filter("_met IS NULL").drop("_met")


def find_hot_keys(
    left_keys: DataFrame,
    right_keys: DataFrame,
    *,
    share: float = 1.0,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame | None:
    """Return the hot keys that `salted_join` should salt, or None if there are none.

    The inputs contain only the key columns, sampled at fraction `share`. Every key above the threshold is
    returned with salt bucket counts, `_left_slices` and `_right_slices`, chosen to minimize row replication.
    """
    keys = left_keys.columns
    combined_df = left_keys.selectExpr("*", "true AS _left").unionByName(
        right_keys.selectExpr("*", "false AS _left")
    )
    # _m and _n are a key's estimated left and right row counts.
    return materialize_keys(
        combined_df.groupBy(keys)
        .agg(
            expr(f"greatest(count_if(_left) / {share}D, 1) AS _m"),
            expr(f"greatest(count_if(NOT _left) / {share}D, 1) AS _n"),
        )
        .filter(f"_m * _n > {rows_per_slice}")
        .selectExpr("*", f"ceil(_m * _n / {rows_per_slice}) AS _slices")
        .selectExpr(
            "*", "int(least(ceil(sqrt(_slices * _m / _n)), _slices)) AS _left_slices"
        )
        .selectExpr(
            *map(identifier, keys),
            "_left_slices",
            "int(ceil(_slices / _left_slices)) AS _right_slices",
        )
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    how: str = "left",
    *,
    distinct: bool = False,
    n_rows: int = 0,
) -> DataFrame:
    """Run an `inner` or `left` join, salting hot keys to handle skew on either or both sides.

    Each row of a hot key is assigned one salt bucket on its own side and replicated to every bucket of the
    other. Each pair of rows therefore matches exactly once, and each pair of buckets can run in its own task.

    With `distinct`, each side is deduplicated. Duplicates get the same salt, so this reuses the join's shuffle.
    If `n_rows`, the estimated input row count, is given, the shuffle is sized to keep each task small.
    """
    join = (
        partial(_repartition_and_join, distinct=distinct, n_rows=n_rows)
        if distinct or n_rows
        else null_safe_join
    )
    if hot_keys is not None and how == "left":
        hot_keys = _unsalt_missing_right_keys(hot_keys, right, keys)
    if hot_keys is None:
        return join(left, right, keys, how)
    salted_left = _salt_and_replicate(
        left, hot_keys, keys, distinct, own="_left", other="_right"
    )
    salted_right = _salt_and_replicate(
        right, hot_keys, keys, distinct, own="_right", other="_left"
    )
    salted_right = salted_right.drop("_left_slices", "_right_slices").withColumn(
        "_matched", lit(True)
    )
    joined_df = join(
        salted_left, salted_right, [*keys, "_left_slice", "_right_slice"], how
    )
    # A replica that hit an empty salt bucket is not an unmatched row: its matches are in the other buckets.
    return joined_df.filter("_matched OR coalesce(_right_slices, 1) = 1").drop(
        "_left_slice", "_right_slice", "_left_slices", "_right_slices", "_matched"
    )


def materialize_keys(keys: DataFrame) -> DataFrame | None:
    """Checkpoint the keys and add a broadcast hint if there are few enough. Return None if there are none."""
    checkpointed_df, metrics = checkpoint_with_metrics(keys, count=count("*"))
    if not metrics["count"]:
        return None
    return (
        broadcast(checkpointed_df)
        if metrics["count"] <= MAX_BROADCAST_KEYS
        else checkpointed_df
    )


def _repartition_and_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    distinct: bool,
    n_rows: int,
) -> DataFrame:
    """Run a null-safe join with one shuffle per side, sized for `n_rows`. With `distinct`, deduplicate each side.

    Spark rewrites null-safe and floating-point keys, and then no longer recognizes the existing partitioning. To avoid
    another shuffle, the keys are length-prefixed and concatenated into one non-null string.
    """
    key_strings = (f"string({identifier(key)})" for key in keys)
    composite_key = expr(
        " || ".join(
            f"coalesce(length({text}) || ':' || {text}, '-')" for text in key_strings
        )
    )
    left, right = (
        deal_out(df.withColumn("_cell", composite_key), n_rows, "_cell")
        for df in (left, right)
    )
    if distinct:
        left, right = left.distinct(), right.distinct()
    return left.join(right.drop(*keys), "_cell", how).drop("_cell")


def _salt_and_replicate(
    rows: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    distinct: bool,
    own: str,
    other: str,
) -> DataFrame:
    """Salt hot-key rows on their `own` side and replicate them to every `other` bucket. The rest get bucket 0."""
    # Hash the row's content so that the salt is deterministic across task retries.
    salt = (
        f"int(pmod(xxhash64({', '.join(map(identifier, rows.columns))}), {own}_slices))"
    )
    flagged_df = null_safe_join(rows, hot_keys, keys, "left")
    if distinct:
        # Salting cannot spread a heavily duplicated row. It makes its key hot, so deduplicate hot keys map-side first.
        flagged_df = flagged_df.filter("_left_slices IS NULL").union(
            flagged_df.filter("_left_slices IS NOT NULL").distinct()
        )
    return flagged_df.withColumn(
        f"{own}_slice", expr(f"IF({own}_slices > 1, {salt}, 0)")
    ).withColumn(
        f"{other}_slice", expr(f"explode(sequence(0, coalesce({other}_slices, 1) - 1))")
    )


def _unsalt_missing_right_keys(
    hot_keys: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Disable right-side salting for keys missing from `right`, so that a wrong estimate cannot drop left rows."""
    salted_keys = hot_keys.filter("_right_slices > 1")
    if salted_keys.isEmpty():
        return hot_keys
    matched_keys = null_safe_join(
        right.select(*keys), salted_keys.select(*keys), keys, "inner"
    ).distinct()
    grouped = hot_keys.unionByName(
        matched_keys.withColumn("_found", lit(True)), allowMissingColumns=True
    ).groupBy(*keys)
    bucket_counts = [
        "max(_left_slices) AS _left_slices",
        "IF(max(_found), max(_right_slices), 1) AS _right_slices",
    ]
    return materialize_keys(grouped.agg(*map(expr, bucket_counts)))
