"""Range joins and merging for half-open road intervals [`km_from`, `km_to`)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, floor

from milepost.operators.joins import null_safe_join

INTERVAL_COLUMNS = ("km_from", "km_to")


def join_to_intervals(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each point `km` to the materialized intervals with the same `keys` that contain it, using an equi-join.

    Each interval is exploded into the few bins it overlaps, with a bin size close to its own length. A point probes
    one bin per bin size used by its keys, so it is only compared with nearby intervals, regardless of their lengths.
    """
    bin_size_sql = (
        "pow(2, least(greatest(floor(log2(km_to - km_from)), -1000), 1023)) AS _grid"
    )
    with_bin_size = intervals.selectExpr("*", bin_size_sql)
    binned = with_bin_size.selectExpr(
        "*", "explode(sequence(floor(km_from / _grid), floor(km_to / _grid))) AS _cell"
    )
    probes = null_safe_join(
        points, with_bin_size.select(*keys, "_grid").distinct(), keys, "inner"
    )
    return (
        probes.withColumn("_cell", expr("floor(km / _grid)"))
        .join(binned, [*keys, "_grid", "_cell"])
        .filter("km >= km_from AND km < km_to")
        .drop("_grid", "_cell")
    )


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent or overlapping intervals for each key.

    Intervals starting in the same kilometre are merged first, which spreads a heavily surveyed road over many tasks.
    """

    def merge_within_groups(df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*group_columns).orderBy(*INTERVAL_COLUMNS)
        previous_max_end = F.max("km_to").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            df.withColumn("_begins", col("km_from") > previous_max_end)
            .withColumn("_run", count_if("_begins").over(window))
            .groupBy(*group_columns, "_run")
            .agg(F.min("km_from").alias("km_from"), F.max("km_to").alias("km_to"))
            .select(*keys, *INTERVAL_COLUMNS)
        )

    binned = (
        intervals.select(*keys, *INTERVAL_COLUMNS)
        .distinct()
        .withColumn("_kilometre", floor("km_from"))
    )
    return merge_within_groups(merge_within_groups(binned, [*keys, "_kilometre"]), keys)
