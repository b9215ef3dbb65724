"""As-of range join: find the latest reading, as of a given day, of any segment covering a point on a route.

Joining on the route and filtering would pair every point with every reading of a busy highway. Instead, segment
endpoints split each route into numbered slots, which are grouped into aligned intervals of 1, 16, 256... slots
(a segment tree). A segment decomposes into a few whole intervals, and a point lies in one interval per level.
The work per row is therefore logarithmic in segment length, regardless of how many segments overlap.
"""

from collections.abc import Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    explode,
    expr,
    last,
    lit,
    spark_partition_id,
    struct,
)

from milepost.operators.columns import union_by_name
from milepost.operators.joins import null_safe_join
from milepost.session import run_concurrently
from milepost.sources.storage import checkpoint, checkpoint_with_metrics, stage

_BITS_PER_LEVEL = 4


def find_latest_covering_reading(
    points: DataFrame, readings: DataFrame, route_keys: Sequence[str]
) -> DataFrame:
    """Return the latest reading for each distinct covered point, as `route_keys`, `at`, `day`, `read_on` and `value`.

    `points` has the `route_keys` columns, `at` and `day`. `readings` has the `route_keys` columns, `start`, `end`,
    `day` and `value`. A reading covers a point if `start <= at < end` and it is not from a later day. Ties on
    the latest day go to the greatest value. Rows with a null in any column except `value` are ignored.
    """
    points, readings = run_concurrently(
        points.sparkSession,
        partial(stage, points.select(*route_keys, "at", "day").distinct()),
        partial(
            stage,
            readings.groupBy(*route_keys, "start", "end", "day").agg(
                F.max("value").alias("value")
            ),
        ),
    )
    points = points.dropna()
    readings = readings.dropna(subset=[*route_keys, "day"]).filter("start < end")
    slots = _assign_slots(points, readings, route_keys)

    def with_slot(df: DataFrame, position_column: str, slot_column: str) -> DataFrame:
        return null_safe_join(
            df,
            slots.toDF(*route_keys, position_column, slot_column),
            [*route_keys, position_column],
            "inner",
        )

    slot_ranges, metrics = checkpoint_with_metrics(
        with_slot(with_slot(readings, "start", "first"), "end", "past").select(
            "first", "past", "day", "value"
        ),
        longest=expr("coalesce(max(past - first), 1)"),
    )
    shifts = explode(
        lit(list(range(0, metrics["longest"].bit_length(), _BITS_PER_LEVEL)))
    )
    queries = (
        with_slot(points, "at", "slot")
        .withColumn("shift", shifts)
        .withColumn("run", expr("shiftright(slot, shift)"))
    )
    interval_readings = slot_ranges.withColumn("shift", shifts).select(
        "shift",
        explode(_dyadic_intervals()).alias("run"),
        "day",
        struct("day", "value").alias("reading"),
    )
    return (
        null_safe_join(
            queries,
            _get_latest_by_interval(queries, interval_readings),
            ["shift", "run", "day"],
            "inner",
        )
        .groupBy(*route_keys, "at", "day")
        .agg(F.max("reading").alias("reading"))
        .selectExpr(*route_keys, "at", "day", "reading.day AS read_on", "reading.value")
    )


def _assign_slots(
    points: DataFrame, readings: DataFrame, route_keys: Sequence[str]
) -> DataFrame:
    """Assign each distinct position a slot: the number of segment endpoints at or before it, across all routes.

    The running count is computed within sorted partitions, each offset by the total of the preceding ones.
    """
    positions = union_by_name(
        [
            points.selectExpr(*route_keys, "at AS mark", "0 AS ends"),
            readings.selectExpr(
                *route_keys, "explode(array(start, end)) AS mark", "1 AS ends"
            ),
        ]
    )
    sorted_df = checkpoint(
        positions.groupBy(*route_keys, "mark")
        .agg(F.max("ends").alias("ends"))
        .orderBy(*route_keys, "mark")
        .withColumn("part", spark_partition_id())
    )
    totals = dict(sorted_df.groupBy("part").sum("ends").collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    partition_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[part]"
    )
    running_count = F.sum("ends").over(
        Window.partitionBy("part").orderBy(*route_keys, "mark")
    )
    return stage(
        sorted_df.select(
            *route_keys, "mark", (partition_offset + running_count).alias("slot")
        )
    )


def _dyadic_intervals() -> Column:
    """Return the aligned intervals of 2^`shift` slots that fit within [`first`, `past`) but whose parent does not."""
    fanout = 1 << _BITS_PER_LEVEL
    low = "(shiftright(first - 1, shift) + 1)"
    high = "shiftright(past, shift)"
    head_end = f"least({high}, {low} + pmod(-{low}, {fanout}))"
    tail_start = f"greatest({head_end}, {high} - pmod({high}, {fanout}))"
    head = f"IF({low} < {head_end}, sequence({low}, {head_end} - 1), array())"
    tail = f"IF({tail_start} < {high}, sequence({tail_start}, {high} - 1), array())"
    return expr(f"concat({head}, {tail})")


def _get_latest_by_interval(
    queries: DataFrame, interval_readings: DataFrame
) -> DataFrame:
    """Return each interval's latest reading as of each queried day. Window partitions hold one row per day."""
    daily_df = (
        union_by_name(
            [
                queries.selectExpr("shift", "run", "day", "true AS asked"),
                interval_readings,
            ]
        )
        .groupBy("shift", "run", "day")
        .agg(bool_or("asked").alias("asked"), F.max("reading").alias("reading"))
    )
    window = Window.partitionBy("shift", "run").orderBy("day")
    latest_df = daily_df.withColumn(
        "reading", last("reading", ignorenulls=True).over(window)
    )
    return latest_df.filter("asked AND reading IS NOT NULL").drop("asked")
