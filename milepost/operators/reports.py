"""Aggregation and ranking helpers shared by reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
)


def aggregate_by_dimensions(
    df: DataFrame, dimensions: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate by each of several string columns in one pass, returning one row per `dimension` and `label`."""
    labels = [
        struct(lit(name).alias("dimension"), col(name).alias("label"))
        for name in dimensions
    ]
    return (
        df.select("*", inline(array(*labels)))
        .groupBy("dimension", "label")
        .agg(*measures)
    )


def get_top_n_rows(
    df: DataFrame, n: int, order_by: Sequence[Column | str], rank_column: str
) -> DataFrame:
    """Return the first `n` rows sorted ascending by `order_by`, numbered from 1 in `rank_column`.

    Each task emits only its local top `n` rows, which avoids a global sort.
    """
    entry = struct(struct(*order_by).alias("order"), struct("*").alias("row"))
    top_df = (
        df.orderBy(*order_by)
        .limit(n)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    ranked_df = top_df.selectExpr("posexplode(entries.row) AS (index, row)")
    return ranked_df.selectExpr(f"index + 1 AS {rank_column}", "row.*")


def add_row_numbers(
    df: DataFrame,
    group_key: str,
    sort_key: str,
    output_column: str,
    block_size: int = 1 << 16,
) -> DataFrame:
    """Add 1-based row numbers per group to a materialized DataFrame, ordered by a unique integer `sort_key`.

    Rows are sorted within blocks of `sort_key` values, and only the block counts are accumulated per group.
    """
    blocks_df = df.withColumn("_block", expr(f"{sort_key} DIV {block_size}"))
    block_offset = F.sum("count").over(
        Window.partitionBy(group_key).orderBy("_block")
    ) - col("count")
    offsets = (
        blocks_df.groupBy(group_key, "_block")
        .count()
        .select(group_key, "_block", block_offset.alias("_before"))
    )
    local_row_number = row_number().over(
        Window.partitionBy(group_key, "_block").orderBy(sort_key)
    )
    numbered_df = blocks_df.join(offsets, [group_key, "_block"]).withColumn(
        output_column, col("_before") + local_row_number
    )
    return numbered_df.drop("_block", "_before")
