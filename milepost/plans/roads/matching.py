"""Accident enrichment on the loaded tables, with reports on match rate, unmatched rows and join fan-out.

The reports never materialise the row-level join. They are computed from per-key counts of each side,
which Spark partially aggregates before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    desc,
    explode,
    expr,
    lit,
    trunc,
)

from milepost.functions.dates import read_date
from milepost.functions.measures import percent
from milepost.functions.numbers import COORDINATE_DECIMALS, parse_number
from milepost.operators.cleaning import drop_blank_rows, filter_without_pushdown
from milepost.operators.enrichment import (
    select_cleaned_columns,
    select_cleaned_keys,
    count_by_key,
    enrich_accidents,
    join_size_measures,
    prepare_feed,
    with_match_rate,
)
from milepost.operators.joins import null_safe_join, find_unmatched_rows
from milepost.operators.keys import parse_join_key
from milepost.schemas import (
    ACCIDENTS,
    JOIN_KEY,
    COORDINATE_COLUMNS,
    SOURCE_FILE,
    SURVEYS,
    Feed,
)
from milepost.sources.storage import checkpoint
from milepost.sources.tables import read_road_tables


def compute_match_rate(accidents: DataFrame, surveys: DataFrame) -> DataFrame:
    """Return one row with the match rate and counts of cleaned accident rows, joined rows and rows with a survey date."""
    key_counts = count_by_key(
        select_cleaned_keys(accidents, ACCIDENTS), select_cleaned_keys(surveys, SURVEYS)
    )
    return with_match_rate(key_counts.agg(*join_size_measures()))


def compute_match_rate_by_state_month(
    accidents: DataFrame, surveys: DataFrame
) -> DataFrame:
    """Return the match rate and the number of matched accident rows per accident state (`uf`) and month."""
    accident_counts = (
        select_cleaned_keys(accidents, ACCIDENTS, "uf").groupBy(*JOIN_KEY, "uf").count()
    )
    survey_counts = select_cleaned_keys(surveys, SURVEYS).groupBy(*JOIN_KEY).count()
    key_counts = null_safe_join(
        accident_counts.withColumnRenamed("count", "accident_rows"),
        survey_counts.withColumnRenamed("count", "survey_rows"),
        JOIN_KEY,
        "left",
    )
    matched_expr = "sum(IF(key_date IS NOT NULL AND survey_rows > 0, accident_rows, 0)) AS matched_accident_rows"
    by_state_month = key_counts.groupBy(
        "uf", trunc("key_date", "month").alias("month_start")
    )
    return with_match_rate(
        by_state_month.agg(*join_size_measures(), expr(matched_expr))
    )


def compute_match_rate_by_precision(
    accidents: DataFrame, surveys: DataFrame, decimals: Sequence[int] = (2, 3, 4, 5)
) -> DataFrame:
    """Return the match rate at each coordinate precision, counting only accident rows with a complete join key."""

    def select_rounded_keys(rows: DataFrame, feed: Feed) -> DataFrame:
        coordinates = [parse_number(name).alias(name) for name in COORDINATE_COLUMNS]
        keys = select_cleaned_columns(rows, feed, *feed.key).select(
            *coordinates, read_date(feed.date).alias("key_date")
        )
        is_finite = " AND ".join(
            f"abs({name} * 1e{COORDINATE_DECIMALS}) < double('inf')"
            for name in COORDINATE_COLUMNS
        )
        return (
            filter_without_pushdown(keys, expr(f"{is_finite} AND key_date IS NOT NULL"))
            .withColumn("decimals", explode(lit(list(decimals))))
            .selectExpr(
                "decimals",
                "key_date",
                *(
                    f"rint({name} * pow(10, decimals)) AS {name}"
                    for name in COORDINATE_COLUMNS
                ),
            )
        )

    key_dfs = select_rounded_keys(accidents, ACCIDENTS), select_rounded_keys(
        surveys, SURVEYS
    )
    key_counts = count_by_key(*key_dfs, key=["decimals", *JOIN_KEY])
    precision_structs = [f"""struct(
            {precision} AS decimals,
            zeroifnull(sum(IF(decimals = {precision}, accident_rows, 0))) AS accident_rows,
            zeroifnull(sum(IF(decimals = {precision} AND survey_rows > 0, accident_rows, 0))) AS matched_accident_rows
        )""" for precision in decimals]
    totals = key_counts.selectExpr(
        f"array({', '.join(precision_structs)}) AS lines"
    ).selectExpr("inline(lines)")
    return totals.withColumn(
        "matched_pct", percent(col("matched_accident_rows"), col("accident_rows"))
    )


def explain_unmatched_accidents(accidents: DataFrame, surveys: DataFrame) -> DataFrame:
    """Return one row per unmatched accident and join key, with the reason and the nearest survey date at that location."""
    accident_keys = checkpoint(
        _get_non_blank_row_keys(accidents, ACCIDENTS, "id").distinct()
    )
    key_counts = count_by_key(
        accident_keys.drop("id"), _get_non_blank_row_keys(surveys, SURVEYS)
    )

    # There is one row per location and date here, so window partitions stay small even for the most frequent location.
    has_location = "latitude IS NOT NULL AND longitude IS NOT NULL"
    survey_date = expr(f"IF(survey_rows > 0 AND {has_location}, key_date, NULL)")
    location_window = Window.partitionBy(*COORDINATE_COLUMNS)
    day_offsets = {
        "back": datediff(
            F.max(survey_date).over(location_window.orderBy("key_date")), "key_date"
        ),
        "ahead": datediff(
            F.min(survey_date).over(location_window.orderBy(desc("key_date"))),
            "key_date",
        ),
    }
    reasons = (
        key_counts.withColumns(day_offsets)
        .filter("survey_rows = 0")
        .selectExpr(
            *JOIN_KEY, "IF(ahead < -back, ahead, coalesce(back, ahead)) AS days_apart"
        )
        .selectExpr(
            *JOIN_KEY,
            f"""CASE WHEN NOT ({has_location}) OR key_date IS NULL THEN 'incomplete_key'
                     WHEN days_apart IS NOT NULL THEN 'other_day'
                     ELSE 'place_not_surveyed' END AS reason""",
            "date_add(key_date, days_apart) AS nearest_survey_date",
            "days_apart",
        )
    )
    return null_safe_join(accident_keys, reasons, JOIN_KEY, "inner").selectExpr(
        "id",
        f"key_date AS {ACCIDENTS.date}",
        *COORDINATE_COLUMNS,
        "reason",
        "nearest_survey_date",
        "days_apart",
    )


def find_unmatched_surveys(accidents: DataFrame, surveys: DataFrame) -> DataFrame:
    """Return the prepared survey rows whose join key matches no accident row."""
    accident_keys = (
        _get_non_blank_row_keys(accidents, ACCIDENTS).distinct().toDF(*SURVEYS.key)
    )
    return find_unmatched_rows(prepare_feed(surveys, SURVEYS), accident_keys)


def find_fanout_keys(accidents: DataFrame, surveys: DataFrame) -> DataFrame:
    """Return the accident join keys that match multiple survey rows, with the `extra_rows` each adds to the join."""
    key_dfs = select_cleaned_keys(accidents, ACCIDENTS), select_cleaned_keys(
        surveys, SURVEYS, SOURCE_FILE
    )
    return (
        count_by_key(*key_dfs, count_distinct(SOURCE_FILE).alias("survey_files"))
        .filter("accident_rows > 0 AND survey_rows > 1")
        .selectExpr("*", "accident_rows * (survey_rows - 1) AS extra_rows")
    )


def geo_date_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join cleaned accident rows to surveys on location and date, using null-safe equality."""
    return enrich_accidents(*read_road_tables(spark, data_dir))


def geo_date_join_known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich accidents on complete join keys only: rows with a null coordinate or date stay unmatched."""
    return enrich_accidents(*read_road_tables(spark, data_dir), match_null_keys=False)


def join_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of enriched rows and the percentage that matched a survey."""
    return compute_match_rate(*read_road_tables(spark, data_dir))


def match_rate_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the enrichment match rate by state and month."""
    return compute_match_rate_by_state_month(*read_road_tables(spark, data_dir))


def match_rate_by_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of matched accident rows at each coordinate rounding precision."""
    return compute_match_rate_by_precision(*read_road_tables(spark, data_dir))


def unmatched_accident_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why accidents are unmatched: an incomplete join key, a date mismatch or an unsurveyed location."""
    return explain_unmatched_accidents(*read_road_tables(spark, data_dir))


def unmatched_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the survey rows that match no accident in the enrichment join."""
    return find_unmatched_surveys(*read_road_tables(spark, data_dir))


def join_fanout_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the join keys, including null keys, where multiple surveys fan out accident rows."""
    return find_fanout_keys(*read_road_tables(spark, data_dir))


def _get_non_blank_row_keys(rows: DataFrame, feed: Feed, *columns: str) -> DataFrame:
    """Select `columns` and the parsed join key from non-blank rows, skipping deduplication to avoid a full-row shuffle."""
    return drop_blank_rows(rows, feed.columns).select(*columns, *parse_join_key(feed))
