"""Analyze accidents on surveyed road segments and in survey coverage gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lead,
    struct,
    try_divide,
)

from milepost.functions.dates import read_date
from milepost.functions.numbers import parse_number
from milepost.operators.cleaning import drop_incomplete_rows, filter_without_pushdown
from milepost.operators.columns import union_by_name
from milepost.operators.intervals import (
    INTERVAL_COLUMNS,
    join_to_intervals,
    merge_intervals,
)
from milepost.operators.joins import null_safe_join
from milepost.plans.roads.proximity import highway_number, extract_segment_readings
from milepost.schemas import ACCIDENTS
from milepost.sources.storage import stage
from milepost.sources.tables import read_road_tables

ROAD_KEY = ("uf", "highway")
SEGMENT_KEY = (*ROAD_KEY, *INTERVAL_COLUMNS)
DAYS_PER_YEAR = 365.25


def find_coverage_gaps(accidents: DataFrame, surveys: DataFrame) -> DataFrame:
    """Return one row per unsurveyed interval of each road and year, with its accident count for that year.

    A road spans its minimum to maximum surveyed kilometre. Only years with a survey or accident on it are included.
    """
    road_year_key = [*ROAD_KEY, "gap_year"]
    year = F.year("day").alias("gap_year")
    covered_intervals = stage(
        merge_intervals(
            _get_valid_segment_readings(surveys).select("*", year), road_year_key
        )
    )
    accident_locations = stage(
        _get_accident_locations(accidents)
        .select("id", *ROAD_KEY, year, "km")
        .distinct()
    )

    # Add a zero-length sentinel interval at each end of the road so that every gap lies between two intervals.
    extents = covered_intervals.groupBy(*ROAD_KEY).agg(
        array(F.min("km_from"), F.max("km_to")).alias("ends")
    )
    road_years = (
        covered_intervals.select(road_year_key)
        .union(accident_locations.select(road_year_key))
        .distinct()
    )
    endpoints = road_years.join(extents, list(ROAD_KEY)).select(
        *road_year_key, explode("ends").alias("km_from")
    )
    next_start = lead("km_from").over(
        Window.partitionBy(road_year_key).orderBy(*INTERVAL_COLUMNS)
    )
    gaps = stage(
        covered_intervals.unionByName(endpoints.withColumn("km_to", col("km_from")))
        .select(*road_year_key, "km_to", next_start)
        .toDF(*road_year_key, *INTERVAL_COLUMNS)
        .filter("km_from < km_to")
    )
    gap_accidents = join_to_intervals(
        accident_locations.filter("km IS NOT NULL"), gaps, road_year_key
    )
    return (
        union_by_name([gaps, gap_accidents])
        .groupBy(gaps.columns)
        .agg(count_distinct("id").alias("accidents"))
    )


def rate_accidents_by_condition(
    accidents: DataFrame, surveys: DataFrame, band_width: int = 10
) -> DataFrame:
    """Compute accidents per kilometre-year for each `icm` band, over the periods between a segment's surveys.

    A period's band comes from the maximum `icm` on its start date. Periods without accidents still add exposure, and
    an accident is counted once in every period that contains it.
    """
    readings = _get_valid_segment_readings(surveys).filter("icm BETWEEN 0 AND 100")
    segment_window = Window.partitionBy(*SEGMENT_KEY).orderBy("day")
    periods = stage(
        readings.groupBy(*SEGMENT_KEY, "day")
        .agg(expr(f"int(floor(max(icm)) DIV {band_width}) * {band_width} AS icm_band"))
        .withColumn("until", lead("day").over(segment_window))
        .filter("until IS NOT NULL")
    )
    segments = periods.groupBy(*SEGMENT_KEY).agg(
        F.min("day").alias("since"), F.max("until").alias("until")
    )
    accident_locations = drop_incomplete_rows(
        _get_accident_locations(accidents), ["km"]
    ).distinct()
    segment_accidents = join_to_intervals(accident_locations, segments, ROAD_KEY)
    matches = stage(
        segment_accidents.filter("day >= since AND day < until").select(
            *SEGMENT_KEY, "day", "id"
        )
    )

    # There is one row per segment and day here, so window partitions stay small even for skewed segments.
    period_struct = struct(col("day").alias("opened"), "icm_band").alias("period")
    period_lookup = (
        union_by_name(
            [periods.select(*SEGMENT_KEY, "day", period_struct), matches.drop("id")]
        )
        .groupBy(*SEGMENT_KEY, "day")
        .agg(F.max("period").alias("period"))
        .withColumn("period", F.max("period").over(segment_window))
    )
    period_accidents = (
        null_safe_join(matches, period_lookup, [*SEGMENT_KEY, "day"], "inner")
        .select(*SEGMENT_KEY, "period.*", "id")
        .distinct()
    )
    km_years = expr("(km_to - km_from) * datediff(until, day)") / DAYS_PER_YEAR
    exposure = periods.select("icm_band", km_years.alias("km_years"))
    return (
        union_by_name([exposure, period_accidents])
        .groupBy("icm_band")
        .agg(
            count("km_years").alias("periods"),
            F.sum("km_years").alias("km_years"),
            count("id").alias("accidents"),
        )
        .withColumn("rate", try_divide("accidents", "km_years"))
    )


def survey_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unsurveyed intervals of each highway per year, with their accident counts for that year."""
    return find_coverage_gaps(*read_road_tables(spark, data_dir))


def accident_rate_per_km_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accidents per kilometre-year by surveyed condition, to show whether worse roads have more accidents."""
    return rate_accidents_by_condition(*read_road_tables(spark, data_dir))


def _get_valid_segment_readings(surveys: DataFrame) -> DataFrame:
    """Return the survey readings that have a date, a highway number and a positive segment length."""
    readings = extract_segment_readings(surveys).withColumns(
        {"highway": highway_number("rodovia"), "day": col("data")}
    )
    return filter_without_pushdown(
        readings, expr("highway IS NOT NULL AND km_from < km_to")
    )


def _get_accident_locations(accidents: DataFrame) -> DataFrame:
    """Return the id, road key, day and `km` of accident rows with a non-null id, road key and day."""
    location_columns = [
        highway_number("br").alias("highway"),
        parse_number("km").alias("km"),
    ]
    valid_rows = accidents.filter("id IS NOT NULL AND uf IS NOT NULL")
    return drop_incomplete_rows(
        valid_rows.select(
            "id", "uf", *location_columns, read_date(ACCIDENTS.date).alias("day")
        ),
        ["highway", "day"],
    )
