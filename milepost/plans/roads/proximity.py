"""Match accidents to nearby surveys and cluster them, without requiring coordinates to agree to five decimals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    lit,
    nullif,
    regexp_extract,
)

from milepost.functions.dates import read_date
from milepost.functions.geo import has_valid_coordinates
from milepost.functions.numbers import COORDINATE_DECIMALS, parse_number
from milepost.operators.cleaning import drop_incomplete_rows, filter_without_pushdown
from milepost.operators.joins import null_safe_join
from milepost.operators.keys import parse_location
from milepost.operators.nearest import find_nearest_locations
from milepost.operators.regions import label_regions
from milepost.operators.stretches import find_latest_covering_reading
from milepost.schemas import ACCIDENTS, COORDINATE_COLUMNS, SURVEYS
from milepost.sources.storage import checkpoint
from milepost.sources.tables import read_accidents, read_road_tables


def highway_number(column: str) -> Column:
    """Extract the first digit sequence without leading zeros, so `17` and `BR-017` match. Null if there are no digits."""
    return nullif(regexp_extract(column, "0*([0-9]+)", 1), lit(""))


def extract_segment_readings(surveys: DataFrame, *columns: str) -> DataFrame:
    """Return surveys that have a segment and a date, as `uf`, `rodovia`, `km_from`, `km_to`, `data`, `icm` plus `columns`."""
    numeric_columns = [
        parse_number(name).alias(name) for name in ("km_inicial", "km_final", "icm")
    ]
    highway_surveys = surveys.filter("uf IS NOT NULL AND rodovia IS NOT NULL")
    parsed_df = highway_surveys.select(
        "uf",
        "rodovia",
        read_date(SURVEYS.date).alias("data"),
        *numeric_columns,
        *columns,
    )
    return drop_incomplete_rows(
        parsed_df, ["km_inicial", "km_final", "data"]
    ).selectExpr(
        "uf",
        "rodovia",
        "least(km_inicial, km_final) AS km_from",
        "greatest(km_inicial, km_final) AS km_to",
        "data",
        "icm",
        *columns,
    )


def attach_latest_segment_survey(accidents: DataFrame, surveys: DataFrame) -> DataFrame:
    """As-of join each accident to the latest survey, on or before its date, of a highway segment containing its km."""
    road_key = ["uf", "highway"]
    accident_points = checkpoint(
        accidents.filter("id IS NOT NULL")
        .select("id", "uf", "br", "km", read_date(ACCIDENTS.date).alias("day"))
        .distinct()
        .withColumns({"highway": highway_number("br"), "at": parse_number("km")})
    )
    readings = (
        extract_segment_readings(surveys)
        .withColumn("highway", highway_number("rodovia"))
        .selectExpr(
            *road_key, "km_from AS start", "km_to AS end", "data AS day", "icm AS value"
        )
    )
    latest_readings = find_latest_covering_reading(accident_points, readings, road_key)
    return null_safe_join(
        accident_points, latest_readings, [*road_key, "at", "day"], "left"
    ).selectExpr(
        "id",
        "uf",
        "br",
        "km",
        f"day AS {ACCIDENTS.date}",
        "read_on AS survey_date",
        "value AS icm",
        "datediff(day, read_on) AS days_since",
    )


def attach_nearest_surveyed_place(
    accidents: DataFrame, surveys: DataFrame, radius_m: float = 200.0
) -> DataFrame:
    """Return one row per accident location with the nearest surveyed location within `radius_m`, or nulls if none."""
    origins, targets = (
        filter_without_pushdown(df.select(*parse_location()), has_valid_coordinates())
        for df in (accidents, surveys)
    )
    return find_nearest_locations(origins, targets, radius_m).toDF(
        *COORDINATE_COLUMNS, "survey_latitude", "survey_longitude", "distance_m"
    )


def find_black_spots(
    accidents: DataFrame, min_accidents: int = 5, cell_size: int = 1000
) -> DataFrame:
    """Return one row per dense grid cell, labelled with its black spot (a connected component of dense cells).

    `cell_size` is the cell width in units of 1e-5 degrees. A cell is dense if it has at least `min_accidents` accidents.
    """
    y, x = (
        f"int(floor(rint({name} * 1e{COORDINATE_DECIMALS}) / {cell_size}))"
        for name in COORDINATE_COLUMNS
    )
    dense_cells = (
        filter_without_pushdown(
            accidents.select("id", *parse_location()), has_valid_coordinates()
        )
        .groupBy(expr(f"{y} AS cell_y"), expr(f"{x} AS cell_x"))
        .agg(count_distinct("id").alias("accidents"))
        .filter(f"accidents >= {min_accidents}")
    )
    spot_key = ["spot_y", "spot_x"]
    cells = checkpoint(label_regions(dense_cells).toDF(*dense_cells.columns, *spot_key))
    return null_safe_join(
        cells,
        cells.groupBy(spot_key).agg(count("*").alias("spot_cells")),
        spot_key,
        "inner",
    )


def latest_segment_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accident with its highway segment's latest survey as of that date, which the exact join can miss."""
    return attach_latest_segment_survey(*read_road_tables(spark, data_dir))


def nearest_surveyed_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accident location with the nearest surveyed location within 200 metres."""
    return attach_nearest_surveyed_place(*read_road_tables(spark, data_dir))


def accident_black_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with high accident counts into black spots to prioritise for surveys."""
    return find_black_spots(read_accidents(spark, data_dir))
