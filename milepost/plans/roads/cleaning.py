"""Cleaning steps that prepare loaded accident and survey rows for the join, each exposed as a standalone query."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from milepost.functions.dates import parse_timestamp
from milepost.functions.quoting import sql_literal
from milepost.operators.cleaning import (
    count_cleaning,
    drop_blank_rows,
    drop_repeated_rows,
)
from milepost.operators.columns import select_existing, union_by_name
from milepost.operators.enrichment import clean_feed
from milepost.operators.inference import infer_types
from milepost.operators.keys import coerce_keys, standardize_keys
from milepost.schemas import ACCIDENTS, FEEDS, COORDINATE_COLUMNS, SURVEYS, Feed
from milepost.session import run_concurrently
from milepost.sources.tables import read_accidents, read_surveys, read_table


def union_table_reports(
    spark: SparkSession, data_dir: str, report: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    """Run `report` on both loaded tables and union the results, with the table name in a leading `source` column."""

    def build_report(feed: Feed) -> DataFrame:
        return report(read_table(spark, data_dir, feed.table), feed).selectExpr(
            f"{sql_literal(feed.table)} AS source", "*"
        )

    return union_by_name(
        run_concurrently(spark, *(partial(build_report, feed) for feed in FEEDS))
    )


def keys_beside_text(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return each row's raw date and coordinate strings, followed by the parsed join key columns."""
    raw_exprs = [
        f"{feed.date} AS raw_date",
        *(f"{name} AS raw_{name}" for name in COORDINATE_COLUMNS),
    ]
    return standardize_keys(
        rows.selectExpr(*raw_exprs, f"{feed.date} AS key_date", *COORDINATE_COLUMNS),
        "key_date",
    )


def read_date_spellings(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return each distinct date string with its timestamp, parsed from any supported format, and its row count."""
    date_counts = (
        rows.groupBy(col(feed.date).alias("raw_date"))
        .agg(count("*").alias("row_count"))
        .dropna()
    )
    return date_counts.select(
        "raw_date", parse_timestamp("raw_date").alias("parsed"), "row_count"
    )


def project_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all accident rows to the target schema, which excludes the source file column."""
    return select_existing(read_accidents(spark, data_dir), ACCIDENTS.columns)


def project_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all survey rows to the target schema, which includes the source file column."""
    return select_existing(read_surveys(spark, data_dir), SURVEYS.columns)


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop survey rows that are blank apart from the source file name. Duplicates are kept."""
    return drop_blank_rows(project_roads(spark, data_dir))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate survey rows within each file. Blank rows are deduplicated but not filtered out."""
    return drop_repeated_rows(project_roads(spark, data_dir))


def clean_accident_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project accidents to the target schema, drop blank rows and deduplicate across files."""
    return clean_feed(read_accidents(spark, data_dir), ACCIDENTS)


def clean_survey_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project surveys to the target schema, drop blank rows and deduplicate within each file."""
    return clean_feed(read_surveys(spark, data_dir), SURVEYS)


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank and duplicate rows that cleaning removes from each table, and the rows it keeps."""
    return union_table_reports(
        spark,
        data_dir,
        lambda rows, feed: count_cleaning(select_existing(rows, feed.columns)),
    )


def infer_types_and_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value tokens in the accident rows with null and cast each column to its inferred type."""
    return infer_types(project_accidents(spark, data_dir))


def standardize_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's parsed and rounded join key alongside the raw values."""
    return union_table_reports(spark, data_dir, keys_beside_text)


def coerce_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the join key columns of the survey rows. Values not already in canonical format become null."""
    return coerce_keys(project_roads(spark, data_dir), SURVEYS.date)


def parse_mixed_date_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each date string with additional formats, recovering dates that the join's two formats reject."""
    return union_table_reports(spark, data_dir, read_date_spellings)
