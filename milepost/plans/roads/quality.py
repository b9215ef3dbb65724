"""Data quality checks on the loaded tables: invalid join keys, mojibake, duplicates and conflicting records."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from milepost.functions.dates import read_date
from milepost.functions.geo import COORDINATE_LIMITS
from milepost.functions.numbers import parse_coordinate
from milepost.functions.quoting import identifier
from milepost.functions.text import may_be_mojibake, repaired_text
from milepost.operators.cleaning import drop_blank_rows, filter_without_pushdown
from milepost.operators.columns import create_names_df, union_by_name
from milepost.operators.enrichment import clean_feed
from milepost.operators.keys import parse_join_key
from milepost.plans.roads.cleaning import union_table_reports
from milepost.schemas import ACCIDENTS, RECEIVED_AT, SOURCE_FILE, SURVEYS, Feed
from milepost.sources.sinks import resolve_output_folder, write_table
from milepost.sources.tables import read_accidents, read_surveys


def quarantine_bad_keys(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return cleaned, deduplicated rows with an invalid join key, adding a `problems` array of column, raw value and reason."""
    parsed_keys = {
        f"_{name}": read_date(name) if name == feed.date else parse_coordinate(name)
        for name in feed.key
    }
    failure_reasons = {
        name: _key_failure_reason(name, col(f"_{name}")) for name in feed.key
    }
    check_results = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias("raw_value"),
            reason.alias("problem"),
        )
        for name, reason in failure_reasons.items()
    ]
    # Duplicate rows fail the same checks, so filter first and shuffle only the few invalid rows for deduplication.
    invalid_df = clean_feed(
        filter_without_pushdown(
            rows.withColumns(parsed_keys),
            coalesce(*failure_reasons.values()).isNotNull(),
        ),
        feed,
    )
    failures = F.filter(
        array(*check_results), lambda result: result.problem.isNotNull()
    )
    return (
        invalid_df.withColumns(parsed_keys)
        .withColumn("problems", failures)
        .drop(*parsed_keys)
    )


def count_key_failures(quarantined_df: DataFrame) -> DataFrame:
    """Count quarantined rows per join key column and invalid value."""
    failures = quarantined_df.selectExpr("inline(problems)")
    return failures.groupBy("column_name", "raw_value", "problem").agg(
        count("*").alias("row_count")
    )


def profile_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile string columns in one pass: exact null and distinct counts, maximum length and most frequent value."""
    unpivoted_df = rows.unpivot([], list(columns), "column_name", "value")
    value_counts = unpivoted_df.groupBy("column_name", "value").agg(
        count("*").alias("rows")
    )
    return (
        union_by_name(
            [value_counts, create_names_df(rows.sparkSession, "column_name", columns)]
        )
        .groupBy("column_name")
        .agg(
            expr("zeroifnull(sum(IF(value IS NULL, rows, 0))) AS null_count"),
            expr("count(value) AS distinct_count"),
            expr("max(length(value)) AS max_length"),
            expr("min(IF(value IS NULL, NULL, struct(-rows AS fewer, value))) AS top"),
        )
        .selectExpr(
            "*", "top.value AS top_value", "zeroifnull(-top.fewer) AS top_count"
        )
        .drop("top")
    )


def repair_cells(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return all rows with mojibake (UTF-8 decoded as Latin-1) repaired in the given columns."""
    # Use a single array transform: one expression per column generates a method too large for the JVM to compile.
    repairs = when(
        may_be_mojibake(concat_ws("", *columns)),
        transform(array(*columns), repaired_text),
    )
    repaired_columns = {
        name: expr(f"coalesce(_repairs[{index}], {identifier(name)})")
        for index, name in enumerate(columns)
    }
    return (
        rows.withColumn("_repairs", repairs)
        .withColumns(repaired_columns)
        .drop("_repairs")
    )


def list_encoding_repairs(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column and mojibake value, with the repaired text and its row count."""
    repaired = repaired_text(col("garbled"))
    return (
        filter_without_pushdown(rows, may_be_mojibake(concat_ws("", *columns)))
        .unpivot([], list(columns), "column_name", "garbled")
        .filter(repaired.isNotNull())
        .groupBy("column_name", "garbled")
        .agg(repaired.alias("repaired"), count("*").alias("row_count"))
    )


def find_cross_file_duplicates(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return the non-blank rows found in multiple files, with their file count, row count and first file received."""
    counts_per_file = (
        drop_blank_rows(rows, feed.columns)
        .groupBy(*feed.content, SOURCE_FILE)
        .agg(count("*").alias("rows"), F.min(RECEIVED_AT).alias(RECEIVED_AT))
    )
    return (
        counts_per_file.groupBy(*feed.content)
        .agg(
            expr("count(*) AS file_count"),
            expr("sum(rows) AS row_count"),
            expr(
                f"min(struct({RECEIVED_AT}, {SOURCE_FILE})).{SOURCE_FILE} AS first_file"
            ),
        )
        .filter("file_count > 1")
    )


def find_conflicting_accidents(accidents: DataFrame) -> DataFrame:
    """Return the accident ids with more than one distinct parseable date or location."""
    accident_keys = (
        accidents.filter("id IS NOT NULL")
        .select("id", SOURCE_FILE, *ACCIDENTS.key)
        .distinct()
    )
    return (
        accident_keys.select("id", SOURCE_FILE, *parse_join_key(ACCIDENTS))
        .groupBy("id")
        .agg(
            expr("count(DISTINCT key_date) AS date_count"),
            expr("count(DISTINCT latitude, longitude) AS place_count"),
            expr("min(key_date) AS first_date"),
            expr("max(key_date) AS last_date"),
            expr(f"count(DISTINCT {SOURCE_FILE}) AS file_count"),
        )
        .filter("date_count > 1 OR place_count > 1")
    )


def key_parse_failures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report invalid date and coordinate join key values, and write the affected rows to `quarantined_<table>`."""
    return union_table_reports(
        spark,
        data_dir,
        partial(_quarantine_and_count, output=resolve_output_folder(spark, output)),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and distinct counts, maximum length and most frequent value for each schema column of both tables."""
    return union_table_reports(
        spark, data_dir, lambda rows, feed: profile_columns(rows, feed.columns)
    )


def repair_cell_encoding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report mojibake values in the accidents with their repairs, and write the repaired table to `repaired_accidents`."""
    accidents = read_accidents(spark, data_dir)
    write_table(
        repair_cells(accidents, ACCIDENTS.columns),
        resolve_output_folder(spark, output),
        "repaired_accidents",
    )
    return list_encoding_repairs(accidents, ACCIDENTS.columns)


def cross_file_survey_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report survey rows duplicated across files. Cleaning does not remove them, so they cause join fan-out."""
    return find_cross_file_duplicates(read_surveys(spark, data_dir), SURVEYS)


def conflicting_accident_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accidents whose rows have conflicting dates or locations and would therefore join to different surveys."""
    return find_conflicting_accidents(read_accidents(spark, data_dir))


def _quarantine_and_count(rows: DataFrame, feed: Feed, output: str) -> DataFrame:
    return count_key_failures(
        write_table(
            quarantine_bad_keys(rows, feed), output, f"quarantined_{feed.table}"
        )
    )


def _key_failure_reason(name: str, parsed_value: Column) -> Column:
    reason = when(isnull(name), "missing").when(parsed_value.isNull(), "unreadable")
    if name in COORDINATE_LIMITS:
        return reason.when(
            F.abs(parsed_value) > COORDINATE_LIMITS[name], "out_of_range"
        )
    return reason
