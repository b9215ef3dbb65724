"""Profile the two input folders before a run: file load status, headers and inferred column types."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from milepost.functions.cells import null_if_missing
from milepost.functions.quoting import sql_literal, sql_literal_list
from milepost.operators.cleaning import drop_blank_rows
from milepost.operators.columns import create_names_df, union_by_name
from milepost.operators.enrichment import parse_feed_keys
from milepost.operators.inference import inferred_type
from milepost.operators.reports import get_top_n_rows
from milepost.schemas import (
    ACCIDENTS,
    FEEDS,
    COORDINATE_COLUMNS,
    SOURCE_FILE,
    SURVEYS,
    Feed,
)
from milepost.session import run_concurrently
from milepost.sources.csv_folder import FILE_REPORT, CsvFolder
from milepost.sources.dialects import ROAD_DIALECT, Dialect
from milepost.sources.lines import is_csv_file, resolve_source
from milepost.sources.storage import checkpoint, checkpoint_with_metrics
from milepost.sources.tables import table_path

log = logging.getLogger(__name__)


def open_folders(
    spark: SparkSession,
    accident_folder: str,
    survey_folder: str,
    dialect: Dialect = ROAD_DIALECT,
) -> dict[Feed, CsvFolder]:
    """Open both folders concurrently and validate their files."""
    tasks = [
        partial(CsvFolder.open, spark, folder, dialect)
        for folder in (accident_folder, survey_folder)
    ]
    return dict(zip(FEEDS, run_concurrently(spark, *tasks)))


def open_archived_folders(spark: SparkSession, data_dir: str) -> dict[Feed, CsvFolder]:
    """Call `open_folders` on the archived folders under `data_dir`."""
    return open_folders(spark, *(table_path(data_dir, feed.archive) for feed in FEEDS))


def union_folder_reports(
    folders: Mapping[Feed, CsvFolder], report: Callable[[CsvFolder, Feed], DataFrame]
) -> DataFrame:
    """Run `report` on each folder and union the results, with the feed name in a leading `folder` column."""

    def build_report(feed: Feed) -> DataFrame:
        return report(folders[feed], feed).selectExpr(
            f"{sql_literal(feed.name)} AS folder", "*"
        )

    spark = next(iter(folders.values())).files.sparkSession
    return union_by_name(
        run_concurrently(spark, *(partial(build_report, feed) for feed in folders))
    )


def warn_of_missing_columns(folder: CsvFolder, feed: Feed) -> list[str]:
    """Log and return the schema columns that are missing from every loadable file."""
    missing = folder.missing_columns(feed.columns)
    if missing:
        log.warning(
            "no file of the %s has the columns: %s", feed.name, ", ".join(missing)
        )
    return missing


def scan_folder(
    spark: SparkSession, location: str, feed: Feed, dialect: Dialect = ROAD_DIALECT
) -> DataFrame:
    """Read all raw records from a feed's loadable files, selecting its known columns and the source file name."""
    folder = CsvFolder.open(spark, location, dialect)
    folder.log_files()
    return folder.rows([*feed.content, *feed.other_columns, SOURCE_FILE])


def report_files(folder: CsvFolder, feed: Feed) -> DataFrame:
    """Return one row per file with its status, row count and size."""
    return folder.files.select(*FILE_REPORT)


def total_files(folder: CsvFolder, feed: Feed) -> DataFrame:
    """Aggregate file, row and byte counts by status, with a `total` row for the whole folder."""
    return (
        folder.files.rollup("status")
        .agg(
            expr("count(*) AS files"),
            expr("sum(rows_loaded) AS rows_loaded"),
            expr("sum(size_bytes) AS size_bytes"),
        )
        .fillna({"status": "total"})
    )


def map_header_names(folder: CsvFolder, feed: Feed) -> DataFrame:
    """Return one row per header field of each loadable file, with its column name, or null if it is dropped."""
    return folder.loaded.selectExpr(
        "file_name", "names", "posexplode(header) AS (slot, raw_name)"
    ).selectExpr(
        "file_name",
        "slot + 1 AS cell_no",
        "raw_name",
        "names[slot] AS column_name",
        f"coalesce(names[slot] IN ({sql_literal_list(feed.columns)}), false) AS in_schema",
    )


def compare_with_schema(folder: CsvFolder, feed: Feed) -> DataFrame:
    """Return one row per column in the schema or headers, with the number of loadable files with and without it."""
    warn_of_missing_columns(folder, feed)
    metadata_names_sql = sql_literal_list(
        name for name in feed.columns if name not in feed.content
    )
    file_columns = folder.loaded.selectExpr(
        "file_name",
        f"explode(array_union(names, array({metadata_names_sql}))) AS column_name",
    )
    return (
        union_by_name(
            [
                file_columns.dropna(),
                create_names_df(file_columns.sparkSession, "column_name", feed.columns),
            ]
        )
        .groupBy("column_name")
        .agg(F.count("file_name").alias("files_with"))
        .selectExpr(
            "column_name",
            f"nullifzero(int(array_position(array({sql_literal_list(feed.columns)}), column_name))) AS schema_position",
            f"column_name IN ({sql_literal_list(feed.key)}) AS is_join_key",
            "files_with",
            f"{folder.loaded_files} - files_with AS files_without",
        )
    )


def infer_file_types(folder: CsvFolder, feed: Feed) -> DataFrame:
    """Return one row per loadable file and named column, with the type inferred from all its values in that file."""
    column_stats = (
        folder.records()
        .selectExpr("file_name", "posexplode(cells) AS (slot, cell)")
        .filter(f"{null_if_missing('cell', folder.dialect.missing_tokens)} IS NOT NULL")
        .groupBy("file_name", "slot")
        .agg(
            inferred_type("cell").alias("inferred_type"),
            F.count("*").alias("filled_cells"),
        )
    )
    file_columns = folder.loaded.selectExpr(
        "file_name", "rows_loaded", "posexplode(names) AS (slot, column_name)"
    )
    return (
        file_columns.filter("column_name IS NOT NULL")
        .join(column_stats, ["file_name", "slot"], "left")
        .selectExpr(
            "file_name",
            "column_name",
            "coalesce(inferred_type, 'empty') AS inferred_type",
            "zeroifnull(filled_cells) AS filled_cells",
            "rows_loaded - zeroifnull(filled_cells) AS null_cells",
        )
    )


def preview_keys(folder: CsvFolder, feed: Feed, count: int = 5) -> DataFrame:
    """Return the parsed join keys of the first `count` non-blank records, ordered by file name and position."""
    rows = drop_blank_rows(
        folder.rows([*feed.content, SOURCE_FILE], position="position"), feed.columns
    )
    first_rows = get_top_n_rows(
        rows.select(SOURCE_FILE, "position", *feed.key),
        count,
        [SOURCE_FILE, "position"],
        "row_no",
    )
    parsed_rows = parse_feed_keys(first_rows, feed, folder.dialect)
    return parsed_rows.select(
        "row_no", SOURCE_FILE, col(feed.date).alias("key_date"), *COORDINATE_COLUMNS
    )


def preview_folder(
    spark: SparkSession,
    location: str,
    feed: Feed,
    dialect: Dialect = ROAD_DIALECT,
    count: int = 5,
) -> DataFrame:
    """Run `preview_keys` on an unvalidated folder, opening files in name order only until `count` rows are found."""
    source = resolve_source(spark, location)
    file_names = checkpoint(source.file_names().filter(is_csv_file())).orderBy(
        "file_name"
    )
    previews, n_rows, n_files = [], 0, 0
    while True:
        # Grow the batch size exponentially to limit iterations over a long run of corrupt or empty files.
        batch_size = 3 * n_files + 1
        batch_files = [
            name for (name,) in file_names.offset(n_files).limit(batch_size).collect()
        ]
        folder = CsvFolder.scan(
            source, dialect, only=create_names_df(spark, "file_name", batch_files)
        )
        preview, metrics = checkpoint_with_metrics(
            preview_keys(folder, feed, count - n_rows), rows=F.count("*")
        )
        previews.append(preview.withColumn("row_no", col("row_no") + n_rows))
        n_rows, n_files = n_rows + metrics["rows"], n_files + batch_size
        if n_rows == count or len(batch_files) < batch_size:
            return union_by_name(previews)


def accident_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accident files into one table of strings, aligned by column name, with each row's source file."""
    return scan_folder(spark, table_path(data_dir, ACCIDENTS.archive), ACCIDENTS)


def survey_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the survey files into one table of strings, aligned by column name, with each row's source file."""
    return scan_folder(spark, table_path(data_dir, SURVEYS.archive), SURVEYS)


def ingest_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each input file's load status, failure reason and row count."""
    return union_folder_reports(open_archived_folders(spark, data_dir), report_files)


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, rows and bytes in each folder, by load status and in total."""
    return union_folder_reports(open_archived_folders(spark, data_dir), total_files)


def header_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each file's raw header fields map to column names, and which are dropped."""
    return union_folder_reports(
        open_archived_folders(spark, data_dir), map_header_names
    )


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each folder's headers with its target schema, reporting missing columns, extra columns and join keys."""
    return union_folder_reports(
        open_archived_folders(spark, data_dir), compare_with_schema
    )


def column_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type per file to reveal type mismatches between files."""
    return union_folder_reports(
        open_archived_folders(spark, data_dir), infer_file_types
    )


def preview_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the join keys of the first five rows of each folder as a quick check before a run."""

    def build_preview(feed: Feed) -> DataFrame:
        preview = preview_folder(spark, table_path(data_dir, feed.archive), feed)
        return preview.selectExpr(f"{sql_literal(feed.name)} AS folder", "*")

    return union_by_name(
        run_concurrently(spark, *(partial(build_preview, feed) for feed in FEEDS))
    )
