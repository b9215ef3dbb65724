"""Jobs that load delivery folders and publish tables, including the main accident enrichment job."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from milepost.operators.cleaning import (
    cleaning_measures,
    count_cleaning,
    summarize_distinct_rows,
)
from milepost.operators.columns import normalize_headers, require_columns, union_by_name
from milepost.operators.enrichment import (
    enrich_accidents,
    join_size_measures,
    observe_match_rate,
    prepare_feed,
    parse_feed_keys,
    with_match_rate,
)
from milepost.plans.roads.deliveries import (
    open_archived_folders,
    warn_of_missing_columns,
)
from milepost.schemas import ACCIDENTS, FEEDS, JOIN_KEY, SURVEYS, Feed
from milepost.session import run_concurrently
from milepost.sources.csv_folder import FILE_REPORT, CsvFolder
from milepost.sources.dialects import LATIN_1, ROAD_DIALECT, Dialect
from milepost.sources.sinks import (
    resolve_output_folder,
    validate_output_paths,
    write_csv,
    write_table,
)
from milepost.sources.storage import stage
from milepost.sources.tables import read_surveys, table_path

log = logging.getLogger(__name__)

ENRICHED_NAME = "enriched_accidents"

_MATCH_RATE_MESSAGE = (
    "%(matched_rows)d of %(joined_rows)d rows found a survey: %(match_rate_pct)s%%"
)


@dataclass(frozen=True)
class PreparedFolder:
    """A feed's cleaned rows with typed join keys, its per-file load status and its cleaning metrics."""

    _prepare: Callable[[], DataFrame]
    files: DataFrame
    cleaning: dict[str, int]

    @cached_property
    def rows(self) -> DataFrame:
        """The cleaned rows. The plan is built lazily because sizing the shuffle requires a scan of the feed."""
        return self._prepare()


@dataclass(frozen=True)
class EnrichmentResult:
    """The published rows, prepared inputs and match metrics of an enrichment run."""

    rows: DataFrame
    accidents: PreparedFolder
    surveys: PreparedFolder
    joined_rows: int
    matched_rows: int
    match_rate_pct: float | None


@dataclass(frozen=True)
class EnrichedTables:
    """The published rows and match metrics returned by `enrich_tables`."""

    rows: DataFrame
    joined_rows: int
    matched_rows: int
    match_rate_pct: float | None


def run_enrichment(
    spark: SparkSession,
    accident_folder: str,
    survey_folder: str,
    output: str,
    name: str = ENRICHED_NAME,
    *,
    dialect: Dialect = ROAD_DIALECT,
    separator: str = ";",
    match_null_keys: bool = True,
) -> EnrichmentResult:
    """Load and clean both folders, join surveys to accidents, and publish the result as CSV to `<output>/<name>`.

    Corrupt files are skipped entirely. The run fails before writing if a feed has loadable files but a join key
    column is missing from all of them. A rerun overwrites only this output.
    """
    validate_output_paths(spark, [accident_folder, survey_folder], output, [name])

    def load_feed(location: str, feed: Feed) -> tuple[DataFrame, DataFrame]:
        folder = _open_feed_folder(spark, location, feed, dialect, required=feed.key)
        # Stage the rows so the files are parsed only once: hot key detection, the join and the counts all read them.
        return stage(folder.rows(feed.columns)), folder.files.select(*FILE_REPORT)

    def report_cleaning(
        rows: DataFrame, files: DataFrame, feed: Feed
    ) -> PreparedFolder:
        prepare = partial(prepare_feed, rows, feed, dialect=dialect)
        return _report_prepared_folder(
            prepare, files, feed, count_cleaning(rows).first().asDict()
        )

    def enrich_and_publish(accidents: DataFrame, surveys: DataFrame) -> DataFrame:
        enriched_df = enrich_accidents(
            accidents, surveys, match_null_keys=match_null_keys, dialect=dialect
        )
        return write_csv(
            observe_match_rate(enriched_df, match_metrics), output, name, separator
        )

    loaded_feeds = run_concurrently(
        spark,
        partial(load_feed, accident_folder, ACCIDENTS),
        partial(load_feed, survey_folder, SURVEYS),
    )
    match_metrics = Observation()
    results = run_concurrently(
        spark,
        partial(enrich_and_publish, *(rows for rows, _ in loaded_feeds)),
        *(
            partial(report_cleaning, *loaded_feed, feed)
            for loaded_feed, feed in zip(loaded_feeds, FEEDS)
        ),
    )
    log.info(_MATCH_RATE_MESSAGE, match_metrics.get)
    return EnrichmentResult(*results, **match_metrics.get)


def enrich_tables(
    accidents: DataFrame,
    surveys: DataFrame,
    output: str | None = None,
    name: str = ENRICHED_NAME,
    *,
    encoding: str = LATIN_1,
    match_null_keys: bool = True,
) -> EnrichedTables:
    """Join accidents and surveys from any source on location and timestamp, and publish the table `<output>/<name>`.

    Column names are normalised as if decoded with `encoding`, and unnamed columns are dropped. Missing schema columns
    log a warning; a missing join key column raises an error. Keys may be strings or typed, and any time of day is preserved.
    """
    input_dfs = (normalize_headers(df, encoding) for df in (accidents, surveys))
    enriched_df = enrich_accidents(
        *input_dfs,
        match_null_keys=match_null_keys,
        dialect=replace(ROAD_DIALECT, keep_time=True),
    )
    match_metrics = Observation()
    published_df = write_table(
        observe_match_rate(enriched_df, match_metrics),
        resolve_output_folder(accidents.sparkSession, output),
        name,
    )
    log.info(_MATCH_RATE_MESSAGE, match_metrics.get)
    return EnrichedTables(published_df, **match_metrics.get)


def prepare_folder(
    spark: SparkSession,
    location: str,
    feed: Feed,
    output: str,
    dialect: Dialect = ROAD_DIALECT,
) -> PreparedFolder:
    """Load and clean a feed's folder, parse its join keys, and publish the table `<output>/prepared_<feed.name>`."""
    name = f"prepared_{feed.name}"
    validate_output_paths(spark, [location], output, [name])
    folder = _open_feed_folder(spark, location, feed, dialect)
    cleaning_metrics = Observation()
    prepared_df = write_table(
        prepare_feed(folder.rows(feed.columns), feed, cleaning_metrics, dialect),
        output,
        name,
    )
    return _report_prepared_folder(
        lambda: prepared_df,
        folder.files.select(*FILE_REPORT),
        feed,
        cleaning_metrics.get,
    )


def compute_run_counts(accidents: CsvFolder, surveys: CsvFolder) -> DataFrame:
    """Return an enrichment run's metrics as one row, computed from per-key counts without running the join."""
    feed_key_counts = []
    sum_exprs = []
    total_exprs = []
    for prefix, feed, folder in (
        ("accident", ACCIDENTS, accidents),
        ("survey", SURVEYS, surveys),
    ):
        metric_names = [
            f"{prefix}_{metric}"
            for metric in ("rows_read", "blank_rows", "repeated_rows", "rows_kept")
        ]
        row_summary = parse_feed_keys(
            summarize_distinct_rows(folder.rows(feed.columns), *feed.key),
            feed,
            folder.dialect,
        )
        feed_key_counts.append(
            row_summary.groupBy(*feed.key)
            .agg(*cleaning_measures())
            .toDF(*JOIN_KEY, *metric_names)
        )
        feed_sum_exprs = [
            expr(f"zeroifnull(sum({name})) AS {name}") for name in metric_names
        ]
        file_count_exprs = [
            f"{folder.csv_files}L AS {prefix}_csv_files",
            f"{folder.skipped_files}L AS {prefix}_skipped_files",
        ]
        sum_exprs += feed_sum_exprs
        total_exprs += [*map(expr, file_count_exprs), *feed_sum_exprs]
    key_counts = (
        union_by_name(feed_key_counts)
        .groupBy(*JOIN_KEY)
        .agg(*sum_exprs)
        .selectExpr(
            "*",
            "accident_rows_kept AS accident_rows",
            "survey_rows_kept AS survey_rows",
        )
    )
    return with_match_rate(key_counts.agg(*total_exprs, *join_size_measures())).drop(
        "accident_rows"
    )


def accident_road_enrichment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the main job: enrich the delivered accident rows with surveys from the same location and date."""
    locations = [table_path(data_dir, feed.archive) for feed in FEEDS]
    return run_enrichment(spark, *locations, resolve_output_folder(spark, output)).rows


def enrichment_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the main job's metrics as one row: files found and skipped, rows removed and kept, and the match rate."""
    return compute_run_counts(*open_archived_folders(spark, data_dir).values())


def prepare_accident_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the accident files as one cleaned table with typed join keys, deduplicated across files."""
    location = table_path(data_dir, ACCIDENTS.archive)
    return prepare_folder(
        spark, location, ACCIDENTS, resolve_output_folder(spark, output)
    ).rows


def prepare_survey_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the survey files as one cleaned table with typed join keys, deduplicated only within each file."""
    location = table_path(data_dir, SURVEYS.archive)
    return prepare_folder(
        spark, location, SURVEYS, resolve_output_folder(spark, output)
    ).rows


def survey_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the loaded surveys as CSV and return the rows read back, to show that the round trip is lossless."""
    surveys = read_surveys(spark, data_dir).select(*SURVEYS.columns)
    return write_csv(surveys, resolve_output_folder(spark, output), "survey_export")


def _open_feed_folder(
    spark: SparkSession,
    location: str,
    feed: Feed,
    dialect: Dialect,
    required: Sequence[str] = (),
) -> CsvFolder:
    folder = CsvFolder.open(spark, location, dialect)
    _, missing_columns = run_concurrently(
        spark, folder.log_files, partial(warn_of_missing_columns, folder, feed)
    )
    if folder.loaded_files:
        require_columns(set(feed.columns) - set(missing_columns), required, feed.name)
    return folder


def _report_prepared_folder(
    prepare: Callable[[], DataFrame],
    files: DataFrame,
    feed: Feed,
    counts: dict[str, int],
) -> PreparedFolder:
    log.info(
        "%(side)s: %(rows_in)d rows read, %(blank_rows)d blank and %(repeated_rows)d repeated rows removed",
        {"side": feed.name, **counts},
    )
    return PreparedFolder(prepare, files, counts)
