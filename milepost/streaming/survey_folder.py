"""Ingest each CSV file that lands in the survey folder into the prepared survey table, exactly once."""

import threading
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from milepost.operators.enrichment import prepare_feed
from milepost.schemas import SURVEYS
from milepost.session import run_concurrently
from milepost.sources.batch_store import Batch, BatchStore
from milepost.sources.csv_folder import FILE_REPORT, CsvFolder
from milepost.sources.dialects import ROAD_DIALECT, Dialect
from milepost.sources.lines import resolve_source
from milepost.sources.storage import stage
from milepost.sources.tables import table_path
from milepost.streaming.backfill import NUM_BATCHES, StagingArea, open_batch_store
from milepost.streaming.runner import CATCH_UP_CONFIG, StreamConfig, start_stream

SURVEY_TABLE = "surveys"
FILE_TABLE = "files"


def start_survey_loader(
    file_events: DataFrame,
    location: str,
    store: BatchStore,
    config: StreamConfig = CATCH_UP_CONFIG,
    dialect: Dialect = ROAD_DIALECT,
) -> StreamingQuery:
    """Load each file in `location` when its `file_name` appears in the `file_events` stream.

    The stream can come from `watch_survey_folder` or a storage notification queue. Files must land atomically,
    and duplicate notifications are ignored. Prepared rows are appended to the `surveys` table,
    and every file is recorded in `files` with its status, so a corrupt file never fails the stream.
    """

    def load_batch(micro_batch: DataFrame, batch: Batch) -> None:
        file_names = micro_batch.select("file_name")
        new_files = stage(
            file_names.join(
                store.appended(FILE_TABLE, like=file_names), "file_name", "left_anti"
            )
        )
        folder = CsvFolder.scan(
            resolve_source(store.spark, location), dialect, only=new_files
        )
        prepared = prepare_feed(folder.rows(SURVEYS.columns), SURVEYS, dialect=dialect)
        run_concurrently(
            store.spark,
            partial(batch.append, SURVEY_TABLE, prepared),
            partial(batch.append, FILE_TABLE, folder.files.select(*FILE_REPORT)),
            folder.log_files,
        )

    return start_stream(file_events, store, load_batch, "append", config)


def watch_survey_folder(
    location: str,
    store: BatchStore,
    dialect: Dialect = ROAD_DIALECT,
    *,
    batches: int = 1,
    every: timedelta | None = None,
    stop: threading.Event | None = None,
) -> None:
    """Send unprocessed files to the loader in up to `batches` micro-batches, and block until they are ingested.

    If `every` is given, poll at that interval until `stop` is set. Spark's built-in file source would miss empty
    files and names that start with `_`.
    """
    source = resolve_source(store.spark, location)
    stop = stop or threading.Event()
    while True:
        file_names = source.file_names()
        staging_area = StagingArea(store, [file_names])
        new_files = stage(
            file_names.join(
                store.appended(FILE_TABLE, file_names), "file_name", "left_anti"
            )
        )
        if store.last_batch < 0 or not new_files.isEmpty():
            # Range-partition by name, since files with adjacent names tend to be co-located in an archive.
            staging_area.deliver(new_files.repartitionByRange(batches, "file_name"))
            (file_events,) = staging_area.streams(maxFilesPerTrigger=1)
            start_survey_loader(
                file_events, location, store, dialect=dialect
            ).awaitTermination()
        if every is None or stop.wait(every.total_seconds()):
            return


def stream_survey_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the survey files in several micro-batches and return the prepared survey table."""
    store = open_batch_store(spark, output, "survey_stream")
    watch_survey_folder(
        table_path(data_dir, SURVEYS.archive), store, batches=NUM_BATCHES
    )
    return store.appended(SURVEY_TABLE)
