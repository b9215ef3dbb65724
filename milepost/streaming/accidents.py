"""Enrich and count accident rows as they arrive. No row is dropped for being late."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.dates import read_date
from milepost.operators.cleaning import drop_incomplete_rows
from milepost.operators.columns import require_columns, select_existing, union_by_name
from milepost.operators.enrichment import (
    join_surveys,
    find_hot_location_keys,
    prepare_feed,
)
from milepost.plans.roads.accidents import has_casualties
from milepost.schemas import ACCIDENTS, RECEIVED_AT, FEEDS, SURVEYS
from milepost.sources.batch_store import Batch, BatchStore
from milepost.sources.sinks import partition_path, read_folders, write_partitions
from milepost.sources.storage import child_path, create_scratch_folder
from milepost.sources.tables import read_accidents, read_road_tables
from milepost.streaming.backfill import open_batch_store, replay_as_streams
from milepost.streaming.history import (
    FINGERPRINT,
    REPLACES,
    Footprint,
    append_unseen,
    get_key_sizes,
    to_month_key,
)
from milepost.streaming.runner import (
    CATCH_UP_CONFIG,
    StreamConfig,
    flag_first_arrivals,
    start_stream,
)

log = logging.getLogger(__name__)

ENRICHED_TABLE = "enriched"
DAILY_TABLE = "daily_counts"


class StaticSurveys:
    """Ingested survey rows, prepared once and stored in monthly partitions for the lifetime of the application."""

    def __init__(self, surveys: DataFrame):
        prepared_df = prepare_feed(surveys, SURVEYS)
        self.count = surveys.count()
        self._spark = surveys.sparkSession
        self._schema = prepared_df.schema
        self._folder = child_path(create_scratch_folder(self._spark), SURVEYS.name)
        self._months = set(
            write_partitions(prepared_df, self._folder, to_month_key(SURVEYS.date))
        )

    def within(self, footprint: Footprint) -> DataFrame:
        """Return the surveys that could match a batch, reading only the partitions for its months."""
        folders = [
            partition_path(self._folder, month)
            for month in self._months & footprint.months
        ]
        return footprint.narrow(
            read_folders(self._spark, folders, self._schema), SURVEYS.key
        )


def start_enrichment(
    accidents: DataFrame,
    surveys: DataFrame | StaticSurveys,
    store: BatchStore,
    pace: StreamConfig = CATCH_UP_CONFIG,
) -> StreamingQuery:
    """Clean a stream of ingested accident rows and join it to a static table of ingested survey rows.

    New rows are prepared and appended to the `accidents` table, then joined to their surveys and appended to
    `enriched`. Rows are deduplicated against `accidents` however late they arrive, so the stream itself is
    stateless. Use `merge_enrichment` if surveys also arrive incrementally.
    """
    require_columns(accidents.columns, ACCIDENTS.key, ACCIDENTS.name)
    static_surveys = (
        surveys if isinstance(surveys, StaticSurveys) else StaticSurveys(surveys)
    )
    if store.notes.get("survey_rows", static_surveys.count) != static_surveys.count:
        log.warning(
            "the surveys have changed; rows already in %s keep the surveys that they met",
            store.root,
        )

    def enrich_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch.notes["survey_rows"] = static_surveys.count
        new_df, footprint, _ = append_unseen(store, batch, batch_df, ACCIDENTS)
        new_df = new_df.drop(RECEIVED_AT, FINGERPRINT, REPLACES)
        # Most rows have no matching survey, so they bypass the survey join and go straight to the output.
        shared_keys = Footprint.shared(
            footprint.hashes,
            get_key_sizes(static_surveys.within(footprint), SURVEYS.key),
        )
        join_inputs = shared_keys.narrow(new_df, ACCIDENTS.key), static_surveys.within(
            shared_keys
        )
        hot_keys = find_hot_location_keys(
            *(
                shared_keys.on_hot_days(df, feed.date)
                for df, feed in zip(join_inputs, FEEDS)
            )
        )
        joined_df = join_surveys(*join_inputs, hot_keys, n_rows=shared_keys.n_rows)
        batch.append(
            ENRICHED_TABLE,
            union_by_name([joined_df, shared_keys.left_out(new_df, ACCIDENTS.key)]),
        )

    return start_stream(accidents, store, enrich_batch, "append", pace)


def start_daily_counts(
    accidents: DataFrame, store: BatchStore, pace: StreamConfig = CATCH_UP_CONFIG
) -> StreamingQuery:
    """Maintain the `daily_counts` table of distinct accidents and fatal accidents per day and state (`uf`).

    The streaming state holds one small entry per accident, plus another if it is fatal, so a high-volume day is
    distributed across all tasks. Each batch adds its new entries to the counts.
    """
    group_cols = ["accident_date", "uf"]
    fatal_flags = when(has_casualties("mortos"), lit([False, True])).otherwise(
        lit([False])
    )
    with_id_df = accidents.filter("id IS NOT NULL")
    valid_df = drop_incomplete_rows(
        with_id_df.withColumn("accident_date", read_date(ACCIDENTS.date)),
        ["accident_date"],
    )
    exploded_df = valid_df.select(
        *group_cols, "id", RECEIVED_AT, explode(fatal_flags).alias("as_fatal")
    )
    flagged_df = flag_first_arrivals(
        exploded_df,
        [*group_cols, "id", "as_fatal"],
        F.max(RECEIVED_AT).alias("last_received_at"),
    )

    def update_counts(updates_df: DataFrame, batch: Batch) -> None:
        increments_df = updates_df.selectExpr(
            *group_cols,
            "bigint(is_new AND NOT as_fatal) AS accidents",
            "bigint(is_new AND as_fatal) AS fatal_accidents",
            "last_received_at",
        )
        totals_df = (
            increments_df.unionByName(store.current(DAILY_TABLE, like=increments_df))
            .groupBy(group_cols)
            .agg(
                F.sum("accidents"), F.sum("fatal_accidents"), F.max("last_received_at")
            )
        )
        batch.replace(DAILY_TABLE, totals_df.toDF(*increments_df.columns))

    return start_stream(flagged_df, store, update_counts, "update", pace)


def stream_accident_enrichment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the stored accident rows through the streaming enrichment and return its full output."""
    store, (accidents, surveys) = open_batch_store(
        spark, output, "enrichment_stream"
    ), read_road_tables(spark, data_dir)
    static_surveys = StaticSurveys(surveys)
    accidents = select_existing(accidents, [*ACCIDENTS.columns, RECEIVED_AT])
    replay_as_streams(
        store,
        [accidents],
        lambda stream_df: start_enrichment(stream_df, static_surveys, store),
    )
    return store.appended(ENRICHED_TABLE)


def stream_daily_accident_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay all stored accident rows as a stream and return the daily accident counts per state."""
    store = open_batch_store(spark, output, "daily_count_stream")
    accidents = read_accidents(spark, data_dir).select(
        "id", "uf", ACCIDENTS.date, "mortos", RECEIVED_AT
    )
    replay_as_streams(
        store, [accidents], lambda stream_df: start_daily_counts(stream_df, store)
    )
    return store.current(DAILY_TABLE)
