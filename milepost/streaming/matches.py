"""Match two streams: emit an accident and a survey with the same location and date once both have arrived.

Spark's stream-stream join keeps all rows of a key in one task and produces every pair of duplicates. Here
each micro-batch is pre-aggregated, then joined to recent history with the salted batch join.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from milepost.operators.cleaning import drop_incomplete_rows
from milepost.operators.joins import find_hot_keys, salted_join, find_unmatched_rows
from milepost.operators.keys import parse_join_key
from milepost.schemas import (
    ACCIDENTS,
    RECEIVED_AT,
    JOIN_KEY,
    COORDINATE_COLUMNS,
    SOURCE_FILE,
    SURVEYS,
    Feed,
)
from milepost.sources.batch_store import Batch, BatchStore
from milepost.sources.tables import read_road_tables
from milepost.streaming.backfill import open_batch_store, replay_as_streams
from milepost.streaming.history import Footprint, to_month_key
from milepost.streaming.runner import CATCH_UP_CONFIG, StreamConfig, start_stream

KEY_EVENT_TABLE = "sightings"
MATCH_TABLE = "matches"
MATCH_COLUMNS = ("id", "key_date", *COORDINATE_COLUMNS, "survey_file")


def start_matching(
    accidents: DataFrame,
    surveys: DataFrame,
    store: BatchStore,
    config: StreamConfig = CATCH_UP_CONFIG,
    join_window: timedelta = timedelta(days=90),
) -> StreamingQuery:
    """Append each (accident id, complete join key, survey file) to `matches` the first time it matches.

    Rows match if they were received at most `join_window` apart; `matched_at` is the later arrival time of the
    first such pair. Each stream must be ordered by `received_at`; one may lag behind the other. Key events expire
    once both streams have passed their join window, and a batch reads only the month partitions of its own keys.
    """
    join_window_us = join_window // timedelta(microseconds=1)
    period = expr(f"at - pmod(at, {join_window_us}) AS period")

    def match_batch(rows: DataFrame, batch: Batch) -> None:
        # Among duplicates received in the same period of length `join_window`, only the first and last affect
        # whether and when a match occurs.
        aggregated = rows.groupBy("is_accident", "name", *JOIN_KEY, period).agg(
            F.min("at").alias("first"), F.max("at").alias("last")
        )
        new_events = batch.append(KEY_EVENT_TABLE, aggregated, to_month_key("key_date"))
        footprint = Footprint.of(new_events)
        matches = _join_key_events(
            new_events,
            footprint.read(store, KEY_EVENT_TABLE, JOIN_KEY, new_events),
            join_window_us,
        )
        existing_matches = footprint.read(
            store, MATCH_TABLE, JOIN_KEY, matches.select(*MATCH_COLUMNS)
        )
        batch.append(
            MATCH_TABLE,
            find_unmatched_rows(matches, existing_matches),
            to_month_key("key_date"),
        )
        _expire_key_events(batch, new_events, join_window_us)

    events = _extract_key_events(accidents, ACCIDENTS, "id").unionByName(
        _extract_key_events(surveys, SURVEYS, SOURCE_FILE)
    )
    return start_stream(events, store, match_batch, "append", config)


def stream_accident_survey_matches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay both stored tables as streams in arrival order and return all emitted matches."""
    accidents, surveys = read_road_tables(spark, data_dir)
    store = open_batch_store(spark, output, "match_stream")
    replay_as_streams(
        store,
        [
            accidents.select("id", *ACCIDENTS.key, RECEIVED_AT),
            surveys.select(SOURCE_FILE, *SURVEYS.key, RECEIVED_AT),
        ],
        lambda *streams: start_matching(*streams, store),
    )
    return store.appended(MATCH_TABLE)


def _extract_key_events(rows: DataFrame, feed: Feed, name: str) -> DataFrame:
    """Return the side, `name`, join key and arrival time (`at`, in microseconds) of rows with a complete key."""
    is_accident = lit(feed is ACCIDENTS).alias("is_accident")
    arrival_us = unix_micros(RECEIVED_AT).alias("at")
    return drop_incomplete_rows(
        rows.select(
            is_accident, col(name).alias("name"), *parse_join_key(feed), arrival_us
        )
    )


def _expire_key_events(
    batch: Batch, new_events: DataFrame, join_window_us: int
) -> None:
    """Expire batches whose key events are all more than the join window behind both streams.

    `batch.notes` tracks each stream's high-water mark and the first batch containing each unexpired period.
    """
    high_water_marks, first_batches = batch.notes.setdefault(
        "reached", {}
    ), batch.notes.get("first_batches", {})
    for is_accident, period, last_arrival in (
        new_events.groupBy("is_accident", "period").agg(F.max("last")).collect()
    ):
        feed_name = ACCIDENTS.name if is_accident else SURVEYS.name
        high_water_marks[feed_name] = max(
            high_water_marks.get(feed_name, last_arrival), last_arrival
        )
        first_batches.setdefault(str(period), batch.batch_id)
    if len(high_water_marks) == 2:
        watermark = min(high_water_marks.values()) - join_window_us
        first_batches = {
            period: batch_id
            for period, batch_id in first_batches.items()
            if int(period) + join_window_us > watermark
        }
        batch.expire(KEY_EVENT_TABLE, min(first_batches.values()))
    batch.notes["first_batches"] = first_batches


def _join_key_events(
    new_events: DataFrame, recent_events: DataFrame, join_window_us: int
) -> DataFrame:
    """Return the matches in which at least one side is a new event."""

    def select_accidents(events: DataFrame) -> DataFrame:
        return events.filter("is_accident").selectExpr(
            *JOIN_KEY, "name AS id", "first", "last"
        )

    def select_surveys(events: DataFrame) -> DataFrame:
        columns = (
            "name AS survey_file",
            "first AS survey_first",
            "last AS survey_last",
        )
        return events.filter("NOT is_accident").selectExpr(*JOIN_KEY, *columns)

    all_events = new_events.unionByName(recent_events)
    hot_keys = find_hot_keys(
        select_accidents(all_events).select(*JOIN_KEY),
        select_surveys(all_events).select(*JOIN_KEY),
    )
    return (
        salted_join(
            select_accidents(new_events),
            select_surveys(all_events),
            JOIN_KEY,
            hot_keys,
            "inner",
        )
        .unionByName(
            salted_join(
                select_accidents(recent_events),
                select_surveys(new_events),
                JOIN_KEY,
                hot_keys,
                "inner",
            )
        )
        .filter(
            f"greatest(first, survey_first) - least(last, survey_last) <= {join_window_us}"
        )
        .groupBy(*MATCH_COLUMNS)
        .agg(expr("timestamp_micros(min(greatest(first, survey_first))) AS matched_at"))
    )
