"""Incrementally merge new and late-arriving data into stored tables instead of rebuilding them.

Both merges are idempotent, so a batch may be replayed, in whole or in part, in any order.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    greatest,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from milepost.operators.columns import require_columns, union_by_name
from milepost.operators.enrichment import join_surveys, find_hot_location_keys
from milepost.operators.joins import materialize_keys, find_unmatched_rows
from milepost.plans.roads.proximity import extract_segment_readings
from milepost.schemas import ACCIDENTS, RECEIVED_AT, SURVEY_SUFFIX, SURVEYS
from milepost.session import run_concurrently
from milepost.sources.batch_store import BatchStore
from milepost.sources.storage import checkpoint_with_metrics
from milepost.sources.tables import read_road_tables, read_surveys
from milepost.streaming.backfill import iter_changed_years, open_batch_store
from milepost.streaming.history import (
    FINGERPRINT,
    REPLACES,
    Footprint,
    append_unseen,
    get_key_sizes,
)

ENRICHED_TABLE = "enriched"
OUTDATED_TABLE = "outdated"
SEGMENT_TABLE = "segments"
SEGMENT_KEY = ("uf", "rodovia", "km_from", "km_to")
# Segments are hash-partitioned by road, because a survey campaign covers only a few roads.
SEGMENT_PARTITIONS = 64


def merge_enrichment(
    store: BatchStore,
    accidents: DataFrame,
    surveys: DataFrame,
    metadata: dict | None = None,
) -> None:
    """Merge one batch of loaded accidents and surveys into the enriched table, and record `metadata` with it.

    Write volume scales with the batch, not the table: new accident rows joined to all their surveys, and existing
    accident rows joined to the new surveys. The latter are flagged `late`, and `read_enriched` filters out the
    unmatched rows they replace. It also filters out rows superseded by a duplicate with an earlier arrival time.
    """
    require_columns(accidents.columns, ACCIDENTS.key, ACCIDENTS.name)
    require_columns(surveys.columns, SURVEYS.key, SURVEYS.name)
    with store.batch(store.last_batch + 1) as batch:
        new_accidents, new_surveys = run_concurrently(
            store.spark,
            partial(
                append_unseen, store, batch, accidents, ACCIDENTS, keep_earlier=True
            ),
            partial(append_unseen, store, batch, surveys, SURVEYS, keep_earlier=True),
        )
        old_accidents = new_surveys.footprint.read(
            store, ACCIDENTS.name, ACCIDENTS.key, new_accidents.rows
        )
        old_surveys = new_accidents.footprint.read(
            store, SURVEYS.name, SURVEYS.key, new_surveys.rows
        )
        # Count the surveys as written, so that a redelivered survey does not pull stored accident rows into the join.
        shared_keys = Footprint.shared(
            get_key_sizes(old_accidents, ACCIDENTS.key).union(
                new_accidents.footprint.hashes
            ),
            get_key_sizes(old_surveys.unionByName(new_surveys.rows), SURVEYS.key),
        )
        enriched = _join_new_rows(
            store,
            new_accidents.rows.drop(REPLACES),
            new_surveys.rows.drop(REPLACES),
            shared_keys,
        )
        run_concurrently(
            store.spark,
            partial(batch.append, ENRICHED_TABLE, enriched),
            partial(
                batch.append,
                OUTDATED_TABLE,
                new_accidents.outdated.union(new_surveys.outdated),
            ),
        )
        batch.notes.update(metadata or {})


def read_enriched(store: BatchStore) -> DataFrame:
    """Read the enriched table as of the last committed batch. `updated_at` is the later of a row's arrival times."""
    survey_arrival = RECEIVED_AT + SURVEY_SUFFIX
    survey_fingerprint = FINGERPRINT + SURVEY_SUFFIX
    df = store.appended(ENRICHED_TABLE).withColumn("unmatched", isnull(survey_arrival))
    # The table is shuffled only if there are too many of these keys to broadcast.
    late_keys = materialize_keys(
        df.filter("late").selectExpr(*ACCIDENTS.key, "true AS unmatched").distinct()
    )
    if late_keys is not None:
        df = find_unmatched_rows(df, late_keys)
    outdated = store.appended(OUTDATED_TABLE)
    if not outdated.isEmpty():
        for join_columns in (
            (FINGERPRINT, RECEIVED_AT),
            (survey_fingerprint, survey_arrival),
        ):
            df = find_unmatched_rows(df, outdated.toDF(*join_columns))
    internal_columns = (
        RECEIVED_AT,
        survey_arrival,
        FINGERPRINT,
        survey_fingerprint,
        "late",
        "unmatched",
    )
    return df.withColumn("updated_at", greatest(RECEIVED_AT, survey_arrival)).drop(
        *internal_columns
    )


def upsert_segment_conditions(
    store: BatchStore, surveys: DataFrame, metadata: dict | None = None
) -> None:
    """Upsert loaded survey rows into the `segments` table, which holds each segment's latest reading.

    Readings are ordered by survey date, then arrival time, then `icm`, so a late-arriving older reading never
    overwrites a newer one. Only the partitions containing the batch's roads are read and rewritten.
    """

    def get_latest_readings(readings: DataFrame) -> DataFrame:
        latest = readings.groupBy(*SEGMENT_KEY).agg(
            F.max(struct("data", RECEIVED_AT, "icm")).alias("latest")
        )
        return latest.select(
            *SEGMENT_KEY, "latest.data", "latest.icm", f"latest.{RECEIVED_AT}"
        )

    partition = pmod(xxhash64("uf", "rodovia"), lit(SEGMENT_PARTITIONS)).cast("int")
    updates, metrics = checkpoint_with_metrics(
        get_latest_readings(extract_segment_readings(surveys, RECEIVED_AT)),
        parts=collect_set(partition),
    )
    existing = store.appended(SEGMENT_TABLE, updates, set(metrics["parts"]))
    with store.batch(store.last_batch + 1) as batch:
        batch.rewrite(
            SEGMENT_TABLE, get_latest_readings(updates.unionByName(existing)), partition
        )
        batch.notes.update(metadata or {})


def incremental_enrichment_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge one batch per arrival year and return the enriched table. A rerun on `output` merges only the changes."""
    store = open_batch_store(spark, output, "enrichment")
    for (accidents, surveys), metadata in iter_changed_years(
        store, *read_road_tables(spark, data_dir)
    ):
        merge_enrichment(store, accidents, surveys, metadata)
    return read_enriched(store)


def segment_condition_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert one batch per arrival year and return each road segment's current condition."""
    store = open_batch_store(spark, output, "segment_conditions")
    for (surveys,), metadata in iter_changed_years(
        store, read_surveys(spark, data_dir)
    ):
        upsert_segment_conditions(store, surveys, metadata)
    return store.appended(SEGMENT_TABLE)


def _join_new_rows(
    store: BatchStore, accidents: DataFrame, surveys: DataFrame, shared_keys: Footprint
) -> DataFrame:
    """Return the enriched rows to append for new accidents and surveys. Only rows with a shared key are shuffled."""
    new_accidents = shared_keys.narrow(accidents, ACCIDENTS.key)
    new_surveys = shared_keys.narrow(surveys, SURVEYS.key)
    old_accidents = shared_keys.read(store, ACCIDENTS.name, ACCIDENTS.key, accidents)
    all_surveys = shared_keys.read(
        store, SURVEYS.name, SURVEYS.key, surveys
    ).unionByName(new_surveys)
    hot_keys = find_hot_location_keys(
        shared_keys.on_hot_days(
            old_accidents.unionByName(new_accidents), ACCIDENTS.date
        ),
        shared_keys.on_hot_days(all_surveys, SURVEYS.date),
    )
    joined = join_surveys(
        new_accidents, all_surveys, hot_keys, n_rows=shared_keys.n_rows
    )
    new_rows = union_by_name([joined, shared_keys.left_out(accidents, ACCIDENTS.key)])
    late_matches = join_surveys(old_accidents, new_surveys, hot_keys, how="inner")
    return new_rows.withColumn("late", lit(False)).unionByName(
        late_matches.withColumn("late", lit(True))
    )
