"""Write a stream to a `BatchStore` with exactly-once semantics, and flag first-seen keys."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from milepost.session import temporary_settings
from milepost.sources.batch_store import Batch, BatchStore
from milepost.sources.storage import child_path

# State lives on disk rather than on the executors' heaps, and each batch uploads only its changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A stream copies the session's settings at startup, so concurrent starts could pick up each other's settings.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamConfig:
    """Trigger and state settings for a streaming query.

    `every` is the processing-time trigger interval, such as "1 minute". If unset, the query stops once caught up.
    `state_partitions` is fixed by the first run and defaults to the session's shuffle partitions.
    """

    every: str | None = None
    state_partitions: int | None = None


CATCH_UP_CONFIG = StreamConfig()


def start_stream(
    df: DataFrame,
    store: BatchStore,
    write_batch: Callable[[DataFrame, Batch], object],
    output_mode: str,
    config: StreamConfig,
) -> StreamingQuery:
    """Pass each micro-batch to `write_batch` as one store batch. The store also holds the stream's checkpoint."""

    def process_batch(micro_batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.last_batch:
            # The last run stopped between the store's commit and the stream's. Recompute only the streaming state.
            micro_batch.write.format("noop").mode("append").save()
            return
        with store.batch(batch_id) as batch:
            write_batch(micro_batch, batch)

    settings = dict(_STATE_SETTINGS)
    if config.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(config.state_partitions)
    writer = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", child_path(store.root, "_stream")
    )
    writer = (
        writer.trigger(processingTime=config.every)
        if config.every
        else writer.trigger(availableNow=True)
    )
    with _START_LOCK, temporary_settings(store.spark, settings):
        return writer.foreachBatch(process_batch).start()


def flag_first_arrivals(
    df: DataFrame, keys: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Return each micro-batch's distinct keys in update mode, with `is_new` set if no earlier batch had them.

    Streaming `dropDuplicates` shuffles all duplicates of a key to one task. An aggregation combines them
    map-side first: a key is new as long as all its rows have the same batch timestamp. State is never
    evicted, because a duplicate may arrive arbitrarily late.
    """
    is_new = expr("min(_batch_time) = max(_batch_time) AS is_new")
    return (
        df.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(is_new, *aggregations)
    )
