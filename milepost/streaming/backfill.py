"""Replay stored rows, unchanged, through a streaming or incremental job in several batches."""

import posixpath
from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.dates import utc_year
from milepost.operators.columns import union_by_name
from milepost.schemas import RECEIVED_AT
from milepost.session import run_concurrently
from milepost.sources.batch_store import BatchStore
from milepost.sources.sinks import resolve_output_folder, read_folders
from milepost.sources.storage import child_path, glob_literal, list_names, publish

NUM_BATCHES = 3

_DELIVERY = "delivery-"


def open_batch_store(spark: SparkSession, output: str | None, name: str) -> BatchStore:
    """Open the store at `<output>/<name>` so a job can resume, or a new temporary store if `output` is not given."""
    return BatchStore(spark, child_path(resolve_output_folder(spark, output), name))


class StagingArea:
    """A folder in a store where batch jobs stage rows for streams. Each delivery is atomic across all tables."""

    def __init__(self, store: BatchStore, like: Sequence[DataFrame]):
        self.spark = store.spark
        self.folder = child_path(store.root, "inbox")
        self.schemas = [df.schema for df in like]

    def deliveries(self) -> list[str]:
        """List the folders of committed deliveries."""
        return [
            child_path(self.folder, name)
            for name in list_names(self.spark, self.folder)
            if name.startswith(_DELIVERY)
        ]

    def deliver(self, *tables: DataFrame) -> None:
        """Write a batch of rows for each table and commit them as one delivery."""
        temp_path = child_path(self.folder, "draft")
        write_tasks = [
            partial(df.write.parquet, child_path(temp_path, str(index)), "overwrite")
            for index, df in enumerate(tables)
        ]
        run_concurrently(self.spark, *write_tasks)
        publish(
            self.spark,
            temp_path,
            child_path(self.folder, f"{_DELIVERY}{len(self.deliveries())}"),
        )

    def delivered(self) -> list[DataFrame]:
        """Read all rows staged so far, as one DataFrame per table."""
        return [
            read_folders(
                self.spark,
                [child_path(folder, str(index)) for folder in self.deliveries()],
                schema,
            )
            for index, schema in enumerate(self.schemas)
        ]

    def streams(self, **options) -> list[DataFrame]:
        """Read the staged rows as one stream per table, passing `options` to the file source."""
        pattern = posixpath.join(glob_literal(self.folder), f"{_DELIVERY}*")
        return [
            self.spark.readStream.load(
                f"{pattern}/{index}", "parquet", schema, **options
            )
            for index, schema in enumerate(self.schemas)
        ]


def replay_as_streams(
    store: BatchStore,
    tables: Sequence[DataFrame],
    start_query: Callable[..., StreamingQuery],
    order: str = RECEIVED_AT,
) -> None:
    """Call `start_query` with one stream per table, all advancing together by `order`, a timestamp or integer column.

    The query restarts for each of `NUM_BATCHES` ranges and resumes from its checkpoint. A later call with the same
    store replays only rows above the high-water mark, and fails if the number of earlier rows has changed.
    """
    staging = StagingArea(store, tables)
    is_timestamp = dict(tables[0].dtypes)[order] == "timestamp"
    offset = unix_micros(order) if is_timestamp else col(order)

    def to_literal(value: int) -> Column:
        return timestamp_micros(lit(value)) if is_timestamp else lit(value)

    def select_offsets(dfs: Sequence[DataFrame]) -> DataFrame:
        return union_by_name(df.select(offset.alias("tick")) for df in dfs)

    n_staged, high_water_mark = (
        select_offsets(staging.delivered()).agg(count("*"), F.max("tick")).first()
    )
    new_offset = (
        when(col("tick") > high_water_mark, col("tick")) if n_staged else col("tick")
    )
    n_old, min_offset, max_offset = (
        select_offsets(tables)
        .agg(count_if(new_offset.isNull()), F.min(new_offset), F.max(new_offset))
        .first()
    )
    if n_old != n_staged:
        raise ValueError(
            f"{store.root} has had {n_staged} rows, but {n_old} are not beyond their last {order}"
        )

    if min_offset is None:
        if not staging.deliveries():
            staging.deliver(*tables)
        start_query(*staging.streams()).awaitTermination()
        return
    stride = (max_offset - min_offset) // NUM_BATCHES + 1
    for lower_bound in range(min_offset, max_offset + 1, stride):
        in_range = col(order).between(
            to_literal(lower_bound),
            to_literal(min(lower_bound + stride - 1, max_offset)),
        )
        staging.deliver(*(df.filter(in_range) for df in tables))
        start_query(*staging.streams()).awaitTermination()


def iter_changed_years(
    store: BatchStore, *tables: DataFrame
) -> Iterator[tuple[list[DataFrame], dict]]:
    """Yield each table's rows for every new or changed UTC calendar year of `received_at`, oldest first.

    Each item includes metadata for the batch to record: the year, and each table's row count and latest arrival in it.
    A year is yielded again if its metadata differs from the store's. If all tables are empty, one empty batch is
    yielded so that the job still publishes its empty result.
    """
    arrivals_df = union_by_name(
        df.select(lit(index).alias("side"), RECEIVED_AT)
        for index, df in enumerate(tables)
    )
    summary_df = arrivals_df.groupBy(utc_year(RECEIVED_AT), "side").agg(
        count("*"), F.max(unix_micros(RECEIVED_AT))
    )
    stats_by_year = {}
    for year, *table_stats in sorted(summary_df.collect()):
        stats_by_year.setdefault(year, []).append(table_stats)

    def year_start_sql(year: int) -> str:
        return f"make_timestamp({year}, 1, 1, 0, 0, 0, 'UTC')"

    for year, year_stats in (stats_by_year or {0: []}).items():
        if store.notes.get(str(year)) != year_stats:
            # A plain range predicate can be pushed down, letting the scan skip files from other years.
            year_filter = f"{RECEIVED_AT} >= {year_start_sql(year)} AND {RECEIVED_AT} < {year_start_sql(year + 1)}"
            yield [df.filter(year_filter) for df in tables], {str(year): year_stats}
