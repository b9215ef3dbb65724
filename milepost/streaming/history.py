"""Store each feed's cleaned rows incrementally, so later batches can deduplicate and join against them.

The date is part of both the join key and the row content. Rows are therefore partitioned by month, and a batch reads
only the months its own rows fall in. Within those, only rows matching one of the batch's keys are shuffled, except in
the largest months of a very large batch.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import isqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from milepost.functions.text import hash_row
from milepost.operators.cleaning import drop_blank_rows, filter_without_pushdown
from milepost.operators.joins import ROWS_PER_SALT_BUCKET
from milepost.operators.keys import parse_join_key, standardize_keys
from milepost.operators.partitioning import ROWS_PER_TASK, deal_out
from milepost.schemas import RECEIVED_AT, JOIN_KEY, Feed
from milepost.sources.batch_store import Batch, BatchStore
from milepost.sources.storage import checkpoint

FINGERPRINT = "fingerprint"
# For a row that arrived earlier than a previously stored duplicate, the arrival time of that duplicate.
REPLACES = "replaces"

# Broadcasting this many key hashes takes about 100 MB.
_MAX_BROADCAST_KEYS = 2_000_000
# Keys with more rows are hot-key candidates. The rest have too few join pairs to be hot and each fill under 1% of a task.
_HOT_KEY_THRESHOLD = 2 * isqrt(ROWS_PER_SALT_BUCKET)


def to_month_key(date: str) -> Column:
    """Convert a date to `yyyymm` (at most 120,000 values). Null dates share month 0, as they can match each other."""
    return expr(f"coalesce(year({date}) * 100 + month({date}), 0)")


def get_key_sizes(
    rows: DataFrame, key: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Return each row's typed key as `key_hash` and `key_date`, with a `size` from `weight_col`, or 1 by default."""
    size = col(weight_col) if weight_col else lit(1)
    return rows.select(
        xxhash64(*key).alias("key_hash"),
        col(key[-1]).alias("key_date"),
        size.alias("size"),
    )


@dataclass(frozen=True)
class Footprint:
    """Join key statistics for a batch: the row count per distinct key, and the key and row counts per month.

    `busy` holds the rows of `hashes` for hot-key candidates, and `crowded` the hashes of keys too large for one task.
    """

    hashes: DataFrame
    keys_by_month: dict[int, int]
    rows_by_month: Counter[int]
    busy: list[Row]
    crowded: list[int]

    @classmethod
    def of(cls, keys_df: DataFrame, weight_col: str | None = None) -> "Footprint":
        """Build a footprint from rows with a typed `JOIN_KEY`. `weight_col` holds how many rows each represents."""
        return cls._from_sizes(
            _sum_sizes_by_key(get_key_sizes(keys_df, JOIN_KEY, weight_col))
        )

    @classmethod
    def shared(cls, accidents: DataFrame, surveys: DataFrame) -> "Footprint":
        """Build a footprint of the keys in both `get_key_sizes` results, with their number of join `pairs`.

        Only rows with these keys need joining. Sizes may overcount, e.g. include duplicates, but must not undercount.
        """
        combined_df = accidents.withColumn("is_accident", lit(True)).union(
            surveys.withColumn("is_accident", lit(False))
        )
        pair_count = expr(
            "sum(IF(is_accident, size, 0D)) * sum(IF(is_accident, 0D, size)) AS pairs"
        )
        return cls._from_sizes(
            _sum_sizes_by_key(combined_df, pair_count).filter("pairs > 0")
        )

    @classmethod
    def _from_sizes(cls, sizes_df: DataFrame) -> "Footprint":
        hashes_df = checkpoint(sizes_df)
        aggregations = (
            count("*").alias("keys"),
            F.sum("size").alias("size"),
            collect_list(
                when(col("size") > _HOT_KEY_THRESHOLD, struct(*hashes_df.columns))
            ).alias("busy"),
            collect_list(when(col("size") > ROWS_PER_TASK, col("key_hash"))).alias(
                "crowded"
            ),
        )
        monthly_stats = (
            hashes_df.groupBy(to_month_key("key_date").alias("month"))
            .agg(*aggregations)
            .collect()
        )
        return cls(
            hashes_df,
            {row.month: row.keys for row in monthly_stats},
            Counter({row.month: row.size for row in monthly_stats}),
            [key for row in monthly_stats for key in row.busy],
            [key_hash for row in monthly_stats for key_hash in row.crowded],
        )

    @property
    def n_rows(self) -> int:
        """The total row count across all keys."""
        return self.rows_by_month.total()

    @property
    def months(self) -> set[int]:
        """The month keys present in the batch."""
        return set(self.keys_by_month)

    def narrow(self, stored_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Filter stored rows to the footprint's keys with a broadcast semi join. The date must come last in `key`.

        If there are too many keys to broadcast, the months with the most keys are left unfiltered. This keeps a few
        late rows in a large batch from pulling in the entire history.
        """
        matched_df = self._sift(stored_df, key, "left_semi")
        unfiltered_months = self._whole_months
        return (
            matched_df.union(
                stored_df.filter(to_month_key(key[-1]).isin(unfiltered_months))
            )
            if unfiltered_months
            else matched_df
        )

    def left_out(self, stored_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return exactly the rows that `narrow` filters out."""
        return self._sift(stored_df, key, "left_anti")

    def read(
        self, store: BatchStore, table: str, key: Sequence[str], like: DataFrame
    ) -> DataFrame:
        """Read the rows of a month-partitioned table that could match the batch, with the columns of `like`."""
        return self.narrow(store.appended(table, like, self.months), key)

    def on_hot_days(self, rows: DataFrame, date: str) -> DataFrame:
        """Filter rows to the days on which a `shared` key has enough join pairs to be hot.

        A plain date predicate lets the scan skip files from other days. If there are no hot days, nothing is scanned.
        """
        hot_days = {
            key.key_date for key in self.busy if key.pairs > ROWS_PER_SALT_BUCKET
        }
        is_hot_day = col(date).isin([expr(f"DATE '{day}'") for day in hot_days if day])
        return rows.filter(
            (is_hot_day | isnull(date)) if None in hot_days else is_hot_day
        )

    @property
    def _whole_months(self) -> list[int]:
        """The months with the most keys, left unfiltered so that the remaining keys fit in a broadcast."""
        months_by_size = sorted(self.keys_by_month, key=self.keys_by_month.get)
        running_totals = accumulate(map(self.keys_by_month.get, months_by_size))
        return [
            month
            for month, total in zip(months_by_size, running_totals)
            if total > _MAX_BROADCAST_KEYS
        ]

    def _sift(self, stored_df: DataFrame, key: Sequence[str], how: str) -> DataFrame:
        """Semi join or anti join the rows outside `_whole_months` against the broadcast key hashes."""
        hashes_df = self.hashes
        if unfiltered_months := self._whole_months:
            hashes_df = hashes_df.filter(
                ~to_month_key("key_date").isin(unfiltered_months)
            )
            stored_df = stored_df.filter(~to_month_key(key[-1]).isin(unfiltered_months))
        return stored_df.join(
            broadcast(hashes_df.select("key_hash")),
            xxhash64(*key) == col("key_hash"),
            how,
        )


class PreparedBatch(NamedTuple):
    """A batch's new rows for one feed, prepared and with `fingerprint`, `replaces` and their earliest `received_at`.

    `footprint` describes the rows before deduplication. `outdated` identifies the stored rows that are superseded.
    """

    rows: DataFrame
    footprint: Footprint
    outdated: DataFrame


def append_unseen(
    store: BatchStore,
    batch: Batch,
    rows: DataFrame,
    feed: Feed,
    *,
    keep_earlier: bool = False,
) -> PreparedBatch:
    """Append cleaned rows to the feed's table, deduplicating against stored rows by fingerprint.

    With `keep_earlier`, a row that arrived before its stored duplicate is also appended, and references it in `replaces`.
    """
    cleaned_df = drop_blank_rows(rows, feed.columns).select(*feed.columns, RECEIVED_AT)
    footprint = Footprint.of(
        cleaned_df.groupBy(*feed.key).count().select(*parse_join_key(feed), "count"),
        "count",
    )
    template_df = standardize_keys(
        cleaned_df.select(
            *feed.key, RECEIVED_AT, hash_row(feed.columns).alias(FINGERPRINT)
        ),
        feed.date,
    )
    stored_df = footprint.read(store, feed.name, feed.key, template_df)
    if footprint.crowded:
        # A shuffle cannot spread the duplicates of one row, so deduplicate skewed keys first with a map-side aggregation.
        is_skewed = xxhash64(*parse_join_key(feed)).isin(footprint.crowded)
        deduplicated_df = (
            filter_without_pushdown(cleaned_df, is_skewed)
            .groupBy(*feed.columns)
            .agg(F.min(RECEIVED_AT).alias(RECEIVED_AT))
        )
        cleaned_df = filter_without_pushdown(cleaned_df, ~is_skewed).union(
            deduplicated_df
        )
    new_df = _deduplicate_by_earliest_arrival(
        cleaned_df, stored_df, feed, footprint
    ).filter(f"{REPLACES} IS NULL OR ({keep_earlier} AND {RECEIVED_AT} < {REPLACES})")
    observation = Observation()
    prepared_df = standardize_keys(new_df, feed.date).observe(
        observation, count(REPLACES).alias("replaced")
    )
    written_df = batch.append(
        feed.name, prepared_df, to_month_key(feed.date), in_order=True
    )
    superseded_df = written_df.select(FINGERPRINT, REPLACES).dropna()
    return PreparedBatch(
        written_df,
        footprint,
        superseded_df if observation.get["replaced"] else superseded_df.limit(0),
    )


def _sum_sizes_by_key(sizes_df: DataFrame, *aggregations: Column) -> DataFrame:
    return sizes_df.groupBy("key_hash", "key_date").agg(
        F.sum("size").alias("size"), *aggregations
    )


def _get_month_counts_and_hot_keys(
    footprint: Footprint, stored_df: DataFrame
) -> tuple[Counter[int], list[int]]:
    """Return the row count per month and the hot-key hashes for a batch and its matching stored rows."""
    keys_df = stored_df.select(to_month_key("key_date").alias("month"), "key_hash")
    grouped = keys_df.groupingSets([["month"], ["key_hash"]], "month", "key_hash")
    totals = (
        grouped.agg(count("*").alias("size"))
        .filter(f"month IS NOT NULL OR size > {_HOT_KEY_THRESHOLD}")
        .collect()
    )
    month_counts = footprint.rows_by_month + Counter(
        {row.month: row.size for row in totals if row.month is not None}
    )
    return month_counts, [
        row.key_hash for row in footprint.busy + totals if row.key_hash is not None
    ]


def _repartition_by_month(
    rows: DataFrame, digest: Column, month_counts: Counter[int], hot_keys: list[int]
) -> DataFrame:
    """Repartition rows using `month_counts`, so that each `_task` gets an equal share covering few months.

    Rows with the same key are co-located so they compress well. Only `hot_keys` are salted, by their rows' `digest`.
    """
    months = sorted(month_counts)

    def lookup_by_month(values: Iterable[int]) -> Column:
        entries = ", ".join(f"{month}, {value}" for month, value in zip(months, values))
        return expr(f"CAST(map({entries}) AS map<int, bigint>)")[
            to_month_key("key_date")
        ]

    offset = lookup_by_month(accumulate(map(month_counts.get, months), initial=0))
    size = lookup_by_month(map(month_counts.get, months))
    shuffle_hash = when(col("key_hash").isin(hot_keys), xxhash64(digest)).otherwise(
        col("key_hash")
    )
    return deal_out(
        rows.withColumn("_task", offset + pmod(shuffle_hash, size)),
        month_counts.total(),
        "_task",
        in_order=True,
    )


def _deduplicate_by_earliest_arrival(
    rows: DataFrame, stored_df: DataFrame, feed: Feed, footprint: Footprint
) -> DataFrame:
    """Keep the earliest of each set of duplicates, with its `fingerprint` and earliest stored arrival in `replaces`.

    A single month-ordered shuffle co-locates duplicates with their stored matches and leaves each task few months
    to write. Fingerprints do not compress, so they are added to incoming rows only after the shuffle.
    """

    def build_shuffle_keys(key: Sequence[Column]) -> list[Column]:
        return [xxhash64(*key).alias("key_hash"), key[-1].alias("key_date")]

    incoming_df = rows.select("*", *build_shuffle_keys(parse_join_key(feed)))
    # One late row can pull in many stored rows, so count those too. Checkpoint them to scan the history only once.
    history_df = checkpoint(
        stored_df.select(
            FINGERPRINT,
            RECEIVED_AT,
            *build_shuffle_keys([col(name) for name in feed.key]),
        )
    )
    digest = coalesce(FINGERPRINT, hash_row(feed.columns))
    combined_df = _repartition_by_month(
        incoming_df.unionByName(history_df, allowMissingColumns=True),
        digest,
        *_get_month_counts_and_hot_keys(footprint, history_df),
    )
    combined_df = combined_df.withColumns(
        {"_known": isnotnull(FINGERPRINT), FINGERPRINT: digest}
    )
    dedup_window = Window.partitionBy("key_date", "key_hash", "_task", FINGERPRINT)
    dedup_window = dedup_window.orderBy("_known", asc_nulls_last(RECEIVED_AT))
    unbounded_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    earliest_stored_arrival = F.min(when(col("_known"), col(RECEIVED_AT))).over(
        unbounded_window
    )
    ranked_df = combined_df.withColumns(
        {"_rank": row_number().over(dedup_window), REPLACES: earliest_stored_arrival}
    )
    return ranked_df.filter("_rank = 1 AND NOT _known").select(
        *feed.columns, RECEIVED_AT, FINGERPRINT, REPLACES
    )
