"""Parquet tables with atomic, exactly-once batch commits."""

import json
import posixpath
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from copy import deepcopy
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from milepost.sources.sinks import (
    PARTITION_COLUMN,
    partition_path,
    read_folders,
    write_partitions,
    write_table,
    list_partitions,
)
from milepost.sources.storage import child_path, create_marker, list_names, read_marker

# Replaced tables rotate through this many version folders, so the next batch does not affect active readers.
RETAINED_VERSIONS = 3
# Once a partition has this many fragments at one level, they are compacted into one fragment at the next level.
MERGED_PIECES = 8

_MARKERS_PER_FOLDER = 1000
_INITIAL_STATE = {
    "last_batch": -1,
    "n_batches": 0,
    "notes": {},
    "schemas": {},
    "pieces": {},
}


class PartitionFragment(NamedTuple):
    """Data written to a partition by one batch: new rows at level 0, or compacted fragments at higher levels."""

    batch_id: int
    level: int

    def folder(self, table_folder: str) -> str:
        """Return the fragment's folder. Compacted folders are hidden to avoid duplicates when scanning the table folder."""
        return child_path(
            table_folder,
            (
                f"_merged-{self.batch_id}-{self.level}"
                if self.level
                else f"batch={self.batch_id}"
            ),
        )


class BatchStore:
    """A single-writer store for the tables under `root` and their commit log.

    A batch writes to folders that readers do not reference, then creates a commit marker in `_applied` listing every
    table's fragments and the job's `notes`. If it fails before committing, the tables are unchanged and the retry
    overwrites its partial output. Only the latest marker is ever read.

    Tables are partitioned by an integer key, such as a month, so a batch reads and rewrites only affected partitions.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, str(root)
        self._state = self._latest_marker() or _INITIAL_STATE

    @property
    def last_batch(self) -> int:
        """The ID of the last committed batch, or -1 if there is none."""
        return self._state["last_batch"]

    @property
    def notes(self) -> dict:
        """Job metadata saved by committed batches."""
        return self._state["notes"]

    @contextmanager
    def batch(self, batch_id: int) -> Iterator["Batch"]:
        """Start the next batch and commit it when the `with` block exits without an error."""
        if batch_id <= self.last_batch:
            raise ValueError(
                f"batch {batch_id} cannot follow batch {self.last_batch} in {self.root}"
            )
        state = {
            **deepcopy(self._state),
            "last_batch": batch_id,
            "n_batches": self._state["n_batches"] + 1,
        }
        yield Batch(self.root, state)
        marker = posixpath.join(
            self.root, "_applied", str(batch_id // _MARKERS_PER_FOLDER), str(batch_id)
        )
        create_marker(self.spark, marker, json.dumps(state))
        self._state = state

    def appended(
        self,
        table: str,
        like: DataFrame | None = None,
        parts: Collection[int] | None = None,
    ) -> DataFrame:
        """Read a table, pruned to the partitions in `parts` if given. `like` supplies the read schema."""
        fragments = self._state["pieces"].get(table, {})
        selected = {
            partition: fragments[partition]
            for partition in fragments
            if parts is None or int(partition) in parts
        }
        return read_folders(
            self.spark,
            _fragment_paths(child_path(self.root, table), selected),
            self._schema(table, like),
        )

    def current(self, table: str, like: DataFrame | None = None) -> DataFrame:
        """Read the latest version of a replaced table. Before the first commit it is empty, with the schema of `like`."""
        folders = (
            [child_path(child_path(self.root, table), _version_folder(self._state))]
            if self._state["n_batches"]
            else []
        )
        return read_folders(self.spark, folders, self._schema(table, like))

    def unused_folders(self) -> Iterator[str]:
        """Yield the paths of compacted, overwritten or expired fragments, which are safe to delete between batches."""
        for table, fragments in self._state["pieces"].items():
            folder = child_path(self.root, table)
            active_paths = set(_fragment_paths(folder, fragments))
            for batch_folder in (
                child_path(folder, name) for name in list_names(self.spark, folder)
            ):
                paths = (
                    partition_path(batch_folder, partition)
                    for partition in list_partitions(self.spark, batch_folder)
                )
                yield from (path for path in paths if path not in active_paths)

    def _schema(self, table: str, like: DataFrame | None) -> StructType:
        if like is not None:
            return like.schema
        if table not in self._state["schemas"]:
            raise LookupError(f"no batch has written {table} in {self.root} yet")
        return StructType.fromJson(self._state["schemas"][table])

    def _latest_marker(self) -> dict | None:
        def list_descending(folder: str) -> list[str]:
            numeric_names = sorted(
                filter(str.isdigit, list_names(self.spark, folder)),
                key=int,
                reverse=True,
            )
            return [child_path(folder, name) for name in numeric_names]

        markers = (
            marker
            for folder in list_descending(child_path(self.root, "_applied"))
            for marker in list_descending(folder)
        )
        return next(
            (json.loads(read_marker(self.spark, marker)) for marker in markers), None
        )


class Batch:
    """The pending writes of a batch, at most one per table. Changes to `notes` are committed with them."""

    def __init__(self, root: str, state: dict):
        self.root = root
        self.batch_id = state["last_batch"]
        self.notes = state["notes"]
        self._state = state

    def append(
        self,
        table: str,
        rows: DataFrame,
        partition_expr: Column | None = None,
        *,
        in_order: bool = False,
    ) -> DataFrame:
        """Append rows to a table, partitioned by an integer expression, and return the written rows.

        See `write_partitions` for `in_order`.
        """
        fragments, new_fragments = self._write(table, rows, partition_expr, in_order)
        for partition, added in new_fragments.items():
            fragments[partition] = fragments.get(partition, []) + added
        self._merge(table, rows)
        return read_folders(
            rows.sparkSession,
            _fragment_paths(child_path(self.root, table), new_fragments),
            rows.schema,
        )

    def rewrite(self, table: str, rows: DataFrame, partition_expr: Column) -> None:
        """Overwrite the partitions present in `rows`, leaving all others unchanged."""
        fragments, new_fragments = self._write(table, rows, partition_expr)
        fragments.update(new_fragments)

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a small table; `rows` may derive from its current version. Every batch must replace the table."""
        self._state["schemas"][table] = rows.schema.jsonValue()
        return write_table(
            rows, child_path(self.root, table), _version_folder(self._state)
        )

    def expire(self, table: str, before_batch: int) -> None:
        """Drop references to fragments that contain only rows from batches earlier than `before_batch`."""
        fragments = self._state["pieces"].get(table, {})
        retained = {
            key: [
                entry
                for entry in fragments[key]
                if PartitionFragment(*entry).batch_id >= before_batch
            ]
            for key in fragments
        }
        self._state["pieces"][table] = {
            key: entries for key, entries in retained.items() if entries
        }

    def _write(
        self,
        table: str,
        rows: DataFrame,
        partition_expr: Column | None,
        in_order: bool = False,
    ) -> tuple[dict, dict]:
        fragment = PartitionFragment(self.batch_id, 0)
        partitions = write_partitions(
            rows,
            fragment.folder(child_path(self.root, table)),
            partition_expr,
            in_order=in_order,
        )
        self._state["schemas"][table] = rows.schema.jsonValue()
        return self._state["pieces"].setdefault(table, {}), {
            str(partition): [fragment] for partition in partitions
        }

    def _merge(self, table: str, like: DataFrame) -> None:
        """Compact fragments, keeping their count per partition and write amplification logarithmic in the batch count."""
        folder, fragments, level = (
            child_path(self.root, table),
            self._state["pieces"][table],
            0,
        )

        def needs_compaction(partition: str) -> bool:
            return (
                sum(
                    PartitionFragment(*entry).level == level
                    for entry in fragments[partition]
                )
                == MERGED_PIECES
            )

        while to_compact := {
            key: fragments[key][-MERGED_PIECES:]
            for key in filter(needs_compaction, fragments)
        }:
            level += 1
            compacted = PartitionFragment(self.batch_id, level)
            partition_expr = regexp_extract(
                "_metadata.file_path", f"{PARTITION_COLUMN}=([0-9-]+)/[^/]+$", 1
            ).cast("int")
            df = read_folders(
                like.sparkSession, _fragment_paths(folder, to_compact), like.schema
            )
            write_partitions(df, compacted.folder(folder), partition_expr)
            for partition in to_compact:
                fragments[partition][-MERGED_PIECES:] = [compacted]


def _fragment_paths(table_folder: str, pieces: dict[str, list]) -> list[str]:
    return [
        partition_path(PartitionFragment(*entry).folder(table_folder), key)
        for key in pieces
        for entry in pieces[key]
    ]


def _version_folder(state: dict) -> str:
    return f"version={(state['n_batches'] - 1) % RETAINED_VERSIONS}"
