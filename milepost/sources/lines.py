"""Read an input source as a DataFrame of physical lines.

A source is a directory, a single CSV file, or an archive of a directory: a Parquet table of `file_name`, `line_no`
and `line_bytes`. All sources produce the same schema:

- `file_name`: the path relative to the source folder;
- `position`: the line number within the file;
- `block`: the ID of a group of consecutive lines, the largest unit summarized at once;
- `line_bytes`: the raw line, including its line terminator;
- `size_bytes`: a byte count that sums to the file size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from milepost.sources.directory import list_files, read_lines
from milepost.sources.storage import stage

LINES_PER_BLOCK = 1 << 14


@dataclass(frozen=True)
class Directory:
    """A directory or single file on any file system that the session can read."""

    spark: SparkSession
    path: str
    block_lines: int = LINES_PER_BLOCK

    def file_names(self) -> DataFrame:
        """Return the `file_name` of every file."""
        return list_files(self.spark, self.path).select("file_name")

    def lines(self, only: DataFrame | None = None) -> DataFrame:
        """Read lines from all files, or just those in the `file_name` column of `only`; no other file is opened."""
        names = None if only is None else set(only.toArrow()["file_name"].to_pylist())
        return _assign_blocks(
            read_lines(self.spark, self.path, names), self.block_lines
        )


@dataclass(frozen=True)
class Archive:
    """A folder stored as an unordered Parquet table with one row per line."""

    spark: SparkSession
    path: str
    block_lines: int = LINES_PER_BLOCK

    def file_names(self) -> DataFrame:
        """Return the `file_name` of every file."""
        return self._stored().select("file_name").distinct()

    def lines(self, only: DataFrame | None = None) -> DataFrame:
        """Read lines from all files, or filter once to those in the `file_name` column of `only` and stage the result."""
        lines = self._stored()
        if only is not None:
            # Literal bounds allow predicate pushdown to skip the row groups of other files.
            min_name, max_name = only.agg(
                F.min("file_name"), F.max("file_name")
            ).first()
            lines = stage(
                lines.filter(col("file_name").between(min_name, max_name)).join(
                    only, "file_name", "left_semi"
                )
            )
        return _assign_blocks(
            lines.selectExpr("*", "bigint(length(line_bytes)) AS size_bytes"),
            self.block_lines,
        )

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(
            "file_name string, line_no bigint, line_bytes binary"
        ).parquet(self.path)


def resolve_source(spark: SparkSession, location: str) -> Directory | Archive:
    """Return an `Archive` if the location ends in `.parquet`, otherwise a `Directory`."""
    source_cls = (
        Archive if str(location).rstrip("/").endswith(".parquet") else Directory
    )
    return source_cls(spark, str(location))


def is_csv_file() -> Column:
    """Return a predicate on `file_name` that matches input files: top-level `.csv` files that are not dotfiles."""
    return expr(
        "file_name LIKE '%.csv' AND file_name NOT LIKE '%/%' AND file_name NOT LIKE '.%'"
    )


def _assign_blocks(lines: DataFrame, lines_per_block: int) -> DataFrame:
    return lines.selectExpr(
        "file_name",
        "line_no AS position",
        "line_bytes",
        "size_bytes",
        f"line_no DIV {lines_per_block} AS block",
    )
