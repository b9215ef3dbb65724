"""Read a directory of CSV files, or a single file, as numbered lines using Spark's text reader.

The reader does not expose line positions, so its output is staged once and line numbers are derived from the split
sizes. Staging also gives all later passes the same snapshot. The rest of the module recovers what the reader omits:
empty files, files whose names start with `_`, the byte-order mark (BOM), and whether a file has a trailing newline.
"""

import posixpath
from collections.abc import Collection, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from milepost.sources.storage import (
    checkpoint_with_metrics,
    child_path,
    copy_file,
    glob_literal,
    is_file,
    qualify_path,
    create_scratch_folder,
    stage,
    walk_files,
)

_BYTE_ORDER_MARK = "X'EFBBBF'"
# Each split metadata row takes about 100 bytes.
_MAX_BROADCAST_SPLITS = 1_000_000


def is_csv_name(name: str) -> bool:
    """Return whether a relative path is an input file: a top-level `.csv` file that is not a dotfile."""
    return name.endswith(".csv") and "/" not in name and not name.startswith(".")


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List `file_name` and `size_bytes` for every file under a directory, or for a single file."""
    return _create_file_listing(spark, dict(walk_files(spark, location)))


def read_lines(
    spark: SparkSession, location: str, file_names: Collection[str] | None = None
) -> DataFrame:
    """Read `file_name`, `line_no`, `line_bytes` and `size_bytes`. Empty and non-input files each get one empty line."""
    sizes = {
        name: size
        for name, size in walk_files(spark, location)
        if file_names is None or name in file_names
    }
    input_names = {name for name, size in sizes.items() if size and is_csv_name(name)}
    skipped_files = _create_file_listing(
        spark, {name: size for name, size in sizes.items() if name not in input_names}
    )
    placeholders = skipped_files.selectExpr(
        "file_name", "1L AS line_no", "X'' AS line_bytes", "size_bytes"
    )
    if not input_names:
        return placeholders

    is_single_file = is_file(spark, location)
    path = qualify_path(spark, location)
    folder = posixpath.dirname(path) if is_single_file else path
    hidden_names = {name for name in input_names if name.startswith("_")}
    line_dfs = []
    if input_names - hidden_names:
        patterns = (
            ["*.csv"]
            if file_names is None and not is_single_file
            else sorted(map(glob_literal, input_names - hidden_names))
        )
        line_dfs.append(_read_splits(spark, folder, patterns))
    if hidden_names:
        scratch_folder = qualify_path(spark, create_scratch_folder(spark))
        for name in hidden_names:
            copy_file(
                spark,
                posixpath.join(folder, name),
                child_path(scratch_folder, f"x{name}"),
            )
        line_dfs.append(
            _read_splits(spark, scratch_folder, ["*.csv"]).withColumn(
                "file_name", expr("substr(file_name, 2)")
            )
        )
    lines = stage(reduce(DataFrame.union, line_dfs))
    if bom_candidates := {
        name: sizes[name] for name in input_names if sizes[name] == 3
    }:
        # The reader returns no rows for a file that contains only a BOM.
        bom_only_files = _create_file_listing(spark, bom_candidates).join(
            lines.filter("file_size = 3"), "file_name", "left_anti"
        )
        placeholders = placeholders.union(
            bom_only_files.selectExpr("file_name", "1L", _BYTE_ORDER_MARK, "size_bytes")
        )
    return _add_line_numbers(lines).union(placeholders)


def _create_file_listing(spark: SparkSession, sizes: dict[str, int]) -> DataFrame:
    columns = {
        "file_name": pa.array(sizes, pa.string()),
        "size_bytes": pa.array(sizes.values(), pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))


def _read_splits(
    spark: SparkSession, folder: str, patterns: Sequence[str]
) -> DataFrame:
    """Read the matching files' lines without line feeds. `row` increases within each `split` of a file."""
    lines = spark.read.text(
        [posixpath.join(glob_literal(folder), pattern) for pattern in patterns],
        lineSep="\n",
    )
    # A glob can also match a subfolder, so filter by path depth to exclude its files.
    depth = sum(map(bool, folder.split("/"))) + 1
    return lines.filter(
        f"regexp_count(_metadata.file_path, '[^/]+') = {depth}"
    ).selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_size",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS row",
        "binary(value) AS content",
    )


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Assign line numbers and restore each line's original bytes.

    Compared with the total size of its newline-terminated lines, a file is three bytes longer if it has a BOM and
    one byte shorter if it has no trailing newline.
    """
    file_window = "OVER (PARTITION BY file_name)"
    splits, metrics = checkpoint_with_metrics(
        lines.groupBy("file_name", "file_size", "split")
        .agg(
            expr("min(row) AS first_row"),
            expr("count(*) AS n_lines"),
            expr("sum(length(content) + 1) AS n_bytes"),
        )
        .selectExpr(
            "file_name",
            "split",
            "sum(n_lines) OVER (PARTITION BY file_name ORDER BY split) - n_lines + 1 - first_row AS shift",
            f"sum(n_lines) {file_window} AS last_line",
            f"file_size - sum(n_bytes) {file_window} AS surplus",
        ),
        count=count("*"),
    )
    join_strategy = (
        "broadcast" if metrics["count"] <= _MAX_BROADCAST_SPLITS else "shuffle_hash"
    )
    bom_expr = f"IF(line_no = 1 AND surplus >= 2, {_BYTE_ORDER_MARK}, X'')"
    newline_expr = "IF(line_no = last_line AND surplus IN (-1, 2), X'', X'0A')"
    return (
        lines.join(splits.hint(join_strategy), ["file_name", "split"])
        .selectExpr("*", "row + shift AS line_no")
        .selectExpr(
            "file_name",
            "line_no",
            f"concat({bom_expr}, content, {newline_expr}) AS line_bytes",
        )
        .selectExpr("*", "bigint(length(line_bytes)) AS size_bytes")
    )
