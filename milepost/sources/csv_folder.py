"""Load a folder of CSV files, handling schema drift and skipping malformed files.

`spark.read.csv` maps all files to one header by position and keeps the valid rows of a malformed file. This loader
first validates each file and reads its header, then joins the rows to that metadata to resolve columns by name.
The query plan is the same for any number of files and layouts.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    collect_set,
    explode,
    expr,
    lit,
    when,
)

from milepost.functions import cells
from milepost.functions.names import column_names
from milepost.functions.quoting import identifier, sql_literal_list
from milepost.schemas import SOURCE_FILE
from milepost.sources.dialects import ROAD_DIALECT, Dialect
from milepost.sources.lines import Archive, Directory, is_csv_file, resolve_source
from milepost.sources.records import (
    BLOCK_KEY,
    LINE_KEY,
    MEASURES,
    clear_title_lines,
    find_multiline_record_lines,
    decode_lines,
    aggregate_record_measures,
    recompute_block_measures,
    stitch_records,
    summarize_blocks,
)
from milepost.sources.storage import checkpoint, checkpoint_with_metrics

log = logging.getLogger(__name__)

# A file, block or line metadata row takes a few hundred bytes, so this caps broadcasts at about 100 MB.
MAX_BROADCAST_ROWS = 400_000
FILE_REPORT = ("file_name", "status", "rows_loaded", "size_bytes")


@dataclass(frozen=True)
class CsvFolder:
    """A folder of CSV files with per-file validation results.

    `files` has one row per file: the `FILE_REPORT` columns, its raw `header` cells and the column `names`
    derived from them. `status` is `loaded`, `ignored` (not a CSV input, based on its name), or the validation
    error that caused the whole file to be skipped: `open_quote`, `no_header` or `extra_cells`.

    `texts` holds the single-line records and, for loaded files, the reassembled multiline records.
    `blocks` lists the blocks in which those records start.
    """

    dialect: Dialect
    files: DataFrame
    texts: DataFrame
    blocks: DataFrame
    csv_files: int
    loaded_files: int

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, dialect: Dialect = ROAD_DIALECT
    ) -> "CsvFolder":
        """Validate the files in a directory or archive. If none are loadable, warn and return a folder with no rows."""
        folder = cls.scan(resolve_source(spark, location), dialect)
        log.info(
            "%s: %d CSV files, %d skipped",
            location,
            folder.csv_files,
            folder.skipped_files,
        )
        if not folder.loaded_files:
            log.warning("%s holds no loadable CSV file", location)
        return folder

    @classmethod
    def scan(
        cls,
        source: Directory | Archive,
        dialect: Dialect = ROAD_DIALECT,
        only: DataFrame | None = None,
    ) -> "CsvFolder":
        """Validate all files in a source, or just those in the `file_name` column of `only`."""
        lines = clear_title_lines(source.lines(only), dialect)
        blocks, metrics = checkpoint_with_metrics(
            summarize_blocks(lines, dialect),
            n_broken=expr(
                "sum(aggregate(spans, 0L, (total, span) -> total + span.last - span.first + 1))"
            ),
        )
        texts = decode_lines(lines, dialect).select(*BLOCK_KEY, "position", "text")
        if not metrics["n_broken"]:
            files, counts = _resolve_column_names(
                _validate_files(blocks, dialect), dialect
            )
            return cls(
                dialect,
                files,
                texts,
                blocks.select(BLOCK_KEY),
                counts["csv_files"],
                counts["loaded_files"],
            )

        multiline_lines = _broadcast_if_small(
            find_multiline_record_lines(blocks), metrics["n_broken"]
        )
        multiline_blocks = _broadcast_if_small(
            blocks.filter("size(spans) > 0").select(BLOCK_KEY), metrics["n_broken"]
        )
        fragments = checkpoint(
            recompute_block_measures(
                lines.join(multiline_blocks, BLOCK_KEY), multiline_lines, dialect
            )
        )
        block_stats = blocks.withColumns(
            {name: expr(f"IF(size(spans) = 0, {name}, NULL)") for name in MEASURES}
        )
        validated = _validate_files(
            block_stats.unionByName(
                aggregate_record_measures(fragments), allowMissingColumns=True
            ),
            dialect,
        )
        files, counts = _resolve_column_names(validated, dialect)

        # Reassemble records after validation, and only for loaded files: an unmatched quote may span most of a malformed file.
        loaded = _broadcast_if_small(
            files.filter("status = 'loaded'").select("file_name"),
            counts["loaded_files"],
        )
        multiline_records = stitch_records(fragments.join(loaded, "file_name"), dialect)
        if counts["broken_headers"]:
            headers = validated.join(
                multiline_records.selectExpr(*LINE_KEY, "text AS whole"),
                LINE_KEY,
                "left",
            )
            files, counts = _resolve_column_names(
                headers.withColumn("text", coalesce("text", "whole")), dialect
            )
        texts = texts.join(multiline_lines, LINE_KEY, "left_anti").unionByName(
            multiline_records
        )
        return cls(
            dialect,
            files,
            texts,
            blocks.select(BLOCK_KEY),
            counts["csv_files"],
            counts["loaded_files"],
        )

    @property
    def skipped_files(self) -> int:
        """The number of malformed CSV files."""
        return self.csv_files - self.loaded_files

    @property
    def loaded(self) -> DataFrame:
        """The rows of `files` that passed validation."""
        return self.files.filter("status = 'loaded'")

    def records(self, *metadata_exprs: str) -> DataFrame:
        """Return the non-header records of loadable files: `file_name`, `position` and unquoted `cells`.

        `metadata_exprs` are SQL expressions over `files` whose values are added to each record.
        """
        files = self.loaded.selectExpr("file_name", "data_start", *metadata_exprs)
        if self.loaded_files <= MAX_BROADCAST_ROWS:
            texts = self.texts.join(broadcast(files), "file_name")
        else:
            # Join on the block key to avoid skew from very large files.
            blocks = files.hint("merge").join(self.blocks, "file_name")
            texts = self.texts.join(blocks.hint("shuffle_hash"), BLOCK_KEY)
        records = texts.filter("position >= data_start").filter(cells.is_record("text"))
        # The explode blocks predicate pushdown, which would repeat the split for every downstream filter.
        return records.withColumn(
            "cells", explode(array(cells.split_cells("text", self.dialect.separator)))
        )

    def rows(
        self, columns: Sequence[str] | None = None, *, position: str | None = None
    ) -> DataFrame:
        """Return the records as string columns aligned by name, defaulting to the union of all files' columns.

        Columns missing from a file are null in its rows, and `arquivo_origem` holds the file name. `position`
        names an optional extra column that gives the row order within each file.
        """
        if columns is None:
            columns = [
                *(name for name in self.column_names() if name != SOURCE_FILE),
                SOURCE_FILE,
            ]
        indices_expr = f"transform(array({sql_literal_list(columns)}), name -> int(array_position(names, name)) - 1) AS slots"
        cell_expr = cells.null_if_missing(
            "get(cells, slot)", self.dialect.missing_tokens
        )
        aligned = self.records(indices_expr).selectExpr(
            "*", f"explode(array(transform(slots, slot -> {cell_expr}))) AS aligned"
        )
        column_exprs = {name: f"aligned[{index}]" for index, name in enumerate(columns)}
        if SOURCE_FILE in column_exprs:
            column_exprs[SOURCE_FILE] = "file_name"
        if position:
            column_exprs[position] = "position"
        return aligned.selectExpr(
            *(f"{sql} AS {identifier(name)}" for name, sql in column_exprs.items())
        )

    def column_names(self) -> list[str]:
        """Return the column names found in loadable files, in order of first appearance."""
        header_columns = self.loaded.selectExpr(
            "file_name", "posexplode(names) AS (slot, name)"
        ).dropna()
        first_seen = header_columns.groupBy("name").agg(
            expr("min(struct(file_name, slot)) AS first")
        )
        return [
            row["name"]
            for row in sorted(first_seen.collect(), key=lambda row: row["first"])
        ]

    def missing_columns(self, columns: Sequence[str]) -> list[str]:
        """Return the names in `columns` that are missing from every loadable file."""
        matched = self.loaded.selectExpr(
            f"explode(array_intersect(names, array({sql_literal_list(columns)}))) AS name"
        )
        present = {SOURCE_FILE, *matched.agg(collect_set("name")).first()[0]}
        return [name for name in columns if name not in present]

    def log_files(self) -> None:
        """Log skipped files at WARNING level and loaded files, with their row counts, at INFO level."""
        excluded_statuses = (
            ["ignored"] if log.isEnabledFor(logging.INFO) else ["ignored", "loaded"]
        )
        files = self.files.filter(
            f"status NOT IN ({sql_literal_list(excluded_statuses)})"
        ).selectExpr(*FILE_REPORT)
        for file in files.toLocalIterator(prefetchPartitions=True):
            if file.status == "loaded":
                log.info("loaded %s: %d rows", file.file_name, file.rows_loaded)
            else:
                log.warning("skipped %s: %s", file.file_name, file.status)


def _broadcast_if_small(rows: DataFrame, max_row_count: int) -> DataFrame:
    return rows.hint("broadcast" if max_row_count <= MAX_BROADCAST_ROWS else "merge")


def _validate_files(summaries: DataFrame, dialect: Dialect) -> DataFrame:
    """Aggregate the summaries per file, adding its `status` and its first record's `position` and `text`."""
    header_cell_count = len(dialect.header) or "cell_count"
    status_expr = f"""CASE WHEN open_quote THEN 'open_quote'
                      WHEN {header_cell_count} IS NULL THEN 'no_header'
                      WHEN most_cells > {header_cell_count} THEN 'extra_cells'
                      ELSE 'loaded' END"""
    return (
        summaries.groupBy("file_name")
        .agg(
            expr("sum(size_bytes) AS size_bytes"),
            expr("bool_or(open_quote) AS open_quote"),
            expr("sum(records) AS records"),
            expr("max(most_cells) AS most_cells"),
            expr("min(first_record) AS first_record"),
        )
        .select("*", "first_record.*")
        .withColumn(
            "status", when(is_csv_file(), expr(status_expr)).otherwise("ignored")
        )
    )


def _resolve_column_names(
    validated: DataFrame, dialect: Dialect
) -> tuple[DataFrame, dict]:
    """Resolve each file's column names and return the checkpointed `CsvFolder.files` table with file counts."""
    if dialect.header:
        header = lit(list(dialect.header))
        header_records = 0
    else:
        header = cells.split_cells("text", dialect.separator)
        header_records = 1
    files = (
        validated.withColumn("header", header)
        .withColumn("names", column_names("header", dialect.encoding))
        .selectExpr(
            "file_name",
            "status",
            f"IF(status = 'loaded', records - {header_records}, 0) AS rows_loaded",
            "size_bytes",
            "header",
            "names",
            f"position + {header_records} AS data_start",
        )
    )
    return checkpoint_with_metrics(
        files,
        csv_files=expr("count_if(status != 'ignored')"),
        loaded_files=expr("count_if(status = 'loaded')"),
        broken_headers=expr("count_if(status = 'loaded' AND header IS NULL)"),
    )
