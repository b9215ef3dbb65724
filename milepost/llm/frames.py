"""Shared Spark helpers for the operators: document keys, Arrow UDFs, and joining results back to documents."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost.llm.arrays import mark_run_starts
from milepost.session import temporary_settings
from milepost.sources.storage import stage

# Non-null composite key that identifies a document. Sorting by it orders documents by id.
DOC_KEY = ["doc_order", "doc_hash"]

# Arrow batches are processed in chunks of about this size to keep a task's arrays small and in cache.
CHUNK_BYTES = 1 << 20

_MAX_LONG = 2**63 - 1
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

Columns = Mapping[str, np.ndarray | pa.Array | list]


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Add the `DOC_KEY` columns and give all input columns except `doc_id` and `text` positional aliases."""
    doc_order = coalesce(col("doc_id").cast("long"), lit(_MAX_LONG))
    return docs.toDF(*_get_internal_column_names(docs)).withColumns(
        {"doc_order": doc_order, "doc_hash": xxhash64(doc_order, "text")}
    )


def with_results(
    docs: DataFrame, rows: DataFrame, results: Mapping[str, Column]
) -> DataFrame:
    """Restore the original columns of `docs` and add `results`. `rows` must be derived from `with_doc_key(docs)`."""
    names = [name.lower() if name.lower() in results else name for name in docs.columns]
    columns = [
        results.get(name, col(internal_name))
        for name, internal_name in zip(names, _get_internal_column_names(docs))
    ]
    new_columns = {
        name: column for name, column in results.items() if name not in names
    }
    return rows.select(*columns, *new_columns.values()).toDF(*names, *new_columns)


def annotate(
    docs: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *,
    findings: DataFrame | None = None,
    inputs: Iterable[Column | str] = (),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to chunks of documents, with one result per row.

    Each chunk contains `text` and `inputs`. The inputs may reference columns of `findings`, which must have at most
    one row per `DOC_KEY`.
    """
    _limit_arrow_batch_size(docs.sparkSession)
    keyed_docs = (
        with_doc_key(docs)
        if findings is None
        else with_doc_key(docs).join(findings, DOC_KEY, "left")
    )
    result = apply_arrow_udf(
        compute, schema, valid_utf8_text(), *inputs, chunk_bytes=chunk_bytes
    )
    result_columns = {
        name: col("result")[name] for name in StructType.fromDDL(schema).names
    }
    return with_results(docs, keyed_docs.withColumn("result", result), result_columns)


def apply_arrow_udf(
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *inputs: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `compute` to chunks of `inputs` as an Arrow UDF, returning one struct per input row."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(
            map(pa.RecordBatch.from_struct_array, batches), chunk_bytes
        ):
            yield _to_record_batch(compute(chunk), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each filter or field that uses its result.
    return arrow_udf(process_batches, spark_schema).asNondeterministic()(
        struct(*inputs)
    )


def flat_map_chunks(
    rows: DataFrame,
    partition_func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `partition_func` to the chunks of each partition, producing any number of output rows."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in partition_func(iter_chunks(batches)):
            yield _to_record_batch(columns, arrow_schema)

    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(process_batches, spark_schema)


def hint_shuffle_hash(findings: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with the small `findings` table as the build side, to avoid sorting all texts."""
    return findings.hint("shuffle_hash")


def valid_utf8_text() -> Column:
    """Return `text` with invalid UTF-8 bytes replaced by U+FFFD so that Python can decode it."""
    return make_valid_utf8("text").alias("text")


def settle(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage with skew join optimization and shuffle file cleanup enabled."""
    with temporary_settings(rows.sparkSession, _STEP_SETTINGS):
        return stage(rows)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size to a few chunks, unless the session already configures a limit.

    Each batch of texts is copied several times across the JVM and Python. Spark reads the setting at execution
    time, so it is left set on the session.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 8 * CHUNK_BYTES)


def _get_internal_column_names(docs: DataFrame) -> list[str]:
    names = [name.lower() for name in docs.columns]
    missing = [name for name in ("doc_id", "text") if name not in names]
    if missing:
        raise KeyError(f"the documents lack the columns {missing}")
    required_positions = {names.index("doc_id"), names.index("text")}
    return [
        name if position in required_positions else f"input_{position}"
        for position, name in enumerate(names)
    ]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks at row boundaries. A chunk exceeds `chunk_bytes` by at most its last row."""
    for batch in batches:
        row_bytes = sum(map(_estimate_cell_bytes, batch.columns))
        chunk_starts = np.flatnonzero(
            mark_run_starts((np.cumsum(row_bytes) - row_bytes) // chunk_bytes)
        ).tolist()
        for start, stop in zip(chunk_starts, [*chunk_starts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)


def _estimate_cell_bytes(column: pa.Array) -> np.ndarray:
    if column.type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        return 32 + pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    if pa.types.is_list(column.type):
        return 32 + 8 * pc.list_value_length(column).fill_null(0).to_numpy().astype(
            np.int64
        )
    return np.full(len(column), 8)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )
