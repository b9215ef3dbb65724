"""Find record boundaries in CSV files whose quoted cells may contain line breaks, without a sequential read.

Spark's `multiLine` option reads each file in a single task. This module instead summarises each block of lines
independently by its effect on the quote state, then uses a running total over the summaries to find open quotes.
That identifies the lines belonging to multiline records. Only those lines are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    isnull,
    sort_array,
    struct,
    when,
)

from milepost.functions import cells
from milepost.functions.quoting import sql_literal
from milepost.sources.dialects import Dialect
from milepost.sources.lines import is_csv_file
from milepost.sources.storage import stage

BLOCK_KEY = ["file_name", "block"]
LINE_KEY = ["file_name", "position"]
# Statistics used to validate a file: record count, maximum cells per record, and the first record.
MEASURES = ("records", "most_cells", "first_record")

_BLOCK_WINDOW_SPEC = "PARTITION BY file_name ORDER BY block"


def decode_lines(lines_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Replace each line's bytes with its decoded `text`, without the line ending."""
    return (
        lines_df.withColumn("line_bytes", cells.strip_line_ending("line_bytes"))
        .withColumn("text", cells.decode_bytes("line_bytes", dialect.encoding))
        .drop("line_bytes")
    )


def clear_title_lines(lines_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Blank out the title lines at the top of each file. Costs an extra scan if the dialect has any."""
    if not dialect.title_lines:
        return lines_df
    numbered_df = (
        decode_lines(lines_df, dialect)
        .filter(cells.is_record("text"))
        .selectExpr(
            "file_name",
            "position",
            "row_number() OVER (PARTITION BY file_name ORDER BY position) AS title",
        )
    )
    # Spark applies this limit per task before the shuffle. Staging gives the join accurate size statistics.
    titles_df = stage(numbered_df.filter(f"title <= {dialect.title_lines}"))
    joined_df = lines_df.join(titles_df, ["file_name", "position"], "left")
    return joined_df.withColumn(
        "line_bytes", expr("IF(title IS NULL, line_bytes, X'')")
    ).drop("title")


def summarize_blocks(lines_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Return one row per block with its size, quote state and `MEASURES` (valid only if it has no `spans`).

    - `spans`: the `first` and `last` line, within the block, of each multiline record;
    - `continues`: the first line of the record that is still open at the start of the block;
    - `open_quote`: whether the file ends inside quotes. Such a file is malformed and gets no spans.
    """
    text_df = decode_lines(lines_df, dialect).withColumn(
        "text", when(is_csv_file(), col("text")).otherwise("")
    )
    stays_open = cells.stays_inside_quotes("text", dialect.separator, "cell_count")
    flagged_df = _with_cell_count(text_df, dialect).withColumns(
        {"opens": isnull("cell_count"), "stays_open": stays_open}
    )
    # A line whose final quote state is independent of its initial state is a reset. Each later opening line toggles it.
    blocks_df = flagged_df.groupBy(BLOCK_KEY).agg(
        expr("sum(size_bytes) AS size_bytes"),
        expr("collect_list(IF(opens, position, NULL)) AS openings"),
        expr("collect_list(IF(stays_open, NULL, position)) AS closings"),
        expr("max(IF(opens = stays_open, position, NULL)) AS last_reset"),
        expr("min(position) AS first_line"),
        expr("max(position) AS last_line"),
        *_line_measures(),
    )
    return _find_multiline_spans(_propagate_quote_state(blocks_df))


def find_multiline_record_lines(blocks_df: DataFrame) -> DataFrame:
    """Explode spans into one row per line, with `file_name`, `position` and `record` (the record's first line)."""
    return blocks_df.selectExpr(
        "file_name", "continues", "posexplode(spans) AS (ordinal, span)"
    ).selectExpr(
        "file_name",
        "IF(ordinal = 0, coalesce(continues, span.first), span.first) AS record",
        "IF(span.closed, span.last, NULL) AS record_end",
        "explode(sequence(span.first, span.last)) AS position",
    )


def recompute_block_measures(
    lines_df: DataFrame, multiline_df: DataFrame, dialect: Dialect
) -> DataFrame:
    """Return each line in `multiline_df` with its `record` and cell count, plus per-block `MEASURES` for the rest."""
    joined_df = decode_lines(
        lines_df.withColumn("piece", col("line_bytes")), dialect
    ).join(multiline_df, LINE_KEY, "left")
    # Balance the quotes at both ends of each line so its cells can be counted independently.
    balanced_sql = """IF(position > record, '"', '') || text || IF(record IS NULL OR position = record_end, '', '"')"""
    return (
        _with_cell_count(joined_df.withColumn("text", expr(balanced_sql)), dialect)
        .groupBy(
            *BLOCK_KEY,
            "record",
            expr("IF(record IS NULL, NULL, position) AS piece_position"),
        )
        .agg(*_line_measures(), expr("first(IF(record IS NULL, NULL, piece)) AS piece"))
    )


def aggregate_record_measures(remeasured: DataFrame) -> DataFrame:
    """Return the `MEASURES` of recomputed blocks, summing each multiline record's cells without collecting its text."""
    cell_count_sql = "int(least(sum(most_cells - 1) + 1, 2147483647))"
    record_sql = (
        "struct(record AS position, most_cells AS cell_count, string(NULL) AS text)"
    )
    multiline_df = (
        remeasured.filter("record IS NOT NULL")
        .groupBy("file_name", "record")
        .agg(expr(f"{cell_count_sql} AS most_cells"))
        .selectExpr(
            "file_name", "most_cells", "1L AS records", f"{record_sql} AS first_record"
        )
    )
    return (
        remeasured.filter("record IS NULL")
        .select("file_name", *MEASURES)
        .unionByName(multiline_df)
    )


def stitch_records(remeasured: DataFrame, dialect: Dialect) -> DataFrame:
    """Reassemble multiline records, returning the `file_name`, `block`, `position` and `text` of each."""
    line_struct = struct(
        "piece_position", cells.decode_bytes("piece", dialect.encoding).alias("text")
    )
    return (
        remeasured.filter("record IS NOT NULL")
        .groupBy("file_name", col("record").alias("position"))
        .agg(
            F.min("block").alias("block"),
            sort_array(collect_list(line_struct)).alias("lines"),
        )
        .selectExpr(
            *BLOCK_KEY, "position", "binary(array_join(lines.text, '')) AS text"
        )
        .withColumn("text", cells.strip_line_ending("text").cast("string"))
    )


def _with_cell_count(text_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Add `cell_count`, which is null for a line that leaves a quoted cell open."""
    return text_df.withColumn(
        "cell_count", cells.count_cells("text", dialect.separator)
    )


def _line_measures() -> list[Column]:
    is_record = cells.is_record("text")
    return [
        count_if(is_record).alias("records"),
        F.max("cell_count").alias("most_cells"),
        F.min(when(is_record, struct("position", "cell_count", "text"))).alias(
            "first_record"
        ),
    ]


def _propagate_quote_state(blocks_df: DataFrame) -> DataFrame:
    """Propagate the quote state through each file. The windows run over one small row per block, never over lines."""
    file_window = (
        f"{_BLOCK_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    flips_before_reset_sql = (
        f"max(IF(last_reset IS NULL, 0, all_flips - flips)) OVER ({_BLOCK_WINDOW_SPEC})"
    )
    return (
        blocks_df.withColumn(
            "closings",
            expr("IF(size(openings) = 0, slice(sort_array(closings), 1, 1), closings)"),
        )
        .selectExpr(
            "*",
            "size(filter(openings, line -> last_reset IS NULL OR line >= last_reset)) AS flips",
        )
        .selectExpr("*", f"sum(flips) OVER ({_BLOCK_WINDOW_SPEC}) AS all_flips")
        .selectExpr("*", f"(all_flips - {flips_before_reset_sql}) % 2 = 1 AS ends_open")
        .selectExpr(
            "*",
            f"lag(ends_open, 1, false) OVER ({_BLOCK_WINDOW_SPEC}) AS starts_open",
            f"last(ends_open) OVER ({file_window}) AS open_quote",
        )
    )


def _find_multiline_spans(blocks_df: DataFrame) -> DataFrame:
    """Pair each opening line with the next closing line, treating opening lines in between as plain text.

    The block's events are serialised in order, `(7;` for line 7 opening and `)9;` for line 9 closing, so a single
    regex can pair them in linear time. A line can be both, in which case it does not close the span it opens.
    """
    events_sql = """sort_array(
        transform(IF(starts_open, array(first_line - 1), array()) || openings, line -> struct(line, '(' AS sign))
        || transform(closings, line -> struct(line, ')' AS sign)))"""
    serialized_sql = f"array_join(transform({events_sql}, event -> event.sign || event.line || ';'), '')"
    pair_regex = sql_literal(r"\((\d+);(?:\)\1;)?+[^)]*+(?:\)(\d+);)?")
    span_sql = f"""struct(
        greatest(bigint(regexp_extract(pair, {pair_regex}, 1)), first_line) AS first,
        coalesce(try_cast(regexp_extract(pair, {pair_regex}, 2) AS BIGINT), last_line) AS last,
        regexp_extract(pair, {pair_regex}, 2) != '' AS closed)"""
    last_span_start_sql = (
        "IF(size(spans) > int(starts_open), element_at(spans, -1).first, NULL)"
    )
    preceding_window = (
        f"{_BLOCK_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return (
        blocks_df.selectExpr(
            "*",
            f"regexp_extract_all(IF(open_quote, '', {serialized_sql}), {pair_regex}, 0) AS pairs",
        )
        .selectExpr("*", f"transform(pairs, pair -> {span_sql}) AS spans")
        .selectExpr(
            *BLOCK_KEY,
            *MEASURES,
            "size_bytes",
            "open_quote",
            "spans",
            f"IF(starts_open, max({last_span_start_sql}) OVER ({preceding_window}), NULL) AS continues",
        )
    )
