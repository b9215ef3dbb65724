"""DuckDB reference SQL that parses each archived file as a whole, used to verify the block-based loader."""

from collections.abc import Sequence

from milepost.functions.readers_sql import (
    UTF_8_SEQUENCE,
    encode_latin_1_sql,
    decode_latin_1_sql,
    texts,
)
from milepost.schemas import SOURCE_FILE
from milepost.sources.dialects import LATIN_1, Dialect


def csv_folder_ctes(
    prefix: str, archive: str, dialect: Dialect, columns: Sequence[str]
) -> str:
    """Build the `<prefix>_status`, `_names`, `_records` and `_rows` CTEs over an archive."""
    sep = dialect.separator
    unquoted_pattern = rf'[^"{sep}\n][^{sep}\n]*'
    cell_pattern = rf'(?:"(?:[^"]|"")*"(?:{unquoted_pattern})?|{unquoted_pattern}|)'
    quoted_pattern = '(?s)^"((?:[^"]|"")*)"(.*)$'
    if dialect.encoding == LATIN_1:
        line_expr = decode_latin_1_sql("line_bytes")
        valid_utf8_expr = (
            f"array_to_string(regexp_extract_all(raw_name, '{UTF_8_SEQUENCE}'), '')"
        )
        name_expr = f"decode({encode_latin_1_sql(valid_utf8_expr)})"
    else:
        line_expr = "decode(line_bytes, 'replace')"
        name_expr = "raw_name"
    select_list = ", ".join(
        (
            f"file_name AS {column}"
            if column == SOURCE_FILE
            else f"cells[list_position(names, '{column}')] AS {column}"
        )
        for column in columns
    )
    return rf"""
{prefix}_content AS MATERIALIZED (
    SELECT file_name, string_agg({line_expr}, '' ORDER BY line_no) AS content,
           sum(octet_length(line_bytes))::BIGINT AS size_bytes
    FROM {archive} GROUP BY file_name
),
{prefix}_cells AS MATERIALIZED (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS record_no,
           list_transform(regexp_extract_all('{sep}' || record, '{sep}({cell_pattern})', 1), lambda cell:
               CASE WHEN starts_with(cell, '"')
                    THEN replace(regexp_extract(cell, '{quoted_pattern}', 1), '""', '"')
                         || regexp_extract(cell, '{quoted_pattern}', 2)
                    ELSE cell END) AS cells
    FROM (SELECT file_name, generate_subscripts(found, 1) AS line_no,
                 regexp_replace(unnest(found), '\r?\n$', '') AS record
          FROM (SELECT file_name, regexp_extract_all(content, '{cell_pattern}(?:{sep}{cell_pattern})*(?:\n|$)') AS found
                FROM {prefix}_content))
    WHERE NOT regexp_full_match(record, ' *')
),
{prefix}_status AS MATERIALIZED (
    SELECT file_name,
           CASE WHEN NOT regexp_full_match(file_name, '[^./][^/]*\.csv') THEN 'ignored'
                WHEN NOT regexp_full_match(content, '{cell_pattern}(?:[{sep}\n]{cell_pattern})*') THEN 'open_quote'
                WHEN header IS NULL THEN 'no_header'
                WHEN widest > len(header) THEN 'extra_cells'
                ELSE 'loaded' END AS status,
           CASE WHEN status = 'loaded' THEN records ELSE 0 END AS rows_loaded, size_bytes, header
    FROM {prefix}_content
    LEFT JOIN (SELECT file_name, arg_min(cells, record_no) AS header, max(len(cells)) AS widest,
                      max(record_no) AS records
               FROM {prefix}_cells GROUP BY file_name) USING (file_name)
),
{prefix}_names AS MATERIALIZED (
    SELECT file_name, cell_no, raw_name,
           CASE WHEN cell_no = min(cell_no) OVER (PARTITION BY file_name, name) THEN nullif(name, '') END
               AS column_name
    FROM (SELECT *, CASE WHEN raw_name ILIKE 'unnamed%' THEN '' ELSE trim(regexp_replace(regexp_replace(
                        lower(strip_accents({name_expr})), '[^a-z0-9_ ]', '', 'g'), '[_ ]+', '_', 'g'), '_')
                    END AS name
          FROM (SELECT file_name, generate_subscripts(header, 1)::INT AS cell_no, unnest(header) AS raw_name
                FROM {prefix}_status WHERE status = 'loaded'))
),
{prefix}_records AS (
    SELECT file_name, record_no, names,
           list_transform(cells, lambda cell:
               CASE WHEN cell NOT IN ({texts(("", *dialect.missing_tokens))}) THEN cell END) AS cells
    FROM {prefix}_cells
    JOIN (SELECT file_name, list(column_name ORDER BY cell_no) AS names FROM {prefix}_names GROUP BY file_name)
        USING (file_name)
    WHERE record_no > 0
),
{prefix}_rows AS MATERIALIZED (SELECT record_no, {select_list} FROM {prefix}_records)"""
