"""DuckDB reference SQL for the input folder reports."""

from collections.abc import Callable

from milepost.functions.readers_sql import parse_number_sql, texts, trim_sql
from milepost.plans.roads.shared_sql import (
    RAW_FEED_CTES,
    delivered,
    is_non_blank,
    typed_subquery,
)
from milepost.schemas import ACCIDENTS, FEEDS, SURVEYS, Feed


def _union_folder_reports(report: Callable[[Feed], str]) -> str:
    reports = (
        f"SELECT '{feed.name}' AS folder, * FROM ({report(feed)})" for feed in FEEDS
    )
    return f"WITH {RAW_FEED_CTES} {' UNION ALL '.join(reports)}"


SCANNED_ACCIDENT_FILES = (
    f"WITH {delivered(ACCIDENTS)} SELECT * EXCLUDE (record_no) FROM accidents_rows"
)

SCANNED_SURVEY_FILES = (
    f"WITH {delivered(SURVEYS)} SELECT * EXCLUDE (record_no) FROM surveys_rows"
)

FILE_STATUSES = _union_folder_reports(
    lambda feed: f"SELECT * EXCLUDE (header) FROM {feed.name}_status"
)

FILE_TOTALS = _union_folder_reports(
    lambda feed: f"""
    SELECT coalesce(status, 'total') AS status, count(*) AS files, sum(rows_loaded)::BIGINT AS rows_loaded,
           sum(size_bytes)::BIGINT AS size_bytes
    FROM {feed.name}_status AS listed GROUP BY ROLLUP (listed.status) HAVING count(*) > 0"""
)

HEADER_NAMES = _union_folder_reports(
    lambda feed: f"""
    SELECT *, coalesce(column_name IN ({texts(feed.columns)}), false) AS in_schema FROM {feed.name}_names"""
)

SCHEMA_COVERAGE = _union_folder_reports(lambda feed: f"""
    SELECT column_name, list_position([{texts(feed.columns)}], column_name)::INT AS schema_position,
           column_name IN ({texts(feed.key)}) AS is_join_key,
           CASE WHEN column_name = 'arquivo_origem' AND schema_position > 0 THEN loadable ELSE naming END
               AS files_with,
           loadable - files_with AS files_without
    FROM (SELECT column_name, count(file_name) AS naming,
                 (SELECT count(*) FROM {feed.name}_status WHERE status = 'loaded') AS loadable
          FROM {feed.name}_names
          FULL JOIN (SELECT unnest([{texts(feed.columns)}]) AS column_name) USING (column_name)
          WHERE column_name IS NOT NULL GROUP BY column_name)""")

FILE_COLUMN_TYPES = _union_folder_reports(lambda feed: f"""
    SELECT file_name, column_name,
           CASE WHEN count(cell) = 0 THEN 'empty'
                WHEN count(cell) = count(try_cast({trim_sql("cell")} AS BIGINT))
                     FILTER (regexp_full_match({trim_sql("cell")}, '[+-]?[0-9]+')) THEN 'integer'
                WHEN count(cell) = count({parse_number_sql("cell")}) FILTER (NOT contains(cell, ',')) THEN 'float'
                WHEN bool_and(lower({trim_sql("cell")}) IN ('true', 'false')) THEN 'boolean'
                ELSE 'string' END AS inferred_type,
           count(cell) AS filled_cells, count(record_no) - count(cell) AS null_cells
    FROM (SELECT file_name, column_name, record_no, cells[cell_no] AS cell
          FROM {feed.name}_names LEFT JOIN {feed.name}_records USING (file_name)
          WHERE column_name IS NOT NULL)
    GROUP BY file_name, column_name""")

JOIN_KEY_PREVIEW = _union_folder_reports(lambda feed: f"""
    SELECT row_number() OVER (ORDER BY arquivo_origem, record_no)::INT AS row_no, arquivo_origem,
           {feed.date} AS key_date, latitude, longitude
    FROM {typed_subquery(feed, f"(SELECT * FROM {feed.name}_rows WHERE {is_non_blank(feed)})")}
    QUALIFY row_no <= 5""")
