"""DuckDB reference SQL for the cleaning queries."""

from collections.abc import Callable

from milepost.functions.readers_sql import parse_coordinate_sql, date, trim_sql
from milepost.plans.roads.shared_sql import cleaned_subquery, is_non_blank
from milepost.schemas import ACCIDENTS, FEEDS, SURVEYS, Feed


def union_table_reports(report: Callable[[Feed], str]) -> str:
    """Build SQL that unions `report` over both loaded tables, with the table name in a `source` column."""
    return " UNION ALL ".join(
        f"SELECT '{feed.table}' AS source, * FROM ({report(feed)})" for feed in FEEDS
    )


PROJECTED_ACCIDENTS = f"SELECT {', '.join(ACCIDENTS.columns)} FROM accidents"

PROJECTED_SURVEYS = f"SELECT {', '.join(SURVEYS.columns)} FROM road_surveys"

NON_BLANK_SURVEYS = f"{PROJECTED_SURVEYS} WHERE {is_non_blank(SURVEYS)}"

DISTINCT_SURVEYS = f"SELECT DISTINCT * FROM ({PROJECTED_SURVEYS})"

CLEANED_ACCIDENTS = f"SELECT * FROM {cleaned_subquery(ACCIDENTS)}"

CLEANED_SURVEYS = f"SELECT * FROM {cleaned_subquery(SURVEYS)}"

CLEANING_COUNTS = union_table_reports(lambda feed: f"""
    SELECT rows_in, blank_rows, rows_in - blank_rows - rows_kept AS repeated_rows, rows_kept
    FROM (SELECT count(*) AS rows_in, count(*) FILTER (NOT {is_non_blank(feed)}) AS blank_rows,
                 (SELECT count(*) FROM {cleaned_subquery(feed)}) AS rows_kept
          FROM {feed.table})""")

RAW_AND_PARSED_KEYS = union_table_reports(lambda feed: f"""
    SELECT *, {date("raw_date")} AS key_date, {parse_coordinate_sql("raw_latitude")} AS latitude,
           {parse_coordinate_sql("raw_longitude")} AS longitude
    FROM (SELECT {feed.date} AS raw_date, latitude AS raw_latitude, longitude AS raw_longitude
          FROM {feed.table})""")

COERCED_SURVEY_KEYS = f"""
SELECT * REPLACE (CASE WHEN NOT contains(data, '/') THEN {date("data")} END AS data,
                  CASE WHEN NOT contains(latitude, ',') THEN {parse_coordinate_sql("latitude")} END AS latitude,
                  CASE WHEN NOT contains(longitude, ',') THEN {parse_coordinate_sql("longitude")} END AS longitude)
FROM ({PROJECTED_SURVEYS})"""

DATE_FORMAT_VARIANTS = union_table_reports(
    lambda feed: rf"""
    SELECT raw_date,
           CASE WHEN part.mark = part.again AND y > 0 AND h < 24 AND mi < 60 AND sec < 60
                THEN try(make_timestamp(y, m, d, h, mi, sec)) END AS parsed,
           row_count
    FROM (SELECT *,
                 try_cast(CASE WHEN len(part.head) = 4 AND len(part.tail) <= 2 THEN part.head
                               WHEN len(part.head) <= 2 AND len(part.tail) = 4 THEN part.tail
                               WHEN len(part.head) <= 2 AND len(part.tail) = 2 THEN '20' || part.tail
                          END AS INT) AS y,
                 try_cast(part.middle AS INT) AS m,
                 try_cast(CASE WHEN len(part.head) = 4 THEN part.tail ELSE part.head END AS INT) AS d,
                 ('0' || part.h)::INT AS h, ('0' || part.mi)::INT AS mi, ('0' || part.sec)::INT AS sec
          FROM (SELECT {feed.date} AS raw_date, count(*) AS row_count, regexp_extract(
                           {trim_sql(feed.date)},
                           '^(\d+)([-/.])(\d\d?)([-/.])(\d+)(?:[ T](\d\d?):(\d\d)(?::(\d\d))?)?$',
                           ['head', 'mark', 'middle', 'again', 'tail', 'h', 'mi', 'sec']) AS part
                FROM {feed.table} WHERE {feed.date} IS NOT NULL GROUP BY {feed.date}))"""
)
