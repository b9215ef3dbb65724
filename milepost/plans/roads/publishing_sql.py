"""DuckDB reference SQL for the publishing jobs."""

from milepost.functions.readers_sql import rounded_percent_sql
from milepost.plans.roads.shared_sql import (
    RAW_FEED_CTES,
    ENRICHED_COLUMNS,
    NULL_SAFE_JOIN_CONDITION,
    is_non_blank,
    prepared_feed_ctes,
)
from milepost.schemas import ACCIDENTS, SURVEYS, Feed

_WITH_PREPARED_FEEDS = (
    f"WITH {RAW_FEED_CTES}, {prepared_feed_ctes('accidents_rows', 'surveys_rows')}"
)


def _feed_counts_sql(prefix: str, feed: Feed, prepared_cte: str) -> str:
    file_count_sql = f"SELECT count(*) FROM {feed.name}_status"
    row_count_sql = f"SELECT count(*) FROM {feed.name}_rows"
    return f"""
        ({file_count_sql} WHERE status != 'ignored') AS {prefix}_csv_files,
        ({file_count_sql} WHERE status NOT IN ('ignored', 'loaded')) AS {prefix}_skipped_files,
        ({row_count_sql}) AS {prefix}_rows_read,
        ({row_count_sql} WHERE NOT {is_non_blank(feed)}) AS {prefix}_blank_rows,
        ({row_count_sql} WHERE {is_non_blank(feed)}) - (SELECT count(*) FROM {prepared_cte}) AS {prefix}_repeated_rows,
        (SELECT count(*) FROM {prepared_cte}) AS {prefix}_rows_kept"""


ENRICHED_ACCIDENT_FILES = f"{_WITH_PREPARED_FEEDS} SELECT {ENRICHED_COLUMNS} FROM a LEFT JOIN s ON {NULL_SAFE_JOIN_CONDITION}"

RUN_COUNTS = f"""{_WITH_PREPARED_FEEDS}
SELECT {_feed_counts_sql("accident", ACCIDENTS, "a")}, {_feed_counts_sql("survey", SURVEYS, "s")},
       joined_rows, matched_rows, {rounded_percent_sql("matched_rows", "joined_rows")} AS match_rate_pct
FROM (SELECT count(*) AS joined_rows, count(s.data) AS matched_rows FROM a LEFT JOIN s ON {NULL_SAFE_JOIN_CONDITION})"""

PREPARED_ACCIDENT_FILES = f"{_WITH_PREPARED_FEEDS} SELECT * FROM a"

PREPARED_SURVEY_FILES = f"{_WITH_PREPARED_FEEDS} SELECT * FROM s"

EXPORTED_SURVEYS = f"SELECT nullif(COLUMNS(*), '') FROM (SELECT {', '.join(SURVEYS.columns)} FROM road_surveys)"
