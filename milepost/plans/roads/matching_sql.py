"""DuckDB reference SQL for the enrichment of the loaded tables and its match reports."""

from milepost.functions.readers_sql import (
    parse_coordinate_sql,
    date,
    parse_number_sql,
    rounded_percent_sql,
)
from milepost.plans.roads.shared_sql import (
    ENRICHED_COLUMNS,
    PREPARED_FEED_CTES,
    KEY_JOIN_CONDITION,
    NULL_SAFE_JOIN_CONDITION,
    PLACE_JOIN_CONDITION,
    cleaned_subquery,
)
from milepost.schemas import ACCIDENTS, SURVEYS, Feed

_MATCH_RATE = f"{rounded_percent_sql('matched_rows', 'joined_rows')} AS match_rate_pct"


def _rounded_keys(feed: Feed) -> str:
    return f"""MATERIALIZED (
        SELECT decimals, {date(feed.date)} AS day,
               round_even(({parse_number_sql("latitude")}) * pow(10, decimals), 0) AS y,
               round_even(({parse_number_sql("longitude")}) * pow(10, decimals), 0) AS x
        FROM (SELECT *, unnest([2, 3, 4, 5]) AS decimals FROM {cleaned_subquery(feed)})
        WHERE day IS NOT NULL AND ({parse_coordinate_sql("latitude")}) IS NOT NULL
              AND ({parse_coordinate_sql("longitude")}) IS NOT NULL)"""


ENRICHED_ACCIDENTS = f"WITH {PREPARED_FEED_CTES} SELECT {ENRICHED_COLUMNS} FROM a LEFT JOIN s ON {NULL_SAFE_JOIN_CONDITION}"

ENRICHED_ON_COMPLETE_KEYS = f"""
WITH {PREPARED_FEED_CTES} SELECT {ENRICHED_COLUMNS} FROM a LEFT JOIN s ON {KEY_JOIN_CONDITION}"""

MATCH_RATE = f"""
WITH {PREPARED_FEED_CTES}
SELECT (SELECT count(*) FROM a) AS accident_rows, count(*) AS joined_rows, count(s.data) AS matched_rows,
       {_MATCH_RATE}
FROM a LEFT JOIN s ON {NULL_SAFE_JOIN_CONDITION}"""

MATCH_RATE_BY_STATE_MONTH = f"""
WITH {PREPARED_FEED_CTES}
SELECT a.uf, date_trunc('month', data_inversa)::DATE AS month_start, count(DISTINCT row_id) AS accident_rows,
       count(*) AS joined_rows, count(s.data) AS matched_rows,
       count(DISTINCT row_id) FILTER (s.data IS NOT NULL) AS matched_accident_rows, {_MATCH_RATE}
FROM (SELECT *, row_number() OVER () AS row_id FROM a) AS a LEFT JOIN s ON {NULL_SAFE_JOIN_CONDITION}
GROUP BY a.uf, month_start"""

MATCH_RATE_BY_PRECISION = f"""
WITH a AS {_rounded_keys(ACCIDENTS)}, s AS {_rounded_keys(SURVEYS)}
SELECT decimals, count(day) AS accident_rows, count(found) AS matched_accident_rows,
       100e0 * matched_accident_rows / nullif(accident_rows, 0) AS matched_pct
FROM (SELECT unnest([2, 3, 4, 5]) AS decimals)
LEFT JOIN a USING (decimals)
LEFT JOIN (SELECT DISTINCT *, true AS found FROM s) USING (decimals, day, y, x)
GROUP BY decimals"""

UNMATCHED_ACCIDENTS = f"""
WITH {PREPARED_FEED_CTES},
unmatched AS (SELECT DISTINCT id, data_inversa, latitude, longitude FROM a ANTI JOIN s ON {NULL_SAFE_JOIN_CONDITION})
SELECT a.*,
       CASE WHEN data_inversa IS NULL OR a.latitude IS NULL OR a.longitude IS NULL THEN 'incomplete_key'
            WHEN s.data IS NOT NULL THEN 'other_day' ELSE 'place_not_surveyed' END AS reason,
       s.data AS nearest_survey_date, (s.data - data_inversa)::INT AS days_apart
FROM unmatched AS a
LEFT JOIN (SELECT *, true AS dated FROM s WHERE data IS NOT NULL) AS s
    ON {PLACE_JOIN_CONDITION} AND (data_inversa IS NOT NULL) = dated
QUALIFY 1 = row_number() OVER (
    PARTITION BY id, data_inversa, a.latitude, a.longitude ORDER BY abs(s.data - data_inversa), s.data)"""

UNMATCHED_SURVEYS = f"WITH {PREPARED_FEED_CTES} SELECT * FROM s ANTI JOIN a ON {NULL_SAFE_JOIN_CONDITION}"

FANOUT_KEYS = f"""
WITH {PREPARED_FEED_CTES}
SELECT a.latitude, a.longitude, data_inversa AS key_date, accident_rows, survey_rows, survey_files,
       accident_rows * (survey_rows - 1) AS extra_rows
FROM (SELECT latitude, longitude, data_inversa, count(*) AS accident_rows FROM a GROUP BY ALL) AS a
JOIN (SELECT latitude, longitude, data, count(*) AS survey_rows, count(DISTINCT arquivo_origem) AS survey_files
      FROM s GROUP BY ALL) AS s ON {NULL_SAFE_JOIN_CONDITION}
WHERE survey_rows > 1"""
