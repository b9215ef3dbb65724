"""DuckDB batch queries that compute the expected final results of the streaming and incremental jobs."""

from milepost.functions.readers_sql import parse_number_sql
from milepost.plans.customers.shared_sql import WITH_LOADED_CUSTOMERS, NPS
from milepost.plans.roads.accidents_sql import IS_FATAL
from milepost.plans.roads.shared_sql import (
    ENRICHED_COLUMNS,
    KEY_JOIN_CONDITION,
    NULL_SAFE_JOIN_CONDITION,
    TYPED_FEED_CTES,
    is_non_blank,
    typed_subquery,
)
from milepost.schemas import ACCIDENTS, SURVEYS, Feed


def _build_first_arrivals_sql(feed: Feed) -> str:
    subquery = f"""(SELECT {", ".join(feed.columns)}, min(received_at) AS arrived_at
                FROM {feed.table} WHERE {is_non_blank(feed)} GROUP BY ALL)"""
    return f"MATERIALIZED {typed_subquery(feed, subquery)}"


DAILY_COUNTS = f"""
WITH {TYPED_FEED_CTES}
SELECT data_inversa AS accident_date, uf, count(DISTINCT id) AS accidents,
       count(DISTINCT id) FILTER ({IS_FATAL}) AS fatal_accidents, max(received_at) AS last_received_at
FROM a WHERE id IS NOT NULL AND data_inversa IS NOT NULL GROUP BY ALL"""

TIMELY_MATCHES = f"""
WITH {TYPED_FEED_CTES}
SELECT id, data AS key_date, a.latitude, a.longitude, s.arquivo_origem AS survey_file,
       min(greatest(a.received_at, s.received_at)) AS matched_at
FROM a JOIN s ON {KEY_JOIN_CONDITION}
WHERE id IS NOT NULL AND abs(epoch_us(a.received_at) - epoch_us(s.received_at)) <= 2160 * 3600000000
GROUP BY ALL"""

NET_PROMOTER_SCORES = f"""{WITH_LOADED_CUSTOMERS}
SELECT tipo_conta, usa_app_mobile, count(*) AS customers, count(*) FILTER (satisfacao_geral >= 9) AS promoters,
       count(*) FILTER (satisfacao_geral IN (7, 8)) AS passives,
       count(*) FILTER (satisfacao_geral <= 6) AS detractors, {NPS} AS nps
FROM valid GROUP BY ALL"""

ENRICHED_WITH_ARRIVALS = f"""
WITH a AS {_build_first_arrivals_sql(ACCIDENTS)}, s AS {_build_first_arrivals_sql(SURVEYS)}
SELECT {ENRICHED_COLUMNS}, greatest(a.arrived_at, s.arrived_at) AS updated_at
FROM a LEFT JOIN s ON {NULL_SAFE_JOIN_CONDITION}"""

SEGMENT_CONDITIONS = f"""
WITH {TYPED_FEED_CTES}
SELECT uf, rodovia, least(one_end, other_end) AS km_from, greatest(one_end, other_end) AS km_to, data,
       reading AS icm, received_at
FROM (SELECT *, {parse_number_sql("km_inicial")} AS one_end, {parse_number_sql("km_final")} AS other_end,
             {parse_number_sql("icm")} AS reading FROM s)
WHERE uf IS NOT NULL AND rodovia IS NOT NULL AND data IS NOT NULL
      AND one_end IS NOT NULL AND other_end IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY uf, rodovia, km_from, km_to ORDER BY data DESC, received_at DESC, reading DESC NULLS LAST)"""
