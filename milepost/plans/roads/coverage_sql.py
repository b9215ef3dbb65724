"""Brute-force DuckDB reference SQL for the coverage queries."""

from milepost.functions.readers_sql import parse_number_sql
from milepost.plans.roads.shared_sql import TYPED_FEED_CTES


def _highway_number_sql(column: str) -> str:
    return f"regexp_replace(nullif(regexp_extract({column}, '[0-9]+'), ''), '^0+([0-9])', '\\1')"


_COVERAGE_CTES = f"""{TYPED_FEED_CTES},
sightings AS MATERIALIZED (
    SELECT id, uf, {_highway_number_sql("br")} AS highway, data_inversa AS day, {parse_number_sql("km")} AS marker
    FROM a WHERE id IS NOT NULL AND day IS NOT NULL
),
readings AS MATERIALIZED (
    SELECT uf, highway, day, least(one_end, other_end) AS km_from, greatest(one_end, other_end) AS km_to, reading
    FROM (SELECT uf, {_highway_number_sql("rodovia")} AS highway, data AS day, {parse_number_sql("km_inicial")} AS one_end,
                 {parse_number_sql("km_final")} AS other_end, {parse_number_sql("icm")} AS reading FROM s)
    WHERE uf IS NOT NULL AND highway IS NOT NULL AND day IS NOT NULL AND one_end != other_end
)"""

COVERAGE_GAPS = f"""
WITH {_COVERAGE_CTES},
years AS (
    SELECT uf, highway, year(day)::INT AS gap_year FROM readings
    UNION SELECT uf, highway, year(day)::INT FROM sightings
),
starts AS (
    SELECT uf, highway, year(day)::INT AS gap_year, km_to AS km_from FROM readings
    UNION SELECT uf, highway, gap_year, min(km_from) FROM years JOIN readings USING (uf, highway) GROUP BY ALL
),
gaps AS MATERIALIZED (
    SELECT uf, highway, gap_year, g.km_from,
           coalesce(min(r.km_from) FILTER (year(day) = gap_year AND r.km_to > g.km_from), max(r.km_to)) AS km_to
    FROM starts AS g JOIN readings AS r USING (uf, highway) GROUP BY uf, highway, gap_year, g.km_from
)
SELECT uf, highway, gap_year, km_from, km_to,
       count(DISTINCT id) FILTER (year(day) = gap_year AND marker >= km_from AND marker < km_to) AS accidents
FROM gaps LEFT JOIN sightings USING (uf, highway)
WHERE km_from < km_to GROUP BY uf, highway, gap_year, km_from, km_to"""

ACCIDENT_RATES = f"""
WITH {_COVERAGE_CTES},
periods AS MATERIALIZED (
    SELECT uf, highway, km_from, km_to, day AS since, (max(reading) - fmod(max(reading), 10))::INT AS icm_band,
           lead(day) OVER (PARTITION BY uf, highway, km_from, km_to ORDER BY day) AS until
    FROM readings WHERE reading BETWEEN 0 AND 100
    GROUP BY uf, highway, km_from, km_to, day QUALIFY until IS NOT NULL
),
counted AS (
    SELECT icm_band, (km_to - km_from) * (until - since) / 365.25 AS exposure,
           count(DISTINCT id) FILTER (day >= since AND day < until AND marker >= km_from AND marker < km_to) AS ids
    FROM periods LEFT JOIN sightings USING (uf, highway) GROUP BY uf, highway, km_from, km_to, since, until, icm_band
)
SELECT icm_band, count(*) AS periods, sum(exposure) AS km_years, sum(ids)::BIGINT AS accidents,
       sum(ids) / sum(exposure) AS rate
FROM counted GROUP BY icm_band"""
