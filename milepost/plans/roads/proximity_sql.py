"""Brute-force DuckDB reference SQL for the proximity queries."""

from milepost.functions.readers_sql import parse_number_sql
from milepost.plans.roads.shared_sql import TYPED_FEED_CTES

_HAS_VALID_COORDINATES = "abs(latitude) <= 90 AND abs(longitude) <= 180"


def _highway_number_sql(column: str) -> str:
    return f"ltrim(nullif(regexp_extract({column}, '[0-9]+'), ''), '0')"


LATEST_SEGMENT_SURVEYS = f"""
WITH {TYPED_FEED_CTES},
cases AS MATERIALIZED (
    SELECT *, row_number() OVER () AS case_no, {_highway_number_sql("br")} AS highway, {parse_number_sql("km")} AS marker
    FROM (SELECT DISTINCT id, uf, br, km, data_inversa FROM a WHERE id IS NOT NULL)
),
readings AS MATERIALIZED (
    SELECT uf, {_highway_number_sql("rodovia")} AS highway, data, {parse_number_sql("km_inicial")} AS one_end,
           {parse_number_sql("km_final")} AS other_end, {parse_number_sql("icm")} AS reading
    FROM s WHERE one_end IS NOT NULL AND other_end IS NOT NULL
),
latest AS (
    SELECT case_no, data, reading
    FROM cases JOIN readings USING (uf, highway)
    WHERE data <= data_inversa AND marker >= least(one_end, other_end) AND marker < greatest(one_end, other_end)
    QUALIFY row_number() OVER (PARTITION BY case_no ORDER BY data DESC, reading DESC NULLS LAST) = 1
)
SELECT id, uf, br, km, data_inversa, data AS survey_date, reading AS icm,
       (data_inversa - data)::INT AS days_since
FROM cases LEFT JOIN latest USING (case_no)"""

NEAREST_SURVEYED_PLACES = f"""
WITH {TYPED_FEED_CTES},
origins AS MATERIALIZED (SELECT DISTINCT latitude, longitude FROM a WHERE {_HAS_VALID_COORDINATES}),
targets AS MATERIALIZED (
    SELECT DISTINCT latitude AS survey_latitude, longitude AS survey_longitude FROM s WHERE {_HAS_VALID_COORDINATES}
),
nearest AS (
    SELECT *, 2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(survey_latitude - latitude) / 2), 2)
                  + cos(radians(latitude)) * cos(radians(survey_latitude))
                  * pow(sin(radians(survey_longitude - longitude) / 2), 2)))) AS distance_m
    FROM origins JOIN targets ON survey_latitude BETWEEN latitude - 0.002 AND latitude + 0.002
    WHERE distance_m <= 200
    QUALIFY 1 = row_number() OVER (
        PARTITION BY latitude, longitude ORDER BY round(distance_m, 3), survey_latitude, survey_longitude)
)
SELECT * FROM origins LEFT JOIN nearest USING (latitude, longitude)"""

BLACK_SPOTS = f"""
WITH RECURSIVE {TYPED_FEED_CTES},
busy AS MATERIALIZED (
    SELECT floor(round(latitude * 1e5) / 1000)::INT AS cell_y,
           floor(round(longitude * 1e5) / 1000)::INT AS cell_x, count(DISTINCT id) AS accidents
    FROM a WHERE {_HAS_VALID_COORDINATES} GROUP BY ALL HAVING count(DISTINCT id) >= 5
),
neighbours AS MATERIALIZED (
    SELECT one.cell_y AS y, one.cell_x AS x, other.cell_y AS next_y, other.cell_x AS next_x
    FROM (SELECT *, cell_y + unnest([-1, 0, 1]) AS near_y FROM busy) AS one
    JOIN busy AS other ON other.cell_y = near_y AND abs(other.cell_x - one.cell_x) <= 1
),
reached AS (
    SELECT cell_y, cell_x, accidents, cell_y AS y, cell_x AS x FROM busy
    UNION
    SELECT cell_y, cell_x, accidents, next_y, next_x FROM reached JOIN neighbours USING (y, x)
)
SELECT cell_y, cell_x, accidents, min(y) AS spot_y, first(x ORDER BY y, x) AS spot_x, count(*) AS spot_cells
FROM reached GROUP BY ALL"""
