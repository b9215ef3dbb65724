"""DuckDB reference SQL for the accident statistics."""

from milepost.functions.readers_sql import (
    UTF_8_SEQUENCE,
    encode_latin_1_sql,
    parse_number_sql,
)
from milepost.plans.roads.shared_sql import (
    KEY_JOIN_CONDITION,
    PLACE_JOIN_CONDITION,
    TYPED_FEED_CTES,
)

IS_FATAL = f"({parse_number_sql('mortos')}) > 0"
_HAS_PLACE = "latitude IS NOT NULL AND longitude IS NOT NULL"

ACCIDENT_SUMMARIES = f"""
WITH {TYPED_FEED_CTES}
SELECT id, min(data_inversa) AS accident_date, count(DISTINCT id_veiculo) AS vehicles,
       count(DISTINCT pesid) AS people, count(DISTINCT pesid) FILTER ({IS_FATAL}) AS killed,
       count(DISTINCT pesid) FILTER (({parse_number_sql("feridos_graves")}) > 0) AS badly_hurt,
       list_sort(list_distinct(list(causa_acidente))) AS causes, max({parse_number_sql("icm")}) AS max_icm
FROM a LEFT JOIN s ON {KEY_JOIN_CONDITION}
WHERE id IS NOT NULL GROUP BY id"""

SEVERITY_BY_CONDITION = f"""
WITH {TYPED_FEED_CTES}
SELECT CASE WHEN reading BETWEEN 0 AND 100 THEN (reading - fmod(reading, 10))::INT END AS icm_band,
       count(DISTINCT id) AS accidents,
       count(DISTINCT id) FILTER (id IN (SELECT id FROM a WHERE {IS_FATAL})) AS fatal_accidents,
       100e0 * count(DISTINCT id) FILTER (id IN (SELECT id FROM a WHERE {IS_FATAL})) / count(DISTINCT id)
           AS fatal_pct
FROM (SELECT id, {parse_number_sql("icm")} AS reading FROM a JOIN s ON {KEY_JOIN_CONDITION} WHERE id IS NOT NULL)
GROUP BY icm_band"""

TOTALS_BY_HIGHWAY = f"""
WITH {TYPED_FEED_CTES}
SELECT (3 - grouping(uf) - grouping(br) - grouping(accident_year))::INT AS depth, uf, br, accident_year,
       count(DISTINCT id) AS accidents, count(DISTINCT id) FILTER ({IS_FATAL}) AS fatal_accidents
FROM (SELECT *, year(data_inversa)::INT AS accident_year FROM a WHERE id IS NOT NULL)
GROUP BY ROLLUP (uf, br, accident_year) HAVING count(*) > 0"""

TOP_PLACES = f"""
WITH {TYPED_FEED_CTES},
top AS (
    SELECT uf, row_number() OVER (PARTITION BY uf ORDER BY count(DISTINCT id) DESC, latitude, longitude)::INT
               AS place_rank,
           latitude, longitude, count(DISTINCT id) AS accidents
    FROM a WHERE id IS NOT NULL AND {_HAS_PLACE}
    GROUP BY uf, latitude, longitude QUALIFY place_rank <= 10
)
SELECT a.*, count(DISTINCT s.data) AS survey_days, max(s.data) AS last_survey_date
FROM top AS a LEFT JOIN s ON {PLACE_JOIN_CONDITION} GROUP BY ALL"""

EXACT_DISTINCT_COUNTS = f"""
WITH {TYPED_FEED_CTES}
SELECT grouping(uf) = 1 AS is_total, uf, count(*) AS row_count, count(DISTINCT id) AS accidents,
       count(DISTINCT id_veiculo) AS vehicles,
       count(DISTINCT (latitude, longitude)) FILTER ({_HAS_PLACE}) AS places
FROM a GROUP BY ROLLUP (uf)"""

FREQUENT_PLACES = f"""
WITH {TYPED_FEED_CTES}
SELECT latitude, longitude, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM a WHERE {_HAS_PLACE}
GROUP BY latitude, longitude QUALIFY 1000 * estimated_rows >= total_rows"""

FATALITY_BY_CIRCUMSTANCE = f"""
WITH outcomes AS MATERIALIZED (
    SELECT id, coalesce(bool_or({IS_FATAL}), false) AS fatal FROM accidents WHERE id IS NOT NULL GROUP BY id
),
cells AS MATERIALIZED (
    SELECT DISTINCT id, dimension, cell FROM accidents UNPIVOT INCLUDE NULLS (cell FOR dimension IN (
        causa_acidente, tipo_acidente, condicao_metereologica, fase_dia, tipo_pista, tracado_via, tipo_veiculo))
),
texts AS MATERIALIZED (
    SELECT cell, CASE WHEN regexp_full_match(cell, '(?:{UTF_8_SEQUENCE})*') THEN decode({encode_latin_1_sql("cell")})
                      ELSE cell END AS text
    FROM (SELECT DISTINCT cell FROM cells)
),
labelled AS (
    SELECT DISTINCT id, dimension,
           unnest(CASE WHEN dimension = 'tracado_via' AND text != '' THEN split(text, ';') ELSE [text] END) AS label
    FROM cells LEFT JOIN texts USING (cell)
)
SELECT *, fatal_pct / nullif(100e0 * ((SELECT count(*) FROM outcomes WHERE fatal) - fatal_accidents)
                            / nullif((SELECT count(*) FROM outcomes) - accidents, 0), 0) AS relative_risk
FROM (SELECT dimension, label, count(*) AS accidents, count(*) FILTER (fatal) AS fatal_accidents,
             100 * avg(fatal::INT) AS fatal_pct
      FROM labelled JOIN outcomes USING (id) GROUP BY ALL)"""
