"""DuckDB reference SQL for the data quality reports."""

from milepost.functions.readers_sql import (
    UTF_8_SEQUENCE,
    parse_coordinate_sql,
    date,
    encode_latin_1_sql,
    texts,
)
from milepost.plans.roads.cleaning_sql import union_table_reports
from milepost.plans.roads.shared_sql import (
    cleaned_subquery,
    is_non_blank,
    typed_subquery,
)
from milepost.schemas import ACCIDENTS, SURVEYS


def _unpivot_columns(columns: tuple[str, ...], relation: str) -> str:
    return f"(SELECT unnest([{texts(columns)}]) AS column_name, unnest([{', '.join(columns)}]) AS cell FROM {relation})"


KEY_FAILURES = union_table_reports(lambda feed: f"""
    SELECT column_name, cell AS raw_value,
           CASE WHEN cell IS NULL THEN 'missing'
                WHEN column_name = '{feed.date}' THEN CASE WHEN ({date("cell")}) IS NULL THEN 'unreadable' END
                WHEN ({parse_coordinate_sql("cell")}) IS NULL THEN 'unreadable'
                WHEN abs({parse_coordinate_sql("cell")}) > if(column_name = 'latitude', 90, 180) THEN 'out_of_range'
           END AS problem,
           row_count
    FROM (SELECT *, count(*) AS row_count FROM {_unpivot_columns(feed.key, cleaned_subquery(feed))} GROUP BY ALL)
    WHERE problem IS NOT NULL""")

COLUMN_PROFILES = union_table_reports(lambda feed: f"""
    SELECT column_name, coalesce(max(held) FILTER (cell IS NULL), 0) AS null_count,
           count(cell) AS distinct_count, max(length(cell))::INT AS max_length,
           first(cell ORDER BY held DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
           coalesce(max(held) FILTER (cell IS NOT NULL), 0) AS top_count
    FROM (SELECT unnest([{texts(feed.columns)}]) AS column_name)
    LEFT JOIN (SELECT *, count(*) AS held FROM {_unpivot_columns(feed.columns, feed.table)} GROUP BY ALL)
        USING (column_name)
    GROUP BY column_name""")

ENCODING_REPAIRS = f"""
SELECT column_name, cell AS garbled, decode({encode_latin_1_sql("cell")}) AS repaired, row_count
FROM (SELECT *, count(*) AS row_count FROM {_unpivot_columns(ACCIDENTS.columns, "accidents")}
      WHERE strlen(cell) > length(cell) AND regexp_full_match(cell, '(?:{UTF_8_SEQUENCE})*')
      GROUP BY ALL)"""

CROSS_FILE_DUPLICATES = f"""
SELECT {", ".join(SURVEYS.content)}, count(DISTINCT arquivo_origem) AS file_count, count(*) AS row_count,
       first(arquivo_origem ORDER BY received_at, arquivo_origem) AS first_file
FROM road_surveys WHERE {is_non_blank(SURVEYS)}
GROUP BY ALL HAVING file_count > 1"""

CONFLICTING_ACCIDENTS = f"""
SELECT id, count(DISTINCT data_inversa) AS date_count,
       count(DISTINCT (latitude, longitude)) FILTER (latitude IS NOT NULL AND longitude IS NOT NULL)
           AS place_count,
       min(data_inversa) AS first_date, max(data_inversa) AS last_date,
       count(DISTINCT arquivo_origem) AS file_count
FROM {typed_subquery(ACCIDENTS)} WHERE id IS NOT NULL
GROUP BY id HAVING date_count > 1 OR place_count > 1"""
