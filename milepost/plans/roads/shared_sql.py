"""DuckDB SQL fragments shared by the road queries."""

from milepost.functions.readers_sql import parse_coordinate_sql, date
from milepost.schemas import ACCIDENTS, FEEDS, SOURCE_FILE, SURVEYS, Feed
from milepost.sources.csv_folder_sql import csv_folder_ctes
from milepost.sources.dialects import ROAD_DIALECT


def is_non_blank(feed: Feed) -> str:
    """Build a predicate that is true when at least one content column is not null."""
    return f"coalesce({', '.join(feed.content)}) IS NOT NULL"


def cleaned_subquery(feed: Feed, table: str | None = None) -> str:
    """Build a subquery that selects a feed's distinct non-blank rows."""
    return f"(SELECT DISTINCT {', '.join(feed.columns)} FROM {table or feed.table} WHERE {is_non_blank(feed)})"


def typed_subquery(feed: Feed, relation: str | None = None) -> str:
    """Build a subquery that replaces the join key columns with their parsed values."""
    return f"""(SELECT * REPLACE ({date(feed.date)} AS {feed.date}, {parse_coordinate_sql("latitude")} AS latitude,
                                  {parse_coordinate_sql("longitude")} AS longitude) FROM {relation or feed.table})"""


def prepared_feed_ctes(
    accidents_table: str = ACCIDENTS.table, surveys_table: str = SURVEYS.table
) -> str:
    """Build the CTEs `a` (accidents) and `s` (surveys), both cleaned and with typed join keys."""
    return f"""a AS MATERIALIZED {typed_subquery(ACCIDENTS, cleaned_subquery(ACCIDENTS, accidents_table))},
               s AS MATERIALIZED {typed_subquery(SURVEYS, cleaned_subquery(SURVEYS, surveys_table))}"""


def delivered(feed: Feed) -> str:
    """Build the CTEs that read a feed's archived folder, prefixed with the feed name."""
    return csv_folder_ctes(
        feed.name,
        feed.archive,
        ROAD_DIALECT,
        [*feed.content, *feed.other_columns, SOURCE_FILE],
    )


PREPARED_FEED_CTES = prepared_feed_ctes()
TYPED_FEED_CTES = f"a AS MATERIALIZED {typed_subquery(ACCIDENTS)}, s AS MATERIALIZED {typed_subquery(SURVEYS)}"
RAW_FEED_CTES = ", ".join(map(delivered, FEEDS))

PLACE_JOIN_CONDITION = "a.latitude = s.latitude AND a.longitude = s.longitude"
KEY_JOIN_CONDITION = f"{PLACE_JOIN_CONDITION} AND a.data_inversa = s.data"
NULL_SAFE_JOIN_CONDITION = """a.latitude IS NOT DISTINCT FROM s.latitude AND a.longitude IS NOT DISTINCT FROM s.longitude
              AND a.data_inversa IS NOT DISTINCT FROM s.data"""
ENRICHED_COLUMNS = f"""{", ".join(f"a.{name}" for name in ACCIDENTS.columns)},
    s.uf AS uf_dnit, s.rodovia, s.km_inicial, s.km_final, s.extensao_km, s.data, s.icmnp, s.arquivo_origem,
    s.observacao, s.icc, s.icp, s.icm"""
