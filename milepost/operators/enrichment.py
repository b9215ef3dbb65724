"""Enrich accidents with the road surveys for the same location and date, and compute join metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, expr

from milepost.functions.measures import rounded_percent
from milepost.operators.cleaning import (
    clean_rows,
    drop_blank_rows,
    drop_incomplete_rows,
    summarize_distinct_rows,
)
from milepost.operators.columns import (
    require_columns,
    select_existing,
    suffix_collisions,
    union_by_name,
)
from milepost.operators.joins import SAMPLE_FRACTION, find_hot_keys, salted_join
from milepost.operators.keys import coerce_keys, parse_join_key, standardize_keys
from milepost.schemas import (
    ACCIDENTS,
    JOIN_KEY,
    COORDINATE_COLUMNS,
    SURVEY_SUFFIX,
    SURVEYS,
    Feed,
)
from milepost.sources.dialects import ROAD_DIALECT, Dialect


def clean_feed(
    rows: DataFrame, feed: Feed, counts: Observation | None = None
) -> DataFrame:
    """Select a feed's schema columns and drop blank and duplicate rows. Values remain strings."""
    return clean_rows(select_existing(rows, feed.columns), counts)


def prepare_feed(
    rows: DataFrame,
    feed: Feed,
    counts: Observation | None = None,
    dialect: Dialect = ROAD_DIALECT,
) -> DataFrame:
    """Run `clean_feed`, then parse the join key. Rows that differ only in key formatting are not deduplicated."""
    require_columns(rows.columns, feed.key, feed.name)
    return parse_feed_keys(clean_feed(rows, feed, counts), feed, dialect)


def parse_feed_keys(
    rows: DataFrame, feed: Feed, dialect: Dialect = ROAD_DIALECT
) -> DataFrame:
    """Replace a feed's join key columns with their parsed values, using the dialect's date options."""
    return standardize_keys(
        rows, feed.date, date_formats=dialect.date_formats, keep_time=dialect.keep_time
    )


def select_cleaned_columns(rows: DataFrame, feed: Feed, *columns: str) -> DataFrame:
    """Return `columns` of the `clean_feed` result without shuffling the other columns."""
    return summarize_distinct_rows(
        drop_blank_rows(select_existing(rows, feed.columns)), *columns
    ).select(*columns)


def select_cleaned_keys(rows: DataFrame, feed: Feed, *columns: str) -> DataFrame:
    """Return the typed join key and any additional `columns` for each cleaned row."""
    return select_cleaned_columns(rows, feed, *feed.key, *columns).select(
        *parse_join_key(feed), *columns
    )


def enrich_accidents(
    accidents: DataFrame,
    surveys: DataFrame,
    *,
    match_null_keys: bool = True,
    dialect: Dialect = ROAD_DIALECT,
) -> DataFrame:
    """Clean both loaded tables and left join them on latitude, longitude and date, shuffling each side once."""
    sides, raw_key_columns = [], []
    for rows, feed in ((accidents, ACCIDENTS), (surveys, SURVEYS)):
        require_columns(rows.columns, feed.key, feed.name)
        # Rows that differ only in key formatting are not duplicates, so keep the raw keys until after deduplication.
        raw_keys = {f"_{feed.name}_{name}": col(name) for name in feed.key}
        sides.append(
            drop_blank_rows(select_existing(rows, feed.columns)).withColumns(raw_keys)
        )
        raw_key_columns += raw_keys
    typed_sides = (
        parse_feed_keys(rows, feed, dialect)
        for rows, feed in zip(sides, (ACCIDENTS, SURVEYS))
    )
    hot_keys = find_hot_location_keys(*sides, dialect)
    return join_surveys(
        *typed_sides, hot_keys, match_null_keys=match_null_keys, distinct=True
    ).drop(*raw_key_columns)


def join_by_place_and_day(
    accidents: DataFrame, surveys: DataFrame, *, match_null_keys: bool = True
) -> DataFrame:
    """Run the `enrich_accidents` join on already prepared tables: nothing is cleaned, and keys are only coerced."""
    require_columns(accidents.columns, ACCIDENTS.key, ACCIDENTS.name)
    require_columns(surveys.columns, SURVEYS.key, SURVEYS.name)
    sides = coerce_keys(accidents, ACCIDENTS.date), coerce_keys(surveys, SURVEYS.date)
    return join_surveys(
        *sides, find_hot_location_keys(*sides), match_null_keys=match_null_keys
    )


def find_hot_location_keys(
    accidents: DataFrame, surveys: DataFrame, dialect: Dialect = ROAD_DIALECT
) -> DataFrame | None:
    """Estimate which join keys need salting. The keys may be raw strings or typed. Blank rows are ignored."""

    def sample_keys(rows: DataFrame, feed: Feed) -> DataFrame:
        existing_columns = [name for name in feed.columns if name in rows.columns]
        sample = drop_blank_rows(rows.sample(SAMPLE_FRACTION, seed=1), existing_columns)
        return parse_feed_keys(sample.select(*feed.key), feed, dialect).toDF(*JOIN_KEY)

    return find_hot_keys(
        sample_keys(accidents, ACCIDENTS),
        sample_keys(surveys, SURVEYS),
        share=SAMPLE_FRACTION,
    )


def join_surveys(
    accidents: DataFrame,
    surveys: DataFrame,
    hot_keys: DataFrame | None,
    *,
    how: str = "left",
    match_null_keys: bool = True,
    distinct: bool = False,
    n_rows: int = 0,
) -> DataFrame:
    """Join accidents to surveys on typed keys, returning one row per pair with one set of coordinates and both dates.

    The join is null-safe by default, so rows without coordinates match on their date alone. With
    `match_null_keys=False` a row whose key is incomplete matches nothing, which is safer for real data.
    `distinct` deduplicates each side. `n_rows` sizes the join, as in `salted_join`.
    """
    if not match_null_keys:
        surveys = drop_incomplete_rows(surveys, SURVEYS.key)
    reserved_names = set(accidents.columns) - set(COORDINATE_COLUMNS)
    left = accidents.withColumn("key_date", col(ACCIDENTS.date))
    right = suffix_collisions(
        surveys.withColumn("key_date", col(SURVEYS.date)), reserved_names, SURVEY_SUFFIX
    )
    return salted_join(
        left, right, JOIN_KEY, hot_keys, how, distinct=distinct, n_rows=n_rows
    ).drop("key_date")


def count_by_key(
    accident_keys: DataFrame,
    survey_keys: DataFrame,
    *measures: Column,
    key: Sequence[str] = JOIN_KEY,
) -> DataFrame:
    """Count `accident_rows` and `survey_rows` per key, which gives the join's cardinality without running it."""
    sides = accident_keys.selectExpr(
        "*", "true AS is_accident"
    ), survey_keys.selectExpr("*", "false AS is_accident")
    return (
        union_by_name(sides)
        .groupBy(*key)
        .agg(
            expr("count_if(is_accident) AS accident_rows"),
            expr("count_if(NOT is_accident) AS survey_rows"),
            *measures,
        )
    )


def join_size_measures() -> list[Column]:
    """Build aggregates over `count_by_key` that count accident rows, left join rows and those with a survey date."""
    return [
        expr("zeroifnull(sum(accident_rows)) AS accident_rows"),
        expr(
            "zeroifnull(sum(accident_rows * greatest(survey_rows, 1))) AS joined_rows"
        ),
        expr(
            "zeroifnull(sum(IF(key_date IS NULL, 0, accident_rows * survey_rows))) AS matched_rows"
        ),
    ]


def with_match_rate(join_counts: DataFrame) -> DataFrame:
    """Add `match_rate_pct`. It is a percentage of output rows, so an accident with several surveys has more weight."""
    return join_counts.withColumn(
        "match_rate_pct", rounded_percent(col("matched_rows"), col("joined_rows"))
    )


def observe_match_rate(enriched: DataFrame, observation: Observation) -> DataFrame:
    """Record `joined_rows`, `matched_rows` and `match_rate_pct` in `observation` when an action runs the join."""
    n_joined = count("*")
    n_matched = count(SURVEYS.date)
    rate = rounded_percent(n_matched, n_joined)
    return enriched.observe(
        observation,
        n_joined.alias("joined_rows"),
        n_matched.alias("matched_rows"),
        rate.alias("match_rate_pct"),
    )
