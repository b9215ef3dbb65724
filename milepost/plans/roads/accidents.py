"""Accident statistics. Each accident spans multiple rows, so accidents are counted by distinct id."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    stack,
    try_divide,
    year,
)

from milepost.functions.dates import read_date
from milepost.functions.measures import percent
from milepost.functions.numbers import parse_number
from milepost.functions.text import repaired_text
from milepost.operators.cleaning import drop_incomplete_rows
from milepost.operators.columns import union_by_name
from milepost.operators.joins import (
    SAMPLE_FRACTION,
    find_hot_keys,
    null_safe_join,
    salted_join,
)
from milepost.operators.keys import parse_join_key, parse_location
from milepost.schemas import ACCIDENTS, JOIN_KEY, COORDINATE_COLUMNS, SURVEYS
from milepost.sources.storage import checkpoint_with_metrics
from milepost.sources.tables import read_accidents, read_road_tables

# Categorical columns that describe the circumstances of an accident.
CIRCUMSTANCES = (
    "causa_acidente",
    "tipo_acidente",
    "condicao_metereologica",
    "fase_dia",
    "tipo_pista",
    "tracado_via",
    "tipo_veiculo",
)


def has_casualties(column: str) -> Column:
    """Return whether a casualty column such as `mortos` is positive. Skips parsing for the common value `0`."""
    return coalesce((col(column) != "0") & (parse_number(column) > 0), lit(False))


def summarize_accidents(accidents: DataFrame, surveys: DataFrame) -> DataFrame:
    """Return one row per accident id with its date, vehicles, people, casualties, causes and maximum surveyed `icm`.

    The join is sized from the row counts and a sample of the keys, so that each task has few rows to aggregate.
    People, vehicles and causes are deduplicated on (id, kind, name) before grouping by id alone, which spreads a
    heavily skewed id across all tasks.
    """
    casualties = [
        has_casualties("mortos").alias("killed"),
        has_casualties("feridos_graves").alias("badly_hurt"),
    ]
    kind_columns = {
        "vehicle": "id_veiculo",
        "person": "pesid",
        "cause": "causa_acidente",
    }
    rows = accidents.filter("id IS NOT NULL").select(
        "id", *parse_join_key(ACCIDENTS), *kind_columns.values(), *casualties
    )
    conditions = (
        _extract_survey_readings(surveys)
        .groupBy(*JOIN_KEY)
        .agg(F.max("icm").alias("icm"))
    )
    stack_expr = stack(
        lit(len(kind_columns)),
        *(arg for kind, name in kind_columns.items() for arg in (lit(kind), name)),
    )
    key_sample = (
        accidents.filter("id IS NOT NULL")
        .sample(SAMPLE_FRACTION, seed=1)
        .select(*parse_join_key(ACCIDENTS))
    )
    # `conditions` has at most one row per key, so only the accident side can cause skew.
    hot_keys = find_hot_keys(key_sample, key_sample.limit(0), share=SAMPLE_FRACTION)
    return (
        salted_join(
            rows,
            conditions,
            JOIN_KEY,
            hot_keys,
            distinct=True,
            n_rows=max(accidents.count(), surveys.count()),
        )
        .select("*", stack_expr.alias("kind", "name"))
        .groupBy("id", "kind", "name")
        .agg(
            F.min("key_date").alias("key_date"),
            *(F.max(name).alias(name) for name in ("killed", "badly_hurt", "icm")),
        )
        .groupBy("id")
        .agg(
            expr("min(key_date) AS accident_date"),
            expr("count(name) FILTER (WHERE kind = 'vehicle') AS vehicles"),
            expr("count(name) FILTER (WHERE kind = 'person') AS people"),
            expr("count(name) FILTER (WHERE kind = 'person' AND killed) AS killed"),
            expr(
                "count(name) FILTER (WHERE kind = 'person' AND badly_hurt) AS badly_hurt"
            ),
            expr(
                "sort_array(collect_list(name) FILTER (WHERE kind = 'cause')) AS causes"
            ),
            expr("max(icm) AS max_icm"),
        )
    )


def compare_circumstances(accidents: DataFrame) -> DataFrame:
    """Compute the accident count, fatal percentage and relative risk for each label in the `CIRCUMSTANCES` columns.

    Relative risk is measured against all other accidents. Mis-encoded labels are repaired first. The road layout
    column (`tracado_via`) holds multiple semicolon-separated labels.
    """
    rows = accidents.filter("id IS NOT NULL")
    outcomes, totals = checkpoint_with_metrics(
        rows.groupBy("id").agg(bool_or(has_casualties("mortos")).alias("fatal")),
        all=count("*"),
        fatal=count_if("fatal"),
    )
    text = coalesce(repaired_text(col("cell")), "cell")
    label_expr = "explode_outer(IF(dimension = 'tracado_via', split(text, ';'), array(text))) AS label"
    accident_labels = (
        rows.unpivot("id", list(CIRCUMSTANCES), "dimension", "cell")
        .withColumn("text", text)
        .selectExpr("id", "dimension", label_expr)
        .distinct()
    )
    n_accidents = count("*")
    n_fatal = count("fatal")
    baseline_fatal_pct = percent(totals["fatal"] - n_fatal, totals["all"] - n_accidents)
    return (
        accident_labels.join(outcomes.filter("fatal"), "id", "left")
        .groupBy("dimension", "label")
        .agg(
            n_accidents.alias("accidents"),
            n_fatal.alias("fatal_accidents"),
            percent(n_fatal, n_accidents).alias("fatal_pct"),
            try_divide(percent(n_fatal, n_accidents), baseline_fatal_pct).alias(
                "relative_risk"
            ),
        )
    )


def summarize_severity_by_condition(
    accidents: DataFrame, surveys: DataFrame, band_width: int = 10
) -> DataFrame:
    """Compute the accident count and fatal percentage per `icm` band. Readings outside 0 to 100 get a null band."""
    rows = accidents.filter("id IS NOT NULL")
    band_expr = f"IF(icm >= 0 AND icm <= 100, int(floor(icm) DIV {band_width}) * {band_width}, NULL) AS icm_band"
    survey_bands = (
        _extract_survey_readings(surveys).selectExpr(*JOIN_KEY, band_expr).distinct()
    )
    accident_bands = (
        null_safe_join(_extract_accident_keys(rows), survey_bands, JOIN_KEY, "inner")
        .select("id", "icm_band")
        .distinct()
    )
    fatal_ids = (
        rows.filter(has_casualties("mortos"))
        .selectExpr("id", "true AS fatal")
        .distinct()
    )
    return (
        accident_bands.join(fatal_ids, "id", "left")
        .groupBy("icm_band")
        .agg(count("*").alias("accidents"), count("fatal").alias("fatal_accidents"))
        .withColumn("fatal_pct", percent(col("fatal_accidents"), col("accidents")))
    )


def rollup_by_highway(accidents: DataFrame) -> DataFrame:
    """Roll up total and fatal accident counts by state, highway and year. `depth` is the number of grouping columns."""
    levels = ["uf", "br", "accident_year"]
    by_accident = (
        accidents.filter("id IS NOT NULL")
        .groupBy(
            "id", "uf", "br", year(read_date(ACCIDENTS.date)).alias("accident_year")
        )
        .agg(bool_or(has_casualties("mortos")).alias("fatal"))
    )
    depth = expr(
        f"int({len(levels)} - {' - '.join(f'grouping({name})' for name in levels)}) AS depth"
    )
    grouping_sets = [["id", *levels[:n_levels]] for n_levels in range(len(levels) + 1)]
    return (
        by_accident.groupingSets(grouping_sets, "id", *levels)
        .agg(depth, bool_or("fatal").alias("fatal"))
        .groupBy("depth", *levels)
        .agg(count("*").alias("accidents"), count_if("fatal").alias("fatal_accidents"))
    )


def rank_places(
    accidents: DataFrame, surveys: DataFrame, places_per_state: int = 10
) -> DataFrame:
    """Return each state's top places by accident count, with the number of days each was surveyed."""
    locations = drop_incomplete_rows(
        accidents.filter("id IS NOT NULL").select("id", "uf", *parse_location()),
        COORDINATE_COLUMNS,
    )
    # Spark optimizes a filtered rank into a per-task limit, which avoids shuffling all of a state's places to one task.
    rank_window = Window.partitionBy("uf").orderBy(
        desc("accidents"), *COORDINATE_COLUMNS
    )
    top_places = (
        locations.groupBy("uf", *COORDINATE_COLUMNS)
        .agg(count_distinct("id").alias("accidents"))
        .withColumn("place_rank", row_number().over(rank_window))
        .filter(f"place_rank <= {places_per_state}")
    )
    survey_stats = (
        surveys.select(*parse_join_key(SURVEYS))
        .groupBy(*COORDINATE_COLUMNS)
        .agg(
            count_distinct("key_date").alias("survey_days"),
            F.max("key_date").alias("last_survey_date"),
        )
    )
    return null_safe_join(
        top_places, survey_stats, COORDINATE_COLUMNS, "left"
    ).selectExpr(
        "uf",
        "place_rank",
        *COORDINATE_COLUMNS,
        "accidents",
        "zeroifnull(survey_days) AS survey_days",
        "last_survey_date",
    )


def estimate_distinct_counts(accidents: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Count rows and estimate distinct accidents, vehicles and places, per state and overall.

    Only HyperLogLog sketches are shuffled. With 14 bits, the standard error is 0.8%.
    """
    metric_columns = {
        "accidents": ["id"],
        "vehicles": ["id_veiculo"],
        "places": COORDINATE_COLUMNS,
    }
    sketch_exprs = []
    merge_exprs = []
    estimate_exprs = []
    for name, columns in metric_columns.items():
        not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        sketch_exprs.append(
            f"hll_sketch_agg(IF({not_null}, xxhash64({', '.join(columns)}), NULL), {sketch_bits}) AS {name}"
        )
        merge_exprs.append(f"hll_union_agg({name}, true) AS {name}")
        # An unmerged sketch's estimate depends on input order. Union it with itself to make it deterministic.
        estimate_exprs.append(
            f"hll_sketch_estimate(hll_union({name}, {name})) AS {name}"
        )
    # Pre-aggregate into buckets so that no single task merges the sketches of every input partition.
    partial_sketches = (
        accidents.select(
            "uf",
            "id",
            "id_veiculo",
            *parse_location(),
            expr("spark_partition_id() % 64 AS lane"),
        )
        .groupBy("uf", "lane")
        .agg(count("*").alias("row_count"), *map(expr, sketch_exprs))
        .selectExpr("*", "explode(array(false, true)) AS is_total")
    )
    total_placeholder = accidents.sparkSession.range(1, numPartitions=1).selectExpr(
        "true AS is_total"
    )
    return (
        union_by_name([partial_sketches, total_placeholder])
        .groupBy("is_total", expr("IF(is_total, NULL, uf) AS uf"))
        .agg(expr("zeroifnull(sum(row_count)) AS row_count"), *map(expr, merge_exprs))
        .selectExpr("is_total", "uf", "row_count", *estimate_exprs)
    )


def find_frequent_places(accidents: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return the places that account for at least 1/`one_in` of the rows with coordinates. The counts are exact."""
    counts = (
        drop_incomplete_rows(accidents.select(*parse_location()))
        .groupBy(*COORDINATE_COLUMNS)
        .agg(count("*").alias("estimated_rows"))
    )
    total = counts.agg(F.sum("estimated_rows")).scalar()
    return counts.withColumn("total_rows", total).filter(
        f"estimated_rows * {one_in} >= total_rows"
    )


def accident_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per accident, with its casualties, causes and surveyed road condition."""
    return summarize_accidents(*read_road_tables(spark, data_dir))


def fatality_by_circumstance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fatal accident rates by cause, crash type, weather, daylight, road layout and vehicle type."""
    return compare_circumstances(read_accidents(spark, data_dir))


def severity_by_road_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accident count and fatal percentage for each band of the surveyed condition index."""
    return summarize_severity_by_condition(*read_road_tables(spark, data_dir))


def accident_totals_by_highway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents and fatal accidents by state, highway and year, with subtotals."""
    return rollup_by_highway(read_accidents(spark, data_dir))


def top_accident_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten places with the most accidents in each state, and how often they were surveyed."""
    return rank_places(*read_road_tables(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accidents, vehicles and places, per state and overall."""
    return estimate_distinct_counts(read_accidents(spark, data_dir))


def frequent_accident_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places with a disproportionate share of accident rows, such as placeholders for unknown coordinates."""
    return find_frequent_places(read_accidents(spark, data_dir))


def _extract_accident_keys(rows: DataFrame) -> DataFrame:
    """Return each accident id with its join keys. Raw keys are deduplicated first to avoid parsing every row."""
    return (
        rows.select("id", *ACCIDENTS.key)
        .distinct()
        .select("id", *parse_join_key(ACCIDENTS))
    )


def _extract_survey_readings(surveys: DataFrame) -> DataFrame:
    """Return the parsed join key and numeric `icm` of each survey row with a complete join key."""
    return drop_incomplete_rows(
        surveys.select(*parse_join_key(SURVEYS), parse_number("icm").alias("icm")),
        JOIN_KEY,
    )
