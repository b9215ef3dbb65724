"""The end-to-end customer job and the reports that combine its three analyses."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from milepost.functions.measures import exact_mean, percent
from milepost.operators.columns import create_names_df, union_by_name
from milepost.plans.customers.engagement import (
    APP_USAGE,
    analyze_engagement,
    count_label,
    percent_yes,
)
from milepost.plans.customers.preparation import (
    log_rejected,
    open_export,
    read_valid_customers,
    validate,
)
from milepost.plans.customers.satisfaction import (
    LOYALTY,
    SCORE,
    analyze_satisfaction,
    net_promoter_score,
)
from milepost.plans.customers.segmentation import (
    AGE_BAND,
    CLUSTER_FEATURES,
    FINANCIAL_COLUMNS,
    INCOME,
    SEGMENT,
    SEGMENTED_NAME,
    analyze_segments,
    segment_customers,
    with_age_band,
    with_financial_segment,
)
from milepost.schemas import CUSTOMER_ARCHIVE, CUSTOMER_COLUMNS, SOURCE_FILE, YES
from milepost.sources.sinks import (
    resolve_output_folder,
    validate_output_paths,
    write_table,
    write_tables,
)
from milepost.sources.storage import stage
from milepost.sources.tables import table_path

TOTAL = "total"
# The export has no primary key, so customers are identified by source file and record position.
RECORD_KEY = (SOURCE_FILE, "position")


@dataclass(frozen=True)
class CustomerAnalysisResult:
    """A run's output tables by name, and its count of rejected values per column."""

    tables: dict[str, DataFrame]
    rejected: dict[str, int]


def run_customer_analysis(
    spark: SparkSession, location: str, output: str
) -> CustomerAnalysisResult:
    """Read and validate a customer export, run the three analyses and write their tables to `output`."""
    validate_output_paths(spark, [location], output, [SEGMENTED_NAME])
    raw_df = open_export(spark, location).rows(
        [*CUSTOMER_COLUMNS, SOURCE_FILE], position="position"
    )
    rejection_metrics = Observation()
    valid_df = stage(validate(raw_df, rejection_metrics))
    log_rejected(rejection_metrics.get)
    segmented_df = write_table(segment_customers(valid_df), output, SEGMENTED_NAME)
    results = {
        **analyze_segments(segmented_df),
        **analyze_satisfaction(segmented_df),
        **analyze_engagement(segmented_df, RECORD_KEY),
        "headline_reports": build_headline_report(segmented_df),
    }
    validate_output_paths(spark, [location], output, results)
    return CustomerAnalysisResult(
        {SEGMENTED_NAME: segmented_df, **write_tables(results, output)},
        rejection_metrics.get,
    )


def build_headline_report(age_banded_df: DataFrame) -> DataFrame:
    """Report finances by age, Net Promoter Score by product and app adoption by age, one row per group and metric."""

    def build_report(
        name: str, group_key: str, metrics: dict[str, Column]
    ) -> DataFrame:
        aggregations = [expr.alias(metric) for metric, expr in metrics.items()]
        return (
            age_banded_df.groupBy(col(group_key).alias("label"))
            .agg(count("*").alias("customers"), *aggregations)
            .unpivot(["label", "customers"], list(metrics), "metric", "value")
            .select(lit(name).alias("report"), "label", "metric", "value", "customers")
        )

    return union_by_name(
        [
            build_report(
                "age_profile",
                AGE_BAND,
                {
                    CLUSTER_FEATURES[name]: exact_mean(name)
                    for name in FINANCIAL_COLUMNS
                },
            ),
            build_report("product_nps", "tipo_conta", {"nps": net_promoter_score()}),
            build_report(
                "app_adoption", AGE_BAND, {"adoption_pct": percent_yes(APP_USAGE)}
            ),
        ]
    )


def compute_churn_rates(age_banded_df: DataFrame) -> DataFrame:
    """Compute the churn rate overall and by age band, account type, app usage and loyalty membership."""
    dimensions = [TOTAL, AGE_BAND, "tipo_conta", APP_USAGE, LOYALTY]
    customers = age_banded_df.withColumns({TOTAL: lit(TOTAL), "customer": lit(1)})
    total_placeholder = create_names_df(
        age_banded_df.sparkSession, "dimension", [TOTAL]
    ).withColumn("label", lit(TOTAL))
    return (
        union_by_name(
            [
                customers.unpivot(
                    ["customer", "churn"], dimensions, "dimension", "label"
                ),
                total_placeholder,
            ]
        )
        .groupBy("dimension", "label")
        .agg(
            count("customer").alias("customers"),
            count("churn").alias("known"),
            count_label("churn", YES).alias("churned"),
        )
        .withColumn("churn_pct", percent(col("churned"), col("known")))
    )


def build_scorecard(segmented_df: DataFrame) -> DataFrame:
    """Compute key metrics over a cube of age band, segment and account type. `total` marks a rolled-up dimension."""
    dimensions = [AGE_BAND, SEGMENT, "tipo_conta"]
    metrics = {
        "customers": count("*"),
        "nps": net_promoter_score(),
        "adoption_pct": percent_yes(APP_USAGE),
        "churn_pct": percent_yes("churn"),
        "total_balance": F.sum("saldo_conta"),
    }
    labels = [
        F.expr(f"IF(grouping({name}) = 1, '{TOTAL}', {name})") for name in dimensions
    ]
    return (
        segmented_df.cube(*dimensions)
        .agg(*labels, *metrics.values())
        .drop(*dimensions)
        .toDF(*dimensions, *metrics)
    )


def customer_analysis_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full customer job on the export and return its three headline reports."""
    result = run_customer_analysis(
        spark,
        table_path(data_dir, CUSTOMER_ARCHIVE),
        resolve_output_folder(spark, output),
    )
    return result.tables["headline_reports"]


def churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer churn rate, overall and by group."""
    valid_df = read_valid_customers(
        spark, data_dir, "idade", "tipo_conta", APP_USAGE, LOYALTY, "churn"
    )
    return compute_churn_rates(with_age_band(valid_df))


def customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return satisfaction, app adoption, churn and balance by age band, income tertile and account type."""
    columns = ("idade", INCOME, "tipo_conta", SCORE, APP_USAGE, "churn", "saldo_conta")
    return build_scorecard(
        with_financial_segment(
            with_age_band(read_valid_customers(spark, data_dir, *columns))
        )
    )
