"""Customer satisfaction metrics by group, and analysis of satisfaction drivers."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnull, stddev_samp

from milepost.functions.measures import correlation, percent
from milepost.operators.columns import create_names_df, union_by_name
from milepost.operators.least_squares import fit_least_squares
from milepost.operators.reports import aggregate_by_dimensions, get_top_n_rows
from milepost.plans.customers.preparation import read_valid_customers
from milepost.plans.customers.segmentation import (
    INCOME,
    SEGMENT,
    with_financial_segment,
)
from milepost.schemas import CUSTOMER_NUMERIC_COLUMNS, NO, YES
from milepost.sources.sinks import resolve_output_folder, write_tables
from milepost.sources.storage import checkpoint

SCORE = "satisfacao_geral"
LOYALTY = "participa_programa_fidelidade"
LOWEST_PROMOTER_SCORE = 9
HIGHEST_DETRACTOR_SCORE = 6
ATTRIBUTES = tuple(name for name in CUSTOMER_NUMERIC_COLUMNS if name != SCORE)
MEMBERSHIPS = ("usa_app_mobile", LOYALTY)


def promoters() -> Column:
    """Count promoters (scores from 9 to 10)."""
    return expr(f"count_if({SCORE} >= {LOWEST_PROMOTER_SCORE})")


def detractors() -> Column:
    """Count detractors (scores from 0 to 6)."""
    return expr(f"count_if({SCORE} <= {HIGHEST_DETRACTOR_SCORE})")


def net_promoter_score() -> Column:
    """Compute promoters minus detractors as a percentage of respondents."""
    return percent(promoters() - detractors(), count(SCORE))


def nps_measures() -> list[Column]:
    """Return aggregate expressions for the Net Promoter Score and its underlying counts."""
    return [
        count(SCORE).alias("responses"),
        promoters().alias("promoters"),
        detractors().alias("detractors"),
        net_promoter_score().alias("nps"),
    ]


def satisfaction_measures() -> list[Column]:
    """Return aggregate expressions for the mean and sample standard deviation of the score."""
    return [
        avg(SCORE).alias("mean_satisfaction"),
        stddev_samp(SCORE).alias("stddev_satisfaction"),
    ]


def compute_nps_by(customers: DataFrame, column: str) -> DataFrame:
    """Compute the Net Promoter Score grouped by `column`."""
    return customers.groupBy(column).agg(*nps_measures())


def summarize_satisfaction_by(customers: DataFrame, column: str) -> DataFrame:
    """Compute the count, mean and standard deviation of scores grouped by `column`."""
    return customers.groupBy(column).agg(
        count(SCORE).alias("responses"), *satisfaction_measures()
    )


def rank_attributes(customers: DataFrame) -> DataFrame:
    """Rank numeric attributes by absolute correlation with the score, using pairwise-complete observations."""
    numeric_df = customers.selectExpr(
        SCORE, *(f"double({name}) AS {name}" for name in ATTRIBUTES)
    )
    pairs = numeric_df.unpivot(SCORE, list(ATTRIBUTES), "driver", "value").dropna()
    correlations = (
        union_by_name(
            [pairs, create_names_df(customers.sparkSession, "driver", ATTRIBUTES)]
        )
        .groupBy("driver")
        .agg(
            count("value").alias("pairs"),
            correlation("value", SCORE).alias("correlation"),
        )
    )
    # Rounding lets equal correlations tie despite floating-point noise.
    sort_keys = [isnull("correlation"), -F.round(F.abs("correlation"), 12), "driver"]
    ranked_df = get_top_n_rows(correlations, len(ATTRIBUTES), sort_keys, "driver_rank")
    return ranked_df.select(*correlations.columns, "driver_rank")


def compare_loyalty(customers: DataFrame) -> DataFrame:
    """Return one row comparing the scores of loyalty programme members and known non-members."""
    member_score, non_member_score = (
        f"IF({LOYALTY} = '{label}', {SCORE}, NULL)" for label in (YES, NO)
    )
    return customers.selectExpr(
        f"count({member_score}) AS members",
        f"count({non_member_score}) AS non_members",
        f"avg({member_score}) AS mean_members",
        f"avg({non_member_score}) AS mean_non_members",
        f"avg({member_score}) - avg({non_member_score}) AS difference",
    )


def regress_satisfaction(customers: DataFrame) -> DataFrame:
    """Regress the score on the attributes and memberships by least squares, returning one row per term."""
    predictors = {name: col(name) for name in ATTRIBUTES} | {
        name: col(name) == YES for name in MEMBERSHIPS
    }
    fit = fit_least_squares(customers, SCORE, predictors)
    terms = [
        {
            "term": term,
            "coefficient": coefficient,
            "customers": fit.rows,
            "r_squared": fit.r_squared,
        }
        for term, coefficient in fit.coefficients.items()
    ]
    schema = "term string, coefficient double, customers bigint, r_squared double"
    return customers.sparkSession.createDataFrame(pa.Table.from_pylist(terms), schema)


def analyze_satisfaction(segmented_df: DataFrame) -> dict[str, DataFrame]:
    """Build the satisfaction tables, keyed by name, from validated customers with an income segment column."""
    dimensions = ["tipo_conta", "usa_app_mobile", SEGMENT]
    measures = [
        count("*").alias("customers"),
        *nps_measures(),
        *satisfaction_measures(),
    ]
    return {
        "satisfaction_by_group": aggregate_by_dimensions(
            segmented_df, dimensions, *measures
        ),
        "satisfaction_drivers": rank_attributes(segmented_df),
        "loyalty_impact": compare_loyalty(segmented_df),
    }


def satisfaction_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the satisfaction tables and return satisfaction by account type, app usage and income tertile."""
    customers = checkpoint(
        read_valid_customers(
            spark, data_dir, "tipo_conta", *MEMBERSHIPS, *CUSTOMER_NUMERIC_COLUMNS
        )
    )
    segmented_df = with_financial_segment(customers)
    return write_tables(
        analyze_satisfaction(segmented_df), resolve_output_folder(spark, output)
    )["satisfaction_by_group"]


def nps_by_account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Net Promoter Score by account type."""
    return compute_nps_by(
        read_valid_customers(spark, data_dir, "tipo_conta", SCORE), "tipo_conta"
    )


def nps_by_app_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Net Promoter Score for app users and non-users."""
    return compute_nps_by(
        read_valid_customers(spark, data_dir, "usa_app_mobile", SCORE), "usa_app_mobile"
    )


def satisfaction_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of satisfaction by income segment."""
    return summarize_satisfaction_by(
        with_financial_segment(read_valid_customers(spark, data_dir, INCOME, SCORE)),
        SEGMENT,
    )


def satisfaction_by_app_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of satisfaction for app users and non-users."""
    return summarize_satisfaction_by(
        read_valid_customers(spark, data_dir, "usa_app_mobile", SCORE), "usa_app_mobile"
    )


def satisfaction_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric attributes by absolute correlation with satisfaction."""
    return rank_attributes(
        read_valid_customers(spark, data_dir, *CUSTOMER_NUMERIC_COLUMNS)
    )


def loyalty_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare satisfaction between loyalty programme members and non-members."""
    return compare_loyalty(read_valid_customers(spark, data_dir, LOYALTY, SCORE))


def satisfaction_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each attribute, app usage and loyalty on satisfaction, controlling for the others."""
    return regress_satisfaction(
        read_valid_customers(spark, data_dir, *CUSTOMER_NUMERIC_COLUMNS, *MEMBERSHIPS)
    )
