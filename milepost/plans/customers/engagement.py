"""Mobile app adoption, its correlation with transaction activity, and digital migration candidates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit

from milepost.functions.measures import correlation, exact_mean, percent
from milepost.operators.cleaning import drop_incomplete_rows, filter_without_pushdown
from milepost.operators.quantiles import exact_median
from milepost.operators.reports import aggregate_by_dimensions
from milepost.plans.customers.preparation import read_valid_customers
from milepost.plans.customers.segmentation import AGE_BAND, with_age_band
from milepost.schemas import CUSTOMER_ID, NO, YES
from milepost.sources.sinks import resolve_output_folder, write_tables
from milepost.sources.storage import checkpoint

APP_USAGE = "usa_app_mobile"
TRANSACTIONS = "numero_transacoes_mes"
ENGAGEMENT_COLUMNS = ("idade", "tipo_conta", APP_USAGE, TRANSACTIONS)


def count_label(column: str, label: str) -> Column:
    """Count the rows where `column` equals `label`."""
    return count_if(col(column) == label)


def percent_yes(column: str) -> Column:
    """Return the percentage of non-null values in a yes/no column that are `Sim`."""
    return percent(count_label(column, YES), count(column))


def adoption_measures() -> list[Column]:
    """Return aggregate expressions for the app user count, non-user count and adoption rate."""
    return [
        count_label(APP_USAGE, YES).alias("app_users"),
        count_label(APP_USAGE, NO).alias("non_users"),
        percent_yes(APP_USAGE).alias("adoption_pct"),
    ]


def compute_adoption_by(customers: DataFrame, column: str) -> DataFrame:
    """Compute app adoption grouped by `column`."""
    return customers.groupBy(column).agg(*adoption_measures())


def summarize_transactions_by(customers: DataFrame, column: str) -> DataFrame:
    """Compute the customer count and mean monthly transactions grouped by `column`."""
    mean_transactions = exact_mean(TRANSACTIONS).alias("mean_transactions")
    return customers.groupBy(column).agg(
        count("*").alias("customers"), mean_transactions
    )


def correlate_app_with_transactions(customers: DataFrame) -> DataFrame:
    """Return one row with the point-biserial correlation of app usage and transactions, and both group means."""
    pairs = drop_incomplete_rows(
        customers.selectExpr(f"int({APP_USAGE} = '{YES}') AS uses_app", TRANSACTIONS)
    )
    return pairs.agg(
        count("*").alias("pairs"),
        correlation("uses_app", TRANSACTIONS).alias("correlation"),
        expr(f"avg({TRANSACTIONS}) FILTER (WHERE uses_app = 1) AS mean_users"),
        expr(f"avg({TRANSACTIONS}) FILTER (WHERE uses_app = 0) AS mean_non_users"),
    )


def find_migration_candidates(
    customers: DataFrame, id_columns: Sequence[str] = (CUSTOMER_ID,)
) -> DataFrame:
    """Return non-users with more transactions than the overall median, identified by `id_columns`."""
    median = lit(exact_median(customers, TRANSACTIONS)).cast("double")
    return filter_without_pushdown(
        customers, (col(APP_USAGE) == NO) & (col(TRANSACTIONS) > median)
    ).select(
        *id_columns,
        "idade",
        "tipo_conta",
        TRANSACTIONS,
        median.alias("median_transactions"),
    )


def analyze_engagement(
    customers: DataFrame, id_columns: Sequence[str] = (CUSTOMER_ID,)
) -> dict[str, DataFrame]:
    """Build the engagement tables, keyed by name, from validated customers with an age band column."""
    mean_transactions = exact_mean(TRANSACTIONS).alias("mean_transactions")
    measures = [count("*").alias("customers"), *adoption_measures(), mean_transactions]
    return {
        "engagement_by_group": aggregate_by_dimensions(
            customers, [AGE_BAND, "tipo_conta", APP_USAGE], *measures
        ),
        "app_transactions_correlation": correlate_app_with_transactions(customers),
        "migration_candidates": find_migration_candidates(customers, id_columns),
    }


def digital_engagement_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the engagement tables and return adoption and activity by age band, account type and app usage."""
    customers = with_age_band(
        checkpoint(read_valid_customers(spark, data_dir, *ENGAGEMENT_COLUMNS))
    )
    return write_tables(
        analyze_engagement(customers), resolve_output_folder(spark, output)
    )["engagement_by_group"]


def app_adoption_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the app adoption rate by age band."""
    return compute_adoption_by(
        with_age_band(read_valid_customers(spark, data_dir, "idade", APP_USAGE)),
        AGE_BAND,
    )


def app_adoption_by_account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the app adoption rate by account type."""
    return compute_adoption_by(
        read_valid_customers(spark, data_dir, "tipo_conta", APP_USAGE), "tipo_conta"
    )


def transactions_by_app_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean monthly transactions for app users and non-users."""
    return summarize_transactions_by(
        read_valid_customers(spark, data_dir, APP_USAGE, TRANSACTIONS), APP_USAGE
    )


def app_transactions_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate app usage with monthly transactions. A positive value means app users transact more."""
    return correlate_app_with_transactions(
        read_valid_customers(spark, data_dir, APP_USAGE, TRANSACTIONS)
    )


def migration_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active customers who don't use the app, as candidates for migration to digital channels."""
    return find_migration_candidates(
        read_valid_customers(spark, data_dir, *ENGAGEMENT_COLUMNS)
    )
