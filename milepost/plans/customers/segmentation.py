"""Segment customers by age band, income tertile and behavioural cluster, and profile each group."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from decimal import Decimal
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, from_json, lit, posexplode, when

from milepost.functions.measures import exact_mean
from milepost.operators.clustering import ClusteringModel, fit_clusters
from milepost.operators.quantiles import approximate_quantiles, exact_quantiles
from milepost.operators.reports import add_row_numbers
from milepost.plans.customers.preparation import (
    open_export,
    read_valid_customers,
    validate,
)
from milepost.schemas import (
    CUSTOMER_ARCHIVE,
    CUSTOMER_COLUMNS,
    CUSTOMER_ID,
    CUSTOMER_NUMERIC_COLUMNS,
    MONEY,
    SOURCE_FILE,
)
from milepost.session import run_concurrently
from milepost.sources.sinks import (
    resolve_output_folder,
    validate_output_paths,
    write_table,
    write_tables,
)
from milepost.sources.storage import checkpoint, child_path, stage
from milepost.sources.tables import table_path

AGE_BAND = "faixa_etaria"
SEGMENT = "segmento_financeiro"
INCOME = "renda_mensal"
SEGMENTED_NAME = "segmented_customers"
SEGMENTATION_NAME = "segmentation"
LABELLED_NAME = "labelled_customers"

# Inclusive upper bound of each age band. Older customers fall into LAST_AGE_BAND.
AGE_BANDS = {"18-25": 25, "26-35": 35, "36-50": 50, "51-65": 65}
LAST_AGE_BAND = "65+"
# Income segments, from the lowest tertile to the highest.
SEGMENTS = ("Básico", "Intermediário", "Premium")
TERTILES = (Fraction(1, 3), Fraction(2, 3))
NUM_CLUSTERS = 3
# Maps each clustering feature to the alias of its mean in the profile tables.
CLUSTER_FEATURES = {
    "idade": "mean_age",
    "renda_mensal": "mean_income",
    "saldo_conta": "mean_balance",
    "score_credito": "mean_score",
    "numero_transacoes_mes": "mean_transactions",
}
FINANCIAL_COLUMNS = ("renda_mensal", "score_credito", "saldo_conta")

_SEGMENTATION_SCHEMA = f"""
    cuts array<{MONEY}>, columns array<string>, means array<double>, scales array<double>,
    centres array<array<double>>, converged boolean"""


def with_age_band(valid: DataFrame) -> DataFrame:
    """Add the age band column `faixa_etaria`, which is null when the age is missing."""
    when_clauses = " ".join(
        f"WHEN idade <= {max_age} THEN '{band}'" for band, max_age in AGE_BANDS.items()
    )
    return valid.withColumn(
        AGE_BAND,
        expr(f"CASE {when_clauses} WHEN idade IS NOT NULL THEN '{LAST_AGE_BAND}' END"),
    )


def exact_income_cuts(valid: DataFrame) -> list[Decimal | None]:
    """Return the tertile cutoffs: the smallest incomes with at least 1/3 and 2/3 of incomes at or below them."""
    return exact_quantiles(valid, {INCOME: TERTILES})[INCOME]


def estimate_income_cutoffs(valid: DataFrame) -> list[Decimal | None]:
    """Estimate the tertile cutoffs in a single pass. Both are observed incomes, with a rank error within 0.1%."""
    return valid.agg(approximate_quantiles(INCOME, TERTILES)).first()[0] or [None, None]


def with_financial_segment(
    valid: DataFrame, cuts: Sequence[Decimal | None] | None = None
) -> DataFrame:
    """Add `segmento_financeiro`, using `cuts` (the exact tertiles by default) as inclusive upper bounds."""
    lower, upper = (
        lit(cutoff).cast(MONEY) for cutoff in cuts or exact_income_cuts(valid)
    )
    income, (basic, middle, premium) = col(INCOME), SEGMENTS
    segment = (
        when(income <= lower, basic)
        .when(income <= upper, middle)
        .when(income > upper, premium)
    )
    return valid.withColumn(SEGMENT, segment)


def fit_behaviour_clusters(valid: DataFrame) -> ClusteringModel:
    """Fit three k-means clusters, numbered by ascending income, on rows with no null `CLUSTER_FEATURES`."""
    return fit_clusters(valid, list(CLUSTER_FEATURES), NUM_CLUSTERS, numbered_by=INCOME)


@dataclass(frozen=True)
class Segmentation:
    """A fitted segmentation (two income cutoffs and a clustering model) that can be applied to new customers."""

    cuts: Sequence[Decimal | None]
    clustering: ClusteringModel

    @classmethod
    def learn(cls, valid: DataFrame) -> "Segmentation":
        """Fit on validated customers. The input is scanned several times, so it should be materialized."""
        tasks = partial(exact_income_cuts, valid), partial(
            fit_behaviour_clusters, valid
        )
        return cls(*run_concurrently(valid.sparkSession, *tasks))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Segmentation":
        """Load the segmentation saved in `folder`."""
        fields = (
            spark.read.schema(_SEGMENTATION_SCHEMA)
            .parquet(child_path(folder, SEGMENTATION_NAME))
            .first()
            .asDict()
        )
        return cls(fields.pop("cuts"), ClusteringModel(**fields))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the one-row table `<folder>/segmentation`."""
        model_json = json.dumps(
            {"cuts": self.cuts, **asdict(self.clustering)}, default=str
        )
        model_df = spark.range(1, numPartitions=1).select(
            from_json(lit(model_json), _SEGMENTATION_SCHEMA).alias("fields")
        )
        write_table(model_df.select("fields.*"), folder, SEGMENTATION_NAME)

    def label(self, valid: DataFrame) -> DataFrame:
        """Add `faixa_etaria`, `segmento_financeiro` and `cluster`."""
        return with_financial_segment(with_age_band(valid), self.cuts).withColumn(
            "cluster", self.clustering.cluster()
        )


def segment_customers(valid: DataFrame) -> DataFrame:
    """Fit a segmentation on validated, materialized customers and apply it to them."""
    return Segmentation.learn(valid).label(valid)


def label_export(
    spark: SparkSession, location: str, segmentation_folder: str, output: str
) -> DataFrame:
    """Apply a saved segmentation to a CSV export (folder or file) and write `<output>/labelled_customers`.

    Each record is keyed by `file_name` and a 1-based `record_no`, and includes its cluster centroid as `centre`.
    """
    validate_output_paths(
        spark, [location, segmentation_folder], output, [LABELLED_NAME]
    )
    segmentation = Segmentation.load(spark, segmentation_folder)
    records = open_export(spark, location).rows(
        [SOURCE_FILE, *CUSTOMER_COLUMNS], position="position"
    )
    customers = stage(validate(records).withColumnRenamed(SOURCE_FILE, "file_name"))
    labelled_df = segmentation.label(
        add_row_numbers(customers, "file_name", "position", "record_no").drop(
            "position"
        )
    )
    centroid = segmentation.clustering.centre(col("cluster"))
    return write_table(
        labelled_df.withColumn("centre", centroid), output, LABELLED_NAME
    )


def profile_by(valid: DataFrame, column: str, *measures: Column) -> DataFrame:
    """Compute the customer count, any extra `measures`, and mean income, credit score and balance by `column`."""
    means = [
        exact_mean(name).alias(CLUSTER_FEATURES[name]) for name in FINANCIAL_COLUMNS
    ]
    return valid.groupBy(column).agg(count("*").alias("customers"), *measures, *means)


def profile_segments(segmented_df: DataFrame) -> DataFrame:
    """Profile each income segment, including its minimum and maximum income."""
    return profile_by(
        segmented_df,
        SEGMENT,
        F.min(INCOME).alias("min_income"),
        F.max(INCOME).alias("max_income"),
    )


def profile_clusters(segmented_df: DataFrame) -> DataFrame:
    """Compute each cluster's size and its centroid in original units."""
    means = [exact_mean(name).alias(alias) for name, alias in CLUSTER_FEATURES.items()]
    return (
        segmented_df.groupBy("cluster")
        .agg(count("cluster").alias("customers"), *means)
        .filter("customers > 0")
    )


def analyze_segments(segmented_df: DataFrame) -> dict[str, DataFrame]:
    """Build the profile tables, keyed by name, from the output of `segment_customers`."""
    return {
        "age_band_profile": profile_by(segmented_df, AGE_BAND),
        "financial_segment_profile": profile_segments(segmented_df),
        "cluster_profile": profile_clusters(segmented_df),
        "account_type_profile": profile_by(segmented_df, "tipo_conta"),
    }


def estimate_quantiles(
    valid: DataFrame,
    group_column: str,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Return one estimate per group, numeric column and percentile, in a single pass that shuffles only sketches."""
    numeric_df = valid.selectExpr(
        group_column,
        *(f"CAST({name} AS {MONEY}) AS {name}" for name in CUSTOMER_NUMERIC_COLUMNS),
    )
    estimates = approximate_quantiles(
        "amount", [percentile / 100 for percentile in percentiles]
    )
    return (
        numeric_df.unpivot(
            group_column, list(CUSTOMER_NUMERIC_COLUMNS), "column_name", "amount"
        )
        .groupBy(group_column, "column_name")
        .agg(count("amount").alias("value_count"), estimates.alias("estimates"))
        .select("*", posexplode(lit(list(percentiles))).alias("index", "percentile"))
        .selectExpr(
            group_column,
            "column_name",
            "percentile",
            "value_count",
            "estimates[index] AS value",
        )
    )


def customer_segmentation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the segmented table and profiles, and return each customer's age band, income tertile and cluster."""
    output = resolve_output_folder(spark, output)
    customers = checkpoint(read_valid_customers(spark, data_dir))
    segmented_df = write_table(segment_customers(customers), output, SEGMENTED_NAME)
    write_tables(analyze_segments(segmented_df), output)
    return segmented_df.select(CUSTOMER_ID, AGE_BAND, SEGMENT, "cluster")


def label_customer_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a segmentation on the customer table, save it, and apply the saved model to the CSV export."""
    output = resolve_output_folder(spark, output)
    Segmentation.learn(
        checkpoint(read_valid_customers(spark, data_dir, *CLUSTER_FEATURES))
    ).save(spark, output)
    labelled_df = label_export(
        spark, table_path(data_dir, CUSTOMER_ARCHIVE), output, output
    )
    return labelled_df.select("file_name", "record_no", SEGMENT, "cluster", "centre")


def age_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer count and mean income, credit score and balance by age band."""
    return profile_by(
        with_age_band(
            read_valid_customers(spark, data_dir, "idade", *FINANCIAL_COLUMNS)
        ),
        AGE_BAND,
    )


def financial_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the income segments using exact tertiles. Tied incomes share a segment, so sizes may differ."""
    return profile_segments(
        with_financial_segment(
            read_valid_customers(spark, data_dir, *FINANCIAL_COLUMNS)
        )
    )


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the three behavioural clusters and return their sizes and centroids."""
    customers = read_valid_customers(spark, data_dir, *CLUSTER_FEATURES)
    return profile_clusters(
        customers.withColumn("cluster", fit_behaviour_clusters(customers).cluster())
    )


def account_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer count and mean income, credit score and balance by account type."""
    return profile_by(
        read_valid_customers(spark, data_dir, "tipo_conta", *FINANCIAL_COLUMNS),
        "tipo_conta",
    )


def approx_customer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, quartiles and tail percentiles of each numeric column by account type."""
    return estimate_quantiles(
        read_valid_customers(spark, data_dir, "tipo_conta", *CUSTOMER_NUMERIC_COLUMNS),
        "tipo_conta",
    )


def approx_financial_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign income segments using approximate tertiles, and include both cutoffs as columns."""
    customers = read_valid_customers(spark, data_dir, INCOME)
    cutoffs = estimate_income_cutoffs(customers)
    cutoff_columns = {
        name: lit(cutoff).cast(MONEY)
        for name, cutoff in zip(("lower_cut", "upper_cut"), cutoffs)
    }
    return with_financial_segment(customers, cutoffs).withColumns(cutoff_columns)
