"""Load the customer export, cast types, standardize labels, validate values and impute nulls."""

import logging
from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from milepost.functions.numbers import parse_decimal, parse_integer
from milepost.functions.text import parse_label
from milepost.operators.quantiles import exact_quantiles
from milepost.schemas import (
    CUSTOMER_ARCHIVE,
    CUSTOMER_CATEGORICAL_COLUMNS,
    CUSTOMER_COLUMNS,
    CUSTOMER_ID,
    CUSTOMER_NUMERIC_COLUMNS,
    NumericDomain,
)
from milepost.session import run_concurrently
from milepost.sources.csv_folder import CsvFolder
from milepost.sources.dialects import CUSTOMER_DIALECT
from milepost.sources.sinks import (
    resolve_output_folder,
    validate_output_paths,
    write_table,
)
from milepost.sources.storage import checkpoint
from milepost.sources.tables import read_customers, table_path

log = logging.getLogger(__name__)

VALIDATED_NAME = "validated_customers"


def cast_types(customers: DataFrame) -> DataFrame:
    """Cast numeric columns that are still strings to integers or decimals, without range checks."""
    dtypes = dict(customers.dtypes)
    return customers.withColumns(
        {
            name: (
                parse_integer(name)
                if domain.data_type == "int"
                else parse_decimal(name, domain.data_type)
            )
            for name, domain in CUSTOMER_NUMERIC_COLUMNS.items()
            if dtypes.get(name) == "string"
        }
    )


def standardize_labels(customers: DataFrame) -> DataFrame:
    """Map categorical values to their canonical labels. Unrecognized values become null."""
    columns = [
        name for name in customers.columns if name in CUSTOMER_CATEGORICAL_COLUMNS
    ]
    return customers.withColumns(
        {
            name: parse_label(name, CUSTOMER_CATEGORICAL_COLUMNS[name].labels)
            for name in columns
        }
    )


def validate(customers: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Replace invalid values with null, keeping all rows.

    If given, `observation` records the number of rejected values per column when an action runs.
    """
    if observation is not None:
        columns = [name for name in customers.columns if name in CUSTOMER_COLUMNS]
        flagged_df = validate(_flag_non_null(customers, columns, "given"))
        rejected_counts = [
            expr(f"count_if(_given_{name}) - count({name}) AS {name}")
            for name in columns
        ]
        return flagged_df.observe(observation, *rejected_counts).selectExpr(
            *customers.columns
        )
    typed_df = standardize_labels(cast_types(customers))
    columns = [name for name in customers.columns if name in CUSTOMER_NUMERIC_COLUMNS]
    return typed_df.withColumns(
        {
            name: expr(_within_bounds(name, CUSTOMER_NUMERIC_COLUMNS[name]))
            for name in columns
        }
    )


def count_violations(customers: DataFrame) -> DataFrame:
    """Count missing, unparseable, out-of-domain and valid values in a single pass, with one row per column."""
    typed_df = cast_types(_flag_non_null(customers, CUSTOMER_COLUMNS, "given"))
    validated_df = validate(_flag_non_null(typed_df, CUSTOMER_COLUMNS, "readable"))
    count_structs = [f"""struct(
            '{name}' AS column_name,
            count(*) - count_if(_given_{name}) AS missing,
            count_if(_given_{name}) - count_if(_readable_{name}) AS unreadable,
            count_if(_readable_{name}) - count({name}) AS out_of_domain,
            count({name}) AS valid
        )""" for name in CUSTOMER_COLUMNS]
    return validated_df.selectExpr(
        f"array({', '.join(count_structs)}) AS lines"
    ).selectExpr("inline(lines)")


def build_label_mapping(customers: DataFrame) -> DataFrame:
    """Return the canonical label and customer count per categorical column and raw value, including null."""
    label_exprs = [
        when(col("column_name") == name, parse_label("raw_value", domain.labels))
        for name, domain in CUSTOMER_CATEGORICAL_COLUMNS.items()
    ]
    return (
        customers.unpivot(
            [], list(CUSTOMER_CATEGORICAL_COLUMNS), "column_name", "raw_value"
        )
        .groupBy("column_name", "raw_value")
        .agg(coalesce(*label_exprs).alias("label"), F.count("*").alias("customers"))
    )


def impute(valid: DataFrame) -> DataFrame:
    """Impute nulls with each column's lower median or mode, counting them per row in `filled_cells`.

    The analyses never impute automatically, because imputed scores would distort the Net Promoter Score.
    """
    probabilities = {name: [Fraction(1, 2)] for name in CUSTOMER_NUMERIC_COLUMNS}
    medians, modes = run_concurrently(
        valid.sparkSession,
        partial(exact_quantiles, valid, probabilities),
        partial(_get_category_modes, valid),
    )
    fill_values = {
        name: lit(medians[name][0]).cast(domain.data_type)
        for name, domain in CUSTOMER_NUMERIC_COLUMNS.items()
    }
    fill_values.update({name: lit(label) for name, label in modes.items()})
    filled_count_sql = " + ".join(
        f"int(NOT _given_{name} AND {name} IS NOT NULL)" for name in CUSTOMER_COLUMNS
    )
    return (
        _flag_non_null(valid, CUSTOMER_COLUMNS, "given")
        .withColumns(
            {
                name: coalesce(name, fill_value)
                for name, fill_value in fill_values.items()
            }
        )
        .selectExpr(*valid.columns, f"{filled_count_sql} AS filled_cells")
    )


def open_export(spark: SparkSession, location: str) -> CsvFolder:
    """Open a customer export, validating its files and logging the status of each."""
    folder = CsvFolder.open(spark, location, CUSTOMER_DIALECT)
    folder.log_files()
    return folder


def prepare_export(spark: SparkSession, location: str, output: str) -> DataFrame:
    """Validate a customer export and write all of its records to `<output>/validated_customers`."""
    validate_output_paths(spark, [location], output, [VALIDATED_NAME])
    observation = Observation()
    validated_df = validate(
        open_export(spark, location).rows(CUSTOMER_COLUMNS), observation
    )
    written_df = write_table(validated_df, output, VALIDATED_NAME)
    log_rejected(observation.get)
    return written_df


def log_rejected(rejected_counts: dict[str, int]) -> None:
    """Log how many values validation rejected in each column."""
    log.info(
        "rejected values: %s",
        ", ".join(f"{name} {count}" for name, count in rejected_counts.items()),
    )


def read_valid_customers(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read and validate the customer table, selecting the ID and `columns` (all columns by default)."""
    return validate(
        read_customers(spark, data_dir).selectExpr(
            CUSTOMER_ID, *(columns or CUSTOMER_COLUMNS)
        )
    )


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the 14 documented columns of the customer export as strings."""
    return open_export(spark, table_path(data_dir, CUSTOMER_ARCHIVE)).rows(
        CUSTOMER_COLUMNS
    )


def prepare_customer_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cast, standardize and validate the customer export, then write and return the result."""
    return prepare_export(
        spark,
        table_path(data_dir, CUSTOMER_ARCHIVE),
        resolve_output_folder(spark, output),
    )


def cast_customer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customers and cast their numeric columns, without validation."""
    return cast_types(
        read_customers(spark, data_dir).selectExpr(CUSTOMER_ID, *CUSTOMER_COLUMNS)
    )


def standardize_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customers and standardize their labels, leaving numeric columns as strings."""
    return standardize_labels(
        read_customers(spark, data_dir).selectExpr(CUSTOMER_ID, *CUSTOMER_COLUMNS)
    )


def validate_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customers and replace invalid values with null."""
    return read_valid_customers(spark, data_dir)


def category_spelling_map(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write `standardized_customers` and return the mapping from raw values to canonical labels."""
    customers = read_customers(spark, data_dir)
    write_table(
        standardize_labels(customers),
        resolve_output_folder(spark, output),
        "standardized_customers",
    )
    return build_label_mapping(customers)


def customer_violation_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write `validated_customers` and return the domain violation counts per column."""
    customers = read_customers(spark, data_dir)
    write_table(
        validate(customers), resolve_output_folder(spark, output), VALIDATED_NAME
    )
    return count_violations(customers)


def impute_customer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customers and impute missing and invalid values with each column's median or mode."""
    return impute(checkpoint(read_valid_customers(spark, data_dir)))


def _within_bounds(name: str, kind: NumericDomain) -> str:
    upper_bound_sql = "" if kind.greatest is None else f" AND {name} <= {kind.greatest}"
    return f"IF({name} >= {kind.least}{upper_bound_sql}, {name}, NULL)"


def _flag_non_null(
    customers: DataFrame, columns: Sequence[str], step: str
) -> DataFrame:
    """Add a boolean `_<step>_<column>` flag per column, marking values that are non-null at this step."""
    return customers.selectExpr(
        "*", *(f"{name} IS NOT NULL AS _{step}_{name}" for name in columns)
    )


def _get_category_modes(valid: DataFrame) -> dict[str, str]:
    """Return the mode of each categorical column, breaking ties by the smallest label.

    Cardinality is low, so the counts are safe to collect to the driver.
    """
    counts = (
        valid.unpivot([], list(CUSTOMER_CATEGORICAL_COLUMNS), "name", "label")
        .dropna()
        .groupBy("name", "label")
        .count()
    )
    modes = {}
    for row in sorted(counts.collect(), key=lambda row: (-row["count"], row["label"])):
        modes.setdefault(row["name"], row["label"])
    return modes
