"""Read input tables from a data folder. Each table is a file or folder named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from milepost.schemas import ACCIDENTS, CUSTOMER_TABLE, SURVEYS
from milepost.sources.storage import child_path


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table."""
    return child_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def read_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingested accident rows, with values as raw strings."""
    return read_table(spark, data_dir, ACCIDENTS.table)


def read_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingested road-survey rows, with values as raw strings."""
    return read_table(spark, data_dir, SURVEYS.table)


def read_road_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the ingested accident and survey tables."""
    return read_accidents(spark, data_dir), read_surveys(spark, data_dir)


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingested customer records, with values as raw strings."""
    return read_table(spark, data_dir, CUSTOMER_TABLE)
