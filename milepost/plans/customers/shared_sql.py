"""DuckDB SQL fragments shared by the customer reference queries."""

from milepost.functions.readers_sql import trim_sql
from milepost.schemas import (
    CUSTOMER_ARCHIVE,
    CUSTOMER_CATEGORICAL_COLUMNS,
    CUSTOMER_COLUMNS,
    CUSTOMER_NUMERIC_COLUMNS,
)
from milepost.sources.csv_folder_sql import csv_folder_ctes
from milepost.sources.dialects import CUSTOMER_DIALECT


def typed_value(name: str) -> str:
    """Return SQL that casts a numeric column to its data type. Categorical columns are left unchanged."""
    if name in CUSTOMER_CATEGORICAL_COLUMNS:
        return name
    data_type = CUSTOMER_NUMERIC_COLUMNS[name].data_type
    fraction_pattern = "0+" if data_type == "int" else "[0-9]+"
    return rf"""CASE WHEN regexp_full_match({trim_sql(name)}, '[+-]?[0-9]+(\.{fraction_pattern})?')
                     THEN try_cast({trim_sql(name)} AS {data_type}) END"""


def valid_value(name: str) -> str:
    """Return SQL for a column's validated value, which is NULL if outside the column's domain."""
    if name in CUSTOMER_CATEGORICAL_COLUMNS:
        when_clauses = (
            f"WHEN lower(strip_accents('{label}')) THEN '{label}'"
            for label in CUSTOMER_CATEGORICAL_COLUMNS[name].labels
        )
        return (
            f"CASE lower(strip_accents({trim_sql(name)})) {' '.join(when_clauses)} END"
        )
    domain = CUSTOMER_NUMERIC_COLUMNS[name]
    value = typed_value(name)
    upper_bound_sql = (
        "" if domain.greatest is None else f"AND {value} <= {domain.greatest}"
    )
    return f"CASE WHEN {value} >= {domain.least} {upper_bound_sql} THEN {value} END"


def valid_customer_ctes(table: str) -> str:
    """Build the CTEs `valid` (validated values) and `labelled` (adds the age band and income segment)."""
    validated_columns = ", ".join(
        f"{valid_value(name)} AS {name}" for name in CUSTOMER_COLUMNS
    )
    return f"""
valid AS MATERIALIZED (SELECT * REPLACE ({validated_columns}) FROM {table}),
labelled AS MATERIALIZED (
    SELECT *,
           CASE WHEN idade > 65 THEN '65+' WHEN idade > 50 THEN '51-65' WHEN idade > 35 THEN '36-50'
                WHEN idade > 25 THEN '26-35' WHEN idade >= 18 THEN '18-25' END AS faixa_etaria,
           CASE WHEN renda_mensal IS NOT NULL THEN ['Básico', 'Intermediário', 'Premium'][
               1 + 3 * (rank() OVER (ORDER BY renda_mensal NULLS LAST) - 1) // count(renda_mensal) OVER ()
           ] END AS segmento_financeiro
    FROM valid
)"""


def unpivot_dimensions(*dimensions: str) -> str:
    """Build a subquery that unpivots `labelled` to one row per customer and `dimension`, with the value in `label`."""
    selects = (
        f"SELECT '{name}' AS dimension, {name} AS label, * FROM labelled"
        for name in dimensions
    )
    return f"({' UNION ALL '.join(selects)})"


def percent_yes(name: str) -> str:
    """Return SQL for the percentage of a column's non-null values that are `Sim`."""
    return f"100 * avg(({name} = 'Sim')::INT)"


WITH_LOADED_CUSTOMERS = f"WITH {valid_customer_ctes('bank_customers')}"
EXPORT_CTES = csv_folder_ctes(
    "export", CUSTOMER_ARCHIVE, CUSTOMER_DIALECT, CUSTOMER_COLUMNS
)
WITH_EXPORTED_CUSTOMERS = f"WITH {EXPORT_CTES}, {valid_customer_ctes('export_rows')}"
NPS = "100 * avg((satisfacao_geral >= 9)::INT - (satisfacao_geral <= 6)::INT)"
