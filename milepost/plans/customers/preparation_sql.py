"""DuckDB reference queries for customer data preparation."""

from milepost.plans.customers.shared_sql import (
    WITH_EXPORTED_CUSTOMERS,
    WITH_LOADED_CUSTOMERS,
    typed_value,
    valid_value,
)
from milepost.schemas import CUSTOMER_CATEGORICAL_COLUMNS, CUSTOMER_COLUMNS


def _imputed_value_sql(name: str) -> str:
    if name in CUSTOMER_CATEGORICAL_COLUMNS:
        return f"(SELECT {name} FROM valid GROUP BY {name} ORDER BY count({name}) DESC, {name} LIMIT 1)"
    return f"(SELECT list_sort(list({name}))[(count({name}) + 1) // 2] FROM valid WHERE {name} IS NOT NULL)"


EXPORTED_RECORDS = (
    f"{WITH_EXPORTED_CUSTOMERS} SELECT * EXCLUDE (record_no) FROM export_rows"
)

VALID_EXPORTED_RECORDS = (
    f"{WITH_EXPORTED_CUSTOMERS} SELECT * EXCLUDE (record_no) FROM valid"
)

TYPED_CUSTOMERS = f"""
SELECT cliente_id, {", ".join(f"{typed_value(name)} AS {name}" for name in CUSTOMER_COLUMNS)}
FROM bank_customers"""

RELABELLED_CUSTOMERS = f"""
SELECT * REPLACE ({", ".join(f"{valid_value(name)} AS {name}" for name in CUSTOMER_CATEGORICAL_COLUMNS)})
FROM bank_customers"""

VALID_CUSTOMERS = f"{WITH_LOADED_CUSTOMERS} SELECT * FROM valid"

LABEL_MAPPING = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name} AS raw_value, {valid_value(name)} AS label, count(*) AS customers
        FROM bank_customers GROUP BY {name}"""
    for name in CUSTOMER_CATEGORICAL_COLUMNS
)

VIOLATION_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) FILTER (cell IS NULL) AS missing,
               count(cell) FILTER (typed IS NULL) AS unreadable,
               count(typed) FILTER (kept IS NULL) AS out_of_domain, count(kept) AS valid
        FROM (SELECT {name} AS cell, {typed_value(name)} AS typed, {valid_value(name)} AS kept
              FROM bank_customers)""" for name in CUSTOMER_COLUMNS
)

IMPUTED_CUSTOMERS = f"""{WITH_LOADED_CUSTOMERS},
filled AS (
    SELECT cliente_id, {", ".join(f"coalesce({name}, {_imputed_value_sql(name)}) AS {name}" for name in CUSTOMER_COLUMNS)}
    FROM valid
)
SELECT filled.*,
       {" + ".join(f"(filled.{name} IS DISTINCT FROM valid.{name})::INT" for name in CUSTOMER_COLUMNS)}
           AS filled_cells
FROM filled JOIN valid USING (cliente_id)"""
