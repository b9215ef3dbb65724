"""DuckDB reference queries for customer segmentation and profiles."""

from milepost.plans.customers.shared_sql import (
    EXPORT_CTES,
    WITH_LOADED_CUSTOMERS,
    valid_value,
)

_MEANS = "avg(renda_mensal) AS mean_income, avg(score_credito) AS mean_score, avg(saldo_conta) AS mean_balance"

BANDS_AND_SEGMENTS = f"{WITH_LOADED_CUSTOMERS} SELECT cliente_id, faixa_etaria, segmento_financeiro FROM labelled"

AGE_BAND_PROFILE = f"{WITH_LOADED_CUSTOMERS} SELECT faixa_etaria, count(*) AS customers, {_MEANS} FROM labelled GROUP BY ALL"

SEGMENT_PROFILE = f"""{WITH_LOADED_CUSTOMERS}
SELECT segmento_financeiro, count(*) AS customers, min(renda_mensal) AS min_income,
       max(renda_mensal) AS max_income, {_MEANS}
FROM labelled GROUP BY ALL"""

ACCOUNT_TYPE_PROFILE = f"{WITH_LOADED_CUSTOMERS} SELECT tipo_conta, count(*) AS customers, {_MEANS} FROM valid GROUP BY ALL"

SEGMENTS_OF_EXPORT = f"""{WITH_LOADED_CUSTOMERS}, {EXPORT_CTES},
cuts AS (
    SELECT list_sort(list(renda_mensal))[(count(*) + 2) // 3] AS lower,
           list_sort(list(renda_mensal))[(2 * count(*) + 2) // 3] AS upper
    FROM valid WHERE renda_mensal IS NOT NULL
),
incomes AS (
    SELECT file_name, record_no::BIGINT AS record_no, {valid_value("renda_mensal")} AS income
    FROM (SELECT *, cells[list_position(names, 'renda_mensal')] AS renda_mensal FROM export_records)
)
SELECT file_name, record_no,
       CASE WHEN income <= (SELECT lower FROM cuts) THEN 'Básico'
            WHEN income <= (SELECT upper FROM cuts) THEN 'Intermediário'
            WHEN income > (SELECT upper FROM cuts) THEN 'Premium' END AS segmento_financeiro
FROM incomes"""
