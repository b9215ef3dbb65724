"""DuckDB reference queries for the satisfaction reports."""

from milepost.plans.customers.shared_sql import (
    WITH_LOADED_CUSTOMERS,
    NPS,
    unpivot_dimensions,
)
from milepost.schemas import CUSTOMER_NUMERIC_COLUMNS

_RESPONSES = "count(satisfacao_geral) AS responses"
_NPS_MEASURES = f"""{_RESPONSES}, count(*) FILTER (satisfacao_geral >= 9) AS promoters,
           count(*) FILTER (satisfacao_geral <= 6) AS detractors, {NPS} AS nps"""
_SATISFACTION_MEASURES = "avg(satisfacao_geral) AS mean_satisfaction, stddev_samp(satisfacao_geral) AS stddev_satisfaction"
_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{name}' AS driver, count(*) AS pairs,
               CASE WHEN count(DISTINCT {name}) > 1 AND count(DISTINCT satisfacao_geral) > 1
                    THEN corr({name}, satisfacao_geral) END AS correlation
        FROM valid WHERE {name} IS NOT NULL AND satisfacao_geral IS NOT NULL"""
    for name in CUSTOMER_NUMERIC_COLUMNS
    if name != "satisfacao_geral"
)

SATISFACTION_BY_GROUP = f"""{WITH_LOADED_CUSTOMERS}
SELECT dimension, label, count(*) AS customers, {_NPS_MEASURES}, {_SATISFACTION_MEASURES}
FROM {unpivot_dimensions("tipo_conta", "usa_app_mobile", "segmento_financeiro")} GROUP BY ALL"""

NPS_BY_ACCOUNT_TYPE = f"{WITH_LOADED_CUSTOMERS} SELECT tipo_conta, {_NPS_MEASURES} FROM valid GROUP BY ALL"

NPS_BY_APP_USE = f"{WITH_LOADED_CUSTOMERS} SELECT usa_app_mobile, {_NPS_MEASURES} FROM valid GROUP BY ALL"

SATISFACTION_BY_SEGMENT = f"{WITH_LOADED_CUSTOMERS} SELECT segmento_financeiro, {_RESPONSES}, {_SATISFACTION_MEASURES} FROM labelled GROUP BY ALL"

SATISFACTION_BY_APP_USE = f"{WITH_LOADED_CUSTOMERS} SELECT usa_app_mobile, {_RESPONSES}, {_SATISFACTION_MEASURES} FROM valid GROUP BY ALL"

RANKED_CORRELATIONS = f"""{WITH_LOADED_CUSTOMERS}
SELECT *, row_number() OVER (ORDER BY round(abs(correlation), 12) DESC NULLS LAST, driver)::INT AS driver_rank
FROM ({_CORRELATIONS})"""

LOYALTY_COMPARISON = f"""{WITH_LOADED_CUSTOMERS}
SELECT count(score) FILTER (member) AS members, count(score) FILTER (NOT member) AS non_members,
       avg(score) FILTER (member) AS mean_members, avg(score) FILTER (NOT member) AS mean_non_members,
       mean_members - mean_non_members AS difference
FROM (SELECT satisfacao_geral AS score, participa_programa_fidelidade = 'Sim' AS member FROM valid)"""
