"""DuckDB reference queries for the digital engagement reports."""

from milepost.plans.customers.shared_sql import (
    WITH_LOADED_CUSTOMERS,
    unpivot_dimensions,
    percent_yes,
)

_ADOPTION_MEASURES = f"""count(*) FILTER (usa_app_mobile = 'Sim') AS app_users,
                count(*) FILTER (usa_app_mobile = 'Não') AS non_users,
                {percent_yes("usa_app_mobile")} AS adoption_pct"""
_MEAN_TRANSACTIONS = "avg(numero_transacoes_mes) AS mean_transactions"

ENGAGEMENT_BY_GROUP = f"""{WITH_LOADED_CUSTOMERS}
SELECT dimension, label, count(*) AS customers, {_ADOPTION_MEASURES}, {_MEAN_TRANSACTIONS}
FROM {unpivot_dimensions("faixa_etaria", "tipo_conta", "usa_app_mobile")} GROUP BY ALL"""

ADOPTION_BY_AGE = f"{WITH_LOADED_CUSTOMERS} SELECT faixa_etaria, {_ADOPTION_MEASURES} FROM labelled GROUP BY ALL"

ADOPTION_BY_ACCOUNT_TYPE = f"{WITH_LOADED_CUSTOMERS} SELECT tipo_conta, {_ADOPTION_MEASURES} FROM valid GROUP BY ALL"

TRANSACTIONS_BY_APP_USE = f"""{WITH_LOADED_CUSTOMERS}
SELECT usa_app_mobile, count(*) AS customers, {_MEAN_TRANSACTIONS} FROM valid GROUP BY ALL"""

APP_TRANSACTIONS_CORRELATION = f"""{WITH_LOADED_CUSTOMERS}
SELECT count(*) AS pairs,
       CASE WHEN count(DISTINCT uses) > 1 AND count(DISTINCT made) > 1 THEN corr(uses::INT, made) END
           AS correlation,
       avg(made) FILTER (uses) AS mean_users, avg(made) FILTER (NOT uses) AS mean_non_users
FROM (SELECT usa_app_mobile = 'Sim' AS uses, numero_transacoes_mes AS made FROM valid)
WHERE uses IS NOT NULL AND made IS NOT NULL"""

MIGRATION_CANDIDATES = f"""{WITH_LOADED_CUSTOMERS}
SELECT cliente_id, idade, tipo_conta, numero_transacoes_mes,
       median(numero_transacoes_mes::DOUBLE) OVER () AS median_transactions
FROM valid QUALIFY usa_app_mobile = 'Não' AND numero_transacoes_mes > median_transactions"""
