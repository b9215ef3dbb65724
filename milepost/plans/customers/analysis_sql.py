"""DuckDB reference queries for the customer job and the reports that combine its analyses."""

from milepost.plans.customers.shared_sql import (
    WITH_EXPORTED_CUSTOMERS,
    WITH_LOADED_CUSTOMERS,
    NPS,
    unpivot_dimensions,
    percent_yes,
)

_HEADLINE_METRICS = [
    ("age_profile", "faixa_etaria", "mean_income", "avg(renda_mensal)"),
    ("age_profile", "faixa_etaria", "mean_score", "avg(score_credito)"),
    ("age_profile", "faixa_etaria", "mean_balance", "avg(saldo_conta)"),
    ("product_nps", "tipo_conta", "nps", NPS),
    ("app_adoption", "faixa_etaria", "adoption_pct", percent_yes("usa_app_mobile")),
]
_CHURN_MEASURES = f"""count(*) AS customers, count(churn) AS known, count(*) FILTER (churn = 'Sim') AS churned,
             {percent_yes("churn")} AS churn_pct"""

HEADLINE_REPORTS = WITH_EXPORTED_CUSTOMERS + " UNION ALL ".join(
    f"""SELECT '{report}' AS report, {label} AS label, '{metric}' AS metric, {value} AS value,
               count(*) AS customers
        FROM labelled GROUP BY {label}"""
    for report, label, metric, value in _HEADLINE_METRICS
)

CHURN_RATES = f"""{WITH_LOADED_CUSTOMERS}
SELECT dimension, label, {_CHURN_MEASURES}
FROM {unpivot_dimensions("faixa_etaria", "tipo_conta", "usa_app_mobile", "participa_programa_fidelidade")}
GROUP BY ALL
UNION ALL SELECT 'total', 'total', {_CHURN_MEASURES} FROM valid"""

SCORECARD = f"""{WITH_LOADED_CUSTOMERS}
SELECT if(grouping(c.faixa_etaria) = 1, 'total', c.faixa_etaria) AS faixa_etaria,
       if(grouping(c.segmento_financeiro) = 1, 'total', c.segmento_financeiro) AS segmento_financeiro,
       if(grouping(c.tipo_conta) = 1, 'total', c.tipo_conta) AS tipo_conta,
       count(*) AS customers, {NPS} AS nps, {percent_yes("usa_app_mobile")} AS adoption_pct,
       {percent_yes("churn")} AS churn_pct, sum(saldo_conta)::DECIMAL(26,2) AS total_balance
FROM labelled AS c GROUP BY CUBE (c.faixa_etaria, c.segmento_financeiro, c.tipo_conta) HAVING count(*) > 0"""
