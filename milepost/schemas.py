"""Schemas and value domains for the accident, survey and customer datasets."""

from dataclasses import dataclass

SOURCE_FILE = "arquivo_origem"
RECEIVED_AT = "received_at"
COORDINATE_COLUMNS = ("latitude", "longitude")
# Join key column names shared by both feeds.
JOIN_KEY = (*COORDINATE_COLUMNS, "key_date")
# Suffix for survey columns whose names collide with accident columns.
SURVEY_SUFFIX = "_dnit"


@dataclass(frozen=True)
class Feed:
    """An input dataset for the enrichment join.

    `name` labels its folder in reports, `table` holds its loaded rows and `archive` holds its raw files.
    `columns` lists the target schema in order, and `date` names the date column used in the join.
    """

    name: str
    table: str
    archive: str
    date: str
    columns: tuple[str, ...]
    other_columns: tuple[str, ...] = ()

    @property
    def key(self) -> tuple[str, ...]:
        """The join key columns, as named in this feed."""
        return (*COORDINATE_COLUMNS, self.date)

    @property
    def content(self) -> tuple[str, ...]:
        """The schema columns, excluding the source file name column."""
        return tuple(name for name in self.columns if name != SOURCE_FILE)


# One row per person, cause and crash type of an accident.
ACCIDENTS = Feed(
    name="accidents",
    table="accidents",
    archive="accident_files",
    date="data_inversa",
    columns=(
        "id",
        "data_inversa",
        "dia_semana",
        "horario",
        "uf",
        "br",
        "km",
        "municipio",
        "causa_principal",
        "causa_acidente",
        "ordem_tipo_acidente",
        "tipo_acidente",
        "classificacao_acidente",
        "fase_dia",
        "sentido_via",
        "condicao_metereologica",
        "tipo_pista",
        "tracado_via",
        "uso_solo",
        "id_veiculo",
        "tipo_veiculo",
        "marca",
        "ano_fabricacao_veiculo",
        "estado_fisico",
        "idade",
        "sexo",
        "ilesos",
        "feridos_leves",
        "feridos_graves",
        "mortos",
        "latitude",
        "longitude",
    ),
    other_columns=("pesid", "tipo_envolvido", "delegacia"),
)

# One row per measurement of a road segment.
SURVEYS = Feed(
    name="surveys",
    table="road_surveys",
    archive="survey_files",
    date="data",
    columns=(
        "uf",
        "rodovia",
        "km_inicial",
        "km_final",
        "extensao_km",
        "data",
        "latitude",
        "longitude",
        "icmnp",
        "arquivo_origem",
        "observacao",
        "icc",
        "icp",
        "icm",
    ),
    other_columns=("contrato", "sentido"),
)

FEEDS = (ACCIDENTS, SURVEYS)

MONEY = "decimal(16,2)"
YES, NO = "Sim", "Não"


@dataclass(frozen=True)
class NumericDomain:
    """The data type (`int` or `MONEY`) and inclusive bounds of a numeric column."""

    data_type: str
    least: int = 0
    greatest: int | None = None


@dataclass(frozen=True)
class CategoricalDomain:
    """The allowed values of a categorical string column."""

    labels: tuple[str, ...]


CUSTOMER_TABLE = "bank_customers"
CUSTOMER_ARCHIVE = "customer_files"
CUSTOMER_ID = "cliente_id"

# The customer export's columns, in order, with their valid values.
CUSTOMER_DOMAINS: dict[str, NumericDomain | CategoricalDomain] = {
    "idade": NumericDomain("int", 18, 100),
    "genero": CategoricalDomain(("M", "F")),
    "renda_mensal": NumericDomain(MONEY),
    "saldo_conta": NumericDomain(MONEY),
    "score_credito": NumericDomain("int", 300, 850),
    "possui_cartao_credito": CategoricalDomain((YES, NO)),
    "tipo_conta": CategoricalDomain(("Corrente", "Poupança", "Salário")),
    "usa_app_mobile": CategoricalDomain((YES, NO)),
    "participa_programa_fidelidade": CategoricalDomain((YES, NO)),
    "satisfacao_geral": NumericDomain("int", 0, 10),
    "numero_transacoes_mes": NumericDomain("int"),
    "media_valor_transacao": NumericDomain(MONEY),
    "atrasos_pagamento": NumericDomain("int"),
    "churn": CategoricalDomain((YES, NO)),
}
CUSTOMER_COLUMNS = tuple(CUSTOMER_DOMAINS)
CUSTOMER_NUMERIC_COLUMNS = {
    name: domain
    for name, domain in CUSTOMER_DOMAINS.items()
    if isinstance(domain, NumericDomain)
}
CUSTOMER_CATEGORICAL_COLUMNS = {
    name: domain
    for name, domain in CUSTOMER_DOMAINS.items()
    if isinstance(domain, CategoricalDomain)
}
