"""Normalise the flat accident rows into current-state accident, vehicle and person tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from milepost.operators.keys import standardize_keys
from milepost.schemas import ACCIDENTS, RECEIVED_AT
from milepost.sources.sinks import resolve_output_folder, write_tables
from milepost.sources.tables import read_accidents

# Attribute columns of each entity, listed in tie-breaking order.
ACCIDENT_ATTRIBUTES = (
    *(
        "data_inversa",
        "dia_semana",
        "horario",
        "uf",
        "br",
        "km",
        "municipio",
        "classificacao_acidente",
        "fase_dia",
    ),
    *(
        "sentido_via",
        "condicao_metereologica",
        "tipo_pista",
        "tracado_via",
        "uso_solo",
        "latitude",
        "longitude",
    ),
)
VEHICLE_ATTRIBUTES = ("tipo_veiculo", "marca", "ano_fabricacao_veiculo")
PERSON_ATTRIBUTES = (
    *("id_veiculo", "tipo_envolvido", "estado_fisico", "idade", "sexo"),
    *("ilesos", "feridos_leves", "feridos_graves", "mortos"),
)


def load_warehouse(accidents: DataFrame, output: str) -> dict[str, DataFrame]:
    """Publish the `accident`, `vehicle` and `person` tables to `output`, each with one row per key.

    All attributes, including nulls, come from the key's most recently received row, so corrections take effect. Ties
    go to the row with the greatest attribute values. Partial aggregation keeps one row per key in each task before the shuffle.
    """
    parsed_df = standardize_keys(accidents, ACCIDENTS.date)

    def get_latest_records(
        key_columns: list[str], attributes: tuple[str, ...]
    ) -> DataFrame:
        latest = F.max(struct(col(RECEIVED_AT).alias("updated_at"), *attributes)).alias(
            "latest"
        )
        valid_df = parsed_df.filter(
            " AND ".join(f"{name} IS NOT NULL" for name in key_columns)
        )
        return (
            valid_df.groupBy(key_columns).agg(latest).select(*key_columns, "latest.*")
        )

    tables = {
        "accident": get_latest_records(["id"], ACCIDENT_ATTRIBUTES),
        "vehicle": get_latest_records(["id", "id_veiculo"], VEHICLE_ATTRIBUTES),
        "person": get_latest_records(["id", "pesid"], PERSON_ATTRIBUTES),
    }
    return write_tables(tables, output)


def accident_warehouse_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish current accident, vehicle and person tables, and return each person joined to their accident and vehicle."""
    tables = load_warehouse(
        read_accidents(spark, data_dir), resolve_output_folder(spark, output)
    )
    return (
        tables["person"]
        .join(tables["vehicle"].drop("updated_at"), ["id", "id_veiculo"], "left")
        .join(tables["accident"].drop("updated_at"), "id")
        .select(
            "id",
            "pesid",
            *ACCIDENT_ATTRIBUTES,
            *VEHICLE_ATTRIBUTES,
            *PERSON_ATTRIBUTES,
            "updated_at",
        )
    )
