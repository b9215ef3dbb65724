"""DuckDB reference SQL for the warehouse load."""

from milepost.plans.roads.shared_sql import TYPED_FEED_CTES

_ACCIDENT_ATTRIBUTES = """data_inversa, dia_semana, horario, uf, br, km, municipio, classificacao_acidente, fase_dia, sentido_via,
               condicao_metereologica, tipo_pista, tracado_via, uso_solo, latitude, longitude"""
_VEHICLE_ATTRIBUTES = "tipo_veiculo, marca, ano_fabricacao_veiculo"
_PERSON_ATTRIBUTES = "id_veiculo, tipo_envolvido, estado_fisico, idade, sexo, ilesos, feridos_leves, feridos_graves, mortos"


def _latest_records_sql(key_columns: str, attributes: str) -> str:
    order_by = ", ".join(
        f"{name} DESC NULLS LAST" for name in ["received_at", *attributes.split(",")]
    )
    return f"(SELECT DISTINCT ON ({key_columns}) {key_columns}, {attributes}, received_at FROM a ORDER BY {order_by})"


CURRENT_PEOPLE = f"""
WITH {TYPED_FEED_CTES}
SELECT id, pesid, {_ACCIDENT_ATTRIBUTES}, {_VEHICLE_ATTRIBUTES}, {_PERSON_ATTRIBUTES}, person.received_at AS updated_at
FROM {_latest_records_sql("id, pesid", _PERSON_ATTRIBUTES)} AS person
JOIN {_latest_records_sql("id", _ACCIDENT_ATTRIBUTES)} USING (id)
LEFT JOIN {_latest_records_sql("id, id_veiculo", _VEHICLE_ATTRIBUTES)} USING (id, id_veiculo)
WHERE pesid IS NOT NULL"""
