"""Declared schemas of the four input tables.

Every field is nullable: the source system declares neither keys nor foreign
keys, so no job may rely on them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve measures, in their canonical order: eight occupied-bed counts
# (ward / ICU for suspected, confirmed, COVID-form and whole-hospital fields),
# then deaths and discharges of suspected and confirmed cases.
MEASURES = [
    "ocupacao_suspeito_cli",
    "ocupacao_suspeito_uti",
    "ocupacao_confirmado_cli",
    "ocupacao_confirmado_uti",
    "ocupacao_covid_cli",
    "ocupacao_covid_uti",
    "ocupacao_hospitalar_cli",
    "ocupacao_hospitalar_uti",
    "saida_suspeita_obitos",
    "saida_suspeita_altas",
    "saida_confirmada_obitos",
    "saida_confirmada_altas",
]
BED_MEASURES = MEASURES[:8]
EXIT_MEASURES = MEASURES[8:]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


REPORT_SCHEMA = _struct(
    [
        ("_id", T.LongType()),
        ("id_hospital", T.LongType()),
        ("id_local", T.LongType()),
        ("id_status", T.LongType()),
        ("data_notificacao", T.TimestampNTZType()),
        ("criado_em", T.TimestampNTZType()),
        ("atualizado_em", T.TimestampNTZType()),
    ]
    + [(m, T.LongType()) for m in MEASURES]
)

STATUS_SCHEMA = _struct(
    [
        ("id_status", T.LongType()),
        ("excluido", T.BooleanType()),
        ("origem", T.StringType()),
        ("usuario_sistema", T.StringType()),
    ]
)

LOCATION_SCHEMA = _struct(
    [
        ("id_local", T.LongType()),
        ("estado", T.StringType()),
        ("municipio", T.StringType()),
        ("estado_notificacao", T.StringType()),
        ("municipio_notificacao", T.StringType()),
    ]
)

HOSPITAL_SCHEMA = _struct([("id_hospital", T.LongType()), ("cnes", T.StringType())])

CAPACITY_SCHEMA = _struct(
    [
        ("id_hospital", T.LongType()),
        ("vigente_desde", T.TimestampNTZType()),
        ("leitos_cli", T.LongType()),
        ("leitos_uti", T.LongType()),
    ]
)

MUNICIPALITY_SCHEMA = _struct([("id_municipio", T.LongType()), ("estado", T.StringType()), ("municipio", T.StringType())])

POPULATION_SCHEMA = _struct([("estado", T.StringType()), ("municipio", T.StringType()), ("populacao", T.LongType())])

TABLE_SCHEMAS = {
    "registro_ocupacao": REPORT_SCHEMA,
    "status_envio": STATUS_SCHEMA,
    "localidade": LOCATION_SCHEMA,
    "hospital": HOSPITAL_SCHEMA,
}


class SchemaMismatch(ValueError):
    """An input table lacks a declared column or stores it in an incompatible type."""
