"""The clean table, stored once and read by every analysis, also from SQL as ``vw_analises``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedflow.operators.cleaning import clean_reports
from bedflow.sources.schemas import LOCATION_SCHEMA, REPORT_SCHEMA, STATUS_SCHEMA
from bedflow.sources.sinks import publish, read_commit, read_current
from bedflow.sources.tables import read_table, table_path

CLEAN_VIEW = "vw_analises"
SOURCES = {"registro_ocupacao": REPORT_SCHEMA, "status_envio": STATUS_SCHEMA, "localidade": LOCATION_SCHEMA}


def files_state(spark: SparkSession, paths: list[str]) -> str:
    """A text that changes whenever a file below ``paths`` is added, removed or rewritten; reads no file."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return "/".join(str(v) for v in files.agg(F.count("*"), F.sum("length"), F.sum(mark)).first())


def stored_clean_table(spark: SparkSession, base_dir: str, store: str, rebuild: bool = False) -> DataFrame:
    """The clean table of the input tables in ``base_dir``, kept in the folder ``store``.

    Without ``rebuild`` it is built again only when a file of its three input tables has changed since.  A
    new table replaces the old one in one commit, so readers see either.  The session's
    view ``vw_analises`` shows the table returned last.
    """
    state = files_state(spark, [table_path(base_dir, name) for name in SOURCES])
    if rebuild or (read_commit(spark, store) or {}).get("inputs") != state:
        reports, status, locations = (read_table(spark, table_path(base_dir, n), s, n) for n, s in SOURCES.items())
        publish(clean_reports(reports, status, locations), store, {"inputs": state})
    clean = read_current(spark, store)
    clean.createOrReplaceTempView(CLEAN_VIEW)
    return clean


def clean_table_months(spark: SparkSession) -> DataFrame:
    """What the stored clean table holds per notification month, read by its SQL name."""
    return spark.sql(f"""
        SELECT CAST(trunc(data_notificacao, 'month') AS DATE) AS month, count(*) AS rows,
               count(DISTINCT id_hospital) AS hospitals, max(atualizado_em) AS last_update,
               sum(ocupacao_hospitalar_cli + ocupacao_hospitalar_uti) AS total_ocupacao,
               sum(saida_suspeita_altas + saida_confirmada_altas) AS total_altas,
               sum(saida_suspeita_obitos + saida_confirmada_obitos) AS total_obitos
        FROM {CLEAN_VIEW} GROUP BY 1""")
