"""Batch jobs that write their results: the analysis run, report validation, version history.

The analysis run reads the four tables once, writes the clean table, reads
it back (which also cuts the lineage, so a lost executor recomputes from the
written table, not from the raw scans) and runs the seven analyses on it.
All results of a run are published together.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedflow.functions.periods import cast_date
from bedflow.operators.cleaning import clean_reports
from bedflow.plans import analyses
from bedflow.sources.schemas import MEASURES
from bedflow.sources.sinks import current_path, publish, read_current, record_commit
from bedflow.sources.tables import Inputs

CLEAN_ANALYSES = ["icu_trend", "state_monthly_outcomes", "municipality_mortality", "icu_anomalies",
                  "weekly_outcomes", "state_icu_benchmark"]


def analysis_batch_run(inputs: Inputs, output_root: str, run_date: str | None = None) -> DataFrame:
    """Build the clean table once, run the seven analyses on it and write every result.

    Returns one row per result: ``analysis`` and ``row_count``.  All results of a run
    become current together, in one commit under ``<root>/run_date=<day>``; a later run for
    the same day replaces them together.  :func:`read_run_result` reads them.
    """
    spark = inputs.reports.sparkSession
    run_dir = f"{output_root.rstrip('/')}/run_date={run_date or dt.date.today().isoformat()}"
    version = f"v-{uuid.uuid4().hex}"

    def stored(name: str, df: DataFrame) -> DataFrame:
        path = f"{run_dir}/{version}/{name}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    # Each source table is read once, so all results are of the same state of it.
    inputs = Inputs(**{name: stored(f"inputs/{name}", df) for name, df in vars(inputs).items()})
    clean = stored("clean_reports", clean_reports(inputs.reports, inputs.status, inputs.locations))
    counts = {"clean_reports": clean.count()}
    for name in CLEAN_ANALYSES:
        counts[name] = stored(name, getattr(analyses, name)(clean).coalesce(1)).count()
    profile = analyses.submission_profile(inputs.reports, inputs.status, inputs.locations, inputs.hospitals)
    counts["submission_profile"] = stored("submission_profile", profile.coalesce(1)).count()
    record_commit(spark, run_dir, {"version": version, "row_counts": counts})
    return spark.createDataFrame(list(counts.items()), "analysis string, row_count bigint")


def read_run_result(spark: SparkSession, output_root: str, run_date: str, name: str) -> DataFrame:
    """One result of the latest finished run for a day."""
    return spark.read.parquet(f"{current_path(spark, f'{output_root}/run_date={run_date}')}/{name}")


VALIDATION_RULES = ["missing_notification", "negative_measure", "notified_after_creation", "unknown_status",
                    "unknown_location"]


def validate_reports(reports: DataFrame, status: DataFrame, locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Check raw report rows against the load rules.

    Returns ``(quarantine, validated)``: one quarantine row per row
    occurrence and failed rule (``_id``, ``atualizado_em``, ``id_status``,
    ``reason``), and the rows that fail no rule, unchanged.
    """
    known_status = status.select("id_status").distinct().withColumn("_status_ok", F.lit(True))
    known_place = locations.select("id_local").distinct().withColumn("_place_ok", F.lit(True))
    negative = F.lit(False)
    for m in MEASURES:
        negative = negative | F.coalesce(F.col(m) < 0, F.lit(False))
    tests = {
        "missing_notification": F.col("data_notificacao").isNull(),
        "negative_measure": negative,
        "notified_after_creation": F.coalesce(cast_date("data_notificacao") > cast_date("criado_em"), F.lit(False)),
    }
    # Rules on the row alone are checked first, so the quarantine's joins carry their outcome instead of
    # all measures, and rows that fail one never reach the joins of the validated table.
    tested = reports.withColumns({f"_{rule}": failed for rule, failed in tests.items()})
    keys = ["_id", "atualizado_em", "id_status"]
    checked = tested.select(*keys, "id_local", *(f"_{rule}" for rule in tests)).join(known_status, "id_status", "left").join(
        known_place, "id_local", "left").withColumns({"_unknown_status": F.col("_status_ok").isNull(), "_unknown_location": F.col("_place_ok").isNull()})
    reasons = F.filter(F.array(*[F.when(F.col(f"_{r}"), F.lit(r)) for r in VALIDATION_RULES]), lambda x: x.isNotNull())
    quarantine = checked.select(*keys, F.explode(reasons).alias("reason"))
    passed = tested.filter(~F.greatest(*(f"_{rule}" for rule in tests))).select(*reports.columns)
    validated = passed.join(known_place, "id_local", "left_semi").join(known_status, "id_status", "left_semi").select(*reports.columns)
    return quarantine, validated


def raw_report_validation(inputs: Inputs, output_root: str) -> DataFrame:
    """Validate the raw reports, publish the quarantine and validated tables, return the quarantine."""
    spark = inputs.reports.sparkSession
    quarantine, validated = validate_reports(inputs.reports, inputs.status, inputs.locations)
    publish(quarantine, f"{output_root}/quarantine")
    publish(validated, f"{output_root}/validated")
    return read_current(spark, f"{output_root}/quarantine")


def publish_version_history(history: DataFrame, output_root: str) -> DataFrame:
    """Publish the report version history and return the published table."""
    publish(history, f"{output_root}/report_version_history")
    return read_current(history.sparkSession, f"{output_root}/report_version_history")

