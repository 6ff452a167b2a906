"""Alerts for facilities that have stopped reporting, kept right while reports arrive in any order.

What a facility has sent is remembered as spells: stretches of time without a silence.  A report
that arrives late may extend a spell or join two of them, which corrects or withdraws an alert.
Spells are few per facility, so the state stays small however many reports there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedflow.sources.sinks import current_path, publish, read_current
from bedflow.streaming.jobs import _run, report_stream

SILENT_HOURS = 168
_SILENT = f"INTERVAL '{SILENT_HOURS}' HOUR"


def reporting_spells(reports: DataFrame) -> DataFrame:
    """Each facility's reports of a day as one spell, so that a busy facility costs one row per day."""
    day = F.col("criado_em").cast("date")
    return reports.filter("id_hospital is not null and criado_em is not null").groupBy("id_hospital", day.alias("_day")).agg(
        F.min("criado_em").alias("first"), F.max("criado_em").alias("last")).drop("_day")


def joined_spells(spells: DataFrame) -> DataFrame:
    """Join spells of a facility that overlap or lie no more than SILENT_HOURS apart."""
    line = Window.partitionBy("id_hospital").orderBy("first", "last")
    before = F.max("last").over(line.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first") <= before + F.expr(_SILENT), 0).otherwise(1)
    return spells.withColumn("_begins", begins).withColumn("_spell", F.sum("_begins").over(line.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        "id_hospital", "_spell").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_spell")


def silences(spells: DataFrame) -> DataFrame:
    """One alert per silence: past ones with the next report, and those that last at the latest report of any facility."""
    following = F.lead("first").over(Window.partitionBy("id_hospital").orderBy("first"))
    latest = spells.agg(F.max("last").alias("_latest"))
    ends = spells.select("id_hospital", F.col("last").alias("silent_since"), (F.col("last") + F.expr(_SILENT)).alias("alert_at"), following.alias("resumed_at"))
    # The latest report is a single row.
    return ends.join(F.broadcast(latest), F.col("resumed_at").isNotNull() | (F.col("alert_at") < F.col("_latest"))).drop("_latest")


def run_streaming_silent_facility_alerts(spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raise an alert when a facility has sent no new report for SILENT_HOURS, while it is still silent.

    Every micro-batch publishes the alerts as they stand.  Time is that of the reports: a silence
    shows as soon as another facility reports late enough.  Adding the same reports again changes
    nothing, so a micro-batch that is repeated after a stop does no harm.
    """
    spells_dir, alerts_dir = f"{state_dir}/spells", f"{state_dir}/alerts"

    def merge(batch: DataFrame, _epoch: int) -> None:
        spells = reporting_spells(batch)
        if current_path(spark, spells_dir):
            spells = spells.unionByName(read_current(spark, spells_dir))
        publish(joined_spells(spells), spells_dir)
        publish(silences(read_current(spark, spells_dir)), alerts_dir)

    _run(report_stream(spark, source, max_files_per_trigger).select("id_hospital", "criado_em").writeStream.foreachBatch(merge), f"{state_dir}/checkpoint")
    if current_path(spark, spells_dir) is None:
        return silences(joined_spells(reporting_spells(spark.createDataFrame([], "id_hospital long, criado_em timestamp_ntz"))))
    return read_current(spark, alerts_dir)
