"""Reports matched with their submission status while both keep arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedflow.sources.schemas import STATUS_SCHEMA
from bedflow.streaming.jobs import _run, _summed_batches, report_stream


def run_streaming_report_status(spark: SparkSession, report_source: str, status_source: str, state_dir: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Every report version with what is known of its status; a status may come long before or after it.

    Two streams share the state folder.  One appends each report version once.  The other keeps,
    per status id and micro-batch, whether a live and whether a deleted row has been seen.
    They meet when the result is read, so a late status reaches its reports at once and no report
    waits in memory, however many have the same status id.
    """
    versions = report_stream(spark, report_source, max_files_per_trigger).dropDuplicates(["_id", "atualizado_em"]).select(
        "_id", "atualizado_em", "id_hospital", "id_status")
    _run(versions.writeStream.format("parquet").option("path", f"{state_dir}/versions"), f"{state_dir}/checkpoint-versions")

    reader = spark.readStream.schema(STATUS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    statuses = reader.parquet(status_source).filter("id_status is not null").select(
        "id_status", F.coalesce(~F.col("excluido"), F.lit(False)).alias("is_live"), F.coalesce("excluido", F.lit(False)).alias("is_deleted"))

    def seen(rows: DataFrame) -> DataFrame:
        return rows.groupBy("id_status").agg(F.max("is_live").alias("is_live"), F.max("is_deleted").alias("is_deleted"))

    known = seen(_summed_batches(statuses, seen, f"{state_dir}/statuses")).withColumn("has_status", F.lit(True))
    return spark.read.schema(versions.schema).parquet(f"{state_dir}/versions").join(known, "id_status", "left").select(
        "_id", "atualizado_em", "id_hospital", "id_status", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("has_status", "is_live", "is_deleted")))
