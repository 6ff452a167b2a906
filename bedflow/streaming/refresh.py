"""Keep all streamed results and the incremental clean table current from one state folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedflow.operators.upsert import last_batch
from bedflow.plans.incremental import incremental_clean_upsert
from bedflow.sources.schemas import REPORT_SCHEMA
from bedflow.sources.sinks import publish, read_commit, read_current
from bedflow.streaming import jobs

FILE = "_file"


def _merge_new_files(rows: DataFrame, new_files: DataFrame, status: DataFrame, locations: DataFrame, folder: str) -> DataFrame:
    """Merge the rows of files not merged before as the next batch."""
    store = f"{folder}/store"
    number = int(last_batch(rows.sparkSession, store) or 0) + 1
    pending = rows.join(new_files.select(FILE), FILE, "left_semi").drop(FILE).withColumn("batch", F.lit(f"{number:020d}"))
    return incremental_clean_upsert(pending, status, locations, store)


def refresh(spark: SparkSession, source: str, status: DataFrame, locations: DataFrame, state_dir: str) -> DataFrame:
    """Bring every result up to date with the report files in ``source``.

    Each call continues where the last one ended, also after a stop at any point.
    Between calls :func:`refreshed` reads the results.  Returns one row per result:
    ``query``, its ``row_count``, and ``resumed_rows``, the report rows in files that no
    earlier finished call for that result had taken in.
    """
    rows = spark.read.schema(REPORT_SCHEMA).parquet(source).withColumn(FILE, F.col("_metadata.file_path"))
    publish(rows.groupBy(FILE).agg(F.count("*").alias("rows")), f"{state_dir}/files")
    files = read_current(spark, f"{state_dir}/files")
    streams = {
        "streaming_clean_reports": lambda at: jobs.run_streaming_clean_reports(spark, source, status, locations, at),
        "streaming_icu_trend": lambda at: jobs.run_streaming_icu_trend(spark, source, status, locations, at),
        "streaming_state_daily_exits": lambda at: jobs.run_streaming_state_daily_exits(spark, source, status, locations, at),
        "streaming_hourly_submissions": lambda at: jobs.run_streaming_hourly_submissions(spark, source, status, at),
        "streaming_sliding_submissions": lambda at: jobs.run_streaming_sliding_submissions(spark, source, at),
        "streaming_late_report_alerts": lambda at: jobs.run_streaming_late_report_alerts(spark, source, at),
        "streaming_deletion_alerts": lambda at: jobs.run_streaming_deletion_alerts(spark, source, status, at),
    }
    summary = []
    for name in ["incremental_clean_upsert", *streams]:
        folder = f"{state_dir}/{name}"
        new = files
        if read_commit(spark, f"{folder}/taken") is not None:
            new = files.join(read_current(spark, f"{folder}/taken"), FILE, "left_anti")
        resumed = new.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
        result = streams[name](f"{folder}/state") if name in streams else _merge_new_files(rows, new, status, locations, folder)
        publish(result, f"{folder}/result", single_file=name == "streaming_icu_trend")
        publish(files.select(FILE), f"{folder}/taken")
        summary.append((name, refreshed(spark, state_dir, name).count(), resumed))
    return spark.createDataFrame(summary, "query string, row_count bigint, resumed_rows bigint")


def refreshed(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    """The stored result of one query as of the last finished call."""
    return read_current(spark, f"{state_dir}/{name}/result")
