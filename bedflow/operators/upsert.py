"""Incremental maintenance of the winners of the cleaning step.

The store is a log: every merge appends, for each of its batches, the newest live
report per facility and update day, and then commits them.  The
current winners are the newest rows of the committed batches.  So a merge costs as
much as its own batches, whatever the store holds, and merging a batch again changes
nothing, because a winner competing with itself still wins.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bedflow.functions.periods import cast_date
from bedflow.operators.cleaning import UPDATE_DAY, join_location, join_status, latest_per_key, project_clean, zero_fill
from bedflow.sources.schemas import REPORT_SCHEMA
from bedflow.sources.sinks import read_commit, record_commit

BATCH = "batch"
STORE_SCHEMA = StructType(list(REPORT_SCHEMA)).add(UPDATE_DAY, "date").add(BATCH, "string")
# Most batches in one commit.
COMMIT_BATCHES = 200
# After so many commits the next one also rewrites the winners so far, to keep reads short.
REWRITE_AFTER = 50


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    return latest_per_key(rows, keys, [F.col("atualizado_em").desc_nulls_first(), F.col("_id").desc()])


def last_batch(spark: SparkSession, store: str) -> str | None:
    """The last committed batch, or None for a new store."""
    record = read_commit(spark, store)
    return None if record is None else record[BATCH]


def _stored_rows(spark: SparkSession, store: str) -> DataFrame:
    record = read_commit(spark, store)
    if record is None:
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).parquet(*(f"{store}/{f}" for f in record["folders"])).filter(F.col(BATCH) <= record[BATCH])


def read_winners(spark: SparkSession, store: str) -> DataFrame:
    """The winning live report of every facility and update day over all committed batches."""
    return _newest(_stored_rows(spark, store), ["id_hospital", UPDATE_DAY])


def changed_winners(spark: SparkSession, store: str, since: str | None) -> tuple[DataFrame, DataFrame]:
    """Winners that batches after ``since`` have replaced, and those that they have set.

    Only groups that occur in these batches are looked up, so the rest of the store is neither
    sorted nor shuffled.
    """
    rows = _stored_rows(spark, store)
    new = rows.filter(F.col(BATCH) > since) if since else rows
    groups = new.select(F.col("id_hospital").alias("_facility"), F.col(UPDATE_DAY).alias("_day")).distinct()
    touched = F.col("id_hospital").eqNullSafe(F.col("_facility")) & F.col(UPDATE_DAY).eqNullSafe(F.col("_day"))
    old = rows.filter(F.col(BATCH) <= since if since else F.lit(False)).join(groups, touched, "left_semi")
    keys = ["id_hospital", UPDATE_DAY]
    return _newest(old, keys), _newest(old.unionByName(new), keys)


def merge_reports(reports: DataFrame, status: DataFrame, store: str) -> int:
    """Merge all batches newer than the last committed one; returns how many.

    ``reports`` has the report columns and ``batch``, a string that orders the batches.
    They are merged in order, up to COMMIT_BATCHES at a time: one Spark job finds their winners
    and one commit makes them visible.  So a stop never leaves a part of a batch, and the next
    call continues behind the last commit.
    """
    record = read_commit(reports.sparkSession, store) or {BATCH: None}
    pending = reports.filter(F.col(BATCH).isNotNull())
    if record[BATCH] is not None:
        pending = pending.filter(F.col(BATCH) > record[BATCH])
    batches = [r[0] for r in pending.select(BATCH).distinct().orderBy(BATCH).collect()]
    for start in range(0, len(batches), COMMIT_BATCHES):
        some = batches[start : start + COMMIT_BATCHES]
        _merge(pending.filter(F.col(BATCH).between(some[0], some[-1])), status, store, some[-1])
    return len(batches)


def _merge(pending: DataFrame, status: DataFrame, store: str, last: str) -> None:
    spark = pending.sparkSession
    folders = (read_commit(spark, store) or {"folders": []})["folders"]
    live = join_status(pending, status).withColumn(UPDATE_DAY, cast_date("atualizado_em")).select(STORE_SCHEMA.names)
    rows = _newest(live, [BATCH, "id_hospital", UPDATE_DAY])
    if len(folders) >= REWRITE_AFTER:
        rows, folders = rows.unionByName(read_winners(spark, store)), []
    folder = f"rows-{uuid.uuid4().hex}"
    rows.write.parquet(f"{store}/{folder}")
    record_commit(spark, store, {BATCH: last, "folders": [*folders, folder]})


def clean_from_winners(winners: DataFrame, locations: DataFrame) -> DataFrame:
    """The clean table from stored winners: zero-filled, located, dates."""
    return project_clean(join_location(zero_fill(winners.drop(UPDATE_DAY, BATCH)), locations))
