"""Streaming versions of the cleaning step, the ICU trend, exits and alerts.

Report rows are read with the file stream source (a folder or glob of
Parquet files); the status and location tables are static.  Timestamps are
wall-clock (``timestamp_ntz``) and no row may be dropped for lateness, so no
watermark is set: what is known of every key is kept, in the checkpoint.

Three patterns are used:

* grouped aggregation in complete mode, whose state lives in the query
  checkpoint;
* sums or alerts of each micro-batch stored in the checkpoint and put together
  when they are read, where their number grows with the reports;
* ``foreachBatch`` merges into a winner store (see
  :mod:`bedflow.operators.upsert`), where each micro-batch is an idempotent
  merge, so a batch replayed after a restart changes nothing.

Each ``run_*`` function processes everything available (``availableNow``),
stops, and returns the published result.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedflow.operators.aggregates import DEATHS, DISCHARGES, ICU_TREND_MEASURES, added
from bedflow.operators.cleaning import drop_deleted
from bedflow.operators.upsert import REWRITE_AFTER, changed_winners, clean_from_winners, last_batch, merge_reports, read_winners
from bedflow.sources.schemas import REPORT_SCHEMA
from bedflow.plans.analyses import trend_of_daily_load
from bedflow.sources.sinks import publish, read_commit, read_current, record_commit


def report_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The report table as a stream with its declared schema."""
    reader = spark.readStream.schema(REPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(writer, checkpoint: str):
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# ---------------------------------------------------------------------------
# Clean table, daily exits and ICU trend from the winner store
# ---------------------------------------------------------------------------

def _merge_stream(spark: SparkSession, source: str, status: DataFrame, state_dir: str, max_files: int | None,
                  publish_result=None) -> str:
    """Merge the report stream into the winner store, one batch per micro-batch; returns the store.

    ``publish_result`` is called with the store after every micro-batch, and once more at the
    end if the last run stopped between a merge and its result.
    """
    store, results = f"{state_dir}/winners", f"{state_dir}/published"

    def publish_current() -> None:
        if publish_result is not None:
            publish_result(store)
            record_commit(spark, results, {"batch": last_batch(spark, store)})

    def merge(batch: DataFrame, epoch: int) -> None:
        merge_reports(batch.withColumn("batch", F.lit(f"{epoch:020d}")), status, store)
        publish_current()

    _run(report_stream(spark, source, max_files).writeStream.foreachBatch(merge), f"{state_dir}/checkpoint")
    if (read_commit(spark, results) or {"batch": ""})["batch"] != last_batch(spark, store):
        publish_current()
    return store


def run_streaming_clean_reports(spark: SparkSession, source: str, status: DataFrame, locations: DataFrame,
                                state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the winner store from the report stream; return the clean table."""
    store = _merge_stream(spark, source, status, state_dir, max_files_per_trigger)
    return clean_from_winners(read_winners(spark, store), locations)


def _add_changes(spark: SparkSession, store: str, locations: DataFrame, totals: str, keys: list[str], sums: dict[str, list[str]]) -> None:
    """Bring stored totals of the clean table up to date with the winners that have changed since.

    Each version of the table holds changes: what new winners add less what the replaced ones
    had added.  The commit names the versions that count and the last batch in them, so a batch is
    never added twice.
    """
    done, last = read_commit(spark, totals) or {"batch": None, "counted": []}, last_batch(spark, store)
    if last == done["batch"]:
        return
    old, new = (clean_from_winners(w, locations).select(*keys, *(added(c).alias(n) for n, c in sums.items()), F.lit(1).alias("_rows"))
                for w in changed_winners(spark, store, done["batch"]))
    names, counted = [*sums, "_rows"], done["counted"] + ([done["version"]] if "version" in done else [])
    changes = new.unionByName(old.select(*keys, *((-F.col(n)).alias(n) for n in names)))
    if len(counted) >= REWRITE_AFTER:
        changes, counted = changes.unionByName(_changes(spark, totals)), []
    changes = changes.groupBy(*keys).agg(*(F.sum(n).cast("long").alias(n) for n in names))
    unchanged = F.lit(True)
    for n in names:
        unchanged = unchanged & (F.col(n) == 0)
    publish(changes.filter(~unchanged), totals, {"batch": last, "counted": counted})


def _changes(spark: SparkSession, totals: str) -> DataFrame:
    record = read_commit(spark, totals)
    return spark.read.parquet(*(f"{totals}/{version}" for version in [*record["counted"], record["version"]]))


def _current_totals(spark: SparkSession, totals: str, keys: list[str], sums: dict[str, list[str]]) -> DataFrame:
    """The sums of all changes, for groups that still have a clean row."""
    return _changes(spark, totals).groupBy(*keys).agg(*(F.sum(n).alias(n) for n in [*sums, "_rows"])).filter("_rows > 0").drop("_rows")


def run_streaming_state_daily_exits(spark: SparkSession, source: str, status: DataFrame, locations: DataFrame,
                                    state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Deaths and discharges per state and notification day over the current winners.

    A micro-batch changes only the totals of the states and days that its reports touch; a
    replaced report is taken out again.
    """
    totals, keys, sums = f"{state_dir}/totals", ["estado", "data_notificacao"], {"deaths": DEATHS, "discharges": DISCHARGES}
    _merge_stream(spark, source, status, state_dir, max_files_per_trigger,
                  lambda store: _add_changes(spark, store, locations, totals, keys, sums))
    return _current_totals(spark, totals, keys, sums)


def run_streaming_icu_trend(spark: SparkSession, source: str, status: DataFrame, locations: DataFrame,
                            state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Republish the ICU trend after every micro-batch, from daily sums that only changed reports alter."""
    daily, trend = f"{state_dir}/daily", f"{state_dir}/trend"
    keys, sums = ["data_notificacao"], {"total_leitos_uti_dia": ICU_TREND_MEASURES}

    def result(store: str) -> None:
        _add_changes(spark, store, locations, daily, keys, sums)
        publish(trend_of_daily_load(_current_totals(spark, daily, keys, sums)), trend, single_file=True)

    _merge_stream(spark, source, status, state_dir, max_files_per_trigger, result)
    return read_current(spark, trend).orderBy(F.col("data_notificacao").asc_nulls_last())


# ---------------------------------------------------------------------------
# Windowed counts kept in the streaming state
# ---------------------------------------------------------------------------

def run_streaming_hourly_submissions(spark: SparkSession, source: str, status: DataFrame, state_dir: str,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Report/status pairs per channel in hourly tumbling windows of creation time."""
    pairs = report_stream(spark, source, max_files_per_trigger).select("id_status", "criado_em").join(
        status.select("id_status", "origem", "excluido"), "id_status"
    )
    counts = pairs.groupBy(F.window("criado_em", "1 hour").alias("w"), "origem").agg(
        F.count(F.lit(1)).alias("pairs"), F.count(F.when(F.col("excluido"), 1)).alias("deleted_pairs")
    )
    out = f"{state_dir}/result"

    def save(batch: DataFrame, _epoch: int) -> None:
        publish(batch.select(F.col("w.start").alias("window_start"), "origem", "pairs", "deleted_pairs"), out)

    _run(counts.writeStream.outputMode("complete").foreachBatch(save), f"{state_dir}/checkpoint")
    return read_current(spark, out)


def _summed_batches(rows: DataFrame, summed: Callable[[DataFrame], DataFrame], checkpoint: str, once: Sequence[str] = ()) -> DataFrame:
    """Keep what ``summed`` makes of each micro-batch of a stream; returns all of it so far.

    Rows that equal one of an earlier micro-batch in all columns of ``once`` are left out; NULL equals NULL.

    It is stored in the checkpoint, beside the stream's progress, and takes no executor memory between
    batches.  A commit names the batches that count, so a repeated one is not added again.
    """
    spark, log = rows.sparkSession, f"{checkpoint}/sums"

    def stored(record: dict) -> DataFrame:
        return spark.read.parquet(*(f"{log}/{f}" for f in record["folders"]))

    def append(batch: DataFrame, epoch: int) -> None:
        record = read_commit(spark, log) or {"batch": -1, "folders": []}
        if epoch <= record["batch"]:
            return
        sums, folders, folder = summed(batch), record["folders"], f"rows-{uuid.uuid4().hex}"
        if once and folders:
            known = stored(record).select(*(F.col(c).alias(f"_known_{c}") for c in once))
            sums = sums.join(known, [F.col(c).eqNullSafe(F.col(f"_known_{c}")) for c in once], "left_anti")
        if len(folders) >= REWRITE_AFTER:
            sums, folders = sums.unionByName(stored(record)), []
        sums.write.parquet(f"{log}/{folder}")
        record_commit(spark, log, {"batch": epoch, "folders": [*folders, folder]})

    _run(rows.writeStream.foreachBatch(append), checkpoint)
    record = read_commit(spark, log)
    return stored(record) if record else summed(spark.createDataFrame([], rows.schema))


QUARTERS = [0, 15, 30, 45]


def _hourly_windows(quarters: DataFrame) -> DataFrame:
    """Versions and distinct reports per facility and one-hour window, from the versions of each report per quarter of an hour.

    A window starts with each of its four quarters.  It counts a report in the first quarter in
    which the report occurs: where the report's previous quarter lies before the window.
    """
    # One shuffle serves both the sums and the look at the report's previous quarter.
    per_report = quarters.repartition("id_hospital", "_id").groupBy("id_hospital", "_id", "quarter").agg(F.sum("n").alias("n")).withColumn(
        "_previous", F.lag("quarter").over(Window.partitionBy("id_hospital", "_id").orderBy("quarter")))
    starts = {f"_new_{m}": F.col("quarter") - F.expr(f"INTERVAL {m} MINUTES") for m in QUARTERS}
    per_quarter = per_report.groupBy("id_hospital", "quarter").agg(
        F.sum("n").alias("n"), *(F.count_if(F.col("_previous").isNull() | (F.col("_previous") < start)).alias(new) for new, start in starts.items()))
    windows = F.array(*(F.struct(start.alias("window_start"), F.col(new).alias("reports")) for new, start in starts.items()))
    return per_quarter.select("id_hospital", "n", F.explode(windows).alias("w")).groupBy("id_hospital", "w.window_start").agg(
        F.sum("n").alias("versions"), F.sum("w.reports").alias("reports"))


def run_streaming_sliding_submissions(spark: SparkSession, source: str, state_dir: str,
                                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Per facility, versions and distinct reports in one-hour windows sliding every 15 minutes."""
    rows = report_stream(spark, source, max_files_per_trigger).filter(F.col("atualizado_em").isNotNull()).select(
        "id_hospital", "_id", "atualizado_em")

    def per_quarter(batch: DataFrame) -> DataFrame:
        return batch.groupBy("id_hospital", "_id", F.window("atualizado_em", "15 minutes").start.alias("quarter")).agg(
            F.count(F.lit(1)).alias("n"))

    return _hourly_windows(_summed_batches(rows, per_quarter, f"{state_dir}/windows"))


# ---------------------------------------------------------------------------
# Alerts: one per report version, remembered across batches and restarts
# ---------------------------------------------------------------------------

LATE_HOURS = 72
VERSION = ["_id", "atualizado_em"]


def _one_per_version(alerts: DataFrame, checkpoint: str) -> DataFrame:
    """The alert table of a stream of alerts: each micro-batch appends those for versions without one."""
    return _summed_batches(alerts, lambda batch: batch.dropDuplicates(VERSION), checkpoint, once=VERSION)


def run_streaming_late_report_alerts(spark: SparkSession, source: str, state_dir: str,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per report version created at least three days after its notification time."""
    rows = report_stream(spark, source, max_files_per_trigger)
    late = rows.filter(
        F.col("data_notificacao").isNotNull()
        & (F.col("criado_em") >= F.col("data_notificacao") + F.expr(f"INTERVAL {LATE_HOURS} HOURS"))
    )
    alerts = late.select(
        "_id", "atualizado_em", "id_hospital", "data_notificacao", "criado_em",
        F.floor(F.timestamp_diff("SECOND", F.col("data_notificacao"), F.col("criado_em")) / 3600).cast("bigint").alias(
            "delay_hours"),
    )
    return _one_per_version(alerts, f"{state_dir}/late")


def run_streaming_deletion_alerts(spark: SparkSession, source: str, status: DataFrame, state_dir: str,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per deleted report version, with whether an earlier version of the id was live.

    Two queries share the stream: the alerts (appended to an alert table, one
    per version) and, per report id, the earliest live version stamp of each
    micro-batch.  The flag is
    derived from both when the alerts are read, so a live version arriving
    late updates it.
    """
    deleted_ids = status.filter(F.col("excluido") == F.lit(True)).select("id_status").distinct()
    live_ids = drop_deleted(status).select("id_status").distinct()
    rows = report_stream(spark, source, max_files_per_trigger)
    alerts = rows.join(deleted_ids, "id_status", "left_semi").select(
        "_id", "atualizado_em", "id_hospital", "id_status"
    )
    live = report_stream(spark, source, max_files_per_trigger).join(live_ids, "id_status", "left_semi").select("_id", "atualizado_em")

    def earliest(rows: DataFrame, stamp: str) -> DataFrame:
        return rows.groupBy("_id").agg(F.min(stamp).alias("first_live"))

    first_live = earliest(_summed_batches(live, lambda batch: earliest(batch, "atualizado_em"), f"{state_dir}/live"), "first_live")
    flagged = _one_per_version(alerts, f"{state_dir}/deleted").join(first_live, "_id", "left")
    had_live = F.coalesce(F.col("first_live") < F.col("atualizado_em"), F.lit(False))
    return flagged.select("_id", "atualizado_em", "id_hospital", "id_status", had_live.alias("had_live_version"))
