"""Cleaning: live reports, one winner per facility and update day, located rows.

The clean table is the input of every analysis.  Its rules:

* a report is live when some status row with its ``id_status`` says
  ``excluido = false`` (a NULL flag or no status row drops it);
* within each (facility, calendar date of ``atualizado_em``) group the live
  report with the latest ``atualizado_em``, then the highest ``_id``, wins;
  reports without an update time form one group per facility;
* the winner is then paired with every location row of its ``id_local``; no
  match drops the group (the runner-up does not replace it);
* measures are zero-filled, negatives kept; the three timestamps become dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedflow.functions.periods import as_col, cast_date
from bedflow.sources.schemas import MEASURES

CLEAN_COLUMNS = [
    "id_hospital",
    "data_notificacao",
    "criado_em",
    "atualizado_em",
    "estado",
    "municipio",
    *MEASURES,
]

UPDATE_DAY = "update_day"


def zero_fill(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Replace NULL in ``columns`` with 0; other values, negatives included, stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in columns})


def drop_deleted(df: DataFrame, flag: str = "excluido") -> DataFrame:
    """Rows whose deletion flag is false; a NULL flag is dropped too."""
    return df.filter(F.col(flag) == F.lit(False))


def live_status_ids(status: DataFrame) -> DataFrame:
    """Status ids with at least one row saying the submission is not deleted."""
    return drop_deleted(status).select("id_status")


def join_status(reports: DataFrame, status: DataFrame) -> DataFrame:
    """Reports with a live status row (the status columns are not needed later).

    A semi-join: a report paired with several identical live status rows would
    only produce identical candidates for the ranking, so one suffices.  This
    keeps the fact table from being multiplied by repeated status ids.
    """
    return reports.join(live_status_ids(status), "id_status", "left_semi")


def latest_per_key(df: DataFrame, keys: Sequence, order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order`` (row number 1).

    Spark turns the ``row_number() = 1`` filter into a per-partition group
    limit before the shuffle, so only one row per group and map task crosses
    the network, whatever the group's size.
    """
    key_cols = [as_col(k) for k in keys]
    w = Window.partitionBy(*key_cols).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_by_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key group, the row with the largest ``order`` tuple.

    Same result as :func:`latest_per_key` with all-descending order when the
    order tuple identifies a row, computed as a grouped ``max_by`` so that the
    map side reduces each group to one row before the shuffle.  It carries the
    other columns inside one struct, which blocks column pruning, so the
    window form is preferred when only some columns are used downstream.
    """
    value_cols = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_w")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in value_cols])


def stored_winners(reports: DataFrame, status: DataFrame) -> DataFrame:
    """Winning live report row of every (facility, update day) group, with NULL measures as reported."""
    live = join_status(reports, status).withColumn(UPDATE_DAY, cast_date("atualizado_em"))
    newest_first = [F.col("atualizado_em").desc_nulls_first(), F.col("_id").desc()]
    return latest_per_key(live, ["id_hospital", UPDATE_DAY], newest_first).drop(UPDATE_DAY)


def winners(reports: DataFrame, status: DataFrame) -> DataFrame:
    """The winning rows with zero-filled measures."""
    return zero_fill(stored_winners(reports, status))


def join_location(ranked: DataFrame, locations: DataFrame) -> DataFrame:
    """Pair each winner with every location row of its ``id_local`` (inner join).

    The location table is a small lookup; Spark broadcasts it when its
    estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and
    otherwise sort-merge joins it, with AQE splitting a hot ``id_local``.
    """
    return ranked.join(locations.select("id_local", "estado", "municipio"), "id_local", "inner")


def project_clean(located: DataFrame) -> DataFrame:
    """The 18 clean columns: dates instead of timestamps, measures as stored."""
    return located.select(
        "id_hospital",
        cast_date("data_notificacao").alias("data_notificacao"),
        cast_date("criado_em").alias("criado_em"),
        cast_date("atualizado_em").alias("atualizado_em"),
        "estado",
        "municipio",
        *MEASURES,
    )


def clean_reports(reports: DataFrame, status: DataFrame, locations: DataFrame) -> DataFrame:
    """Latest live report per facility and update day, zero-filled and located."""
    return project_clean(join_location(winners(reports, status), locations))


def star_join(reports: DataFrame, status: DataFrame, locations: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Raw reports inner-joined to all three lookups; every matching pair counts.

    The two small lookups are joined first (broadcast when their size allows),
    so that the one large join, on the nearly unique ``id_status``, is the only
    shuffle of report-level rows and no hot facility key is ever shuffled on.
    """
    return (
        reports.join(locations, "id_local", "inner")
        .join(hospitals, "id_hospital", "inner")
        .join(status, "id_status", "inner")
    )
