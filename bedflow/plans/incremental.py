"""Keep the stored clean table current by merging batches of new report versions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bedflow.operators.upsert import clean_from_winners, merge_reports, read_winners


def incremental_clean_upsert(reports: DataFrame, status: DataFrame, locations: DataFrame, store: str) -> DataFrame:
    """Merge the pending batches of ``reports`` and return the clean table over all batches so far.

    ``batch`` orders the batches, for example by the calendar date of their write time.
    Batches up to the last one committed in ``store`` are skipped, so a stopped run
    continues where it was.
    """
    merge_reports(reports, status, store)
    return clean_from_winners(read_winners(reports.sparkSession, store), locations)
