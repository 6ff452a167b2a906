"""The stored clean table follows its input files; runs replace their results together."""

import os
import tempfile

import pytest

from bedflow import jobs
from bedflow.plans.stored import stored_clean_table
from bedflow.streaming.refresh import refresh, refreshed
from tests.builders import live_status_for, one_location, report, reports_df


def test_changed_input_gives_new_rows_and_unchanged_input_is_not_built_again(spark, monkeypatch):
    base, store = tempfile.mkdtemp(prefix="stored-test-"), os.path.join(tempfile.mkdtemp(prefix="stored-test-"), "clean")
    reports_df(spark, [report(1)]).write.parquet(f"{base}/registro_ocupacao.parquet")
    live_status_for(spark, [1, 2]).write.parquet(f"{base}/status_envio.parquet")
    one_location(spark).write.parquet(f"{base}/localidade.parquet")
    assert stored_clean_table(spark, base, store).count() == 1
    with monkeypatch.context() as patch:
        patch.setattr("bedflow.plans.stored.clean_reports", None)
        assert stored_clean_table(spark, base, store).count() == 1
    reports_df(spark, [report(2, id_hospital=2)]).write.mode("append").parquet(f"{base}/registro_ocupacao.parquet")
    stored_clean_table(spark, base, store)
    assert spark.sql("SELECT count(*) FROM vw_analises").first()[0] == 2


def test_clean_reports_cleans_on_each_call(spark):
    base = tempfile.mkdtemp(prefix="stored-test-")
    reports_df(spark, [report(1)]).write.parquet(f"{base}/registro_ocupacao.parquet")
    live_status_for(spark, [1]).write.parquet(f"{base}/status_envio.parquet")
    one_location(spark).write.parquet(f"{base}/localidade.parquet")
    first = jobs.clean_reports(spark, base)
    second = jobs.clean_reports(spark, base)
    assert first.inputFiles() != second.inputFiles() and first.collect() == second.collect()
    assert jobs.icu_trend(spark, base).count() == 1


def test_refresh_takes_in_only_new_files(spark):
    source, state = tempfile.mkdtemp(prefix="refresh-test-"), tempfile.mkdtemp(prefix="refresh-test-")
    status, places = live_status_for(spark, [1, 2, 3]), one_location(spark)
    reports_df(spark, [report(1, ocupacao_confirmado_uti=5)]).write.mode("append").parquet(source)
    assert {r.resumed_rows for r in refresh(spark, source, status, places, state).collect()} == {1}
    reports_df(spark, [report(2, updated="2022-03-01 13:00"), report(3, id_hospital=2)]).write.mode("append").parquet(source)
    found = refresh(spark, source, status, places, state).collect()
    assert {r.resumed_rows for r in found} == {2} and len(found) == 8
    for name in ("incremental_clean_upsert", "streaming_clean_reports"):
        assert sorted(r.ocupacao_confirmado_uti for r in refreshed(spark, state, name).collect()) == [0, 0]
