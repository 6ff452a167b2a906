"""The published clean table, anomaly scores, the deletion model and the forecast backtest on hand-built rows."""

import datetime as dt
import tempfile

import pytest

from bedflow import jobs
from tests.builders import live_status_for, one_location, report, reports_df


def test_published_table_is_described_by_month(spark):
    base = tempfile.mkdtemp(prefix="published-test-")
    reports_df(spark, [
        report(1, ocupacao_hospitalar_cli=4, ocupacao_hospitalar_uti=1, saida_suspeita_obitos=1, saida_confirmada_obitos=2),
        report(2, id_hospital=2, notified="2022-03-31 09:00", updated="2022-04-02 09:00", saida_confirmada_altas=5, saida_suspeita_altas=None),
        report(3, notified=None, updated="2022-05-01 09:00", ocupacao_hospitalar_cli=7),
    ]).write.parquet(f"{base}/registro_ocupacao.parquet")
    live_status_for(spark, [1, 2, 3]).write.parquet(f"{base}/status_envio.parquet")
    one_location(spark).write.parquet(f"{base}/localidade.parquet")
    found = {r.month: tuple(r)[1:] for r in jobs.published_clean_table(spark, base).collect()}
    assert found == {dt.date(2022, 3, 1): (2, 2, dt.date(2022, 4, 2), 5, 5, 3), None: (1, 1, dt.date(2022, 5, 1), 7, 0, 0)}
    assert spark.table("vw_analises").count() == 3
