"""Clusters, forecasts, components, samples and sketches on hand-built rows."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from bedflow.plans.graph import shared_submitter_components
from bedflow.plans.quality import approx_distinct_accounts_by_origin
from bedflow.plans.series import per_state_report_sample
from tests.builders import report, reports_df, status_df


def test_chain_of_facilities_is_one_component(spark):
    links = [(i, i + k) for i in range(40) for k in (0, 1)]
    reports = reports_df(spark, [report(n, id_hospital=h, id_status=n) for n, (_, h) in enumerate(links)])
    status = status_df(spark, [(n, False, "API", f"user{a}@example.org") for n, (a, _) in enumerate(links)])
    found = shared_submitter_components(reports, status).collect()
    assert {(r.component_id, r.component_size) for r in found} == {(0, 41)} and len(found) == 41


def test_sample_draws_copies_one_by_one(spark):
    clean = spark.range(30).select(
        F.lit("SP").alias("estado"), F.lit("X").alias("municipio"), (F.col("id") % 3).alias("id_hospital"),
        F.lit(None).cast("date").alias("data_notificacao"), F.lit(None).cast("date").alias("atualizado_em"),
        *(F.lit(0).cast("long").alias(c) for c in ("ocupacao_confirmado_uti", "saida_confirmada_obitos", "saida_confirmada_altas")))
    counts = collections.Counter(r.id_hospital for r in per_state_report_sample(clean, per_state=15).collect())
    assert sum(counts.values()) == 15 and max(counts.values()) < 10
    assert per_state_report_sample(clean).count() == 30


def test_empty_accounts_count_and_missing_ones_do_not(spark):
    status = status_df(spark, [(1, False, "API", ""), (2, False, "API", None), (3, False, "API", "a"), (4, False, None, None)])
    found = {r.origem: (r.status_rows, r.distinct_accounts_est) for r in approx_distinct_accounts_by_origin(status).collect()}
    assert found == {"API": (3, 2.0), None: (1, 0.0)}
