"""Rates, growth, churn and the filling-up of figures on hand-built rows with expected values."""

import datetime as dt

from bedflow.operators.cleaning import clean_reports
from bedflow.plans import rates
from bedflow.plans.quality import clean_reports_audit
from bedflow.plans.series import nearest_rank_percentiles
from bedflow.sources.schemas import CAPACITY_SCHEMA, POPULATION_SCHEMA
from tests.builders import live_status_for, one_location, report, reports_df, ts


def _clean(spark, rows):
    return clean_reports(reports_df(spark, rows), live_status_for(spark, [r["_id"] for r in rows]), one_location(spark))


def test_beds_of_the_day_count_and_missing_counts_stay_missing(spark):
    rows = [report(1, notified="2022-03-01 10:00", updated="2022-03-01 12:00", ocupacao_hospitalar_uti=3, ocupacao_hospitalar_cli=None),
            report(2, notified="2022-03-05 10:00", updated="2022-03-05 12:00", ocupacao_hospitalar_uti=9, ocupacao_hospitalar_cli=1),
            # A later update of the first day.
            report(3, notified="2022-03-01 11:00", updated="2022-03-06 12:00", ocupacao_hospitalar_uti=1, ocupacao_hospitalar_cli=None),
            report(4, id_hospital=2, ocupacao_hospitalar_uti=4)]
    capacity = spark.createDataFrame([(1, ts("2022-01-01"), 10, 8), (1, ts("2022-01-01"), 10, 8), (1, ts("2022-03-05"), 0, 6)], CAPACITY_SCHEMA)
    found = rates.hospital_bed_occupancy_rate(reports_df(spark, rows), live_status_for(spark, [1, 2, 3, 4]), one_location(spark), capacity)
    assert sorted(tuple(r)[0:1] + tuple(r)[2:] for r in found.collect()) == [
        (1, 1, 8, 12.5, None, 10, None), (1, 9, 6, 150.0, 1, 0, None), (2, 4, None, None, 0, None, None)]


def test_outcomes_per_inhabitant(spark):
    clean = _clean(spark, [report(1, saida_confirmada_obitos=1, saida_suspeita_altas=3)])
    people = spark.createDataFrame([("SP", "X", 16000), ("SP", "X", 16000), ("SP", "X", None), ("RJ", "X", 5)], POPULATION_SCHEMA)
    row = rates.municipality_outcome_per_capita(clean, people).first()
    assert (row.populacao, row.obitos_por_100k, row.altas_por_100k) == (16000, 6.25, 18.75)


def test_triangle_adds_up_over_known_months(spark):
    clean = _clean(spark, [report(1, saida_confirmada_obitos=1), report(2, updated="2022-05-02 09:00", saida_suspeita_obitos=3),
                           report(3, id_hospital=2, created="2022-04-03 10:00", updated=None, saida_suspeita_altas=2)])
    found = rates.outcome_reporting_triangle(clean).orderBy("known_month").collect()
    assert [(r.known_month.month, r.months_after, r.deaths, r.discharges, r.deaths_share) for r in found] == [
        (3, 0, 1, 0, 0.25), (4, 1, 1, 2, 0.25), (5, 2, 4, 2, 1.0)]


def test_constant_occupancy_does_not_grow(spark):
    start = dt.datetime(2022, 3, 1, 10)
    days = [str(start + dt.timedelta(d)) for d in range(10)]
    clean = _clean(spark, [report(i, notified=d, updated=d, ocupacao_confirmado_uti=5 if i < 9 else 12) for i, d in enumerate(days)])
    found = {r.dia.day: r for r in rates.state_icu_growth_rate(clean).collect()}
    assert (found[1].crescimento_pct, found[1].acelerando) == (None, None)
    assert (found[9].media_movel_7d, found[9].crescimento_pct, found[9].acelerando) == (5.0, 0.0, False)
    assert (found[10].media_movel_7d, found[10].crescimento_pct, found[10].acelerando) == (6.0, 20.0, True)


def test_audit_accounts_for_every_row(spark):
    rows = [report(1), report(2), report(2), report(3, id_hospital=2, id_local=7), report(4, id_hospital=3)]
    fates = clean_reports_audit(reports_df(spark, rows), live_status_for(spark, [1, 2, 2, 3]), one_location(spark))
    assert {r.fate: r.report_rows for r in fates.collect()} == {"superseded": 2, "kept": 1, "no_location": 1, "no_live_status": 1}


def test_percentiles_across_ranges(spark):
    rows = [(None, v) for v in (-5, -5, 3, 12, 25, 25, 31)] + [("a", 7)]
    found = nearest_rank_percentiles(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", {"p50": 50, "p90": 90}, width=10)
    assert {tuple(r) for r in found.collect()} == {(None, 7, 31, 12, 31), ("a", 1, 7, 7, 7)}
