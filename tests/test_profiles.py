"""Profiles of submitters, facility codes and places on hand-built rows with expected values."""

import datetime as dt

from pyspark.sql import functions as F

from bedflow.plans import outcomes, quality, series
from bedflow.plans.batch import validate_reports
from bedflow.sources.schemas import MEASURES
from tests.builders import hospitals_df, locations_df, report, reports_df, status_df


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_facility_codes_that_trimming_would_repair(spark):
    codes = [(1, "1234567"), (1, "1234567"), (2, " 1234567\n"), (3, "0123456\n"), (4, "12345678"), (5, "CNES 1234567"), (6, ""), (7, None), (8, "\t")]
    assert _rows(quality.facility_code_quality(hospitals_df(spark, codes)).select("tipo_cnes", F.coalesce("trimmed_valid", F.lit(False)), "rows", "hospitals")) == [
        ("CNES Inválido", False, 3, 3), ("CNES Inválido", True, 2, 2), ("CNES Vazio", False, 2, 2), ("CNES Válido", True, 2, 1)]


def test_places_that_differ_in_spelling_only(spark):
    places = [(1, "SP", "São João", "SP", "São João"), (1, "SP", "São João", "SP", "São João"), (2, "SP", "São João", "sp ", "SÃO  JOÃO"),
              (3, None, "X", "SP", "X"), (4, "SP", "X", "SP", None), (5, "SP", "X", "SP", " "), (6, "SP", "X", "RJ", "X")]
    table = locations_df(spark, places)
    assert _rows(quality.location_agreement_profile(table)) == [("Diferente", 4, 4), ("Igual", 2, 1), ("Não informado", 1, 1)]
    assert _rows(quality.normalized_location_agreement(table)) == [
        ("Diferente", "Diferente", 2), ("Diferente", "Igual", 1), ("Diferente", "Não informado", 1), ("Igual", "Igual", 2), ("Não informado", "Não informado", 1)]


def test_submitter_classes_per_channel(spark):
    # Accounts made up for the test.
    status = [(1, True, "API", "x@example.org"), (2, None, "API", "call X@EXAMPLE.org now"), (2, False, "API", "x@example.org"), (3, False, "API", "SES"),
              (4, True, "API", "SES\n"), (5, False, "api", "42"), (6, False, None, ""), (7, False, None, None), (8, False, None, "S")]
    assert _rows(quality.user_type_profile(status_df(spark, status))) == sorted([
        ("API", "Email", 3, 1, 1, 2), ("API", "Sigla", 1, 0, 0, 1), ("API", "Outro", 1, 1, 0, 1), ("api", "Numérico", 1, 0, 0, 1),
        (None, "Vazio", 2, 0, 0, 1), (None, "Outro", 1, 0, 0, 1)], key=str)


def test_facilities_with_one_percent_of_all_rows(spark):
    rows = [report(i, id_hospital=1 if i < 50 else 2 if i < 52 else i) for i in range(200)]
    assert _rows(quality.frequent_reporting_hospitals(reports_df(spark, rows))) == [(1, 25.0), (2, 1.0)]


def test_rows_that_break_load_rules(spark):
    rows = [report(1), report(2, notified=None, created="2022-03-01 10:00", ocupacao_covid_uti=-1), report(2, notified=None, created="2022-03-01 10:00", ocupacao_covid_uti=-1),
            report(3, notified="2022-03-02 00:00", created="2022-03-01 23:59"), report(4, id_status=77), report(5, id_local=None), report(6, id_local=9, ocupacao_covid_uti=None)]
    status, places = status_df(spark, [(i, None, None, None) for i in range(1, 7)]), locations_df(spark, [(1, "SP", "X", "SP", "X")])
    quarantine, validated = validate_reports(reports_df(spark, rows), status, places)
    assert sorted((r._id, r.reason) for r in quarantine.collect()) == [
        (2, "missing_notification"), (2, "missing_notification"), (2, "negative_measure"), (2, "negative_measure"), (3, "notified_after_creation"),
        (4, "unknown_status"), (5, "unknown_location"), (6, "unknown_location")]
    assert [r._id for r in validated.collect()] == [1]


def test_approximate_figures_are_near_the_exact_ones(spark):
    rows = [("SP", h, dt.date(2022, 3, 1 + h % 28), h % 101) for h in range(3030)]
    clean = spark.createDataFrame(rows, "estado string, id_hospital long, data_notificacao date, ocupacao_confirmado_uti long").withColumns(
        {m: F.lit(0).cast("long") for m in MEASURES if m != "ocupacao_confirmado_uti"})
    hospitals = series.approx_distinct_hospitals_by_state_month(clean).first()
    assert hospitals.rows == 3030 and abs(hospitals.hospitals_est - 3030) < 150
    loads = series.approx_icu_percentiles_by_state_month(clean).first().asDict()
    assert loads.pop("hospital_days") == 3030
    assert sorted(round(v) for v in loads.values() if isinstance(v, (int, float))) == [50, 90]


def test_matrix_has_a_column_per_month(spark):
    rows = [("SP", dt.date(2022, 1, 5), 1, 3), ("SP", dt.date(2022, 3, 5), 1, 1), ("RJ", dt.date(2022, 3, 9), 0, 0)]
    clean = spark.createDataFrame(rows, "estado string, data_notificacao date, saida_confirmada_obitos long, saida_suspeita_altas long").withColumns(
        {m: F.lit(0).cast("long") for m in MEASURES if m not in ("saida_confirmada_obitos", "saida_suspeita_altas")})
    assert {r.estado: (r["2022-01"], r["2022-03"]) for r in outcomes.state_month_mortality_matrix(clean).collect()} == {"SP": (25.0, 50.0), "RJ": (None, None)}
