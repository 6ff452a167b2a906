from pyspark.sql import functions as F

from bedflow.operators.cleaning import CLEAN_COLUMNS, clean_reports, latest_by_aggregate, latest_per_key
from tests.builders import live_status_for, locations_df, one_location, report, reports_df, status_df


def _clean(spark, rows, status=None, locations=None):
    reports = reports_df(spark, rows)
    status = status if status is not None else live_status_for(spark, [r["id_status"] for r in rows])
    locations = locations if locations is not None else one_location(spark)
    return clean_reports(reports, status, locations)


def test_latest_update_of_the_day_wins(spark):
    rows = [report(1, updated="2022-03-01 08:00", ocupacao_confirmado_uti=1),
            report(2, updated="2022-03-01 17:00", ocupacao_confirmado_uti=2)]
    out = _clean(spark, rows).collect()
    assert [r["ocupacao_confirmado_uti"] for r in out] == [2]


def test_equal_update_times_break_on_highest_id(spark):
    rows = [report(10, updated="2022-03-01 08:00", ocupacao_confirmado_uti=10),
            report(9, updated="2022-03-01 08:00", ocupacao_confirmado_uti=9)]
    assert [r["ocupacao_confirmado_uti"] for r in _clean(spark, rows).collect()] == [10]


def test_deleted_null_flag_or_missing_status_lets_older_report_win(spark):
    rows = [report(1, updated="2022-03-01 08:00", ocupacao_confirmado_uti=1),
            report(2, updated="2022-03-01 17:00", ocupacao_confirmado_uti=2)]
    for status_rows in ([(1, False, "API", "a"), (2, True, "API", "a")],
                        [(1, False, "API", "a"), (2, None, "API", "a")],
                        [(1, False, "API", "a")]):
        out = _clean(spark, rows, status=status_df(spark, status_rows)).collect()
        assert [r["ocupacao_confirmado_uti"] for r in out] == [1]


def test_one_live_status_row_among_deleted_ones_keeps_report(spark):
    rows = [report(1)]
    status = status_df(spark, [(1, True, "API", "a"), (1, False, "API", "a"), (1, False, "API", "a")])
    assert _clean(spark, rows, status=status).count() == 1


def test_winner_without_location_drops_the_group(spark):
    rows = [report(1, updated="2022-03-01 08:00", id_local=1),
            report(2, updated="2022-03-01 17:00", id_local=99)]
    assert _clean(spark, rows).count() == 0


def test_grouping_is_by_update_day_not_notification_day(spark):
    same_update_day = [report(1, notified="2022-02-27 10:00", updated="2022-03-01 08:00"),
                       report(2, notified="2022-02-28 10:00", updated="2022-03-01 09:00")]
    assert _clean(spark, same_update_day).count() == 1
    two_update_days = [report(1, notified="2022-02-28 10:00", updated="2022-03-01 08:00"),
                       report(2, notified="2022-02-28 10:00", updated="2022-03-02 09:00")]
    assert _clean(spark, two_update_days).count() == 2


def test_reports_without_update_time_form_one_group(spark):
    rows = [report(3, updated=None, ocupacao_confirmado_uti=3), report(7, updated=None, ocupacao_confirmado_uti=7)]
    out = _clean(spark, rows).collect()
    assert [(r["atualizado_em"], r["ocupacao_confirmado_uti"]) for r in out] == [(None, 7)]


def test_measures_zero_filled_negatives_kept(spark):
    rows = [report(1, ocupacao_confirmado_uti=None, saida_suspeita_altas=-2)]
    out = _clean(spark, rows).first()
    assert out["ocupacao_confirmado_uti"] == 0 and out["saida_suspeita_altas"] == -2


def test_repeated_location_id_yields_one_row_each(spark):
    locs = locations_df(spark, [(1, "SP", "X", "SP", "X"), (1, "RJ", "Y", "RJ", "Y")])
    out = _clean(spark, [report(1)], locations=locs)
    assert sorted(r["estado"] for r in out.collect()) == ["RJ", "SP"]


def test_schema_and_dates(spark):
    out = _clean(spark, [report(1, notified="2022-03-01 23:59", updated="2022-03-02 00:01")])
    assert out.columns == CLEAN_COLUMNS
    row = out.first()
    assert str(row["data_notificacao"]) == "2022-03-01" and str(row["atualizado_em"]) == "2022-03-02"
    types = dict(out.dtypes)
    assert types["data_notificacao"] == "date" and types["ocupacao_confirmado_uti"] == "bigint"


def test_empty_input_keeps_schema(spark):
    out = _clean(spark, [])
    assert out.count() == 0 and out.columns == CLEAN_COLUMNS


def test_aggregate_and_window_forms_agree(spark):
    df = spark.createDataFrame(
        [(1, 1, 5), (1, 1, 7), (1, 2, 3), (2, 1, 1), (2, 1, 1)], "k bigint, t bigint, _id bigint")
    by_window = latest_per_key(df, ["k"], [F.col("t").desc(), F.col("_id").desc()])
    by_agg = latest_by_aggregate(df, ["k"], ["t", "_id"])
    assert sorted(by_window.collect()) == sorted(by_agg.select(*df.columns).collect())
