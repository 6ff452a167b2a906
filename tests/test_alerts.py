"""Silent facilities and late statuses: streams in any order, split in any way, equal the whole."""

import datetime as dt
import itertools
import random
import tempfile

from bedflow.sources.schemas import STATUS_SCHEMA
from bedflow.streaming.matching import run_streaming_report_status
from bedflow.streaming.silences import run_streaming_silent_facility_alerts
from tests.builders import report, reports_df

WEEK = dt.timedelta(hours=168)


def _silences(rows):
    times = {}
    for r in rows:
        times.setdefault(r["id_hospital"], set()).add(r["criado_em"])
    latest = max(map(max, times.values()))
    for facility, stamps in times.items():
        line = [*sorted(stamps), None]
        for since, after in itertools.pairwise(line):
            if (after or latest) - since > WEEK:
                yield facility, since, since + WEEK, after


def _files(spark, rows, folder, make=reports_df):
    for part in rows:
        make(spark, part).coalesce(1).write.mode("append").parquet(folder)


def test_silences_equal_those_of_all_reports_in_any_order(spark):
    rng = random.Random(4)
    start = dt.datetime(2022, 1, 1)
    rows = [report(i, id_hospital=rng.randrange(6), created=(start + dt.timedelta(hours=rng.randrange(3000))).isoformat()) for i in range(60)]
    # Exactly a week apart is no silence; one second more is.
    rows += [report(100 + i, id_hospital=9, created=(start + gap).isoformat()) for i, gap in enumerate((dt.timedelta(), WEEK, 2 * WEEK + dt.timedelta(seconds=1)))]
    rows += rows[:5]
    rng.shuffle(rows)
    source, state = tempfile.mkdtemp(prefix="alerts-"), tempfile.mkdtemp(prefix="alerts-state-")
    _files(spark, [rows[:20], rows[20:30]], source)
    first = run_streaming_silent_facility_alerts(spark, source, state, 1)
    assert sorted(map(tuple, first.collect()), key=str) == sorted(_silences(rows[:30]), key=str)
    # The job starts again from its folder when more reports have come.
    _files(spark, [rows[30:31], rows[31:]], source)
    for _ in range(2):
        again = run_streaming_silent_facility_alerts(spark, source, state, 1)
        assert sorted(map(tuple, again.collect()), key=str) == sorted(_silences(rows), key=str)


def test_alert_is_raised_in_the_silence_and_withdrawn_by_a_late_report(spark):
    source, state = tempfile.mkdtemp(prefix="alerts-"), tempfile.mkdtemp(prefix="alerts-state-")

    def after(*reports):
        _files(spark, [list(reports)], source)
        return [(r.id_hospital, r.silent_since.day, r.resumed_at) for r in run_streaming_silent_facility_alerts(spark, source, state).collect()]

    assert after(report(1, id_hospital=1, created="2022-03-01 00:00")) == []
    assert after(report(2, id_hospital=2, created="2022-03-09 00:00")) == [(1, 1, None)]
    assert after(report(3, id_hospital=1, created="2022-03-12 00:00")) == [(1, 1, dt.datetime(2022, 3, 12))]
    assert after(report(4, id_hospital=1, created="2022-03-06 00:00")) == []


def _status(spark, rows):
    return spark.createDataFrame([(i, gone, "API", "a") for i, gone in rows], STATUS_SCHEMA)


def test_a_status_reaches_its_report_whichever_comes_first(spark):
    reports, statuses, state = (tempfile.mkdtemp(prefix=f"match-{n}-") for n in ("reports", "statuses", "state"))
    _files(spark, [[report(1, id_status=10), report(1, id_status=10), report(2, id_status=20)]], reports)
    _files(spark, [[(30, True), (20, None)]], statuses, _status)

    def found():
        rows = run_streaming_report_status(spark, reports, statuses, state, 1).collect()
        return sorted((r._id, r.atualizado_em is None, r.id_status, r.has_status, r.is_live, r.is_deleted) for r in rows)

    assert found() == [(1, False, 10, False, False, False), (2, False, 20, True, False, False)]
    _files(spark, [[report(3, id_status=30, updated=None), report(1, id_status=10)], [report(3, id_status=30, updated=None)]], reports)
    _files(spark, [[(10, False)], [(10, True), (10, True)]], statuses, _status)
    expected = [(1, False, 10, True, True, True), (2, False, 20, True, False, False), (3, True, 30, True, False, True)]
    assert found() == expected and found() == expected
