"""Streams in several micro-batches equal the batch results, also after a stop."""

import collections
import os
import tempfile

import pytest

from bedflow.operators.cleaning import clean_reports
from bedflow.streaming import jobs
from tests.builders import live_status_for, locations_df, report, reports_df, status_df

FILES = [
    [report(1, notified="2022-03-01 10:00", ocupacao_confirmado_uti=5, saida_confirmada_obitos=3)],
    # Replaces report 1 and moves its counts to another day.
    [report(2, notified="2022-03-02 10:00", updated="2022-03-01 20:00", ocupacao_confirmado_uti=7, saida_confirmada_obitos=4)],
    [report(3, id_hospital=2, notified=None, updated="2022-03-03 09:00", ocupacao_confirmado_uti=1),
     report(4, id_hospital=3, id_local=2, updated=None, saida_suspeita_altas=9)],
]


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def tables(spark):
    source = tempfile.mkdtemp(prefix="stream-test-")
    for rows in FILES:
        reports_df(spark, rows).coalesce(1).write.mode("append").parquet(source)
    status = live_status_for(spark, [1, 2, 3, 4])
    locations = locations_df(spark, [(1, "SP", "X", "SP", "X"), (2, None, "Y", None, "Y")])
    clean = clean_reports(reports_df(spark, [r for rows in FILES for r in rows]), status, locations)
    return source, status, locations, clean


def _exits(clean):
    totals = collections.defaultdict(lambda: [0, 0])
    for r in clean.collect():
        totals[r.estado, r.data_notificacao][0] += r.saida_confirmada_obitos + r.saida_suspeita_obitos
        totals[r.estado, r.data_notificacao][1] += r.saida_confirmada_altas + r.saida_suspeita_altas
    return collections.Counter((*k, *v) for k, v in totals.items())


def test_stop_before_the_totals_are_written_loses_nothing(spark, tables, monkeypatch):
    source, status, locations, clean = tables
    state = tempfile.mkdtemp(prefix="stream-state-")

    def stopped(*_args, **_kwargs):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped for the test"):
        patch.setattr(jobs, "publish", stopped)
        jobs.run_streaming_state_daily_exits(spark, source, status, locations, state, 1)
    assert _bag(jobs.run_streaming_state_daily_exits(spark, source, status, locations, state, 1)) == _exits(clean)


def test_windows_and_alerts_over_several_micro_batches(spark):
    rows = [[report(1, created="2022-03-01 10:59:59", updated="2022-03-01 10:10"), report(1, created="2022-03-01 10:59:59", updated="2022-03-01 10:10")],
            [report(1, created="2022-03-01 11:00", updated="2022-03-01 10:20", id_status=11), report(2, created="2022-03-01 11:30", updated=None)],
            # Created 72 hours after its notification, and again as a copy in a later file.
            [report(3, notified="2022-03-01 00:00", created="2022-03-04 00:00", updated=None)],
            [report(3, notified="2022-03-01 00:00", created="2022-03-04 00:00", updated=None), report(1, updated="2022-03-01 09:00", created="2022-03-01 10:00", id_status=12)]]
    source, state = tempfile.mkdtemp(prefix="stream-test-"), tempfile.mkdtemp(prefix="stream-state-")
    for part in rows:
        reports_df(spark, part).coalesce(1).write.mode("append").parquet(source)
    status = status_df(spark, [(1, False, "API", "a"), (11, True, "API", "a"), (11, False, "WEB", "a"), (12, False, "API", "a"), (2, None, None, "a")])

    hours = jobs.run_streaming_hourly_submissions(spark, source, status, f"{state}/hourly", 1).collect()
    assert sorted((r.window_start.hour, str(r.origem), r.pairs, r.deleted_pairs) for r in hours) == [
        (10, "API", 3, 0), (11, "API", 1, 1), (11, "None", 1, 0), (11, "WEB", 1, 0)]
    windows = jobs.run_streaming_sliding_submissions(spark, source, f"{state}/sliding", 1).collect()
    assert sorted((r.window_start.strftime("%H:%M"), r.versions, r.reports) for r in windows) == [
        ("08:15", 1, 1), ("08:30", 1, 1), ("08:45", 1, 1), ("09:00", 1, 1), ("09:15", 2, 1), ("09:30", 3, 1), ("09:45", 3, 1), ("10:00", 3, 1), ("10:15", 1, 1)]
    late = jobs.run_streaming_late_report_alerts(spark, source, f"{state}/late", 1).collect()
    assert [(r._id, r.delay_hours) for r in late] == [(3, 72)]
    deleted = jobs.run_streaming_deletion_alerts(spark, source, status, f"{state}/deleted", 1).collect()
    # The live version written earlier arrives in the last file.
    assert [(r._id, r.id_status, r.had_live_version) for r in deleted] == [(1, 11, True)]


def test_alerts_are_remembered_in_their_table_and_not_in_streaming_state(spark):
    source, state = tempfile.mkdtemp(prefix="stream-test-"), tempfile.mkdtemp(prefix="stream-state-")
    late = {"notified": "2022-03-01 00:00", "created": "2022-03-04 00:00"}
    status = status_df(spark, [(1, True, "API", "a"), (2, True, "API", "a")])
    for part in ([report(1, updated=None, **late), report(1, updated=None, **late)], [report(1, updated=None, **late), report(2, **late)]):
        reports_df(spark, part).coalesce(1).write.mode("append").parquet(source)
        found = [jobs.run_streaming_late_report_alerts(spark, source, f"{state}/late"),
                 jobs.run_streaming_deletion_alerts(spark, source, status, f"{state}/deleted")]
    assert [sorted(r._id for r in alerts.collect()) for alerts in found] == [[1, 2], [1, 2]]
    assert not [folder for folder, _, _ in os.walk(state) if os.path.basename(folder) == "state"]


def test_submission_bursts_store_each_report_once_and_survive_a_stop(spark, monkeypatch):
    source, state = tempfile.mkdtemp(prefix="stream-test-"), tempfile.mkdtemp(prefix="stream-state-")
    for updated in ("2022-03-01 10:10", "2022-03-01 10:50"):
        reports_df(spark, [report(1, updated=updated), report(2, updated=updated)]).coalesce(1).write.mode("append").parquet(source)
    commit = jobs.record_commit

    def stopped(*args):
        commit(*args)
        raise RuntimeError("stopped for the test")

    # The first batch is stored, but the stream has not noted it as done, so it comes again.
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped for the test"):
        patch.setattr(jobs, "record_commit", stopped)
        jobs.run_streaming_sliding_submissions(spark, source, state, 1)
    windows = jobs.run_streaming_sliding_submissions(spark, source, state, 1).collect()
    assert sorted((r.window_start.strftime("%H:%M"), r.versions, r.reports) for r in windows) == [
        ("09:15", 2, 2), ("09:30", 2, 2), ("09:45", 2, 2), ("10:00", 4, 2), ("10:15", 2, 2), ("10:30", 2, 2), ("10:45", 2, 2)]
    # Two reports in two quarters of an hour are four rows, however many windows they fall in.
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{state}/windows/sums").count() == 4
