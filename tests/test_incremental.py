"""The incremental upsert keeps the stored clean table equal to a full rebuild.

Checked after every batch, on a replayed batch, and on a run that stops part
way and resumes.
"""

import collections
import functools
import os
import tempfile

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedflow.operators.cleaning import clean_reports
from bedflow.operators import upsert
from bedflow.operators.upsert import clean_from_winners, last_batch, merge_reports, read_winners
from tests.builders import locations_df, report, reports_df, status_df

ROWS = [
    report(1, id_hospital=1, updated="2022-03-01 08:00", ocupacao_covid_uti=3),
    report(2, id_hospital=2, updated="2022-03-01 09:00", ocupacao_covid_uti=1),
    # Same facility and update day as id 1, later: replaces it.
    report(3, id_hospital=1, updated="2022-03-01 20:00", ocupacao_covid_uti=5),
    # A later day is a new group, not a replacement.
    report(4, id_hospital=1, updated="2022-03-02 10:00", ocupacao_covid_uti=7),
    # Deleted: must not win over id 4.
    report(5, id_hospital=1, updated="2022-03-02 23:00", ocupacao_covid_uti=99),
    # NULL update stamp: its own group with a NULL update day.
    report(6, id_hospital=2, created="2022-03-02 06:00", updated=None, ocupacao_covid_uti=2),
    # Same stamp as id 4: the higher id wins.
    report(7, id_hospital=1, updated="2022-03-02 10:00", ocupacao_covid_uti=8),
]


def _batch_day(row):
    stamp = row["atualizado_em"] or row["criado_em"]
    return stamp.date().isoformat()


def _batches():
    by_day = collections.defaultdict(list)
    for r in ROWS:
        by_day[_batch_day(r)].append(r)
    return [(day, by_day[day]) for day in sorted(by_day)]


def _delivered(spark, batches):
    frames = [reports_df(spark, rows).withColumn("batch", F.lit(day)) for day, rows in batches]
    return functools.reduce(DataFrame.unionByName, frames)


def _stored(spark, state, locations):
    return clean_from_winners(read_winners(spark, state), locations)


def _status(spark):
    live = [(i, False, "API", "user@example.org") for i in (1, 2, 3, 4, 6, 7)]
    return status_df(spark, live + [(5, True, "API", "user@example.org")])


def _locations(spark):
    return locations_df(spark, [(1, "SP", "X", "SP", "X")])


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_store_equals_rebuild_after_every_batch_and_replay(spark):
    status, locations = _status(spark), _locations(spark)
    state = os.path.join(tempfile.mkdtemp(prefix="inc-test-"), "state")
    delivered = []
    for day, rows in _batches():
        delivered += rows
        merge_reports(_delivered(spark, [(day, rows)]), status, state)
        want = clean_reports(reports_df(spark, delivered), status, locations)
        assert _bag(_stored(spark, state, locations)) == _bag(want)
    before = _bag(_stored(spark, state, locations))
    # Replaying every batch is skipped by the progress record.
    assert merge_reports(_delivered(spark, _batches()), status, state) == 0
    assert _bag(_stored(spark, state, locations)) == before


def test_batches_are_committed_in_groups(spark, monkeypatch):
    monkeypatch.setattr(upsert, "COMMIT_BATCHES", 1)
    status, locations, batches = _status(spark), _locations(spark), _batches()
    state = os.path.join(tempfile.mkdtemp(prefix="inc-test-"), "state")
    commits, commit = [], upsert.record_commit

    def stopped_at_the_second(*args):
        if commits:
            raise KeyboardInterrupt
        commits.append(commit(*args))

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(upsert, "record_commit", stopped_at_the_second)
        merge_reports(_delivered(spark, batches), status, state)
    assert last_batch(spark, state) == batches[0][0]
    assert merge_reports(_delivered(spark, batches), status, state) == len(batches) - 1
    assert _bag(_stored(spark, state, locations)) == _bag(clean_reports(reports_df(spark, ROWS), status, locations))


def test_resume_after_a_stop_continues_with_the_first_unmerged_batch(spark):
    status, locations = _status(spark), _locations(spark)
    state = os.path.join(tempfile.mkdtemp(prefix="inc-test-"), "state")
    batches = _batches()
    assert merge_reports(_delivered(spark, batches[:1]), status, state) == 1
    assert last_batch(spark, state) == batches[0][0]
    assert merge_reports(_delivered(spark, batches), status, state) == len(batches) - 1
    want = clean_reports(reports_df(spark, ROWS), status, locations)
    assert _bag(_stored(spark, state, locations)) == _bag(want)


def test_first_batch_of_deleted_reports_only(spark, monkeypatch):
    monkeypatch.setattr(upsert, "REWRITE_AFTER", 2)
    status, locations = _status(spark), _locations(spark)
    state = os.path.join(tempfile.mkdtemp(prefix="inc-test-"), "state")
    batches = [("0", [ROWS[4]]), *_batches()]
    for batch in batches:
        assert merge_reports(_delivered(spark, [batch]), status, state) == 1
    assert _bag(_stored(spark, state, locations)) == _bag(clean_reports(reports_df(spark, ROWS), status, locations))


def test_stop_between_write_and_commit_loses_nothing(spark, monkeypatch):
    status, locations = _status(spark), _locations(spark)
    state = os.path.join(tempfile.mkdtemp(prefix="inc-test-"), "state")
    batches = _batches()

    def stopped(*_):
        raise KeyboardInterrupt

    merge_reports(_delivered(spark, batches[:1]), status, state)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(upsert, "record_commit", stopped)
        merge_reports(_delivered(spark, batches), status, state)
    first = [r for _, rows in batches[:1] for r in rows]
    assert _bag(_stored(spark, state, locations)) == _bag(clean_reports(reports_df(spark, first), status, locations))
    merge_reports(_delivered(spark, batches), status, state)
    assert _bag(_stored(spark, state, locations)) == _bag(clean_reports(reports_df(spark, ROWS), status, locations))
