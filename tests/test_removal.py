"""Intermediate tables and old versions are removed, and nothing else."""

import os
import tempfile

from bedflow import session
from bedflow.session import remove_written, written
from bedflow.sources.sinks import publish, read_current, remove_superseded


def test_only_tables_written_by_this_process_are_removed(spark, monkeypatch):
    monkeypatch.setattr(session, "_written", [])
    table = written(spark.range(5).toDF("id"), "made-for-the-test")
    folder = session._written[0].removeprefix("file:")
    neighbour = f"{os.path.dirname(folder)}/other-table"
    spark.range(1).write.parquet(neighbour)
    assert table.count() == 5 and os.path.isdir(folder)
    assert remove_written(spark) == 1 and remove_written(spark) == 0
    assert not os.path.exists(folder) and os.path.isdir(neighbour)


def test_current_version_and_those_it_names_stay(spark):
    table = f"{tempfile.mkdtemp(prefix='versions-')}/table"
    paths = [publish(spark.range(n), table) for n in (1, 2)]
    paths.append(publish(spark.range(3), table, {"counted": [os.path.basename(paths[1])]}))
    assert remove_superseded(spark, table) == 1
    assert [os.path.exists(p) for p in paths] == [False, True, True]
    assert read_current(spark, table).count() == 3
