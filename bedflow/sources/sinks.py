"""Atomic, versioned table writes.

Each write goes to a fresh folder ``<table>/v-<id>`` that nobody reads yet.
It becomes current only when a new commit file ``<table>/_commits/<seq>.json``
naming it is moved into place; readers take the highest commit.  Where the file
system renames atomically, a reader sees either the old or the new version, and
a failed or repeated run never leaves a half-written current table.  Superseded
versions stay for readers that still use them; :func:`remove_superseded` removes
those that this process has written.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"
# Versions that this process has written, by table.
_versions: dict[str, list[str]] = {}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _commit_numbers(spark: SparkSession, table_dir: str) -> list[int]:
    fs, p = _fs(spark, f"{table_dir}/{COMMITS}")
    if not fs.exists(p):
        return []
    numbers = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.endswith(".json") and name[:-5].isdigit():
            numbers.append(int(name[:-5]))
    return sorted(numbers)


def read_commit(spark: SparkSession, table_dir: str) -> dict | None:
    """The latest commit record of a table, or None if it was never committed."""
    numbers = _commit_numbers(spark, table_dir)
    if not numbers:
        return None
    fs, p = _fs(spark, f"{table_dir}/{COMMITS}/{numbers[-1]:010d}.json")
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        text = "".join(iter(reader.readLine, None))
    finally:
        stream.close()
    return json.loads(text)


def record_commit(spark: SparkSession, table_dir: str, record: dict) -> None:
    """Make ``record`` the latest commit.

    The text is written under another name first, so a reader never meets a part of it,
    and what a stopped writer leaves behind is no commit.  The rename fails if another
    writer took the number.
    """
    number = max(_commit_numbers(spark, table_dir), default=-1) + 1
    fs, draft = _fs(spark, f"{table_dir}/{COMMITS}/draft-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(json.dumps(record, sort_keys=True).encode("utf-8")))
    finally:
        out.close()
    _, final = _fs(spark, f"{table_dir}/{COMMITS}/{number:010d}.json")
    if fs.exists(final) or not fs.rename(draft, final):
        raise FileExistsError(f"another writer committed {number} to {table_dir}")


def publish(df: DataFrame, table_dir: str, extra: dict | None = None, partition_by: list[str] | None = None,
            single_file: bool = False) -> str:
    """Write ``df`` as a new version of the table at ``table_dir`` and make it current.

    ``single_file`` keeps a small, ordered result in one file so that reading
    it back returns the rows in the written order.  Returns the version path.
    """
    version = f"v-{uuid.uuid4().hex}"
    path = f"{table_dir}/{version}"
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _versions.setdefault(table_dir, []).append(version)
    writer.parquet(path)
    record_commit(df.sparkSession, table_dir, {"version": version, **(extra or {})})
    return path


def current_path(spark: SparkSession, table_dir: str) -> str | None:
    record = read_commit(spark, table_dir)
    return None if record is None else f"{table_dir}/{record['version']}"


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current version of a published table."""
    path = current_path(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return spark.read.parquet(path)


def remove_superseded(spark: SparkSession, table_dir: str) -> int:
    """Remove versions of a table that this process has written and the latest commit doesn't name; returns how many.

    Call it when no reader uses them any more.
    """
    used = json.dumps(read_commit(spark, table_dir))
    old = [v for v in _versions.get(table_dir, []) if v not in used]
    for version in old:
        fs, path = _fs(spark, f"{table_dir}/{version}")
        fs.delete(path, True)
        _versions[table_dir].remove(version)
    return len(old)
