"""Arrow batches inside Spark tasks: groups of sorted rows, and split groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of rows with equal keys, from batches in which such rows are neighbours."""
    waiting: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        values = [table[k].to_numpy() for k in keys]
        changed = np.zeros(len(table) - 1, dtype=bool)
        for v in values:
            changed |= v[1:] != v[:-1]
        cuts = [0, *(np.flatnonzero(changed) + 1).tolist(), len(table)]
        if waiting and any(waiting[-1][k][-1].as_py() != table[k][0].as_py() for k in keys):
            yield pa.concat_tables(waiting)
            waiting = []
        for start, end in zip(cuts[:-2], cuts[1:-1]):
            yield pa.concat_tables([*waiting, table.slice(start, end - start)])
            waiting = []
        waiting.append(table.slice(cuts[-2]))
    if waiting:
        yield pa.concat_tables(waiting)


def in_block_pairs(rows: DataFrame) -> DataFrame:
    """Repeat every row for each pair of blocks in which it has to meet others.

    ``rows`` says where a row lies: its ``block`` of the ``parts`` blocks of its group, of which
    the first ``hubs`` are hubs.  These columns give way to ``block_a`` <= ``block_b``.  Rows of hubs
    meet all rows of the group, the others only those of hubs, and no task has to hold more than
    two blocks.
    """
    met = F.when(F.col("block") < F.col("hubs"), F.col("parts")).otherwise(F.col("hubs"))
    dealt = rows.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), met.cast("long") - 1)))
    return dealt.withColumns({"block_a": F.least("block", "_other"), "block_b": F.greatest("block", "_other")}).drop(
        "block", "hubs", "parts", "_other")


def local_components(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the first row that it can reach."""
    n = len(linked)
    labels = np.full(n, -1)
    for first in range(n):
        if labels[first] >= 0:
            continue
        reached = np.zeros(n, dtype=bool)
        reached[first] = True
        front = reached.copy()
        while front.any():
            front = linked[front].any(axis=0) & ~reached
            reached |= front
        labels[reached] = first
    return labels
