"""Apply a function to every row together with its neighbours in a total order."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bedflow.session import written

_CHUNK = 500


def map_neighbours(rows: DataFrame, order: list[str], function: Callable[[dict | None, dict, dict | None], dict],
                   schema: str, circular: bool = False) -> DataFrame:
    """One row of ``schema`` per row: function(row before, row, row after) in ascending order.

    The rows are sorted in ranges of ``order``, one range per task, so no key and
    no host gathers in one task.  Only the first and last row of a range lack a
    neighbour.  They are written with the one they have, and finished from a table
    of two rows per range.  The first row has no row before it and the last none
    after it; with ``circular`` these are the last and the first row.

    ``order`` should tell all rows apart; the order of equal rows is any.
    """
    spark = rows.sparkSession
    result = StructType.fromDDL(schema)
    kinds = StructType().add("result", result).add("edge", StructType().add("before", rows.schema).add(
        "row", rows.schema).add("after", rows.schema))
    arrow = to_arrow_schema(kinds)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = row = None
        first, done = True, []

        def finished(after: dict | None) -> dict:
            if first or after is None:
                return {"result": None, "edge": {"before": before, "row": row, "after": after}}
            return {"result": function(before, row, after), "edge": None}

        for batch in batches:
            for start in range(0, batch.num_rows, _CHUNK):
                for after in batch.slice(start, _CHUNK).to_pylist():
                    if row is not None:
                        done.append(finished(after))
                        first = False
                    before, row = row, after
                yield pa.RecordBatch.from_pylist(done, schema=arrow)
                done = []
        if row is not None:
            yield pa.RecordBatch.from_pylist([finished(None)], schema=arrow)

    found = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, kinds), "neighbours")

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for edge in batch.to_pylist():
                yield pa.RecordBatch.from_pylist([function(edge["before"], edge["row"], edge["after"])], schema=to_arrow_schema(result))

    line = Window.orderBy(*(F.col(f"edge.row.{c}") for c in order))
    everything = line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    edges = found.filter("edge is not null").select(
        F.coalesce("edge.before", F.lag("edge.row").over(line), *([F.last("edge.row").over(everything)] if circular else [])).alias("before"),
        F.col("edge.row").alias("row"),
        F.coalesce("edge.after", F.lead("edge.row").over(line), *([F.first("edge.row").over(everything)] if circular else [])).alias("after"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return found.filter("edge is null").select("result.*").unionByName(edges.repartition(tasks).mapInArrow(finish, result))
