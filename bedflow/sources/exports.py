"""Text exports of the database's tables, loaded into typed tables without altering a value.

Exports are comma-separated UTF-8 with a header.  An unquoted empty field is NULL and ``""`` is
empty text; quoted text may hold commas, doubled quotes and line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bedflow.session import written
from bedflow.sources.schemas import TABLE_SCHEMAS
from bedflow.sources.sinks import publish, read_current

_BROKEN = "_broken_record"
# Stands for NULL while a file is parsed, so that it differs from empty text: a private-use character.
_NULL = "\ue000"
OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "nullValue": _NULL, "mode": "PERMISSIVE",
           "columnNameOfCorruptRecord": _BROKEN, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss" + "".join(f"[.{'S' * n}]" for n in range(6, 0, -1))}


def read_export(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """The typed rows of an export and its broken records as they were read.

    A record is broken if it has another number of fields than the header or a value that is not
    of its column's type.  A column missing from the header stops the load.  Line breaks
    inside text keep a file in one task, so large tables should be exported to several files.
    """
    header = spark.read.options(**OPTIONS).csv(path).columns
    missing = [f.name for f in schema if f.name not in header]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    kinds = {f.name: f.dataType for f in schema}
    read = StructType([StructField(name, kinds.get(name, StringType())) for name in header]).add(_BROKEN, "string")
    rows = written(spark.read.options(**OPTIONS).schema(read).csv(path), "export")
    return (rows.filter(F.col(_BROKEN).isNull()).select([f.name for f in schema]),
            rows.filter(F.col(_BROKEN).isNotNull()).select(F.col(_BROKEN).alias("record")))


def column_profile(table: DataFrame) -> DataFrame:
    """Per column: rows, those not NULL, distinct values, and the characters of text columns.

    Each column is read and counted by itself and in its own type, so no task receives the
    values of all columns at once.
    """
    found = None
    for field in table.schema:
        characters = F.coalesce(F.sum(F.length("value") * F.col("n")), F.lit(0)) if isinstance(field.dataType, StringType) else F.lit(None)
        values = table.groupBy(F.col(field.name).alias("value")).agg(F.count("*").alias("n"))
        profile = values.groupBy(F.lit(field.name).alias("column_name")).agg(
            F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
            F.count("value").alias("distinct_values"), characters.cast("long").alias("characters"))
        found = profile if found is None else found.unionByName(profile)
    return found


def load_exports(spark: SparkSession, folder: str, output_root: str) -> DataFrame:
    """Load the export ``<folder>/<table>`` of each table; returns what was loaded, per column.

    Publishes the typed tables under ``<output_root>/<table>`` and the broken records under
    ``<output_root>/<table>-broken``.
    """
    found = None
    for name, schema in TABLE_SCHEMAS.items():
        rows, broken = read_export(spark, f"{folder}/{name}", schema)
        publish(rows, f"{output_root}/{name}")
        publish(broken, f"{output_root}/{name}-broken")
        rejected = read_current(spark, f"{output_root}/{name}-broken").count()
        profile = column_profile(read_current(spark, f"{output_root}/{name}")).select(
            F.lit(name).alias("table_name"), "*", F.lit(rejected).cast("long").alias("rejected"))
        found = profile if found is None else found.unionByName(profile)
    return found
