"""Typed readers for the four input tables (scan, schema check, named views)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bedflow.sources.schemas import TABLE_SCHEMAS, SchemaMismatch

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _compatible(source: T.DataType, target: T.DataType) -> bool:
    """Whether a stored type can be widened to the declared one without loss."""
    if isinstance(target, T.LongType):
        if isinstance(source, _INTEGRAL):
            return True
        # Whole-number decimals are integers; fractional measures are rejected
        # instead of being truncated.
        return isinstance(source, T.DecimalType) and source.scale == 0 and source.precision <= 18
    if isinstance(target, T.TimestampNTZType):
        # Wall-clock timestamps only: zoned input must be converted by the caller.
        return isinstance(source, (T.TimestampNTZType, T.DateType))
    return type(source) is type(target)


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the declared columns of ``df`` in declared types.

    Raises :class:`SchemaMismatch` when a column is missing or stored in a type
    that cannot be widened to the declared one (for example a fractional or
    text measure).  Extra columns are ignored, so the scan reads only what the
    declared schema needs.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif not _compatible(stored[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()},"
                f" expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(
        [
            F.col(f.name) if stored[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, path: str, schema: T.StructType, table: str = "table") -> DataFrame:
    """Scan a Parquet table and conform it to its declared schema."""
    return conform(spark.read.parquet(path), schema, table)


@dataclass(frozen=True)
class Inputs:
    """The four input tables, read once and shared by every job of a run."""

    reports: DataFrame
    status: DataFrame
    locations: DataFrame
    hospitals: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "registro_ocupacao": self.reports,
            "status_envio": self.status,
            "localidade": self.locations,
            "hospital": self.hospitals,
        }


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def load_inputs(spark: SparkSession, base_dir: str) -> Inputs:
    """Read the four tables stored as ``<base_dir>/<name>.parquet``."""
    frames = {
        name: read_table(spark, table_path(base_dir, name), schema, name)
        for name, schema in TABLE_SCHEMAS.items()
    }
    return Inputs(
        reports=frames["registro_ocupacao"],
        status=frames["status_envio"],
        locations=frames["localidade"],
        hospitals=frames["hospital"],
    )


def register_views(inputs: Inputs) -> None:
    """Expose the inputs as session views under their table names, for SQL users."""
    for name, df in inputs.as_dict().items():
        df.createOrReplaceTempView(name)
