"""Typed table readers and writers."""

from bedflow.sources.schemas import (
    HOSPITAL_SCHEMA,
    LOCATION_SCHEMA,
    MEASURES,
    REPORT_SCHEMA,
    STATUS_SCHEMA,
    TABLE_SCHEMAS,
    SchemaMismatch,
)
from bedflow.sources.tables import Inputs, conform, load_inputs, read_table, register_views

__all__ = [
    "HOSPITAL_SCHEMA", "LOCATION_SCHEMA", "MEASURES", "REPORT_SCHEMA", "STATUS_SCHEMA",
    "TABLE_SCHEMAS", "SchemaMismatch", "Inputs", "conform", "load_inputs", "read_table",
    "register_views",
]
