"""Sources and sinks: declared schemas, source readers and the warehouse store."""

from kontora.sources.reader import SchemaMismatch, Source, read_source, verify_schema
from kontora.sources.schemas import SOURCE_SCHEMAS, WAREHOUSE_TABLES, TableSpec

__all__ = [
    "SOURCE_SCHEMAS", "SchemaMismatch", "Source", "TableSpec",
    "WAREHOUSE_TABLES", "read_source", "verify_schema",
]
