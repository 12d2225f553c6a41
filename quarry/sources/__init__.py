"""Table schemas, readers and writers."""

from quarry.sources.schemas import TABLE_SCHEMAS, schema_of
from quarry.sources.sql import query
from quarry.sources.sinks import as_json, write_csv, write_json, write_parquet
from quarry.sources.tables import literal_table, read_delimited, read_table, table_path

__all__ = [
    "TABLE_SCHEMAS",
    "as_json",
    "literal_table",
    "query",
    "read_delimited",
    "read_table",
    "schema_of",
    "table_path",
    "write_csv",
    "write_json",
    "write_parquet",
]
