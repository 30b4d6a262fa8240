"""Table schemas, readers and writers."""

from daybook.sources.schemas import SCHEMAS
from daybook.sources.tables import (
    Tables, conform, read_csv_table, read_jdbc_table, read_table, table_path,
)

__all__ = ["SCHEMAS", "Tables", "conform", "read_csv_table", "read_jdbc_table", "read_table",
           "table_path"]
