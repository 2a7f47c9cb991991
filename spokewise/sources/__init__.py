"""Sources and sinks: staged Parquet tables, the source database, CSV
files and warehouse namespaces."""

from spokewise.sources.tables import STAGED_TABLES, Staging, read_table

__all__ = ["STAGED_TABLES", "Staging", "read_table"]
