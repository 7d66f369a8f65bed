"""Sources and sinks: service tables, file folders, and layer tables."""
from docweave.sources.tables import TABLES, read_table, stream_table, table_path

__all__ = ["TABLES", "read_table", "stream_table", "table_path"]
