"""Readers for the warehouse tables, raw log lines and the event topic."""

from clickflow.sources.logs import read_log_files
from clickflow.sources.tables import read_table, table_path

__all__ = [
    "read_log_files", "read_table", "table_path",
    
]
