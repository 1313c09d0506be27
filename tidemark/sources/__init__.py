"""Reading and writing: source tables, landed delta histories, reports and run logs."""

from tidemark.sources.landing import read_history, write_delta, write_report
from tidemark.sources.tables import KEYS, SOURCE_TABLES, read_table

__all__ = ["KEYS", "SOURCE_TABLES", "read_history", "read_table", "write_delta", "write_report"]
