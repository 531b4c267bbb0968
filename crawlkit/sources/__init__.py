"""Sources and sinks: typed table scans, the versioned table store and HTTP transports."""

from crawlkit.sources.tables import SchemaMismatch, read_table, read_tables
from crawlkit.sources.store import TableStore, source_label, work_root

__all__ = ["SchemaMismatch", "read_table", "read_tables", "TableStore", "source_label", "work_root"]
