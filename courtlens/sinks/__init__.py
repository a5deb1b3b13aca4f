"""Output sinks: Parquet tables partitioned by run date, existing database tables, and tables written in batches."""

from courtlens.sinks.append import AppendTable
from courtlens.sinks.database import DatabaseTarget
from courtlens.sinks.folder import FolderTarget
from courtlens.sinks.keyed import KeyedTable, TotalsTable

Target = FolderTarget | DatabaseTarget

__all__ = [
    "AppendTable",
    "DatabaseTarget",
    "FolderTarget",
    "KeyedTable",
    "Target",
    "TotalsTable",
]
