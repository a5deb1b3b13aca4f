"""Data sources: Parquet folders, catalog tables, relational databases and the Kafka parking topic."""

from courtlens.sources.database import Database, Partitioning
from courtlens.sources.schemas import SCHEMAS, table_schema
from courtlens.sources.tables import Source, check_columns, read_table, stream_table
from courtlens.sources.topic import read_topic

__all__ = [
    "SCHEMAS",
    "Database",
    "Partitioning",
    "Source",
    "check_columns",
    "read_table",
    "read_topic",
    "stream_table",
    "table_schema",
]
