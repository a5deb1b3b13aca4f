"""Readers that apply the declared schemas to the source tables.

Every job takes a *source*, which is either:

* a folder containing ``<table>.parquet``, as a single file or a folder of files;
* a mapping from table name to a catalog table name or a DataFrame, which allows mixing a Hive metastore
  with relational databases.
"""

from collections.abc import Mapping
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from courtlens.operators.frames import conform_to_schema
from courtlens.sources.schemas import SCHEMAS

Source = str | PathLike | Mapping[str, str | DataFrame]

# Maximum bytes read per micro-batch when there is a backlog of files.
BATCH_BYTES = 32 * 2**30


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a source table with exactly its declared columns and types."""
    schema = SCHEMAS[table]
    if isinstance(source, Mapping):
        return conform_to_schema(_read_raw_table(spark, source, table), schema)
    return spark.read.schema(schema).parquet(f"{source}/{table}.parquet")


def check_columns(spark: SparkSession, source: Source, table: str) -> None:
    """Raise if a table is missing a declared column, which the Parquet reader would otherwise fill with nulls."""
    actual_columns = {
        name.lower() for name in _read_raw_table(spark, source, table).columns
    }
    missing_columns = [
        name for name in SCHEMAS[table].names if name not in actual_columns
    ]
    if missing_columns:
        raise ValueError(
            f"Source table {table} lacks the columns: {', '.join(missing_columns)}"
        )


def stream_table(
    spark: SparkSession,
    folder: str | PathLike,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table in ``folder`` as a stream: existing files first, then new files as they arrive."""
    if isinstance(folder, Mapping):
        raise TypeError(
            "Only a folder can be read as a stream, not catalog or database tables."
        )
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    # By default Spark skips files a week older than the newest it has seen. Raise maxFileAge to include them.
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        maxFileAge="36500d", **rate_limit
    )
    # A streaming source path must be a folder or a glob. Using a glob also matches a single file.
    return reader.parquet(f"{folder}/{{{table}.parquet}}")


def _read_raw_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    if not isinstance(source, Mapping):
        return spark.read.parquet(f"{source}/{table}.parquet")
    if table not in source:
        raise ValueError(f"The source does not say where to find {table}.")
    name_or_df = source[table]
    return spark.table(name_or_df) if isinstance(name_or_df, str) else name_or_df
