"""Idempotent Parquet writes."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from courtlens.storage import exists

# Set per write so that cluster defaults cannot change the overwrite mode or disable the _SUCCESS marker.
_STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def overwrite_table(df: DataFrame, folder: str, *partition_columns: str) -> None:
    """Overwrite the entire table in ``folder`` with ``df``."""
    df.write.mode("overwrite").options(**_STATIC_OVERWRITE_OPTIONS).partitionBy(
        *partition_columns
    ).parquet(folder)


def overwrite_and_read_table(
    df: DataFrame, folder: str, *partition_columns: str
) -> DataFrame:
    """Overwrite a table and read it back."""
    overwrite_table(df, folder, *partition_columns)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker written by :func:`overwrite_table`."""
    return exists(spark, f"{folder}/_SUCCESS")


def overwrite_day_partitions(
    df: DataFrame, folder: str, day_column: str, days: Collection[date]
) -> None:
    """Overwrite the given days of a date-partitioned table with ``df``.

    Other partitions are left unchanged. A requested day with no rows in ``df`` is emptied, which dynamic
    partition overwrite alone would not do. ``df`` is evaluated twice, so it should be cheap or checkpointed.
    """
    existing_days = {
        day for day in days if exists(df.sparkSession, f"{folder}/{day_column}={day}")
    }
    # Rebalancing writes one file per small partition and splits large partitions across tasks.
    writer = df.hint("rebalance", day_column).write.partitionBy(day_column)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(folder)
    if existing_days:
        for day in existing_days - distinct_days(df, day_column):
            overwrite_table(
                df.drop(day_column).filter(lit(False)), f"{folder}/{day_column}={day}"
            )


def distinct_days(df: DataFrame, day_column: str) -> set[date]:
    """Return the distinct dates in ``day_column``. Their low cardinality makes them safe to collect."""
    return {day for (day,) in df.select(day_column).distinct().collect()}
