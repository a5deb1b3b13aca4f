"""Parquet sink for result tables, laid out as ``<root>/<table>/version=<n>/load_mode=<mode>/run_date=<date>``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DateType, StructType

from courtlens.loads import Load, LoadMode
from courtlens.sinks.parquet import (
    is_write_complete,
    overwrite_day_partitions,
    overwrite_table,
)
from courtlens.sources.schemas import table_schema
from courtlens.storage import list_folder

_PARTITION_SCHEMA = table_schema("load_mode", run_date=DateType())


@dataclass(frozen=True)
class FolderTarget:
    """Writes versioned result tables under a root folder.

    A full load writes a new table version, and readers use the latest complete version, so they still see
    the previous data while a load is running or after it fails. Within a version, each daily run has its
    own partition, so a rerun overwrites only that partition.
    """

    root: str
    tables_at_once: int = 8

    def write(self, table: str, df: DataFrame, load: Load) -> None:
        """Load ``df``, which must have a ``run_date`` column, into a table.

        The data is rebalanced first so that a large job with little output does not write thousands of small files.
        """
        spark = df.sparkSession
        if load.mode is LoadMode.FULL:
            output_df = df.hint("rebalance").withColumn(
                "load_mode", lit(load.mode.value)
            )
            overwrite_table(
                output_df,
                self._folder(table, max(self._versions(spark, table), default=0) + 1),
                *_PARTITION_SCHEMA.names,
            )
        elif load.first == load.last:
            partition_path = f"{self._nights(spark, table)}/run_date={load.first}"
            overwrite_table(df.drop("run_date").hint("rebalance"), partition_path)
        else:
            overwrite_day_partitions(
                df, self._nights(spark, table), "run_date", load.run_dates
            )

    def holds(self, spark: SparkSession, table: str, load: Load) -> bool:
        """Return whether every partition of a daily load is marked complete, so a restart can skip the table."""
        daily_path = self._nights(spark, table)
        return load.mode is LoadMode.DAILY and all(
            is_write_complete(spark, f"{daily_path}/run_date={day}")
            for day in load.run_dates
        )

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read a table's current version, including the ``load_mode`` and ``run_date`` partition columns."""
        return spark.read.schema(StructType([*schema, *_PARTITION_SCHEMA])).parquet(
            self.current_folder(spark, table)
        )

    def current_folder(self, spark: SparkSession, table: str) -> str:
        """Return the path of the latest complete version. Retention cleanup may expire earlier versions.

        Daily loads that precede the first full load use version 0.
        """
        folders = (
            self._folder(table, version)
            for version in sorted(self._versions(spark, table), reverse=True)
        )
        return next(
            (folder for folder in folders if is_write_complete(spark, folder)),
            self._folder(table, 0),
        )

    def _versions(self, spark: SparkSession, table: str) -> list[int]:
        names = list_folder(spark, f"{self.root}/{table}")
        return [
            int(name.removeprefix("version="))
            for name in names
            if name.startswith("version=")
        ]

    def _folder(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/version={version}"

    def _nights(self, spark: SparkSession, table: str) -> str:
        return f"{self.current_folder(spark, table)}/load_mode={LoadMode.DAILY}"
