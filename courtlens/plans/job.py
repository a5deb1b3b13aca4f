"""Shared ETL logic for the nightly jobs: read the sources, compute the result tables and write them."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, when
from pyspark.sql.types import StructType

from courtlens.concurrency import map_concurrently
from courtlens.loads import Load
from courtlens.operators.frames import union_by_name
from courtlens.operators.repeats import mark_repeats
from courtlens.operators.rollups import roll_up
from courtlens.sinks import FolderTarget, Target
from courtlens.sources import Source, check_columns, read_table
from courtlens.sources.schemas import BIGINT, table_schema
from courtlens.storage import new_temp_path, snapshot

log = logging.getLogger(__name__)

# Run date used by the single-job entry points when none is given.
DEFAULT_RUN_DATE = date(2020, 3, 2)


class RunStopped(RuntimeError):
    """Raised when a run is stopped on request before all of its tables are written."""


@dataclass(frozen=True)
class Job:
    """A batch job that computes result tables from source tables.

    ``compute`` takes a load and one DataFrame per source. It returns one DataFrame per result table, including
    ``run_date``. These must already be checkpointed, so that a failure during computation overwrites nothing.
    """

    name: str
    sources: Sequence[str]
    tables: Mapping[str, StructType]
    compute: Callable[..., Mapping[str, DataFrame]]

    def run(
        self,
        spark: SparkSession,
        source: Source,
        target: Target,
        load: Load,
        *,
        resume: bool = False,
        stop_before: Callable[[str], bool] | None = None,
    ) -> None:
        """Compute the job's tables and write them to ``target``.

        With ``resume``, tables that already contain this load are skipped. ``stop_before`` is called with each
        pending table name in order. Once it returns true, only the preceding tables are written and
        :class:`RunStopped` is raised.
        """
        pending_tables = [
            table
            for table in self.tables
            if not (resume and target.holds(spark, table, load))
        ]
        tables_to_load = list(
            takewhile(
                lambda table: not (stop_before and stop_before(table)), pending_tables
            )
        )
        if tables_to_load:
            self._load(spark, source, target, load, tables_to_load)
        if tables_to_load != pending_tables:
            raise RunStopped(
                f"The run of {load.last} stopped before {pending_tables[len(tables_to_load)]}."
            )

    def run_and_read(
        self, spark: SparkSession, source: Source, load: Load, root: str | None
    ) -> dict[str, DataFrame]:
        """Write the tables under ``root`` (a new temporary folder by default) and read back this load's rows."""
        target = FolderTarget(root or new_temp_path(spark, self.name))
        self.run(spark, source, target, load)
        load_filter = (col("load_mode") == load.mode.value) & col("run_date").between(
            load.first, load.last
        )
        return {
            table: target.read(spark, table, schema).filter(load_filter)
            for table, schema in self.tables.items()
        }

    def results(
        self, spark: SparkSession, source: Source, load: Load
    ) -> dict[str, DataFrame]:
        """Compute each table's rows for a load, including ``run_date``, without writing to a target."""
        for table in self.sources:
            check_columns(spark, source, table)
        results = self.compute(
            load, *(read_table(spark, source, table) for table in self.sources)
        )
        return {
            table: results[table].select(*schema.names, "run_date")
            for table, schema in self.tables.items()
        }

    def _load(
        self,
        spark: SparkSession,
        source: Source,
        target: Target,
        load: Load,
        tables: Sequence[str],
    ) -> None:
        results = self.results(spark, source, load)

        def write_table(table: str) -> None:
            target.write(table, results[table], load)
            log.info(
                "Loaded %s (%s, %s to %s)", table, load.mode, load.first, load.last
            )

        map_concurrently(spark, write_table, tables, target.tables_at_once)


def build_count_schema(*keys: str) -> StructType:
    """Build the schema for a table of distinct record counts grouped by ``keys``."""
    return table_schema(*keys, countnum=BIGINT)


def count_records(
    rows: DataFrame,
    tables: Mapping[str, StructType],
    *measure_inputs: str,
    **extra_measures: Column,
) -> dict[str, DataFrame]:
    """Aggregate one scan of ``rows`` into result tables, counting distinct ``rowkey`` values per group and run date.

    ``measure_inputs`` lists the additional columns that ``extra_measures`` read.

    A plain distinct count makes each task hold all of its rowkeys, once per table. Instead, unique keys use a
    simple count and only duplicate keys use a distinct count. Detecting duplicates requires a second pass, so
    the rows are materialized first.
    """
    columns_by_table = {
        table: [*schema.names, "run_date"] for table, schema in tables.items()
    }
    required_columns = {"rowkey", *measure_inputs}.union(*columns_by_table.values())
    marked_rows = mark_repeats(
        snapshot(
            rows.select(*(name for name in rows.columns if name in required_columns))
        ),
        ["rowkey"],
    )
    is_unique = col("repeats").isNull()
    distinct_count = count(when(is_unique, col("rowkey"))) + count_distinct(
        when(~is_unique, col("rowkey"))
    )
    return roll_up(
        marked_rows, columns_by_table, {"countnum": distinct_count, **extra_measures}
    )


def union_result_tables(
    tables: Mapping[str, DataFrame],
    columns: Sequence[str],
    column_renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Union the tables into one DataFrame, tagging each row with its table name in ``result_table``."""
    tagged_tables = (
        df.withColumnsRenamed(dict(column_renames or {})).withColumn(
            "result_table", lit(table)
        )
        for table, df in tables.items()
    )
    return union_by_name(tagged_tables).select("result_table", *columns)
