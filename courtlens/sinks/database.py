"""JDBC sink for result tables, for an account with DML but no DDL privileges."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from courtlens.loads import Load, LoadMode
from courtlens.sources.database import Database
from courtlens.storage import cached

log = logging.getLogger(__name__)


class RowCountMismatchError(RuntimeError):
    """Raised when a table's row count does not increase by the number of rows loaded."""


@dataclass(frozen=True)
class DatabaseTarget:
    """Writes to existing database tables without creating, dropping or truncating them.

    A full load deletes all rows first. A daily load is append-only unless the table has a ``run_date``
    column, in which case it replaces the rows for its run dates and is idempotent.

    Losing an executor just after it commits causes duplicate inserts, so the row count is validated after
    every load. On a mismatch, loads that delete first are retried, up to ``attempts`` attempts in total.
    An append-only load cannot be rolled back and raises :class:`RowCountMismatchError` immediately.
    """

    database: Database
    connections: int = 8
    tables_at_once: int = 1
    attempts: int = 3

    def write(self, table: str, df: DataFrame, load: Load) -> None:
        """Load ``df`` into a table. All errors propagate, including those from the cleanup DELETE."""
        target_columns = self._columns(df.sparkSession, table)
        dated = "run_date" in target_columns
        if not dated:
            df = df.drop("run_date")
        missing_columns = [
            name for name in df.columns if name.lower() not in target_columns
        ]
        if missing_columns:
            raise ValueError(
                f"Table {table} lacks the columns: {', '.join(missing_columns)}"
            )

        cleanup_sql = _build_cleanup_sql(table, load, dated)
        with cached(df):
            # The count materializes the cache, so nothing is deleted before the new data has been computed.
            expected_count = df.count()
            for _ in range(self.attempts if cleanup_sql else 1):
                inserted_count = self._clear_and_insert(table, df, cleanup_sql)
                if inserted_count == expected_count:
                    return
                log.warning(
                    "Table %s grew by %d rows in place of %d",
                    table,
                    inserted_count,
                    expected_count,
                )
        raise RowCountMismatchError(
            f"Table {table} grew by {inserted_count} rows, but {expected_count} were loaded."
        )

    def holds(self, spark: SparkSession, table: str, load: Load) -> bool:
        """Return False, since tables do not track load completion. Raise if a rerun could create duplicates."""
        if not _build_cleanup_sql(
            table, load, dated="run_date" in self._columns(spark, table)
        ):
            raise ValueError(
                f"Table {table} has no run_date column, so resuming a daily load could double its rows."
            )
        return False

    def _columns(self, spark: SparkSession, table: str) -> set[str]:
        return {name.lower() for name in self.database.read_table(spark, table).columns}

    def _clear_and_insert(
        self, table: str, df: DataFrame, cleanup_sql: str | None
    ) -> int:
        """Run ``cleanup_sql`` if given, append ``df`` and return the number of rows inserted."""
        spark = df.sparkSession
        if cleanup_sql:
            self.database.execute(spark, cleanup_sql)
        initial_count = self._size(spark, table)
        self.database.append(df, table, self.connections)
        return self._size(spark, table) - initial_count

    def _size(self, spark: SparkSession, table: str) -> int:
        return self.database.read_query(
            spark, f"SELECT COUNT(*) AS row_total FROM {table}"
        ).first()[0]


def _build_cleanup_sql(table: str, load: Load, dated: bool) -> str | None:
    if load.mode is LoadMode.FULL:
        return f"DELETE FROM {table}"
    if dated:
        return f"DELETE FROM {table} WHERE run_date BETWEEN '{load.first}' AND '{load.last}'"
    return None
