"""Tables with one row per key, holding either the latest record or running totals."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from courtlens.functions.text import all_of
from courtlens.operators.frames import conform_to_schema
from courtlens.operators.latest import get_latest_rows
from courtlens.sinks.batched import BatchedTable
from courtlens.storage import checkpoint

# Lookups with more distinct sort column values than this skip predicate pushdown and scan all files.
_MAX_FILTER_VALUES = 1000


@dataclass(frozen=True)
class KeyedTable(BatchedTable):
    """Stores the most recently written row for each key.

    ``sorted_by`` names a column that is immutable for a given key, such as the hour it first arrived.
    Files are sorted by this column, which lets :meth:`lookup` skip most of them.
    """

    sorted_by: str | None = None

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. ``df`` must have one row per key."""
        self._write(df, batch_id)

    def lookup(self, lookup_df: DataFrame, before: int) -> DataFrame:
        """Return the rows that match ``lookup_df`` on all its columns, as of the start of batch ``before``."""
        stored_df = self._stored(0, before)
        if before and self.sorted_by in lookup_df.columns:
            values = [
                value
                for (value,) in lookup_df.select(self.sorted_by)
                .distinct()
                .take(_MAX_FILTER_VALUES + 1)
            ]
            if len(values) <= _MAX_FILTER_VALUES:
                sort_col = col(self.sorted_by)
                stored_df = stored_df.filter(
                    sort_col.isin([v for v in values if v is not None])
                    | sort_col.isNull()
                )
        condition = all_of(
            col(f"stored.{name}").eqNullSafe(col(f"wanted.{name}"))
            for name in lookup_df.columns
        )
        return self._combine(
            stored_df.alias("stored").join(
                lookup_df.alias("wanted"), condition, "left_semi"
            )
        )

    def newer(
        self, changes_df: DataFrame, order_by: Sequence[str], before: int
    ) -> DataFrame:
        """Return the latest change per key by ``order_by``, unless the stored row is at least as recent."""
        other_columns = [name for name in self._values if name not in order_by]
        latest_df = get_latest_rows(changes_df, self.keys, order_by, other_columns)
        if before == 0:
            return latest_df
        latest_df = checkpoint(latest_df)
        stored_df = self.lookup(latest_df.select(*self.keys), before)
        combined_df = stored_df.withColumn("_stored", lit(True)).unionByName(
            latest_df.withColumn("_stored", lit(False))
        )
        return (
            get_latest_rows(
                combined_df, self.keys, [*order_by, "_stored"], other_columns
            )
            .filter(~col("_stored"))
            .drop("_stored")
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        return get_latest_rows(df, self.keys, ["batch"], self._values).select(
            *self.schema.names
        )

    def _arrange(self, df: DataFrame, absorbing: bool) -> DataFrame:
        if self.sorted_by and absorbing:
            # Range partitioning gives each file its own range; the key hash spreads a skewed value across files.
            return df.repartitionByRange(
                self.sorted_by, xxhash64(*self.keys)
            ).sortWithinPartitions(self.sorted_by)
        # Without rebalancing, every micro-batch would write one file per state store partition.
        df = df.hint("rebalance")
        return df.sortWithinPartitions(self.sorted_by) if self.sorted_by else df


@dataclass(frozen=True)
class TotalsTable(BatchedTable):
    """Stores running totals per key. Each batch writes only its deltas, so its cost is independent of table size."""

    def add(self, changes_df: DataFrame, batch_id: int) -> None:
        """Add the non-key columns of ``changes_df`` to the running totals for each key."""
        self._write(self._combine(changes_df), batch_id)

    def _combine(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(
            df.groupBy(*self.keys).agg(
                *(F.sum(name).alias(name) for name in self._values)
            ),
            self.schema,
        )
