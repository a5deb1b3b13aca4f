"""Base class for merge-on-read Parquet tables that are updated in sequential batches.

Parquet does not support in-place updates, and rewriting a large table for every batch does not scale.
Instead, each batch writes only its own rows to a ``batch=<id>`` partition, and readers merge rows by key.
Earlier partitions are immutable: an interrupted batch loses no data, and a replayed batch overwrites
its own partition.

To keep reads cheap, every 16th batch also compacts the previous 15, every 256th the previous 255,
and so on. A reader therefore opens at most 15 partitions per compaction level.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from courtlens.operators.frames import conform_to_schema, empty_dataframe
from courtlens.sinks.parquet import is_write_complete, overwrite_table
from courtlens.sources.schemas import BIGINT, table_schema

# Number of batches a partition covers at each compaction level, in descending order.
_COMPACTION_SPANS = [16**power for power in range(7, -1, -1)]


@dataclass(frozen=True)
class BatchedTable(ABC):
    """A table in ``folder`` with one row per key. Batch IDs are consecutive from 0, as in Structured Streaming."""

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the batch ID given in ``before``."""
        stop = self.next_batch() if before is None else before
        stored_df = self._stored(0, stop)
        return (
            self._combine(stored_df)
            if len(_batches_covering(0, stop)) > 1
            else stored_df.drop("batch")
        )

    def live_batches(self) -> list[int]:
        """Return the batch IDs a reader needs. Other partitions can be expired once a later batch has completed."""
        batch_ids, num_covered = [], 0
        for span in _COMPACTION_SPANS:
            while is_write_complete(self.spark, self._path(num_covered + span - 1)):
                num_covered += span
                batch_ids.append(num_covered - 1)
        return batch_ids

    def next_batch(self) -> int:
        """Return the next batch ID for a non-streaming writer."""
        return max(self.live_batches(), default=-1) + 1

    @abstractmethod
    def _combine(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple batches into one row per key, matching the table schema."""

    def _arrange(self, df: DataFrame, absorbing: bool) -> DataFrame:
        """Hook to set the file layout before writing. ``absorbing`` is true when the batch compacts earlier ones."""
        return df

    @property
    def _values(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.keys]

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/batch={batch_id}"

    def _stored(self, start: int, stop: int) -> DataFrame:
        """Read the stored rows for batches in ``[start, stop)``, including the ``batch`` partition column."""
        schema = StructType([*self.schema, *table_schema(batch=BIGINT)])
        paths = [self._path(batch_id) for batch_id in _batches_covering(start, stop)]
        if not paths:
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )

    def _write(self, df: DataFrame, batch_id: int) -> None:
        if is_write_complete(self.spark, self._path(batch_id + 1)):
            raise ValueError(
                f"{self.folder} already holds batches after {batch_id}; they belong to another run."
            )
        df = conform_to_schema(df, self.schema)
        if _compaction_span(batch_id) > 1:
            previous_df = self._stored(
                batch_id + 1 - _compaction_span(batch_id), batch_id
            )
            df = self._combine(
                previous_df.unionByName(df.withColumn("batch", lit(batch_id)))
            )
        overwrite_table(
            self._arrange(df, absorbing=_compaction_span(batch_id) > 1),
            self._path(batch_id),
        )


def _compaction_span(batch_id: int) -> int:
    return next(span for span in _COMPACTION_SPANS if (batch_id + 1) % span == 0)


def _batches_covering(start: int, stop: int) -> list[int]:
    """Return the IDs of the minimal set of partitions covering the batches in ``[start, stop)``."""
    batch_ids = []
    while stop > start:
        batch_ids.append(stop - 1)
        stop -= _compaction_span(stop - 1)
    return batch_ids
