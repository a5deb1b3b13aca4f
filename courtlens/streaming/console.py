"""Console monitoring for the parking topic."""

from collections.abc import Callable
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from courtlens.sinks import KeyedTable
from courtlens.sources import stream_table
from courtlens.sources.schemas import BIGINT, INTEGER, table_schema
from courtlens.storage import new_temp_path
from courtlens.streaming.job import StreamJob, foreach_batch_writer

# Metrics tracked per topic partition, mapped to their aggregate functions.
_METRIC_AGGREGATIONS = {
    "messages": F.sum,
    "null_keys": F.sum,
    "null_values": F.sum,
    "first_offset": F.min,
    "last_offset": F.max,
}


class TopicConsole(StreamJob):
    """Prints a sample of raw messages from each batch and tracks metrics for all consumed messages."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sample_size: int = 10,
        emit: Callable[[str], None] = print,
    ) -> None:
        super().__init__(spark, folder)
        self.shown = sample_size
        self.emit = emit
        schema = table_schema(
            msg_partition=INTEGER, **dict.fromkeys(_METRIC_AGGREGATIONS, BIGINT)
        )
        self.consumed = KeyedTable(
            spark, f"{folder}/consumed", schema, ["msg_partition"]
        )

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        return foreach_batch_writer(messages_df, self._show_and_count)

    def read(self) -> DataFrame:
        """Return the message count, null key and value counts, and offset range for each partition."""
        return self.consumed.read()

    def _show_and_count(self, batch_df: DataFrame, batch_id: int) -> None:
        sample = batch_df.select("msg_key", "msg_value").take(self.shown)
        self.emit(
            "\n".join(
                [f"--- batch {batch_id} ---", *(repr(tuple(row)) for row in sample)]
            )
        )

        metrics_df = batch_df.select(
            "msg_partition",
            lit(1).alias("messages"),
            isnull("msg_key").cast("int").alias("null_keys"),
            isnull("msg_value").cast("int").alias("null_values"),
            col("msg_offset").alias("first_offset"),
            col("msg_offset").alias("last_offset"),
        )
        grouped = metrics_df.unionByName(self.consumed.read(before=batch_id)).groupBy(
            "msg_partition"
        )
        self.consumed.upsert(
            grouped.agg(
                *(
                    agg_fn(name).alias(name)
                    for name, agg_fn in _METRIC_AGGREGATIONS.items()
                )
            ),
            batch_id,
        )


def car_stream_console(
    spark: SparkSession, source: str | PathLike, target: str | None = None
) -> DataFrame:
    """Run :class:`TopicConsole` over the messages in a folder and return the per-partition metrics."""
    job = TopicConsole(spark, target or new_temp_path(spark, "console"))
    return job.catch_up(stream_table(spark, source, "car_stream"))
