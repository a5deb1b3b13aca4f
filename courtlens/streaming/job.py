"""Streaming job lifecycle: starting, resuming and stopping."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from courtlens.operators.frames import empty_dataframe

DEFAULT_INTERVAL = "5 seconds"

_POLL_SECONDS = 0.2


class StreamJob(ABC):
    """Base class for streaming jobs that keep their output tables and checkpoint in one folder on shared storage.

    A job started on a previously used folder resumes from the checkpoint there.
    """

    # Source tables that the job reads as streams, in argument order.
    INPUTS = ("car_stream",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and return the writer for its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(
        self, *streams: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start the query, triggering a batch every ``interval``. If None, process the available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.writer(*streams)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def follow(
        self, *streams: DataFrame, stop: Event, interval: str = DEFAULT_INTERVAL
    ) -> None:
        """Run until a batch fails, or until ``stop`` is set and the in-flight batch has been written."""
        query = self.start(*streams, interval=interval)
        try:
            while not stop.is_set() and not query.awaitTermination(_POLL_SECONDS):
                continue
            _await_current_batch(query)
        finally:
            query.stop()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        query = self.start(*streams, interval=None)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


def foreach_batch_writer(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``write_batch`` with each batch's new or updated rows and its batch ID."""

    def write_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams run their batches in a cloned session with adaptive query execution (AQE) disabled. The
        # union rebinds them to the caller's session, where AQE coalesces small partitions and splits skewed ones.
        write_batch(
            empty_dataframe(stream_df.sparkSession, batch_df.schema).unionByName(
                batch_df
            ),
            batch_id,
        )

    return stream_df.writeStream.outputMode("update").foreachBatch(write_with_aqe)


def _await_current_batch(query: StreamingQuery) -> None:
    def get_progress_ts() -> str | None:
        return (query.lastProgress or {}).get("timestamp")

    # With a backlog the query is never idle, so only a new progress report shows that a batch has completed.
    initial_ts = get_progress_ts()
    while (
        query.status["isTriggerActive"]
        and get_progress_ts() == initial_ts
        and not query.awaitTermination(_POLL_SECONDS)
    ):
        continue
