"""Ingestion of the parking topic into append-only tables, one row per message."""

from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from courtlens.functions.labels import written_day
from courtlens.functions.text import is_empty
from courtlens.operators.frames import union_by_name
from courtlens.records.acceptance import is_valid_row
from courtlens.records.parking import parse_messages, filter_exit_messages, stay_labels
from courtlens.sinks import AppendTable
from courtlens.sources import SCHEMAS, stream_table
from courtlens.sources.schemas import BIGINT, INTEGER, TEXT, table_schema
from courtlens.storage import cached, new_temp_path
from courtlens.streaming.job import StreamJob, foreach_batch_writer


def _message_schema(*string_columns: str) -> StructType:
    return table_schema(
        msg_partition=INTEGER, msg_offset=BIGINT, **dict.fromkeys(string_columns, TEXT)
    )


class MessageIngest(StreamJob):
    """Parses messages into a table of entries and exits, and quarantines invalid ones with a rejection reason."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.landed = AppendTable(
            spark,
            f"{folder}/landed",
            _message_schema("status", *SCHEMAS["car_parking"].names),
        )
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", _message_schema("status", "raw_value")
        )

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        rejection_reason = (
            when(is_empty("msg_value"), "empty")
            .when(col("stay").isNull(), "malformed")
            .when(is_empty("stay.rowkey"), "no_rowkey")
        )
        classified_df = parse_messages(messages_df).select(
            "msg_partition",
            "msg_offset",
            rejection_reason.isNotNull().alias("faulty"),
            coalesce(
                rejection_reason,
                when(is_empty("stay.outtime"), "entry").otherwise("exit"),
            ).alias("status"),
            "stay.*",
            when(rejection_reason.isNotNull(), col("msg_value")).alias("raw_value"),
        )
        return foreach_batch_writer(classified_df, self._store)

    def read(self) -> DataFrame:
        """Return the union of landed and quarantined messages."""
        return union_by_name([self.landed.read(), self.quarantine.read()])

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.landed.append(batch_df.filter(~col("faulty")), batch_id)
            self.quarantine.append(batch_df.filter("faulty"), batch_id)


class LabelledExits(StreamJob):
    """Appends every valid exit, labelled with the same buckets and energy classes as the nightly parking job.

    There is only one output table, so Spark's built-in file sink is enough for exactly-once writes.
    """

    SCHEMA = _message_schema(
        "rowkey",
        "courtid",
        "carnum",
        "car_energy",
        "car_sub_energy",
        "stoptimelevel",
        "intimelevel",
        "out_day",
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.exits_folder = f"{folder}/labelled_exits"

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        exits_df = filter_exit_messages(messages_df).filter(is_valid_row("car_parking"))
        labelled_df = exits_df.withColumns(
            {**stay_labels(), "out_day": written_day("outtime")}
        )
        return (
            labelled_df.select(*self.SCHEMA.names)
            .writeStream.format("parquet")
            .option("path", self.exits_folder)
        )

    def read(self) -> DataFrame:
        """Return one row per exit message, including duplicates."""
        return self.spark.read.schema(self.SCHEMA).parquet(self.exits_folder)


def stream_car_ingest(
    spark: SparkSession, source: str | PathLike, target: str | None = None
) -> DataFrame:
    """Run :class:`MessageIngest` over the messages in a folder and return every message with its status."""
    job = MessageIngest(spark, target or new_temp_path(spark, "ingest"))
    return job.catch_up(stream_table(spark, source, "car_stream"))


def stream_car_classified(
    spark: SparkSession, source: str | PathLike, target: str | None = None
) -> DataFrame:
    """Run :class:`LabelledExits` over the messages in a folder and return the labelled exits."""
    job = LabelledExits(spark, target or new_temp_path(spark, "labelled-exits"))
    return job.catch_up(stream_table(spark, source, "car_stream"))
