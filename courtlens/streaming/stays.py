"""Streaming jobs that track the current state of each parking stay and licence plate.

Each job keeps a minimum or maximum per key in Spark's state store, so results are independent of
arrival order, and upserts only the keys updated in each micro-batch.
"""

from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType

from courtlens.functions.text import filled, is_empty
from courtlens.functions.times import DAY, format_epoch_seconds, to_moment
from courtlens.operators.frames import parse_and_drop_nulls
from courtlens.operators.latest import get_latest_rows
from courtlens.records.parking import MESSAGE_ORDER, has_valid_plate, stay_messages
from courtlens.sinks import KeyedTable
from courtlens.sources import stream_table
from courtlens.sources.schemas import BIGINT, INTEGER, TEXT, table_schema
from courtlens.storage import new_temp_path
from courtlens.streaming.job import StreamJob, foreach_batch_writer


class CurrentStays(StreamJob):
    """Tracks each stay's latest exit, or its latest message if it has no exit. A late entry never reopens a stay."""

    FIELDS = ("carnum", "courtid", "intime", "outtime", "payedmoney")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = table_schema(
            "rowkey",
            *self.FIELDS,
            is_closed=BooleanType(),
            msg_partition=INTEGER,
            msg_offset=BIGINT,
        )
        self.stays = KeyedTable(spark, f"{folder}/current_stays", schema, ["rowkey"])

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        updates = (
            stay_messages(messages)
            .filter(filled("rowkey"))
            .withColumn("is_closed", ~is_empty("outtime"))
        )
        latest = get_latest_rows(
            updates, ["rowkey"], ["is_closed", *MESSAGE_ORDER], self.FIELDS
        )
        return foreach_batch_writer(latest, self.stays.upsert)

    def read(self) -> DataFrame:
        """Return one row per stay, with the partition and offset of its source message."""
        return self.stays.read()


class EntryExitMatch(StreamJob):
    """Matches each stay's earliest entry with its earliest exit, regardless of arrival order."""

    LONGEST_USUAL_STAY = DAY

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = table_schema(
            "rowkey", "entry_time", "exit_time", stay_seconds=BIGINT, status=TEXT
        )
        self.matches = KeyedTable(spark, f"{folder}/matched_stays", schema, ["rowkey"])

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        is_exit = col("is_exit")
        event_time = col("moment")
        stays = (
            _parse_gate_events(stay_messages(messages).filter(filled("rowkey")))
            .groupBy("rowkey")
            .agg(
                F.min(when(~is_exit, event_time)).alias("start"),
                F.min(when(is_exit, event_time)).alias("end"),
            )
        )
        seconds = col("end") - col("start")
        status = (
            when(col("end").isNull(), "entry_only")
            .when(col("start").isNull(), "exit_only")
            .when(seconds < 0, "negative")
            .when(seconds > self.LONGEST_USUAL_STAY, "overlong")
            .otherwise("matched")
        )
        time_cols = {
            "entry_time": format_epoch_seconds("start"),
            "exit_time": format_epoch_seconds("end"),
        }
        return foreach_batch_writer(
            stays.withColumns({**time_cols, "stay_seconds": seconds, "status": status}),
            self.matches.upsert,
        )

    def read(self) -> DataFrame:
        """Return one row per stay. ``entry_only`` and ``exit_only`` indicate open stays and lost messages."""
        return self.matches.read()


class CarsInside(StreamJob):
    """Tracks each plate's latest gate event across all courts. Within the same second, exits sort after entries."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = table_schema("carnum", "courtid", moment=BIGINT, is_exit=BooleanType())
        self.last_events = KeyedTable(
            spark, f"{folder}/last_gate_events", schema, ["carnum"]
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        events = _parse_gate_events(
            stay_messages(messages).filter(filled("courtid") & has_valid_plate())
        )
        return foreach_batch_writer(
            get_latest_rows(events, ["carnum"], ["moment", "is_exit", "courtid"]),
            self.last_events.upsert,
        )

    def read(self) -> DataFrame:
        """Return the plates whose latest event is an entry."""
        parked_cars = self.last_events.read().filter(~col("is_exit"))
        return parked_cars.select(
            "carnum", "courtid", format_epoch_seconds("moment").alias("inside_since")
        )


def stream_car_latest_upsert(
    spark: SparkSession, source: str | PathLike, target: str | None = None
) -> DataFrame:
    """Run :class:`CurrentStays` over the messages in a folder and return the stays."""
    job = CurrentStays(spark, target or new_temp_path(spark, "current-stays"))
    return job.catch_up(stream_table(spark, source, "car_stream"))


def stream_car_entry_exit_match(
    spark: SparkSession, source: str | PathLike, target: str | None = None
) -> DataFrame:
    """Run :class:`EntryExitMatch` over the messages in a folder and return the matched and unmatched stays."""
    job = EntryExitMatch(spark, target or new_temp_path(spark, "entry-exit"))
    return job.catch_up(stream_table(spark, source, "car_stream"))


def stream_cars_inside(
    spark: SparkSession, source: str | PathLike, target: str | None = None
) -> DataFrame:
    """Run :class:`CarsInside` over the messages in a folder and return the plates of currently parked cars."""
    job = CarsInside(spark, target or new_temp_path(spark, "cars-inside"))
    return job.catch_up(stream_table(spark, source, "car_stream"))


def _parse_gate_events(messages: DataFrame) -> DataFrame:
    """Parse messages into entry and exit events with event time ``moment``, dropping malformed timestamps."""
    events = messages.withColumn("is_exit", ~is_empty("outtime"))
    return parse_and_drop_nulls(
        events,
        moment=to_moment(when(col("is_exit"), col("outtime")).otherwise(col("intime"))),
    )
