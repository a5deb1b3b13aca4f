"""Incremental distinct counts. Each record is counted in its group in the batch where it first appears."""

from datetime import timedelta
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, struct, window
from pyspark.sql.streaming import DataStreamWriter

from courtlens.functions.labels import stay_band, user_type, written_day
from courtlens.functions.text import filled
from courtlens.functions.times import parse_strict_timestamp
from courtlens.operators.frames import parse_and_drop_nulls, union_by_name
from courtlens.records.acceptance import is_valid_row
from courtlens.records.dimensions import join_court_columns
from courtlens.records.parking import parse_messages, filter_exit_messages, may_be_exit
from courtlens.sinks import AppendTable, TotalsTable
from courtlens.sources import SCHEMAS, read_table, stream_table
from courtlens.sources.schemas import BIGINT, table_schema
from courtlens.storage import cached, new_temp_path
from courtlens.streaming.job import StreamJob, foreach_batch_writer
from courtlens.streaming.state import deduplicate_stream


class DailyPassCounts(StreamJob):
    """Counts distinct access events per court, day and user type, matching the nightly access job."""

    INPUTS = ("device_access",)
    KEYS = ("courtuuid", "updatetimeday", "usertype")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = table_schema(*self.KEYS, countnum=BIGINT)
        self.counts = TotalsTable(
            spark, f"{folder}/daily_pass_counts", schema, self.KEYS
        )

    def writer(self, access_df: DataFrame) -> DataStreamWriter:
        events_df = access_df.filter(is_valid_row("device_access")).withColumns(
            {
                "updatetimeday": written_day("updatetime"),
                "usertype": user_type("usertype"),
            }
        )
        return _count_records(events_df, self.counts)

    def read(self) -> DataFrame:
        """Return the running counts."""
        return self.counts.read()


class StayLengthCounts(StreamJob):
    """Counts distinct parking stays per court and duration bucket, matching the nightly parking job."""

    KEYS = ("courtid", "stoptimelevel")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = table_schema(*self.KEYS, countnum=BIGINT)
        self.counts = TotalsTable(
            spark, f"{folder}/stay_length_counts", schema, self.KEYS
        )

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        exits_df = filter_exit_messages(messages_df).filter(
            filled("rowkey") & is_valid_row("car_parking")
        )
        return _count_records(
            exits_df.withColumn("stoptimelevel", stay_band("stoptime")), self.counts
        )

    def read(self) -> DataFrame:
        """Return the running counts."""
        return self.counts.read()

    def read_with_names(self, courts_df: DataFrame) -> DataFrame:
        """Return the counts with court names, joined at read time so that renamed courts stay up to date."""
        enriched_df = join_court_columns(self.read(), "courtid", courts_df, "name")
        return enriched_df.select(
            *self.KEYS, col("name").alias("court_name"), "countnum"
        )


class ExitWindows(StreamJob):
    """Counts distinct exits per court in sliding windows and routes late messages to a separate table.

    Lateness is based on each message's arrival time rather than a watermark, so replaying the topic
    in any order produces the same counts.
    """

    WINDOW = "1 hour"
    SLIDE = "15 minutes"
    MAX_DELAY = timedelta(hours=2)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        keys = ("courtid", "window_start")
        schema = table_schema(*keys, exits=BIGINT)
        self.windows = TotalsTable(spark, f"{folder}/exit_windows", schema, keys)
        self.late_messages = AppendTable(
            spark, f"{folder}/late_messages", SCHEMAS["car_stream"]
        )

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        parsed_df = parse_messages(messages_df.filter(may_be_exit())).filter(
            filled("stay.rowkey", "stay.courtid")
        )
        exits_df = parse_and_drop_nulls(
            parsed_df, exit_time=parse_strict_timestamp("stay.outtime")
        )
        is_late = coalesce(
            col("msg_time") > col("exit_time") + lit(self.MAX_DELAY), lit(False)
        )
        on_time_df = deduplicate_stream(
            exits_df.filter(~is_late).select("stay.rowkey", "stay.courtid", "exit_time")
        )
        # Late messages bypass the state store but run in the same query, which keeps both tables in sync.
        late_df = exits_df.filter(is_late).select(
            struct(*messages_df.columns).alias("late")
        )
        return foreach_batch_writer(union_by_name([on_time_df, late_df]), self._store)

    def read(self) -> DataFrame:
        """Return every window with at least one exit, including windows that are still open."""
        return self.windows.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.late_messages.append(
                batch_df.filter(col("late").isNotNull()).select("late.*"), batch_id
            )
            counts_df = (
                batch_df.filter(col("late").isNull())
                .groupBy("courtid", window("exit_time", self.WINDOW, self.SLIDE))
                .agg(count("*").alias("exits"))
            )
            self.windows.add(
                counts_df.withColumn(
                    "window_start", col("window.start").cast("string")
                ),
                batch_id,
            )


def stream_access_daily_counts(
    spark: SparkSession, source: str | PathLike, target: str | None = None
) -> DataFrame:
    """Run :class:`DailyPassCounts` over the access records in a folder and return the counts."""
    job = DailyPassCounts(spark, target or new_temp_path(spark, "pass-counts"))
    return job.catch_up(stream_table(spark, source, "device_access"))


def stream_car_stoptime_counts(
    spark: SparkSession, source: str | PathLike, target: str | None = None
) -> DataFrame:
    """Run :class:`StayLengthCounts` over the messages in a folder and return the counts with court names."""
    job = StayLengthCounts(spark, target or new_temp_path(spark, "stay-lengths"))
    job.catch_up(stream_table(spark, source, "car_stream"))
    return job.read_with_names(read_table(spark, source, "base_court"))


def stream_car_exit_windows(
    spark: SparkSession, source: str | PathLike, target: str | None = None
) -> DataFrame:
    """Run :class:`ExitWindows` over the messages in a folder and return the windowed counts."""
    job = ExitWindows(spark, target or new_temp_path(spark, "exit-windows"))
    return job.catch_up(stream_table(spark, source, "car_stream"))


def _count_records(df: DataFrame, counts_table: TotalsTable) -> DataStreamWriter:
    deduplicated_df = deduplicate_stream(df.select(*counts_table.keys, "rowkey"))
    return foreach_batch_writer(
        deduplicated_df.withColumn("countnum", lit(1)), counts_table.add
    )
