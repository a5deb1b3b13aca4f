"""Checks that records land in the correct nightly load or streaming window."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    regexp_replace,
    substring,
    when,
)

from courtlens.functions.text import filled
from courtlens.functions.times import HOUR, exact_date, parse_strict_timestamp
from courtlens.operators.frames import parse_and_drop_nulls, union_by_name
from courtlens.operators.percentiles import weighted_percentiles
from courtlens.records.acceptance import TIME_COLUMNS, is_valid_row
from courtlens.records.parking import filter_exit_messages
from courtlens.sources import Source, read_table
from courtlens.storage import checkpoint

DELAY_PERCENTILES = {"p50_seconds": 50, "p95_seconds": 95, "p99_seconds": 99}


def nightly_slice_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count valid rows by table, timestamp format and how often the nightly loads pick them up.

    Nightly loads compare timestamps as strings. A timestamp that starts with a valid date is loaded ``once``,
    and a date-only value ``twice``. A value that is null, or sorts before or after all dates, is ``never``
    loaded. Any other string is marked ``astray`` and lands in whichever load it sorts into.
    ``time_shape`` is the timestamp with every digit replaced by 9.
    """
    timestamps = union_by_name(
        read_table(spark, source, table)
        .filter(is_valid_row(table))
        .select(lit(table).alias("source_table"), col(column).alias("time"))
        for table, column in TIME_COLUMNS.items()
    )
    in_date_range = coalesce(
        col("time").between(str(date.min), str(date.max)), lit(False)
    )
    load_outcome = (
        when(~in_date_range, "never")
        .when(exact_date(substring("time", 1, 10)).isNull(), "astray")
        .when(length("time") == 10, "twice")
        .otherwise("once")
    )
    time_format = regexp_replace("time", r"\d", "9")
    return timestamps.groupBy(
        "source_table", time_format.alias("time_shape"), load_outcome.alias("loaded")
    ).agg(count("*").alias("row_count"))


def car_topic_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise, per court, the latency in seconds between an exit and its first message on the topic.

    Shows which gates upload late and how long a window must wait to capture a given percentage of exits.
    """
    messages = filter_exit_messages(read_table(spark, source, "car_stream")).filter(
        filled("rowkey", "courtid")
    )
    histogram = checkpoint(
        parse_and_drop_nulls(messages, exit_time=parse_strict_timestamp("outtime"))
        .groupBy("courtid", "rowkey", "exit_time")
        .agg((F.min("msg_time") - col("exit_time")).cast("bigint").alias("seconds"))
        .groupBy("courtid", "seconds")
        .agg(count("*").alias("exits"))
    )
    delays = weighted_percentiles(
        histogram, ["courtid"], "seconds", "exits", DELAY_PERCENTILES, block_size=HOUR
    )
    return delays.withColumnRenamed("mean", "mean_seconds")
