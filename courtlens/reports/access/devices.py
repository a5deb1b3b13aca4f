"""Reports for prioritising maintenance of gates, doors and lifts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lag,
    posexplode,
    sequence,
    when,
)

from courtlens.functions.times import DAY, MINUTE, format_epoch_seconds, period
from courtlens.operators.pagerank import page_rank
from courtlens.operators.sequences import cumulative_sum_as_of
from courtlens.records.access import parse_access_timestamps
from courtlens.sources import Source, read_table
from courtlens.storage import checkpoint

_DEVICE_KEYS = ("courtuuid", "devicename")


def device_silent_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Find likely outages: gaps of a day or more between a device's events while its court still had traffic."""
    events = parse_access_timestamps(
        read_table(spark, source, "device_access"), *_DEVICE_KEYS
    )

    # A gap of a day or more always runs from the last event of one day to the first event of another.
    daily_bounds = events.groupBy(*_DEVICE_KEYS, period("moment", DAY)).agg(
        F.min("moment").alias("end"), F.max("moment").alias("last")
    )
    gaps = daily_bounds.select(
        *_DEVICE_KEYS,
        lag("last")
        .over(Window.partitionBy(*_DEVICE_KEYS).orderBy("end"))
        .alias("start"),
        "end",
    )
    long_gaps = gaps.filter(col("end") - col("start") >= DAY)

    # A gap's event count is the court's cumulative count just before its end minus the count at its start.
    counts_per_second = events.groupBy("courtuuid", "moment").agg(
        count_distinct("rowkey", "devicename").alias("passes")
    )
    gap_bounds = long_gaps.withColumn("moment", explode(array("start", col("end") - 1)))
    cumulative_counts = cumulative_sum_as_of(
        gap_bounds, counts_per_second, ["courtuuid"], "moment", "passes", block_size=DAY
    )
    return (
        cumulative_counts.groupBy(*_DEVICE_KEYS, "start", "end")
        .agg((F.max("passes") - F.min("passes")).alias("court_passes"))
        .filter(col("court_passes") > 0)
        .select(
            *_DEVICE_KEYS,
            format_epoch_seconds("start").alias("silent_from"),
            format_epoch_seconds("end").alias("silent_to"),
            (col("end") - col("start")).alias("silent_seconds"),
            "court_passes",
        )
    )


def device_flow_rank(
    spark: SparkSession, source: Source, max_walk: int = 10 * MINUTE
) -> DataFrame:
    """Compute each device's PageRank within its court, using user transitions between devices as edges."""
    arrivals = checkpoint(
        _arrivals(read_table(spark, source, "device_access"), max_walk)
    )

    transitions = arrivals.filter(col("source").isNotNull())
    endpoints = transitions.select(
        "graph", "weight", posexplode(array("source", "node")).alias("arriving", "node")
    )
    counts = endpoints.groupBy("graph", "node").agg(
        F.sum(col("weight") * col("arriving")).alias("moves_in"),
        F.sum(col("weight") * (1 - col("arriving"))).alias("moves_out"),
    )
    ranked = (
        page_rank(arrivals)
        .join(counts, ["graph", "node"], "left")
        .fillna(0, ["moves_in", "moves_out"])
    )
    return ranked.select(
        col("graph").alias("courtuuid"),
        col("node").alias("devicename"),
        "moves_in",
        "moves_out",
        col("rank").alias("flow_rank"),
    )


def _arrivals(access: DataFrame, max_walk: int) -> DataFrame:
    """Count events by device and the user's previous device, which is null unless different and within ``max_walk``."""
    events = (
        parse_access_timestamps(access, "userid", *_DEVICE_KEYS)
        .select("userid", *_DEVICE_KEYS, "moment")
        .distinct()
    )
    # Sort each user's events in daily partitions that also include the last max_walk seconds of the previous day.
    event_time = col("moment")
    daily_events = events.withColumn(
        "day",
        explode(sequence(period(event_time, DAY), period(event_time + max_walk, DAY))),
    )
    user_day_window = Window.partitionBy("userid", "courtuuid", "day").orderBy(
        "moment", "devicename"
    )
    previous_device = lag("devicename").over(user_day_window)
    is_transition = (previous_device != col("devicename")) & (
        event_time - lag("moment").over(user_day_window) <= max_walk
    )
    return (
        daily_events.withColumn("source", when(is_transition, previous_device))
        .filter(col("day") == period(event_time, DAY))
        .groupBy(
            col("courtuuid").alias("graph"), "source", col("devicename").alias("node")
        )
        .agg(count("*").alias("weight"))
    )
