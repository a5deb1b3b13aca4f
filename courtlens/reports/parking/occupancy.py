"""Car park occupancy reports.

Both reports split each stay into an entry and an exit event and take a running sum (sweep line), so a
stay produces two rows regardless of its duration. Each window partition holds at most one row per
second of a day, or one per calendar hour or day.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from courtlens.functions.text import filled
from courtlens.functions.times import (
    DAY,
    HOUR,
    epoch_seconds_to_date,
    format_epoch_seconds,
    period,
)
from courtlens.records.parking import parse_stay_timestamps
from courtlens.sources import Source, read_table

# Maximum number of periods (hours or days) that a single row is exploded into.
_PERIODS_PER_BLOCK = 8192


def parking_peak_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Return midnight occupancy, peak occupancy and earliest peak time per court and day with any parked cars."""
    entry_event = struct(col("start").alias("moment"), lit(1).alias("change"))
    exit_event = struct(col("end").alias("moment"), lit(-1).alias("change"))
    changes = (
        _read_stays(spark, source)
        .select("courtid", inline(array(entry_event, exit_event)))
        .groupBy("courtid", "moment")
        .agg(F.sum("change").alias("change"))
        .withColumns({"day": period("moment", DAY), "second": pmod("moment", lit(DAY))})
    )
    daily_changes = (
        changes.withColumn(
            "rise",
            F.sum("change").over(
                Window.partitionBy("courtid", "day").orderBy("second")
            ),
        )
        .groupBy("courtid", "day")
        .agg(
            F.sum("change").alias("net"),
            F.sum(when(col("second") == 0, col("change")).otherwise(0)).alias(
                "midnight_rise"
            ),
            F.max(struct("rise", (-col("second")).alias("earliness"))).alias("top"),
        )
    )

    court_window = Window.partitionBy("courtid").orderBy("day")
    filled_days = _forward_fill_periods(
        daily_changes.withColumn("remaining", F.sum("net").over(court_window)),
        "day",
        court_window,
    )
    is_gap = col("quiet")
    closing_count = col("remaining")
    opening_count = closing_count - col("net")
    midnight_count = when(is_gap, closing_count).otherwise(
        opening_count + col("midnight_rise")
    )
    peaks_after_midnight = ~is_gap & (col("top.rise") > col("midnight_rise"))
    day_start = col("day") * DAY
    return filled_days.select(
        "courtid",
        epoch_seconds_to_date(day_start).alias("parking_day"),
        midnight_count.alias("cars_at_midnight"),
        when(peaks_after_midnight, opening_count + col("top.rise"))
        .otherwise(midnight_count)
        .alias("peak_cars"),
        format_epoch_seconds(
            day_start - when(peaks_after_midnight, col("top.earliness")).otherwise(0)
        ).alias("peak_time"),
    ).filter(col("peak_cars") > 0)


def parking_hourly_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Return the car count, entry count and total seconds parked per court and clock hour with any parked cars."""

    def build_event(
        hour: Column, entries: int, exits: int, absent_seconds: Column
    ) -> Column:
        counts = (lit(entries).alias("entries"), lit(exits).alias("exits"))
        return struct(hour.alias("hour"), *counts, absent_seconds.alias("absent"))

    # A car is absent for the part of its first hour before the entry and of its last hour after the exit.
    start, end = col("start"), col("end")
    entry_event = build_event(
        period(start, HOUR), 1, 0, absent_seconds=pmod(start, lit(HOUR))
    )
    exit_event = build_event(
        period(end - 1, HOUR), 0, 1, absent_seconds=pmod(-end, lit(HOUR))
    )
    hourly_changes = (
        _read_stays(spark, source)
        .select("courtid", inline(array(entry_event, exit_event)))
        .groupBy("courtid", "hour")
        .agg(*(F.sum(name).alias(name) for name in ("entries", "exits", "absent")))
    )

    court_window = Window.partitionBy("courtid").orderBy("hour")
    closing_count = F.sum(col("entries") - col("exits")).over(court_window)
    filled_hours = _forward_fill_periods(
        hourly_changes.withColumn("remaining", closing_count), "hour", court_window
    ).withColumns(
        {
            name: when(col("quiet"), 0).otherwise(col(name))
            for name in ("entries", "exits", "absent")
        }
    )
    car_count = col("remaining") + col("exits")
    return filled_hours.select(
        "courtid",
        format_epoch_seconds(col("hour") * HOUR).alias("hour_start"),
        car_count.alias("cars"),
        "entries",
        (car_count * HOUR - col("absent")).alias("car_seconds"),
    )


def _read_stays(spark: SparkSession, source: Source) -> DataFrame:
    parking = read_table(spark, source, "car_parking").filter(filled("courtid"))
    return (
        parse_stay_timestamps(parking)
        .select("rowkey", "courtid", "start", "end")
        .distinct()
    )


def _forward_fill_periods(
    periods: DataFrame, period_col: str, window: WindowSpec
) -> DataFrame:
    """Forward-fill periods with ``remaining`` > 0 up to the next period with events, flagging added rows ``quiet``.

    A mistyped exit time can be centuries ahead, so gaps are split into blocks and repartitioned first to avoid skew.
    """
    current_period = col(period_col)
    block_start = col("block")
    fill_end = when(
        col("remaining") > 0, lead(current_period).over(window) - 1
    ).otherwise(current_period)
    block_starts = sequence(current_period, "until", lit(_PERIODS_PER_BLOCK))
    blocks = periods.withColumn("until", fill_end).withColumn(
        "block", explode(block_starts)
    )
    # An explicit partition count stops AQE from coalescing the partitions, which are only small until the explode.
    repartitioned = blocks.repartition(
        int(periods.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "courtid",
        block_start,
    )
    exploded = repartitioned.withColumn(
        "each",
        explode(
            sequence(block_start, least("until", block_start + _PERIODS_PER_BLOCK - 1))
        ),
    )
    return exploded.withColumns(
        {"quiet": col("each") > current_period, period_col: col("each")}
    ).drop("until", "block", "each")
