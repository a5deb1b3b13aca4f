"""Door traffic forecasts for staffing."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from courtlens.functions.times import is_weekend
from courtlens.records.access import count_daily_traffic, fill_missing_days
from courtlens.sources import Source, read_table
from courtlens.storage import checkpoint

# Event count at which a court's own weekend pattern has the same weight as the company-wide prior.
_PRIOR_EVENT_COUNT = 200

# Half-life of the exponential decay used to weight past days in a court's traffic level.
_HALF_LIFE_DAYS = 28

# Days whose total weight is at or below this threshold are too stale for a court-level estimate.
_DECAYED_WEIGHT = 0.01

# A court with no events for longer than this is treated as out of service rather than as having zero traffic.
_MAX_GAP_DAYS = 28


def court_traffic_forecast(
    spark: SparkSession, source: Source, start_date: date = date(2020, 3, 9)
) -> DataFrame:
    """Forecast each court's daily traffic for the week from ``start_date``, with actual and prior-week counts.

    Every court with an event before ``start_date`` gets a forecast based on its full history before that date.
    """
    history_end = start_date - timedelta(days=1)
    end_date = start_date + timedelta(days=6)
    traffic = checkpoint(
        count_daily_traffic(
            read_table(spark, source, "device_access"), date.min, end_date
        )
    )
    history = traffic.filter(col("day") <= history_end)
    series = fill_missing_days(
        traffic,
        history.select("courtuuid").distinct(),
        start_date - timedelta(weeks=1),
        end_date,
    )

    prior_week_count = lag("passes", 7).over(
        Window.partitionBy("courtuuid").orderBy("day")
    )
    forecast_week = series.withColumn("last_week_passes", prior_week_count).filter(
        col("day") >= start_date
    )
    return (
        forecast_week.withColumn("weekend", is_weekend("day"))
        .join(
            estimate_baseline_traffic(
                fill_traffic_gaps(history, history_end), history_end
            ),
            ["courtuuid", "weekend"],
        )
        .select(
            "courtuuid",
            col("day").alias("forecast_day"),
            col("passes").alias("actual_passes"),
            "last_week_passes",
            col("usual").alias("forecast_passes"),
        )
    )


def fill_traffic_gaps(traffic: DataFrame, as_of: date) -> DataFrame:
    """Zero-fill up to ``_MAX_GAP_DAYS`` missing days after each active day, stopping at ``as_of``.

    This avoids zero-filling the period before a court opened or the years after a timestamp from a reset clock.
    """
    day = col("day")
    next_active_day = lead(day).over(Window.partitionBy("courtuuid").orderBy(day))
    fill_end = least(
        date_sub(next_active_day, 1), date_add(day, _MAX_GAP_DAYS), lit(as_of)
    )
    exploded = traffic.withColumn("until", fill_end).withColumn(
        "each", explode(sequence(day, "until"))
    )
    event_count = when(col("each") == day, col("passes")).otherwise(0)
    return exploded.select(
        "courtuuid", col("each").alias("day"), event_count.alias("passes")
    )


def estimate_baseline_traffic(history: DataFrame, as_of: date) -> DataFrame:
    """Estimate each court's weekday and ``weekend`` baseline (``usual``) from :func:`fill_traffic_gaps` output.

    Spikes and outages are first clipped to a band around the median of nonzero days of the same day type. The
    weighted mean per day type is then shrunk towards the court's overall level times the company-wide seasonal
    factor. Smaller courts are shrunk more, and those with no recent days of that type use this prior alone.
    """
    weekend = col("weekend")
    median = col("median")
    event_count = col("passes")
    margin = 4 * sqrt(median + 4) + 0.1 * median
    weight = F.pow(0.5, datediff(lit(as_of), "day") / _HALF_LIFE_DAYS)
    clipped = least(greatest(event_count, median - margin), median + margin)

    def weighted_mean(condition: Column) -> Column:
        total_weight = F.sum(when(condition, weight))
        return when(
            total_weight > _DECAYED_WEIGHT,
            F.sum(when(condition, weight * clipped)) / total_weight,
        )

    volume = F.sum(weight * clipped)
    means = checkpoint(
        history.withColumn("weekend", is_weekend("day"))
        .withColumn(
            "median",
            F.median(when(event_count > 0, event_count)).over(
                Window.partitionBy("courtuuid", weekend)
            ),
        )
        .groupBy("courtuuid")
        .agg(
            zeroifnull(weighted_mean(lit(True))).alias("level"),
            (volume / (volume + _PRIOR_EVENT_COUNT)).alias("trust"),
            create_map(
                lit(True), weighted_mean(weekend), lit(False), weighted_mean(~weekend)
            ).alias("by_kind"),
        )
        .select(
            "courtuuid", "level", "trust", explode("by_kind").alias("weekend", "own")
        )
    )

    court_mean = col("own")
    level = col("level")
    confidence = col("trust")
    factor = try_divide(F.sum(court_mean), F.sum(when(court_mean.isNotNull(), level)))
    seasonal_factors = means.groupBy("weekend").agg(
        coalesce(factor, lit(1.0)).alias("factor")
    )
    prior = level * col("factor")
    baseline = coalesce(confidence * court_mean + (1 - confidence) * prior, prior)
    # Broadcast the seasonal factors, which have only two rows (weekday and weekend).
    return means.join(broadcast(seasonal_factors), "weekend").select(
        "courtuuid", "weekend", baseline.alias("usual")
    )
