"""Door access traffic reports by time band and by day."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, sqrt

from courtlens.functions.labels import pass_hour_band, user_type, written_day
from courtlens.functions.times import exact_date
from courtlens.records.acceptance import is_valid_row
from courtlens.records.access import count_daily_traffic, fill_missing_days
from courtlens.sinks.parquet import overwrite_and_read_table
from courtlens.sources import Source, read_table
from courtlens.storage import checkpoint, new_temp_path


def device_access_time_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct access events per court, device and time band."""
    events = read_table(spark, source, "device_access").filter(
        is_valid_row("device_access")
    )
    return events.groupBy(
        "courtuuid", "devicename", pass_hour_band("updatetime").alias("updatetimelevel")
    ).agg(count_distinct("rowkey").alias("countnum"))


def device_access_detail_by_day(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Deduplicate and label valid access events, then write them partitioned by day.

    Events whose timestamp does not start with a valid date go to the ``unknown`` partition. Returns the written table.
    """
    events = (
        read_table(spark, source, "device_access")
        .filter(is_valid_row("device_access"))
        .distinct()
    )
    detail = events.select(
        "rowkey",
        "courtuuid",
        "userid",
        user_type("usertype").alias("usertype"),
        "devicename",
        "updatetime",
        pass_hour_band("updatetime").alias("updatetimelevel"),
        "description",
        coalesce(
            exact_date(written_day("updatetime")).cast("string"), lit("unknown")
        ).alias("store_day"),
    )
    output_dir = target or new_temp_path(spark, "access-detail")
    # Rebalance to avoid small files; otherwise every task would write a file to every day partition.
    return overwrite_and_read_table(
        detail.hint("rebalance", "store_day"),
        f"{output_dir}/device_access_detail",
        "store_day",
    )


def access_traffic_anomalies(
    spark: SparkSession,
    source: Source,
    first: date = date(2020, 2, 3),
    last: date = date(2020, 3, 15),
    base_days: int = 14,
    deviations: int = 3,
) -> DataFrame:
    """Return the days on which the absolute z-score of a court's access count exceeds ``deviations``.

    The baseline is the preceding ``base_days`` days. Days without events count as 0, so a full outage is flagged too.
    """
    baseline_start = first - timedelta(days=base_days)
    traffic = checkpoint(
        count_daily_traffic(
            read_table(spark, source, "device_access"), baseline_start, last
        )
    )
    series = fill_missing_days(
        traffic, traffic.select("courtuuid").distinct(), baseline_start, last
    )

    # Scale both sides of the comparison to integers so that rounding never flags a day exactly at the threshold.
    baseline_window = (
        Window.partitionBy("courtuuid").orderBy("day").rowsBetween(-base_days, -1)
    )
    event_count = col("passes").cast("decimal(15,0)")
    total = col("total")
    scaled_diff = col("excess")
    scaled_variance = col("spread")
    stats = series.withColumns(
        {
            "total": F.sum(event_count).over(baseline_window),
            "squares": F.sum(event_count * event_count).over(baseline_window),
        }
    )
    stats = stats.withColumns(
        {
            "excess": event_count * base_days - total,
            "spread": col("squares") * base_days - total * total,
        }
    )
    anomalies = stats.filter(
        (col("day") >= first)
        & (scaled_variance > 0)
        & (scaled_diff * scaled_diff > scaled_variance * deviations**2)
    )
    return anomalies.select(
        "courtuuid",
        col("day").alias("access_day"),
        "passes",
        (total.cast("double") / base_days).alias("base_mean"),
        (sqrt(scaled_variance) / base_days).alias("base_deviation"),
        (scaled_diff / sqrt(scaled_variance)).alias("z_score"),
    )
