"""Approximate distinct counts using HyperLogLog sketches, which shuffle a few KB per group instead of raw IDs.

IDs are hashed first because Spark's sketch ignores empty strings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    trunc,
    xxhash64,
)

from courtlens.functions.labels import written_day
from courtlens.records.acceptance import is_valid_row
from courtlens.records.access import parse_access_dates
from courtlens.sinks.parquet import overwrite_and_read_table
from courtlens.sources import Source, read_table
from courtlens.storage import new_temp_path

# 2 ** 13 registers: at most 8 KB per sketch and a standard error of about 1.2 percent.
SKETCH_LG_CONFIG_K = 13


def approx_access_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct access events per court, day and device in a single shuffle."""
    events_df = read_table(spark, source, "device_access").filter(
        is_valid_row("device_access")
    )
    return events_df.groupBy(
        "courtuuid", written_day("updatetime").alias("updatetimeday"), "devicename"
    ).agg(
        hll_sketch_estimate(
            hll_sketch_agg(xxhash64("rowkey"), SKETCH_LG_CONFIG_K)
        ).alias("approx_countnum")
    )


def approx_active_people(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write daily user sketches per court and merge them into weekly and monthly active user estimates."""
    output_dir = target or new_temp_path(spark, "people-sketches")
    sketches_df = daily_people_sketches(read_table(spark, source, "device_access"))
    return estimate_active_people(
        overwrite_and_read_table(sketches_df, f"{output_dir}/daily_people_sketches")
    )


def daily_people_sketches(access_df: DataFrame) -> DataFrame:
    """Build one HLL ``sketch`` of user IDs per ``courtuuid`` and ``day``."""
    events_df = parse_access_dates(access_df, "userid", "courtuuid")
    return events_df.groupBy("courtuuid", "day").agg(
        hll_sketch_agg(xxhash64("userid"), SKETCH_LG_CONFIG_K).alias("sketch")
    )


def estimate_active_people(sketches_df: DataFrame) -> DataFrame:
    """Estimate weekly and monthly active users per court and across all courts (null ``courtuuid``)."""
    periods = (
        struct(
            lit(granularity).alias("period_kind"),
            trunc("day", granularity).alias("period_start"),
        )
        for granularity in ("week", "month")
    )
    group_cols = ["period_kind", "period_start", "courtuuid"]
    return (
        sketches_df.select("courtuuid", "sketch", inline(array(*periods)))
        .groupingSets([group_cols, group_cols[:-1]], *group_cols)
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_people"))
    )
