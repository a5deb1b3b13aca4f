"""Active users and retention per court, and user overlap between courts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    explode,
    inline,
    lead,
    least,
    lit,
    struct,
    trunc,
    when,
)

from courtlens.functions.text import filled
from courtlens.operators.overlap import find_overlapping_sets
from courtlens.records.access import parse_access_dates
from courtlens.sources import Source, read_table

ROLLING_DAYS = (1, 7, 28)


def access_weekly_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly retention per court, grouping users into cohorts by the week they were first seen there.

    The partitions of both windows hold at most one row per calendar week.
    """
    events = parse_access_dates(
        read_table(spark, source, "device_access"), "userid", "courtuuid"
    )
    active_weeks = events.select(
        "courtuuid", "userid", trunc("day", "week").alias("week")
    ).distinct()
    cohorts = active_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("courtuuid", "userid"))
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        cohorts.groupBy("courtuuid", "cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("active_people"))
        .withColumn(
            "cohort_people",
            F.max("active_people").over(Window.partitionBy("courtuuid", "cohort_week")),
        )
        .withColumn("retention", col("active_people") / col("cohort_people"))
    )


def access_rolling_active_people(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day distinct user counts per court, for each day with access events.

    A visit marks its user as active from that day until their next visit or the end of the rolling period,
    whichever is sooner. A user's intervals never overlap, so distinct counts are cumulative sums of
    interval starts minus ends. This avoids exploding each visit into 28 daily rows.
    """
    events = parse_access_dates(
        read_table(spark, source, "device_access"), "userid", "courtuuid"
    )
    visits = events.select("courtuuid", "userid", "day").distinct()
    next_visit = lead("day").over(
        Window.partitionBy("courtuuid", "userid").orderBy("day")
    )
    intervals = (
        visits.withColumn(
            "gap", least(datediff(next_visit, "day"), lit(max(ROLLING_DAYS)))
        )
        .groupBy("courtuuid", "day", "gap")
        .agg(count("*").alias("people"))
        .withColumn("period", explode(lit(list(ROLLING_DAYS))))
    )

    start_delta = struct("day", col("people").alias("change"))
    end_delta = struct(
        date_add("day", least("gap", "period")).alias("day"),
        (-col("people")).alias("change"),
    )
    deltas = intervals.select(
        "courtuuid", "period", inline(array(start_delta, end_delta))
    )
    column_names = {days: f"people_{days}d" for days in ROLLING_DAYS}
    daily_deltas = deltas.groupBy("courtuuid", "day").agg(
        *(
            F.sum(when(col("period") == days, col("change"))).alias(name)
            for days, name in column_names.items()
        )
    )

    cumulative_window = Window.partitionBy("courtuuid").orderBy("day")
    active_counts = (
        F.sum(name).over(cumulative_window).alias(name)
        for name in column_names.values()
    )
    return daily_deltas.select(
        "courtuuid", col("day").alias("access_day"), *active_counts
    ).filter(col("people_1d") > 0)


def court_shared_people(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of courts with at least two users in common, with the Jaccard similarity of their user sets."""
    access = read_table(spark, source, "device_access").filter(
        filled("userid", "courtuuid")
    )
    memberships = access.select(
        col("courtuuid").alias("set"), col("userid").alias("member")
    ).distinct()
    shared = col("shared")
    size_a = col("size_a")
    size_b = col("size_b")
    return find_overlapping_sets(memberships).select(
        col("set_a").alias("court_a"),
        col("set_b").alias("court_b"),
        shared.alias("shared_people"),
        size_a.alias("people_a"),
        size_b.alias("people_b"),
        (shared / (size_a + size_b - shared)).alias("overlap_share"),
    )
