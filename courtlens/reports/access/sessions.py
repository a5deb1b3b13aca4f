"""Sessionisation: splits each user's access events in a court into sessions (trips) at inactivity gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, lag, lead, lit, struct, when

from courtlens.functions.times import DAY, MINUTE, format_epoch_seconds, period
from courtlens.records.access import parse_access_timestamps
from courtlens.sources import Source, read_table
from courtlens.storage import checkpoint

_VISITOR_KEYS = ("userid", "courtuuid")
_VISITOR_DAY_KEYS = (*_VISITOR_KEYS, "day")


def access_sessions(
    spark: SparkSession, source: Source, max_pause: int = 30 * MINUTE
) -> DataFrame:
    """Return one row per session, with its first and last event and its event and device counts.

    Sessions are built per day first, so a shared account's events are never all sorted in a single task.
    Only sessions near midnight, reduced to one row per device, are then merged across days.
    """
    access = parse_access_timestamps(
        read_table(spark, source, "device_access"), *_VISITOR_KEYS, "devicename"
    )
    events = (
        access.select(*_VISITOR_KEYS, "devicename", "moment")
        .distinct()
        .withColumn("day", period("moment", DAY))
    )
    # Start with one session per event. Duplicate the columns after repartitioning to keep the shuffle small.
    initial_sessions = events.repartition(*_VISITOR_DAY_KEYS).withColumns(
        {
            **dict.fromkeys(("start", "end"), col("moment")),
            **dict.fromkeys(("first_device", "last_device"), col("devicename")),
            "passes": lit(1),
        }
    )

    near_midnight = period(col("start") - max_pause, DAY) != period(
        col("end") + max_pause, DAY
    )
    daily_sessions = checkpoint(
        _merge_adjacent_trips(initial_sessions, _VISITOR_DAY_KEYS, max_pause).filter(
            near_midnight | col("has_totals")
        )
    )
    sessions = daily_sessions.filter(~near_midnight).unionByName(
        _merge_adjacent_trips(
            daily_sessions.filter(near_midnight), _VISITOR_KEYS, max_pause
        )
    )
    return sessions.filter("has_totals").select(
        *_VISITOR_KEYS,
        format_epoch_seconds("start").alias("start_time"),
        format_epoch_seconds("end").alias("end_time"),
        "first_device",
        "last_device",
        "passes",
        "devices",
    )


def _merge_adjacent_trips(
    sessions: DataFrame, keys: Sequence[str], max_pause: int
) -> DataFrame:
    """Merge consecutive sessions with the same key that are at most ``max_pause`` apart.

    In both input and output, a session has one row per ``devicename`` used. Every row holds the session's
    start and end; only the row flagged ``has_totals`` holds its total ``passes`` and ``devices``.
    """
    time_window = Window.partitionBy(*keys).orderBy("start")
    continues_session = col("start") - lag("end").over(time_window) <= max_pause
    with_session_starts = sessions.withColumn(
        "opens", when(continues_session, None).otherwise(col("start"))
    )

    device_window = Window.partitionBy(*keys, "trip").orderBy("devicename")
    full_session_window = device_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged = with_session_starts.withColumn(
        "trip", F.max("opens").over(time_window)
    ).select(
        *_VISITOR_KEYS,
        "devicename",
        F.min(struct("start", "first_device")).over(full_session_window).alias("first"),
        F.max(struct("end", "last_device")).over(full_session_window).alias("last"),
        F.sum("passes").over(full_session_window).alias("passes"),
        dense_rank().over(device_window).cast("bigint").alias("devices"),
        lead("devicename").over(device_window).alias("next_device"),
    )

    has_totals = col("next_device").isNull()
    return merged.filter(has_totals | (col("next_device") != col("devicename"))).select(
        *_VISITOR_KEYS,
        "devicename",
        "first.*",
        "last.*",
        when(has_totals, col("passes")).alias("passes"),
        "devices",
        has_totals.alias("has_totals"),
    )
