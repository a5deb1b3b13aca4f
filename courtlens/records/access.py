"""Parsing and aggregation of door access events (passes) and their users."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count_distinct,
    count_if,
    element_at,
    explode,
    lit,
    sequence,
)

from courtlens.functions.text import filled
from courtlens.functions.times import parse_strict_timestamp, to_moment
from courtlens.functions.vocabulary import USER_TYPES
from courtlens.operators.frames import parse_and_drop_nulls


def parse_access_timestamps(access: DataFrame, *required_columns: str) -> DataFrame:
    """Keep rows with non-empty ``required_columns`` and a valid timestamp, which is added as ``moment``."""
    return parse_and_drop_nulls(
        access.filter(filled(*required_columns)), moment=to_moment("updatetime")
    )


def parse_access_dates(access: DataFrame, *required_columns: str) -> DataFrame:
    """Like :func:`parse_access_timestamps`, but add the date as ``day`` instead of ``moment``."""
    return parse_and_drop_nulls(
        access.filter(filled(*required_columns)),
        day=parse_strict_timestamp("updatetime").cast("date"),
    )


def count_daily_traffic(
    access: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count distinct ``passes`` per ``courtuuid`` and ``day`` in the inclusive date range, omitting empty days."""
    # Valid timestamps sort chronologically as strings, so filter on the raw column to allow predicate pushdown.
    update_time = col("updatetime")
    in_range = access.filter(
        (update_time >= start_date.isoformat())
        & (update_time < (end_date + timedelta(days=1)).isoformat())
    )
    events = parse_access_dates(in_range, "courtuuid")
    return events.groupBy("courtuuid", "day").agg(
        count_distinct("rowkey").alias("passes")
    )


def fill_missing_days(
    traffic: DataFrame, courts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the given courts' traffic for every day in the inclusive date range, filling missing days with 0."""
    calendar = courts.select(
        "courtuuid", explode(sequence(lit(start_date), lit(end_date))).alias("day")
    )
    return calendar.join(traffic, ["courtuuid", "day"], "left").fillna(0, "passes")


def most_frequent_user_types(events: DataFrame) -> DataFrame:
    """Return the most frequent user type per ``userid`` as ``declared_type``, breaking ties by lowest code."""
    valid_events = events.filter(
        filled("userid") & col("usertype").isin([str(code) for code in USER_TYPES])
    )
    type_counts = array(
        *(count_if(col("usertype") == str(code)) for code in sorted(USER_TYPES))
    )
    mode_position = array_position(type_counts, array_max(type_counts)).cast("int")
    return valid_events.groupBy("userid").agg(
        element_at(lit(sorted(USER_TYPES)), mode_position).alias("declared_type")
    )
