"""Parking data consistency checks: reported durations against timestamps, and the topic against the table."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_if,
    lit,
    regexp_extract,
    when,
)

from courtlens.functions.text import filled
from courtlens.functions.times import MINUTE, parse_strict_timestamp, period, to_moment
from courtlens.functions.vocabulary import DAYS_UNIT, HOURS_UNIT, MINUTES_UNITS
from courtlens.operators.frames import with_parsed_columns
from courtlens.records.parking import filter_exit_messages
from courtlens.sources import Source, read_table

# Minutes per duration unit, in the order the units must appear in a valid duration string.
_MINUTES_PER_UNIT = {DAYS_UNIT: 24 * 60, HOURS_UNIT: 60, "|".join(MINUTES_UNITS): 1}

_COMPARED_COLUMNS = ("rowkey", "courtid", "carnum", "outtime", "payedmoney")


def parking_stoptime_check(spark: SparkSession, source: Source) -> DataFrame:
    """Validate gate-reported durations, returning the stay count and net error in minutes per court and verdict.

    The verdict is the first match among ``bad_time``, ``negative``, ``bad_text``, ``mismatch`` (by more
    than a minute) and ``ok``.
    """
    parking = read_table(spark, source, "car_parking")
    stays = with_parsed_columns(
        parking.select("rowkey", "courtid", "stoptime", "intime", "outtime").distinct(),
        elapsed=period(to_moment("outtime") - to_moment("intime"), MINUTE),
        stated=parse_duration_minutes(col("stoptime")),
    )
    elapsed = col("elapsed")
    stated = col("stated")
    verdict = (
        when(elapsed.isNull(), "bad_time")
        .when(elapsed < 0, "negative")
        .when(stated.isNull(), "bad_text")
        .when(F.abs(stated - elapsed) > 1, "mismatch")
        .otherwise("ok")
    )
    return stays.groupBy("courtid", verdict.alias("verdict")).agg(
        count("*").alias("stays"),
        F.sum(when(elapsed >= 0, stated - elapsed)).alias("minutes_off"),
    )


def parse_duration_minutes(text: Column) -> Column:
    """Parse a duration string of days, hours and minutes (each optional) into minutes; null if malformed."""
    unit_groups = "".join(rf"(?:(\d{{1,6}})(?:{unit}))?" for unit in _MINUTES_PER_UNIT)
    pattern = rf"\A(?=\d){unit_groups}\z"
    minutes = (
        concat(lit("0"), regexp_extract(text, pattern, group)).cast("bigint") * factor
        for group, factor in enumerate(_MINUTES_PER_UNIT.values(), start=1)
    )
    return when(text.rlike(pattern), sum(minutes))


def car_topic_table_reconciliation(
    spark: SparkSession, source: Source, topic_start: date = date(2020, 2, 25)
) -> DataFrame:
    """Return stays completed since ``topic_start`` whose versions differ between the table and the topic."""

    def select_completed_stays(stays: DataFrame, side: str) -> DataFrame:
        is_completed = (
            col("outtime") >= topic_start.isoformat()
        ) & parse_strict_timestamp("outtime").isNotNull()
        return stays.filter(filled("rowkey") & is_completed).select(
            *_COMPARED_COLUMNS, lit(side).alias("side")
        )

    table_stays = select_completed_stays(
        read_table(spark, source, "car_parking"), "table"
    )
    topic_stays = select_completed_stays(
        filter_exit_messages(read_table(spark, source, "car_stream")), "topic"
    )
    stays = (
        table_stays.unionByName(topic_stays)
        .groupBy(*_COMPARED_COLUMNS)
        .agg(
            *(
                bool_or(col("side") == side).alias(f"in_{side}")
                for side in ("table", "topic")
            )
        )
        .groupBy("rowkey")
        .agg(
            count_if("in_table").alias("table_versions"),
            count_if("in_topic").alias("topic_versions"),
            bool_or(col("in_table") != col("in_topic")).alias("differs"),
        )
    )
    finding = (
        when(col("topic_versions") == 0, "table_only")
        .when(col("table_versions") == 0, "topic_only")
        .otherwise("different")
    )
    return stays.filter("differs").select(
        "rowkey", finding.alias("finding"), "table_versions", "topic_versions"
    )
