"""Daily dashboard metrics per court."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, nullif

from courtlens.functions.money import sum_amounts
from courtlens.functions.text import filled
from courtlens.functions.times import parse_strict_timestamp
from courtlens.operators.frames import parse_and_drop_nulls, union_by_name
from courtlens.records.access import parse_access_dates
from courtlens.records.dimensions import join_court_columns
from courtlens.records.payments import (
    aggregate_orders,
    join_records_to_orders,
    pay_day,
    read_payments,
    aggregate_records,
)
from courtlens.sources import Source, read_table

_COUNT_COLUMNS = ("passes", "people", "car_exits", "payments")


def court_daily_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate access events, distinct users, car exits and app payments per court and day with any activity."""
    daily_access = (
        parse_access_dates(read_table(spark, source, "device_access"), "courtuuid")
        .groupBy(col("courtuuid").alias("court_uuid"), "day")
        .agg(
            count_distinct("rowkey").alias("passes"),
            count_distinct(nullif("userid", lit(""))).alias("people"),
        )
    )
    parking = read_table(spark, source, "car_parking").filter(filled("courtid"))
    daily_exits = (
        parse_and_drop_nulls(
            parking, day=parse_strict_timestamp("outtime").cast("date")
        )
        .groupBy(col("courtid").alias("court_uuid"), "day")
        .agg(count_distinct("rowkey").alias("car_exits"))
    )
    records, orders = read_payments(spark, source)
    payments = join_records_to_orders(
        aggregate_records(records.filter(col("pay_time").isNotNull()), pay_day()),
        aggregate_orders(orders.filter(filled("court_uuid")), "court_uuid"),
    )

    count_exprs = (coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS)
    daily_totals = (
        union_by_name([daily_access, daily_exits, payments])
        .groupBy("court_uuid", "day")
        .agg(*count_exprs, sum_amounts("money").alias("payment_money"))
    )
    return join_court_columns(
        daily_totals, "court_uuid", read_table(spark, source, "base_court"), "name"
    ).select(
        "court_uuid",
        col("day").alias("activity_day"),
        col("name").alias("court_name"),
        *_COUNT_COLUMNS,
        "payment_money"
    )
