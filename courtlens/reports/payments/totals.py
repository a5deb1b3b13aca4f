"""App payment totals by fee type, by region and over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    grouping,
    lead,
    sequence,
    substring,
    trunc,
    when,
)

from courtlens.functions.labels import fee_type, city_or_other, standard_province
from courtlens.functions.money import round_to_cents, sum_amounts
from courtlens.functions.text import filled
from courtlens.functions.times import format_date
from courtlens.records.dimensions import join_court_columns
from courtlens.records.payments import (
    aggregate_orders,
    join_records_to_orders,
    pay_day,
    read_payments,
    aggregate_records,
)
from courtlens.sources import Source, read_table


def payment_totals_merged(spark: SparkSession, source: Source) -> DataFrame:
    """Count and sum payments per day, court and fee type, merging codes that map to the same fee type."""
    records, orders = read_payments(spark, source)
    payments = join_records_to_orders(
        aggregate_records(records, pay_day()),
        aggregate_orders(orders, "court_uuid", "payment_type"),
    )
    return payments.groupBy(
        format_date("day").alias("pay_date"),
        "court_uuid",
        fee_type("payment_type").alias("payment_type"),
    ).agg(
        F.sum("payments").alias("total_times"),
        round_to_cents(F.sum("money")).alias("total_money"),
    )


def region_payment_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up monthly payments by city, by standardised province and overall, using each court's latest address."""
    records, orders = read_payments(spark, source)
    month = substring(format_date("pay_time"), 1, 7).alias("pay_month")
    court_totals = (
        join_records_to_orders(
            aggregate_records(records.filter(col("pay_time").isNotNull()), month),
            aggregate_orders(orders, "court_uuid"),
        )
        .groupBy("pay_month", "court_uuid")
        .agg(F.sum("payments").alias("payments"), F.sum("money").alias("money"))
    )
    with_region = join_court_columns(
        court_totals,
        "court_uuid",
        read_table(spark, source, "base_court"),
        "province",
        "city",
    )

    grouping_sets = [
        ["pay_month", "province", "city"],
        ["pay_month", "province"],
        ["pay_month"],
    ]
    level = (
        when(grouping("province") == 1, "all")
        .when(grouping("city") == 1, "province")
        .otherwise("city")
    )
    return (
        with_region.withColumns(
            {"province": standard_province("province"), "city": city_or_other("city")}
        )
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            level.alias("region_level"),
            F.sum("payments").alias("payments"),
            sum_amounts("money").alias("total_money"),
        )
        .select(
            "pay_month", "region_level", "province", "city", "payments", "total_money"
        )
    )


def payment_running_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each court's daily revenue from its first payment to its last, with rolling 7-day and month-to-date sums.

    Missing days are zero-filled, so both windows have one row per calendar day. They share the same partitioning.
    """
    records, orders = read_payments(spark, source)
    record_totals = aggregate_records(
        records.filter(col("pay_time").isNotNull()), pay_day()
    ).filter(col("money").isNotNull())
    payments = join_records_to_orders(
        record_totals,
        aggregate_orders(orders.filter(filled("court_uuid")), "court_uuid"),
    )
    daily_totals = payments.groupBy("court_uuid", "day").agg(
        F.sum("money").alias("money")
    )

    day = col("day")
    next_payment_day = lead(day).over(Window.partitionBy("court_uuid").orderBy(day))
    series = (
        daily_totals.withColumn("until", coalesce(date_sub(next_payment_day, 1), day))
        .withColumn("pay_day", explode(sequence(day, "until")))
        .withColumn(
            "day_money",
            round_to_cents(when(col("pay_day") == day, col("money")).otherwise(0)),
        )
    )
    rolling_window = (
        Window.partitionBy("court_uuid")
        .orderBy("pay_day")
        .rowsBetween(-6, Window.currentRow)
    )
    month_window = Window.partitionBy("court_uuid", trunc("pay_day", "month")).orderBy(
        "pay_day"
    )
    return series.select(
        "court_uuid",
        "pay_day",
        "day_money",
        round_to_cents(F.sum("day_money").over(rolling_window)).alias("week_money"),
        round_to_cents(F.sum("day_money").over(month_window)).alias("month_money"),
    )
