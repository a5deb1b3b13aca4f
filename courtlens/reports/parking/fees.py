"""Outstanding parking fees, debt recovery and cash reconciliation reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, desc, greatest, lit

from courtlens.functions.money import amount, round_to_cents, sum_amounts
from courtlens.functions.text import filled
from courtlens.functions.times import parse_strict_timestamp
from courtlens.functions.vocabulary import TEMPORARY_PARKING_FEE, FEE_TYPES
from courtlens.operators.frames import parse_and_drop_nulls, union_by_name
from courtlens.operators.latest import get_top_n_rows
from courtlens.records.parking import has_valid_plate
from courtlens.records.payments import (
    TRADE_KEY,
    pay_day,
    read_payments,
    aggregate_records,
)
from courtlens.sources import Source, read_table


def parking_top_debtors(
    spark: SparkSession, source: Source, per_court: int = 10
) -> DataFrame:
    """Return each court's top plates by total debt. A stay's debt is its maximum fee minus its maximum payment."""
    parking = read_table(spark, source, "car_parking").filter(
        filled("courtid") & has_valid_plate()
    )
    debts = (
        parse_and_drop_nulls(
            parking, due=amount("consumemoney"), paid=amount("payedmoney")
        )
        .groupBy("courtid", "carnum", "rowkey")
        .agg(round_to_cents(F.max("due") - F.max("paid")).alias("debt"))
        .filter(col("debt") > 0)
        .groupBy("courtid", "carnum")
        .agg(sum_amounts("debt").alias("owed_money"), count("*").alias("unpaid_stays"))
    )
    ranked = get_top_n_rows(
        debts,
        ["courtid"],
        [desc("owed_money"), asc("carnum")],
        per_court,
        "debtor_rank",
    )
    return ranked.select(
        "courtid", "debtor_rank", "carnum", "owed_money", "unpaid_stays"
    )


def parking_debt_recovery(spark: SparkSession, source: Source) -> DataFrame:
    """Return the amount underpaid at the gate and the amount later recovered, per court.

    Paying a debt adds a new record for the stay, so its minimum payment is the earliest and its maximum the latest.
    """
    parking = read_table(spark, source, "car_parking").filter(filled("courtid"))
    shortfall = col("shortfall")
    remaining = col("remaining")
    totals = (
        parse_and_drop_nulls(
            parking, due=amount("consumemoney"), paid=amount("payedmoney")
        )
        .filter(col("due") > 0)
        .groupBy("courtid", "rowkey")
        .agg(
            round_to_cents(F.max("due") - F.min("paid")).alias("shortfall"),
            round_to_cents(F.max("due") - F.max("paid")).alias("remaining"),
        )
        .filter(shortfall > 0)
        .groupBy("courtid")
        .agg(
            count("*").alias("underpaid_stays"),
            count_if(remaining <= 0).alias("settled_stays"),
            sum_amounts(shortfall).alias("short_money"),
            sum_amounts(shortfall - greatest(remaining, lit(0))).alias(
                "recovered_money"
            ),
        )
    )
    return totals.withColumn(
        "recovered_share", col("recovered_money").cast("double") / col("short_money")
    )


def parking_app_payment_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile gate payments with temporary-parking app payments per court and day; the gap is the expected cash."""
    payment_dfs = [
        _gate_payments(read_table(spark, source, "car_parking")),
        _app_payments(*read_payments(spark, source)),
    ]
    totals = (
        union_by_name(payment_dfs)
        .groupBy("court_uuid", col("day").alias("fee_day"))
        .agg(
            sum_amounts("gate_money").alias("gate_money"),
            sum_amounts("app_money").alias("app_money"),
        )
    )
    return totals.withColumn(
        "gap_money", round_to_cents(col("gate_money") - col("app_money"))
    )


def _gate_payments(parking: DataFrame) -> DataFrame:
    """Return the maximum payment per stay and exit date."""
    payments = parse_and_drop_nulls(
        parking.filter(filled("courtid")),
        day=parse_strict_timestamp("outtime").cast("date"),
        paid=amount("payedmoney"),
    )
    return payments.groupBy(col("courtid").alias("court_uuid"), "day", "rowkey").agg(
        F.max("paid").alias("gate_money")
    )


def _app_payments(records: DataFrame, orders: DataFrame) -> DataFrame:
    """Join deduplicated payments to each court that has a temporary-parking order with the same trade number."""
    temporary_parking_codes = [
        code for code, name in FEE_TYPES.items() if name == TEMPORARY_PARKING_FEE
    ]
    parking_orders = orders.filter(
        col("payment_type").isin(temporary_parking_codes) & filled("court_uuid")
    )
    payments = aggregate_records(
        records.filter(col("pay_time").isNotNull()).distinct(), pay_day()
    )
    return (
        payments.filter(col("money").isNotNull())
        .join(parking_orders.select(TRADE_KEY, "court_uuid").distinct(), TRADE_KEY)
        .select("court_uuid", "day", col("money").alias("app_money"))
    )
