"""Streaming monetary totals that handle corrections and late-arriving data.

For each key updated in a micro-batch, both jobs retract its previous contribution and add its
current one. Only existing keys are looked up, and lookups are pruned to the hours in which those
keys first arrived, so batch latency does not grow with history.
"""

from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType

from courtlens.functions.labels import fee_type
from courtlens.functions.money import AMOUNT_TYPE, amount, round_to_cents
from courtlens.functions.text import filled
from courtlens.functions.times import format_date, parse_strict_timestamp
from courtlens.operators.frames import parse_and_drop_nulls, union_by_name
from courtlens.records.parking import MESSAGE_ORDER, filter_exit_messages
from courtlens.records.payments import TRADE_KEY, join_records_to_orders
from courtlens.sinks import KeyedTable, TotalsTable
from courtlens.sources import stream_table
from courtlens.sources.schemas import BIGINT, table_schema
from courtlens.storage import cached, checkpoint, new_temp_path
from courtlens.streaming.job import StreamJob, foreach_batch_writer
from courtlens.streaming.state import arrival_aggregates, with_batch_time


class ParkingTakings(StreamJob):
    """Maintains parking fees paid and due per court and day, counting only each stay's latest exit."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        column_types = {
            "out_day": DateType(),
            "stays": BIGINT,
            "paid": AMOUNT_TYPE,
            "due": AMOUNT_TYPE,
        }
        self.exits = KeyedTable(
            spark,
            f"{folder}/counted_exits",
            table_schema("rowkey", "courtid", first_hour=BIGINT, **column_types),
            keys=["first_hour", "rowkey"],
            sorted_by="first_hour",
        )
        self.takings = TotalsTable(
            spark,
            f"{folder}/daily_takings",
            table_schema("courtid", **column_types),
            keys=["courtid", "out_day"],
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        keyed_exits = filter_exit_messages(messages).filter(filled("rowkey", "courtid"))
        exits = parse_and_drop_nulls(
            keyed_exits, out_day=parse_strict_timestamp("outtime").cast("date")
        )
        amount_cols = (
            amount("payedmoney").alias("paid"),
            amount("consumemoney").alias("due"),
        )
        latest = F.max(struct(*MESSAGE_ORDER, "courtid", "out_day", *amount_cols))
        stays = (
            with_batch_time(exits)
            .groupBy("rowkey")
            .agg(latest.alias("latest"), *arrival_aggregates())
        )
        return foreach_batch_writer(
            stays.select(
                "rowkey", "first_hour", "is_new", "latest.*", lit(1).alias("stays")
            ),
            self._store,
        )

    def read(self) -> DataFrame:
        """Return the fee totals for each court and day with at least one stay."""
        totals = (
            round_to_cents(coalesce(name, lit(0))).alias(f"{name}_total")
            for name in ("paid", "due")
        )
        return (
            self.takings.read()
            .filter(col("stays") > 0)
            .select("courtid", "out_day", "stays", *totals)
        )

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        with cached(updates):
            previous = self.exits.lookup(
                updates.filter(~col("is_new")).select(*self.exits.keys), before=batch_id
            )
            self.takings.add(
                union_by_name(
                    [_negate_metrics(previous, "stays", "paid", "due"), updates]
                ),
                batch_id,
            )
            self.exits.upsert(updates, batch_id)


class PaymentTotals(StreamJob):
    """Maintains app payment totals per day, court and fee type. Records and orders may arrive in any order.

    State is pre-aggregated for each trade number: records by day, and orders by court and fee type.
    A stream-stream join would instead store and pair every row, which is quadratic for a duplicated join key.
    """

    INPUTS = ("payment_record", "payment_order")
    GROUP = ("pay_date", "court_uuid", "payment_type")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.trades = KeyedTable(
            spark,
            f"{folder}/trades",
            table_schema(
                TRADE_KEY,
                "side",
                *self.GROUP,
                first_hour=BIGINT,
                rows=BIGINT,
                money=AMOUNT_TYPE,
            ),
            keys=["first_hour", TRADE_KEY, "side", *self.GROUP],
            sorted_by="first_hour",
        )
        self.totals = TotalsTable(
            spark,
            f"{folder}/payment_totals",
            table_schema(*self.GROUP, payments=BIGINT, money=AMOUNT_TYPE),
            self.GROUP,
        )

    def writer(self, records: DataFrame, orders: DataFrame) -> DataStreamWriter:
        sides = [
            records.withColumns(
                {
                    "side": lit("record"),
                    "pay_date": format_date("pay_time"),
                    "money": amount("total_amount"),
                }
            ),
            orders.withColumns(
                {"side": lit("order"), "payment_type": fee_type("payment_type")}
            ),
        ]
        events = with_batch_time(
            union_by_name(sides).filter(col(TRADE_KEY).isNotNull())
        )
        # Each trade number also gets a rollup row with a null side, which tracks when it first arrived.
        detail_keys = [TRADE_KEY, "side", *self.GROUP]
        aggregated = events.groupingSets([detail_keys, [TRADE_KEY]], *detail_keys).agg(
            count("*").alias("rows"),
            F.sum("money").alias("money"),
            *arrival_aggregates(),
        )
        return foreach_batch_writer(aggregated, self._store)

    def read(self) -> DataFrame:
        """Return the count and total amount of the payments matched so far."""
        return self.totals.read().select(
            *self.GROUP,
            col("payments").alias("total_times"),
            round_to_cents("money").alias("total_money"),
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            trade_keys = batch_df.filter(col("side").isNull()).select(
                TRADE_KEY, "first_hour", "is_new"
            )
            updates = (
                batch_df.filter(col("side").isNotNull())
                .drop("first_hour", "is_new")
                .join(trade_keys, TRADE_KEY)
            )
            self.trades.upsert(updates, batch_id)

            existing_keys = trade_keys.filter(~col("is_new")).select(
                TRADE_KEY, "first_hour"
            )
            self.totals.add(
                _compute_payment_deltas(
                    self.trades.lookup(existing_keys, before=batch_id), updates
                ),
                batch_id,
            )


def stream_car_daily_pay(
    spark: SparkSession, source: str | PathLike, target: str | None = None
) -> DataFrame:
    """Run :class:`ParkingTakings` over the messages in a folder and return the daily fee totals."""
    job = ParkingTakings(spark, target or new_temp_path(spark, "parking-takings"))
    return job.catch_up(stream_table(spark, source, "car_stream"))


def stream_payment_totals(
    spark: SparkSession, source: str | PathLike, target: str | None = None
) -> DataFrame:
    """Run :class:`PaymentTotals` over the records and orders in a folder and return the totals."""
    job = PaymentTotals(spark, target or new_temp_path(spark, "payment-totals"))
    return job.catch_up(*(stream_table(spark, source, table) for table in job.INPUTS))


def _negate_metrics(df: DataFrame, *metric_cols: str) -> DataFrame:
    return df.withColumns({name: -col(name) for name in metric_cols})


def _compute_payment_deltas(previous: DataFrame, updates: DataFrame) -> DataFrame:
    """Return current minus previous record-order matches for the updated trade numbers, using a single join."""
    versions = union_by_name(
        [previous.withColumn("sign", lit(-1)), updates.withColumn("sign", lit(1))]
    )
    metrics = struct("sign", "rows", "money")
    old = F.max(when(col("sign") < 0, metrics))
    new = F.max(metrics).withField("sign", lit(1))
    trades = versions.groupBy(TRADE_KEY, "side", *PaymentTotals.GROUP).agg(
        array_compact(array(old, new)).alias("both")
    )
    trades = checkpoint(
        trades.select("*", inline("both"))
        .withColumn(TRADE_KEY, struct(TRADE_KEY, "sign"))
        .drop("both")
    )

    records = trades.filter(col("side") == "record").withColumnRenamed(
        "rows", "record_rows"
    )
    orders = trades.filter(col("side") == "order").withColumn(
        "order_rows", col("sign") * col("rows")
    )
    return join_records_to_orders(
        records.select(TRADE_KEY, "pay_date", "money", "record_rows"),
        orders.select(TRADE_KEY, "court_uuid", "payment_type", "order_rows"),
    )
