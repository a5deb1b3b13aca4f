"""Daily parking revenue, updated incrementally from late-arriving and corrected exit events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, DecimalType

from courtlens.functions.money import AMOUNT_TYPE, amount, sum_amounts
from courtlens.functions.text import filled
from courtlens.functions.times import parse_strict_timestamp
from courtlens.operators.frames import union_by_name, with_parsed_columns
from courtlens.records.parking import MESSAGE_ORDER, filter_exit_messages
from courtlens.sinks import KeyedTable
from courtlens.sinks.parquet import (
    distinct_days,
    overwrite_day_partitions,
    overwrite_table,
)
from courtlens.sources import SCHEMAS, Source, read_table
from courtlens.sources.schemas import BIGINT, table_schema
from courtlens.storage import checkpoint, new_temp_path

_BOOKING_TYPES = {"out_day": DateType(), "paid": AMOUNT_TYPE}
_POSITION_TYPES = {name: SCHEMAS["car_stream"][name].dataType for name in MESSAGE_ORDER}

_BOOKINGS_SCHEMA = table_schema("rowkey", "courtid", **_BOOKING_TYPES)
_BOOKED_DAYS_SCHEMA = table_schema("rowkey", bucket=BIGINT, out_day=DateType())
_CORRECTIONS_SCHEMA = table_schema(
    "rowkey", "courtid", **_BOOKING_TYPES, **_POSITION_TYPES
)
_REVENUE_SCHEMA = table_schema(
    "courtid", out_day=DateType(), stays=BIGINT, paid_total=DecimalType(18, 2)
)

_NUM_BUCKETS = 1024


class DailyRevenue:
    """Revenue per court and day, stored under a base path and partitioned by day.

    The original bookings, also partitioned by day, and the latest correction for each stay are stored alongside.
    A narrow index table, sorted by ``rowkey`` hash bucket, maps each stay to the days it was booked on.
    A merge looks up the changed stays' buckets in the index, then reads only their old and new day partitions.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.spark = spark
        self.takings_folder = f"{base_path}/takings"
        self.bookings_folder = f"{base_path}/bookings"
        self.booked_days_folder = f"{base_path}/booked_days"
        self.corrections = KeyedTable(
            spark, f"{base_path}/corrections", _CORRECTIONS_SCHEMA, ["rowkey"]
        )

    def start(self, parking: DataFrame) -> None:
        """Rebuild all revenue from the parking table, reapplying previously merged corrections."""
        valid_bookings = _to_bookings(parking).filter(col("out_day").isNotNull())
        bookings = valid_bookings.groupBy("rowkey", "courtid", "out_day").agg(
            F.sum("paid").alias("paid")
        )
        overwrite_table(
            bookings.hint("rebalance", "out_day"), self.bookings_folder, "out_day"
        )
        booked_days = self._bookings().select("rowkey", _rowkey_bucket(), "out_day")
        overwrite_table(
            booked_days.orderBy("bucket", "rowkey"), self.booked_days_folder
        )
        revenue = _aggregate_revenue(
            _apply_corrections(self._bookings(), self.corrections.read())
        )
        overwrite_table(
            revenue.hint("rebalance", "out_day"), self.takings_folder, "out_day"
        )

    def merge(self, messages: DataFrame) -> None:
        """Override each stay's bookings with its latest exit message and recompute the affected partitions."""
        batch_id = self.corrections.next_batch()
        exits = _to_bookings(
            filter_exit_messages(messages).filter(filled("rowkey")), *MESSAGE_ORDER
        )
        changes = checkpoint(
            self.corrections.newer(exits, MESSAGE_ORDER, before=batch_id)
        )

        corrections = self.corrections.read()
        uncorrected = self._booked_days(changes).join(
            corrections, "rowkey", "left_anti"
        )
        affected = union_by_name(
            [
                union_by_name([uncorrected, corrections]).join(
                    changes, "rowkey", "left_semi"
                ),
                changes,
            ]
        )
        affected_days = distinct_days(
            affected.filter(col("out_day").isNotNull()), "out_day"
        )
        if affected_days:
            current = _apply_corrections(
                _apply_corrections(self._bookings(), corrections), changes
            )
            recomputed = _aggregate_revenue(
                current.filter(col("out_day").isin(*affected_days))
            )
            overwrite_day_partitions(
                checkpoint(recomputed), self.takings_folder, "out_day", affected_days
            )
        # Commit corrections last so that an interrupted merge is fully reprocessed on retry.
        self.corrections.upsert(changes, batch_id)

    def read(self) -> DataFrame:
        """Return the stay count and total amount paid per court and day."""
        return (
            self.spark.read.schema(_REVENUE_SCHEMA)
            .parquet(self.takings_folder)
            .select(*_REVENUE_SCHEMA.names)
        )

    def _bookings(self) -> DataFrame:
        return self.spark.read.schema(_BOOKINGS_SCHEMA).parquet(self.bookings_folder)

    def _booked_days(self, changes: DataFrame) -> DataFrame:
        buckets = changes.agg(
            array_join(collect_set(_rowkey_bucket()).cast("array<string>"), ", ")
        ).first()[0]
        booked_days = self.spark.read.schema(_BOOKED_DAYS_SCHEMA).parquet(
            self.booked_days_folder
        )
        return booked_days.filter(f"bucket IN ({buckets or 'NULL'})")


def car_pay_late_merge(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write daily revenue from the parking table, merge in the topic's exit messages, and return the result."""
    revenue = DailyRevenue(spark, target or new_temp_path(spark, "takings"))
    revenue.start(read_table(spark, source, "car_parking"))
    revenue.merge(read_table(spark, source, "car_stream"))
    return revenue.read()


def _rowkey_bucket() -> Column:
    return pmod(xxhash64("rowkey"), lit(_NUM_BUCKETS)).alias("bucket")


def _to_bookings(stays: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert stays to revenue bookings. ``out_day`` is null if the court is missing or the exit time is invalid."""
    parsed = with_parsed_columns(
        stays,
        out_day=when(filled("courtid"), parse_strict_timestamp("outtime").cast("date")),
    )
    return parsed.select(
        "rowkey", "courtid", "out_day", amount("payedmoney").alias("paid"), *extra_cols
    )


def _apply_corrections(bookings: DataFrame, corrections: DataFrame) -> DataFrame:
    return bookings.join(corrections, "rowkey", "left_anti").unionByName(
        corrections.select(*_BOOKINGS_SCHEMA.names)
    )


def _aggregate_revenue(bookings: DataFrame) -> DataFrame:
    return (
        bookings.filter(col("out_day").isNotNull())
        .groupBy("courtid", "out_day")
        .agg(count("*").alias("stays"), sum_amounts("paid").alias("paid_total"))
    )
