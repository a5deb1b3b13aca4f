"""Tests for query plan properties that the jobs need at scale but that cannot be checked from their output."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, md5, spark_partition_id, when

from courtlens.loads import Load
from courtlens.operators.frames import join_summary
from courtlens.operators.repeats import mark_repeats
from courtlens.plans import car_parking, device_access
from courtlens.records.acceptance import filter_rows_for_load
from courtlens.records.parking import stay_messages
from courtlens.reports.access.people import access_weekly_retention
from courtlens.reports.parking.fees import parking_top_debtors
from courtlens.reports.parking.occupancy import parking_hourly_occupancy
from courtlens.reports.payments.totals import payment_totals_merged
from courtlens.sources import read_table
from tests.support import to_multiset, physical_plan, settings, make_source_df

# Make a few megabytes behave like a table that is too large to broadcast or process in a single task.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).otherwise(row_id)
    return spark.range(30_000, numPartitions=8).select(
        key.alias("key"), md5(row_id.cast("string")).alias("text")
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda df: join_summary(df, df.groupBy("key").count(), "key"),
        lambda df: mark_repeats(df, ["key"]),
    ],
    ids=["join_summary", "mark_repeats"],
)
def test_skewed_join_partition_is_split(spark, skewed_rows, join):
    with settings(spark, LARGE_DATA_SETTINGS):
        joined_df = join(skewed_rows)
        assert len(joined_df.collect()) == 30_000
        assert "skew=true" in physical_plan(joined_df)


def test_duplicate_keys_are_spread_across_partitions_without_aqe(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(90_000, numPartitions=16).select(key.alias("key"))
    with settings(
        spark, {**LARGE_DATA_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    ):
        marked_df = mark_repeats(df, ["key"])
        assert to_multiset(marked_df.groupBy("repeats").count()) == to_multiset(
            [(30_000, 30_000), (None, 60_000)]
        )
        assert (
            max(
                size
                for _, size in marked_df.groupBy(spark_partition_id()).count().collect()
            )
            < 10_000
        )


def test_duplicate_trade_numbers_are_totaled_without_join_explosion(spark):
    duplicates_df = spark.range(1_000_000).select(lit("t").alias("out_trade_no"))
    source = {
        "payment_record": duplicates_df.withColumns(
            {"pay_time": lit("2020-03-01 08:00:00"), "total_amount": lit("2")}
        ),
        "payment_order": duplicates_df.withColumns(
            {"payment_type": lit(3), "court_uuid": lit("c")}
        ),
    }
    assert to_multiset(payment_totals_merged(spark, source)) == to_multiset(
        [("2020-03-01", "c", "物业缴费", 10**12, 2 * 10**12)]
    )


@pytest.mark.parametrize(
    "job", [car_parking.JOB, device_access.JOB], ids=lambda job: job.name
)
def test_full_load_scans_source_once_and_prunes_result_partitions(
    spark, odd_tables, job
):
    source_df = read_table(spark, odd_tables, job.name)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        results = job.results(
            spark,
            {job.name: source_df.mapInArrow(count_scanned_rows, source_df.schema)},
            Load.full(date(2020, 2, 25)),
        )
    assert rows_scanned.value == source_df.count()
    assert all(
        "PartitionFilters: [isnotnull(_grouping" in physical_plan(df)
        for df in results.values()
    )


def test_century_long_stay_is_spread_across_partitions_without_losing_hours(spark):
    stay = {
        "rowkey": "k",
        "courtid": "c",
        "intime": "2020-01-01 00:00:00",
        "outtime": "2120-01-01 00:00:00",
    }
    occupancy_df = parking_hourly_occupancy(
        spark, {"car_parking": make_source_df(spark, "car_parking", [stay])}
    )
    partition_seconds = [
        row[1]
        for row in occupancy_df.groupBy(spark_partition_id())
        .sum("car_seconds")
        .collect()
    ]
    assert (
        sum(partition_seconds) == (date(2120, 1, 1) - date(2020, 1, 1)).total_seconds()
    )
    assert max(partition_seconds) < sum(partition_seconds) / 3


def test_daily_load_filter_is_pushed_down_to_scan(spark, sample_tables):
    access_df = read_table(spark, sample_tables, "device_access")
    plan = physical_plan(
        filter_rows_for_load(access_df, "device_access", Load.daily(date(2020, 3, 2)))
    )
    assert (
        "GreaterThanOrEqual(updatetime,2020-03-01), LessThanOrEqual(updatetime,2020-03-02)"
        in plan
    )


def test_unused_columns_are_pruned(spark, sample_tables):
    plan = physical_plan(access_weekly_retention(spark, sample_tables))
    assert (
        "ReadSchema: struct<courtuuid:string,userid:string,updatetime:string>" in plan
    )


def test_message_json_is_parsed_once_with_multiple_filters(spark, sample_tables):
    messages_df = stay_messages(read_table(spark, sample_tables, "car_stream"))
    assert (
        physical_plan(
            messages_df.filter("rowkey != '' AND courtid != '' AND outtime != ''")
        ).count("from_json(")
        == 1
    )


def test_top_n_limit_is_applied_before_shuffle(spark, sample_tables):
    assert "row_number(), 10, Partial" in physical_plan(
        parking_top_debtors(spark, sample_tables)
    )
