"""Tests that streaming results match batch results regardless of micro-batch boundaries, arrival order or restarts."""

import json
from datetime import datetime
from threading import Event
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, to_timestamp

from courtlens.records.parking import filter_exit_messages
from courtlens.sources import SCHEMAS, read_table, stream_table
from courtlens.sources.topic import decode_kafka_records, read_topic
from courtlens.streaming import console, counts, landing, money, state, stays
from tests.support import (
    query_duckdb,
    assert_matches_sql,
    to_multiset,
    make_df,
    settings,
    make_source_df,
    write_tables,
)

FUNCTION_BY_STREAM_JOB = {
    console.TopicConsole: console.car_stream_console,
    landing.MessageIngest: landing.stream_car_ingest,
    landing.LabelledExits: landing.stream_car_classified,
    stays.CurrentStays: stays.stream_car_latest_upsert,
    stays.EntryExitMatch: stays.stream_car_entry_exit_match,
    stays.CarsInside: stays.stream_cars_inside,
    counts.DailyPassCounts: counts.stream_access_daily_counts,
    counts.StayLengthCounts: counts.stream_car_stoptime_counts,
    counts.ExitWindows: counts.stream_car_exit_windows,
    money.ParkingTakings: money.stream_car_daily_pay,
    money.PaymentTotals: money.stream_payment_totals,
}


def delete_batch_commit(job_folder, batch_id):
    """Delete a batch's checkpoint commit to simulate a crash between writing the batch and committing it."""
    for path in (job_folder / "progress" / "commits").iterdir():
        if path.name in (str(batch_id), f".{batch_id}.crc"):
            path.unlink()


def test_payment_totals_update_each_batch_and_join_late_orders(spark, tmp_path):
    record = {
        "out_trade_no": "t",
        "pay_time": datetime(2020, 3, 1),
        "total_amount": "2.50",
    }
    order = {"out_trade_no": "t", "payment_type": 4, "court_uuid": "c"}
    job = money.PaymentTotals(spark, f"{tmp_path}/job")
    steps = [
        ({"payment_record": [record]}, []),
        ({"payment_order": [order, {**order, "payment_type": 6}]}, [(2, 5)]),
    ]
    for rows_by_table, expected in steps:
        input_folder = write_tables(tmp_path / "inbox", **rows_by_table)
        totals_df = job.catch_up(
            *(stream_table(spark, input_folder, table) for table in job.INPUTS)
        )
        assert to_multiset(
            totals_df.select("total_times", "total_money")
        ) == to_multiset(expected)


@pytest.fixture
def spilling_across_hours(spark, monkeypatch):
    """Force aggregations to spill every few rows, and set HOUR to one second so each batch falls in its own hour."""
    monkeypatch.setattr(state, "HOUR", 1)
    spill_settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.TungstenAggregate.testFallbackStartsAt": "0, 51",
    }
    spill_threshold_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    executor_conf = spark._jvm.org.apache.spark.SparkEnv.get().conf()
    executor_conf.set(spill_threshold_key, "51")
    with settings(spark, spill_settings):
        yield
    executor_conf.remove(spill_threshold_key)


def test_corrections_replace_previous_amounts_when_spark_spills(
    spark, tmp_path, spilling_across_hours
):
    job = money.ParkingTakings(spark, f"{tmp_path}/job")
    for paid in (1, 2):
        stay = {
            "courtid": "c",
            "outtime": "2020-03-01 10:00:00",
            "payedmoney": str(paid),
        }
        metadata = {"msg_partition": 0, "msg_time": datetime(2020, 3, paid)}
        messages = [
            {
                **metadata,
                "msg_offset": 2000 * paid + key,
                "msg_value": json.dumps({**stay, "rowkey": str(key)}),
            }
            for key in range(2000)
        ]
        revenue_df = job.catch_up(
            stream_table(
                spark,
                write_tables(tmp_path / "inbox", car_stream=messages),
                "car_stream",
            )
        )
    assert to_multiset(revenue_df.select("stays", "paid_total")) == to_multiset(
        [(2000, 4000)]
    )


def test_late_orders_join_to_payments_when_spark_spills(
    spark, tmp_path, spilling_across_hours
):
    job = money.PaymentTotals(spark, f"{tmp_path}/job")
    row = {
        "pay_time": datetime(2020, 3, 1),
        "total_amount": "1",
        "payment_type": 1,
        "court_uuid": "c",
    }
    for input_table in job.INPUTS:
        input_folder = write_tables(
            tmp_path / "inbox",
            **{input_table: [{**row, "out_trade_no": str(key)} for key in range(1000)]},
        )
        totals_df = job.catch_up(
            *(stream_table(spark, input_folder, table) for table in job.INPUTS)
        )
    assert to_multiset(totals_df.select("total_times", "total_money")) == to_multiset(
        [(1000, 1000)]
    )


def test_late_messages_are_stored_unchanged_and_excluded_from_state(
    spark, odd_tables, tmp_path
):
    job = counts.ExitWindows(spark, str(tmp_path))
    query = job.start(stream_table(spark, odd_tables, "car_stream"), interval=None)
    query.awaitTermination()
    assert 4 * query.lastProgress.stateOperators[0].numRowsTotal == sum(
        row.exits for row in job.read().collect()
    )
    late_sql = "FROM stay_messages WHERE rowkey <> '' AND courtid <> '' AND msg_time > left_at + INTERVAL 2 HOUR"
    expected = query_duckdb(
        odd_tables,
        f"FROM car_stream SEMI JOIN ({late_sql}) USING (msg_partition, msg_offset)",
    )
    assert expected and to_multiset(job.late_messages.read()) == to_multiset(expected)


def test_console_prints_ten_messages_and_resumes_after_stop(
    spark, odd_tables, tmp_path
):
    printed, stop_event = [], Event()

    def print_and_stop(text):
        printed.append(text)
        stop_event.set()

    job = console.TopicConsole(spark, str(tmp_path), emit=print_and_stop)
    job.follow(stream_table(spark, odd_tables, "car_stream"), stop=stop_event)
    assert not spark.streams.active
    assert len(printed[0].splitlines()) == 1 + 10

    consumed_df = job.catch_up(stream_table(spark, odd_tables, "car_stream"))
    assert_matches_sql(consumed_df, console.car_stream_console, odd_tables)
    assert len(printed) == 1, "the batch in hand was finished, so it is not repeated"


def test_batch_error_fails_job(spark, odd_tables, tmp_path):
    def raise_on_emit(text):
        raise OSError("console is gone")

    job = console.TopicConsole(spark, str(tmp_path), emit=raise_on_emit)
    with pytest.raises(StreamingQueryException, match="console is gone"):
        job.follow(stream_table(spark, odd_tables, "car_stream"), stop=Event())


def test_exit_filter_matches_plain_and_escaped_json_keys(spark):
    payloads = [
        '{"outtime": "a"}',
        r'{"\u006futtime": "b"}',
        '{"outtime": ""}',
        '{"intime": "outtime"}',
        "{}",
        None,
    ]
    exits_df = filter_exit_messages(
        make_source_df(
            spark, "car_stream", [{"msg_value": payload} for payload in payloads]
        )
    )
    assert to_multiset(exits_df.select("outtime")) == to_multiset([("a",), ("b",)])


def test_decoded_kafka_records_match_message_schema(spark):
    records_df = make_df(
        spark,
        "key binary, value binary, partition int, offset long",
        [(None, "粤B".encode(), 2, 7)],
    )
    messages_df = decode_kafka_records(
        records_df.withColumn("timestamp", to_timestamp(lit("2020-03-01 08:00:00")))
    )
    assert messages_df.schema.simpleString() == SCHEMAS["car_stream"].simpleString()
    assert to_multiset(messages_df) == to_multiset(
        [(7, 2, datetime(2020, 3, 1, 8), None, "粤B")]
    )


def test_read_topic_passes_options_to_kafka_reader(spark):
    records_df = make_df(
        spark,
        "key binary, value binary, partition int, offset long",
        [(b"k", b"v", 0, 1)],
    )
    captured_options = {}

    class FakeStreamReader:
        def format(self, name):
            return self.options(format=name)

        def option(self, name, value):
            return self.options(**{name: value})

        def options(self, **options):
            captured_options.update(options)
            return self

        def load(self):
            return records_df.withColumn("timestamp", lit(None).cast("timestamp"))

    session = SimpleNamespace(
        readStream=FakeStreamReader(),
        sparkContext=SimpleNamespace(defaultParallelism=12),
    )
    messages_df = read_topic(
        session,
        "broker.example:9092",
        "parking",
        starting_offsets="latest",
        failOnDataLoss="false",
    )
    assert to_multiset(messages_df) == to_multiset([(1, 0, None, "k", "v")])
    assert captured_options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "parking",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": 10_000_000,
        "minPartitions": 12,
        "failOnDataLoss": "false",
    }
