"""Tests that approximate aggregations match the exact results within their error bounds."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from courtlens.estimates.distributions import (
    approx_frequent_plates,
    approx_payment_quantiles,
)
from courtlens.estimates.head_counts import (
    approx_access_counts,
    approx_active_people,
    daily_people_sketches,
    estimate_active_people,
)
from tests.support import query_duckdb, to_multiset


@pytest.fixture(params=["odd_tables", "larger_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_counts_are_close(estimates_df, exact_rows):
    rows = estimates_df.collect()
    assert len(rows) == len(exact_rows)
    exact_counts = {row[:-1]: row[-1] for row in exact_rows}
    assert [
        row
        for row in rows
        if abs(row[-1] - exact_counts[row[:-1]]) > max(2, 0.05 * exact_counts[row[:-1]])
    ] == []


def test_approx_access_counts(spark, tables):
    query = "SELECT courtuuid, written_day, devicename, count(DISTINCT rowkey) FROM passes WHERE accepted GROUP BY ALL"
    assert_counts_are_close(
        approx_access_counts(spark, tables), query_duckdb(tables, query)
    )


def test_approx_active_people(spark, tables):
    query = """
        SELECT kind, date_trunc(kind, passed_at)::DATE AS first_day, courtuuid, count(DISTINCT userid)
        FROM (SELECT *, unnest(['week', 'month']) AS kind FROM passes)
        WHERE userid <> '' AND courtuuid <> '' AND passed_at IS NOT NULL
        GROUP BY kind, first_day, ROLLUP (courtuuid)
    """
    assert_counts_are_close(
        approx_active_people(spark, tables), query_duckdb(tables, query)
    )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    access_df = spark.range(600_000).select(
        lit("c").alias("courtuuid"),
        (col("id") % 400_000).cast("string").alias("userid"),
        when(col("id") < 300_000, "2020-03-02 08:00:00")
        .otherwise("2020-03-03 08:00:00")
        .alias("updatetime"),
    )
    sketches_df = daily_people_sketches(access_df)
    assert all(len(row.sketch) < 9000 for row in sketches_df.collect())
    assert [
        row.approx_people for row in estimate_active_people(sketches_df).collect()
    ] == pytest.approx([400_000] * 4, rel=0.04)


def test_approx_payment_quantiles(spark, tables):
    amounts_by_fee = defaultdict(list)
    for fee, amount in query_duckdb(
        tables, "SELECT fee_name, amount FROM payment_pairs WHERE amount IS NOT NULL"
    ):
        amounts_by_fee[fee].append(float(amount))
    expected = [
        (
            fee,
            percentile,
            len(values),
            sorted(values)[-(-len(values) * percentile // 100) - 1],
        )
        for fee, values in amounts_by_fee.items()
        for percentile in (5, 25, 50, 75, 95, 99)
    ]
    assert to_multiset(approx_payment_quantiles(spark, tables)) == to_multiset(expected)


def test_approx_frequent_plates(spark, tables):
    query = """
        SELECT carnum, count(*) AS n, sum(n) OVER () AS total FROM car_parking WHERE carnum <> ''
        GROUP BY carnum QUALIFY n * 1000 > total
    """
    assert to_multiset(approx_frequent_plates(spark, tables)) == to_multiset(
        query_duckdb(tables, query)
    )
