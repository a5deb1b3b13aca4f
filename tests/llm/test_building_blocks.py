"""Tests for the expressions and skew-handling helpers shared by the operators."""

from collections import Counter
from itertools import accumulate

from pyspark.sql.functions import col, count, spark_partition_id, when

from courtlens.llm import skew
from courtlens.llm.corpus import join_documents, row_key
from courtlens.llm.expressions import prefix_scan, words
from courtlens.storage import snapshot
from tests.llm.support import BLANK_TEXTS, split_words, make_documents_df
from tests.support import to_multiset, make_df, physical_plan, settings

MULTI_TASK_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_words_splits_only_on_ascii_whitespace(spark):
    texts = [*BLANK_TEXTS, " a\u00a0b\u3000c\x1cd\x85e  😀\n"]
    assert [
        row[0]
        for row in make_documents_df(spark, enumerate(texts))
        .select(words(col("text")))
        .collect()
    ] == [split_words(text) for text in texts]


def test_prefix_scan_returns_cumulative_sums_for_varying_lengths(spark):
    arrays = [list(range(1, length + 1)) for length in range(19)]
    sums = make_df(spark, "numbers array<int>", [(array,) for array in arrays]).select(
        prefix_scan(col("numbers"))
    )
    assert [row[0] for row in sums.collect()] == [
        list(accumulate(array)) for array in arrays
    ]


def test_prefix_sum_continues_across_partitions_of_hot_key(spark):
    rows = [
        (("hot", None, f"g{position % 7}")[position % 3], position, position % 5)
        for position in range(600)
    ]
    expected, running_totals = [], Counter()
    for group, position, amount in rows:
        expected.append((group, position, amount, running_totals[group]))
        running_totals[group] += amount
    with settings(spark, MULTI_TASK_SETTINGS):
        input_df = make_df(spark, "name string, place int, amount int", rows)
        totals = skew.with_exclusive_prefix_sum(
            input_df, "before", col("amount"), ["place"], within=["name"]
        )
        actual = totals.withColumn("task", spark_partition_id()).collect()
    assert to_multiset(row[:4] for row in actual) == to_multiset(expected)
    assert len({row.task for row in actual if row.name == "hot"}) > 1


def test_skew_join_keeps_hot_key_spread_across_partitions(spark):
    df = spark.range(30_000, numPartitions=8).select(
        when(col("id") % 3 > 0, col("id")).otherwise(0).alias("k")
    )
    with settings(spark, MULTI_TASK_SETTINGS):
        joined = skew.skew_join(
            df, snapshot(df.groupBy("k").agg(count("*").alias("n_rows"))), "k"
        )
        actual = joined.select("n_rows", spark_partition_id()).collect()
    assert Counter(size for size, _ in actual) == {10_000: 10_000, 1: 20_000}
    assert max(Counter(partition_id for _, partition_id in actual).values()) < 4000


def test_join_documents_shuffles_each_side_once(spark):
    documents = make_documents_df(spark, [(1, "a"), (2, "b")])
    decisions = snapshot(documents.select(row_key().alias("key")))
    with settings(spark, MULTI_TASK_SETTINGS):
        assert (
            physical_plan(join_documents(documents, decisions)).count(
                "hashpartitioning("
            )
            == 2
        )
