"""Tests that nightly jobs count distinct records per group without retaining every key. All data is synthetic."""

import random
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from courtlens.plans.job import count_records, build_count_schema
from courtlens.sources.schemas import BIGINT, table_schema
from tests.support import to_multiset, make_df, settings

RUN_DATE = date(2020, 3, 2)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_counts_are_exact_with_duplicates_versions_and_null_keys(
    spark, broadcast_limit
):
    rng = random.Random(7)
    labels = ["x", "y", None]
    rows = [
        (
            str(rng.randrange(300)),
            rng.choice(labels),
            rng.choice(labels),
            rng.randrange(9),
        )
        for _ in range(400)
    ]
    rows += [("pile", "x", "y", 1)] * 12_000 + [
        ("pile", "y", "y", 1),
        (None, "keyless", "x", 5),
    ]
    keys_by_a = defaultdict(set)
    keys_by_b = defaultdict(set)
    sums = defaultdict(int)
    for rowkey, a, b, value in rows:
        keys_by_a[a].add(rowkey)
        keys_by_b[b].add(rowkey)
        sums[a] += value

    records_df = make_df(
        spark, "rowkey string, a string, b string, value int", rows
    ).withColumn("run_date", lit(RUN_DATE))
    schemas = {
        "by_a": build_count_schema("a"),
        "by_b": build_count_schema("b"),
        "sums": table_schema("a", total=BIGINT),
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        tables = count_records(records_df, schemas, "value", total=F.sum("value"))
    for table, groups in {"by_a": keys_by_a, "by_b": keys_by_b}.items():
        assert to_multiset(tables[table]) == to_multiset(
            (label, len(keys - {None}), RUN_DATE) for label, keys in groups.items()
        )
    assert to_multiset(tables["sums"]) == to_multiset(
        (label, total, RUN_DATE) for label, total in sums.items()
    )
