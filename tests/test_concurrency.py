"""Test concurrent execution of Spark actions."""

from threading import Barrier

import pytest

from courtlens.concurrency import map_concurrently


def test_actions_run_concurrently_preserve_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(3, timeout=30)

    def count_rows(size):
        barrier.wait()
        return spark.range(size).count(), sc.getLocalProperty("spark.scheduler.pool")

    sc.setLocalProperty("spark.scheduler.pool", "nightly")
    try:
        assert map_concurrently(spark, count_rows, [5, 1, 3], at_once=3) == [
            (5, "nightly"),
            (1, "nightly"),
            (3, "nightly"),
        ]
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)


def test_exception_propagates_after_running_actions_finish(spark):
    results, barrier = [], Barrier(2, timeout=30)

    def run_action(name):
        barrier.wait()
        if name == "broken":
            raise OSError("cannot write")
        results.append(spark.range(3).count())

    with pytest.raises(OSError, match="cannot write"):
        map_concurrently(spark, run_action, ["broken", "sound"], at_once=2)
    assert results == [3]
