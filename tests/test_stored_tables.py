"""Tests for side-output tables and the batch-partitioned tables that back merges and streams."""

import pytest

from courtlens.quality.rows import rejected_rows_quarantine
from courtlens.reports.access.traffic import device_access_detail_by_day
from courtlens.sinks import KeyedTable, TotalsTable
from courtlens.sources import SCHEMAS, read_table
from courtlens.sources.schemas import BIGINT, table_schema
from tests.support import to_multiset, make_df, write_tables


@pytest.fixture
def table(spark, tmp_path):
    return TotalsTable(spark, str(tmp_path), table_schema("key", total=BIGINT), ["key"])


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        spark,
        str(tmp_path),
        table_schema("key", total=BIGINT),
        ["key"],
        sorted_by="key",
    )


def totals(spark, totals_by_key: dict):
    return make_df(spark, "key string, total long", totals_by_key.items())


def test_compaction_preserves_totals(spark, table):
    assert table.read().isEmpty()
    for batch_id in range(18):
        table.add(
            totals(
                spark, {None: 1, f"k{batch_id % 5}": batch_id, f"once{batch_id}": 1}
            ),
            batch_id,
        )

    expected = {
        None: 18,
        **{f"k{remainder}": sum(range(remainder, 18, 5)) for remainder in range(5)},
    }
    assert to_multiset(table.read()) == to_multiset(
        [*expected.items(), *((f"once{batch_id}", 1) for batch_id in range(18))]
    )
    assert table.live_batches() == [15, 16, 17]


def test_uncommitted_batch_is_ignored_and_replay_is_idempotent(spark, table, tmp_path):
    table.add(totals(spark, {"a": 1}), 0)
    table.add(totals(spark, {"a": 10}), 1)
    (tmp_path / "batch=1" / "_SUCCESS").unlink()
    assert to_multiset(table.read()) == to_multiset([("a", 1)])

    for _ in range(2):
        table.add(totals(spark, {"a": 10}), 1)
    assert to_multiset(table.read()) == to_multiset([("a", 11)])


def test_compaction_preserves_latest_row_per_key(spark, keyed):
    for batch_id in range(18):
        keyed.upsert(
            totals(spark, {None: batch_id, f"k{batch_id % 5}": batch_id}), batch_id
        )

    assert to_multiset(keyed.read()) == to_multiset(
        {None: 17, "k0": 15, "k1": 16, "k2": 17, "k3": 13, "k4": 14}.items()
    )
    lookup_keys_df = make_df(spark, "key string", [(None,), ("k2",), ("absent",)])
    assert to_multiset(keyed.lookup(lookup_keys_df, before=17)) == to_multiset(
        [(None, 16), ("k2", 12)]
    )


def test_upsert_rejects_old_batch_id_after_checkpoint_loss(spark, keyed):
    for batch_id in range(2):
        keyed.upsert(totals(spark, {"a": batch_id}), batch_id)
    with pytest.raises(ValueError, match="another run"):
        keyed.upsert(totals(spark, {"a": 9}), 0)


def test_access_detail_is_partitioned_by_day_and_idempotent(
    spark, odd_tables, tmp_path
):
    first_run_rows = to_multiset(
        device_access_detail_by_day(spark, odd_tables, str(tmp_path))
    )
    assert (
        to_multiset(device_access_detail_by_day(spark, odd_tables, str(tmp_path)))
        == first_run_rows
    )
    partitions = {
        path.name for path in (tmp_path / "device_access_detail").glob("store_day=*")
    }
    assert (
        partitions
        == {f"store_day={row[-1]}" for row in first_run_rows}
        > {"store_day=unknown", "store_day=2020-03-01"}
    )


def test_quarantine_stores_rejected_rows_unchanged(spark, tmp_path):
    valid_row = dict.fromkeys(SCHEMAS["device_auth"].names, "[1]")
    invalid_row = {
        **valid_row,
        "usertype": "",
        "devicename": " [1]",
        "subdevicename": None,
    }
    rejected_rows_quarantine(
        spark,
        write_tables(tmp_path, device_auth=[valid_row, invalid_row, invalid_row]),
        f"{tmp_path}/out",
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/device_auth_quarantine")
    assert [row.asDict() for row in quarantine_df.collect()] == [
        {**invalid_row, "failed_columns": "devicename,usertype"}
    ] * 2


def test_quarantine_raises_on_missing_source_columns(spark, odd_tables, tmp_path):
    read_table(spark, odd_tables, "ic_card").drop("cardtype").write.parquet(
        f"{tmp_path}/ic_card.parquet"
    )
    with pytest.raises(ValueError, match="ic_card lacks the columns: cardtype"):
        rejected_rows_quarantine(spark, tmp_path)
