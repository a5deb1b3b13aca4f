"""Tests that merges are idempotent and independent of the order of changes."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from courtlens.merges.dimensions import (
    CourtDimension,
    UnitDimension,
    base_court_upsert,
    erp_org_merge,
)
from courtlens.merges.takings import DailyRevenue, car_pay_late_merge
from tests.odd_rows import generate_edge_case_tables
from tests.support import assert_matches_sql, to_multiset, data_files, make_source_df


@pytest.mark.parametrize(
    ("dimension_class", "table", "job"),
    [
        (CourtDimension, "base_court", base_court_upsert),
        (UnitDimension, "erp_org", erp_org_merge),
    ],
)
def test_dimension_merge_is_idempotent_and_order_independent(
    spark, odd_tables, tmp_path, dimension_class, table, job
):
    rows = generate_edge_case_tables()[table]
    for batch_index in (2, 0, 1, 0):
        dimension_class(spark, str(tmp_path)).merge(
            make_source_df(spark, table, rows[batch_index::3])
        )
    assert_matches_sql(dimension_class(spark, str(tmp_path)).read(), job, odd_tables)


def test_stale_update_does_not_restore_deleted_unit(spark, tmp_path):
    dimension = UnitDimension(spark, str(tmp_path))
    for day, delete_flag, is_active in (
        (2, 1, True),
        (3, 0, False),
        (1, 1, False),
        (4, 1, True),
    ):
        change = {
            "uuid": "u",
            "update_time": datetime(2020, 3, day),
            "delete_flag": delete_flag,
        }
        dimension.merge(make_source_df(spark, "erp_org", [change]))
        assert dimension.read().count() == is_active


def test_revenue_merge_is_idempotent_and_order_independent(spark, odd_tables, tmp_path):
    rows_by_table = generate_edge_case_tables()
    revenue = DailyRevenue(spark, str(tmp_path))
    revenue.start(make_source_df(spark, "car_parking", rows_by_table["car_parking"]))
    for batch_index in (1, 0, 1):
        revenue.merge(
            make_source_df(
                spark, "car_stream", rows_by_table["car_stream"][batch_index::2]
            )
        )
    assert_matches_sql(revenue.read(), car_pay_late_merge, odd_tables)


def test_merge_reads_and_rewrites_only_affected_partitions(spark, tmp_path):
    def make_stay(rowkey, day, paid):
        return {
            "rowkey": rowkey,
            "courtid": "c",
            "outtime": f"2020-03-0{day} 10:00:00",
            "payedmoney": paid,
        }

    revenue = DailyRevenue(spark, str(tmp_path))
    revenue.start(
        make_source_df(
            spark,
            "car_parking",
            [make_stay("kept", 1, "3"), make_stay("moved", 2, "5")],
        )
    )
    unaffected_files = data_files(tmp_path / "takings" / "out_day=2020-03-01")
    # Deliberately corrupt this bookings partition so that the merge fails if it reads it.
    (unaffected_bookings_file,) = data_files(
        tmp_path / "bookings" / "out_day=2020-03-01"
    )
    unaffected_bookings_file.write_text("no longer Parquet")

    message_metadata = {
        "msg_offset": 1,
        "msg_partition": 0,
        "msg_time": datetime(2020, 3, 4),
    }
    correction_df = make_source_df(
        spark,
        "car_stream",
        [{**message_metadata, "msg_value": json.dumps(make_stay("moved", 3, "8"))}],
    )
    revenue.merge(correction_df)
    assert to_multiset(revenue.read()) == to_multiset(
        [("c", date(2020, 3, 1), 1, Decimal(3)), ("c", date(2020, 3, 3), 1, Decimal(8))]
    )
    files_after_merge = data_files(tmp_path / "takings")
    assert unaffected_files and unaffected_files < files_after_merge

    revenue.merge(correction_df)
    assert data_files(tmp_path / "takings") == files_after_merge
