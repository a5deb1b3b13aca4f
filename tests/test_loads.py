"""Tests for full, daily and backfill loads into a folder target, including reruns and failures."""

from datetime import date

import pytest

from courtlens.loads import GO_LIVE_DATE, Load, LoadMode
from courtlens.plans.nightly import nightly_run, run_backfill, run_nightly
from courtlens.sinks import FolderTarget
from tests.support import to_multiset, make_source_df, write_tables

MARCH_1, MARCH_2, MARCH_3 = (date(2020, 3, day) for day in (1, 2, 3))
TABLE = "ic_card_status_result"


@pytest.fixture
def target(tmp_path):
    return FolderTarget(str(tmp_path))


def make_card_source(spark, *update_times):
    card = {
        "cardtype": "IC卡",
        "owneruuid": "p",
        "ownertypetext": "业主",
        "courtid": "c",
        "cardstatustext": "正常",
    }
    rows = [
        {**card, "rowkey": str(i), "updatetime": ts}
        for i, ts in enumerate(update_times)
    ]
    return {"ic_card": make_source_df(spark, "ic_card", rows)}


def test_run_date_determines_load_mode():
    assert Load.for_night(GO_LIVE_DATE).mode is LoadMode.FULL
    assert Load.for_night(date(2020, 2, 26)).mode is LoadMode.DAILY
    assert Load.for_night(MARCH_1, go_live=MARCH_2).mode is LoadMode.FULL


def test_daily_load_rejects_reversed_date_range():
    with pytest.raises(ValueError, match="before the first"):
        Load.daily(MARCH_2, MARCH_1)


def test_backfill_rejects_dates_covered_by_full_load(spark, odd_tables, target):
    with pytest.raises(ValueError, match="must begin after"):
        run_backfill(spark, odd_tables, target, GO_LIVE_DATE, MARCH_2)


def test_nightly_run_reports_zero_rows_for_empty_sources(spark, tmp_path):
    report_df = nightly_run(
        spark, write_tables(tmp_path), run_dates=[MARCH_2], with_device_auth=True
    )
    assert to_multiset(
        report_df.select("rows_written", "rows_after", "count_total")
    ) == to_multiset([(0, 0, None)] * 19)


def test_slice_by_text_assigns_run_dates_lexicographically(spark):
    run_dates_by_timestamp = {
        "2020-02-28 23:59:59": [],
        "2020-02-29": [MARCH_1],
        "2020-02-30 10:00:00": [MARCH_1],
        "2020-03": [MARCH_1],
        "2020-03-01": [MARCH_1, MARCH_2],
        "2020-03-01T10:00": [MARCH_2],
        "2020-03-02": [MARCH_2],
        "2020-03-02 00:00:00": [],
        None: [],
    }
    sliced_df = Load.daily(MARCH_1, MARCH_2).slice_by_text(
        make_card_source(spark, *run_dates_by_timestamp)["ic_card"], "updatetime"
    )
    expected = [
        (ts, run_date)
        for ts, run_dates in run_dates_by_timestamp.items()
        for run_date in run_dates
    ]
    assert to_multiset(sliced_df.select("updatetime", "run_date")) == to_multiset(
        expected
    )


def test_nightly_run_propagates_write_failure(spark, odd_tables, tmp_path):
    file_path = tmp_path / "file"
    file_path.write_text("")
    with pytest.raises(Exception, match="Mkdirs failed|not a directory"):
        run_nightly(spark, odd_tables, FolderTarget(str(file_path)), MARCH_2)
