"""Tests against hand-calculated results, including boundary cases. All data is synthetic."""

import json
from datetime import date, datetime, timedelta

import pytest

from courtlens.loads import Load
from courtlens.plans.car_parking import car_parking_job_full
from courtlens.plans.device_access import device_access_job_full
from courtlens.plans.device_auth import device_auth_job_full
from courtlens.plans.dimensions import base_court_job_full, erp_org_job_full
from courtlens.quality.staleness import nightly_stale_nights
from courtlens.quality.timeliness import car_topic_delays, nightly_slice_audit
from courtlens.reports.access.sessions import access_sessions
from courtlens.reports.access.traffic import access_traffic_anomalies
from courtlens.reports.parking.fees import parking_debt_recovery
from courtlens.reports.parking.occupancy import parking_peak_occupancy
from courtlens.reports.parking.plates import plate_overlapping_stays
from courtlens.reports.payments.refunds import payment_refund_rates
from courtlens.sources import read_table
from tests.support import to_multiset, write_tables

CARD = {
    "rowkey": "k",
    "cardtype": "IC",
    "owneruuid": "p",
    "ownertypetext": "业主",
    "courtid": "c",
    "cardstatustext": "正常",
}
ACCESS_EVENT = {
    "rowkey": "k",
    "courtuuid": "c",
    "userid": "p",
    "usertype": "1",
    "devicename": "gate",
    "updatetime": "2020-03-01 08:00:00",
    "description": "card",
}
STAY = {
    "rowkey": "k",
    "carnum": "粤BD12345",
    "stoptime": "2小时",
    "intime": "2020-03-01 08:00:00",
    "outtime": "2020-03-01 10:00:00",
    "courtid": "c",
    "entermodetext": "刷卡",
    "exitmodetext": "扫码",
    "carporttypetext": "临时车",
    "consumemoney": "10",
    "payedmoney": "4",
}
PAYMENT_RECORD = {
    "out_trade_no": "t",
    "pay_time": datetime(2020, 3, 1, 8),
    "total_amount": "10",
}
ORDER = {"out_trade_no": "t", "payment_type": 4, "court_uuid": "c"}


def make_row_variants(base_row, *overrides):
    return [{**base_row, **override} for override in overrides]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: to_multiset(
        job(spark, write_tables(tmp_path, **tables))
    )


def test_duplicate_stay_is_counted_once_but_both_payments_are_summed(run):
    stays = make_row_variants(
        STAY, {}, {"consumemoney": "免费"}, {"rowkey": "inside", "outtime": None}
    )
    expected_labels = {
        "stoptime": "2-4小时",
        "intime": "08-10点",
        "exitmode": "扫码",
        "parkingtype": "临时车",
    }
    assert run(car_parking_job_full, car_parking=stays) == to_multiset(
        [
            *(
                (f"car_parking_{name}_result", "c", label, *[None] * 3, 1, None, None)
                for name, label in expected_labels.items()
            ),
            (
                "car_parking_pay_result",
                "c",
                None,
                "2020-03-01",
                None,
                None,
                None,
                8.0,
                10.0,
            ),
            (
                "car_parking_energy_result",
                "c",
                "新能源",
                "2020-03-01",
                "粤BD12345",
                "纯电动",
                1,
                None,
                None,
            ),
        ]
    )


def test_grants_require_list_fields_and_preserve_them_as_strings(run):
    grant = {
        "rowkey": "k",
        "usertype": "2.7",
        "courtuuid": "c",
        "devicename": '["a"',
        "credencetype": "[2]",
    }
    grants = make_row_variants(
        grant,
        {},
        {"rowkey": "j", "usertype": " 2"},
        {"rowkey": "i", "credencetype": " [2]"},
    )
    assert run(device_auth_job_full, device_auth=grants) == to_multiset(
        [
            ("device_auth_usertype_result", "c", "家属", None, "[2]", 1),
            ("device_auth_usertype_result", "c", None, None, "[2]", 1),
            ("device_auth_devicetype_result", "c", None, '["a"', None, 2),
            ("device_auth_credencetype_result", "c", None, None, "[2]", 2),
        ]
    )


def test_access_events_are_counted_by_user_type_device_and_access_method(run):
    events = make_row_variants(
        ACCESS_EVENT,
        {},
        {},
        {"rowkey": "j", "usertype": "9"},
        {"rowkey": "i", "userid": None},
    )
    counts = [
        ("usertype", "业主", 1),
        ("usertype", "其他", 1),
        ("devicetype", "gate", 2),
        ("updatetime", "gate", 2),
    ]
    expected = [
        (f"device_access_{name}_result", "c", "2020-03-01", *rest)
        for name, *rest in counts
    ]
    expected.append(("device_access_description_result", "c", "2020-03-01", "card", 2))
    assert run(device_access_job_full, device_access=events) == to_multiset(expected)


def test_dimension_jobs_map_provinces_and_org_types_to_names(run):
    courts = make_row_variants(
        {"uuid": "c"},
        {"province": "深圳", "update_time": datetime(2020, 3, 1, 23, 59)},
        {"province": "\t"},
    )
    assert run(base_court_job_full, base_court=courts) == to_multiset(
        [
            ("c", None, "广东省", None, None, "2020-03-01"),
            ("c", None, "其他", None, None, None),
        ]
    )
    org_units = make_row_variants(
        {"uuid": "u", "delete_flag": 1},
        {"org_type": "3"},
        {"org_type": "03"},
        {"delete_flag": 0},
    )
    assert run(erp_org_job_full, erp_org=org_units) == to_multiset(
        ("u", *[None] * 5, name, None) for name in ("项目", "其他")
    )


def test_gap_of_exactly_30_minutes_continues_session_across_midnight(run):
    times = ["2020-03-01 23:45:00", "2020-03-02 00:15:00", "2020-03-02 00:45:01"]
    events = make_row_variants(
        ACCESS_EVENT,
        *(
            {"updatetime": time, "devicename": name}
            for time, name in zip(times, "abc", strict=True)
        ),
    )
    assert run(access_sessions, device_access=events) == to_multiset(
        [
            ("p", "c", times[0], times[1], "a", "b", 2, 2),
            ("p", "c", times[2], times[2], "c", "c", 1, 1),
        ]
    )


def test_exactly_three_standard_deviations_is_not_an_anomaly(run):
    events = [
        {
            **ACCESS_EVENT,
            "courtuuid": court,
            "rowkey": str(key),
            "updatetime": str(datetime(2020, 3, 1) + timedelta(days=day)),
        }
        for court, last_day_count in (("on the line", 5), ("beyond", 6))
        for day, count in enumerate([1, 3] * 7 + [last_day_count])
        for key in range(count)
    ]
    last_day_anomalies = [
        row
        for row in run(access_traffic_anomalies, device_access=events)
        if row[1] == date(2020, 3, 15)
    ]
    assert last_day_anomalies == [("beyond", date(2020, 3, 15), 6, 2.0, 1.0, 4.0)]


def test_adjacent_stays_do_not_overlap(run):
    later = {"intime": "2020-03-01 10:00:00", "outtime": "2020-03-01 11:00:00"}
    earlier = {"intime": "2020-03-01 07:00:00", "outtime": "2020-03-01 08:00:01"}
    stays = make_row_variants(
        STAY,
        {},
        {**later, "courtid": "d"},
        {**earlier, "courtid": "e"},
        {**later, "carnum": "无牌车"},
    )
    assert run(plate_overlapping_stays, car_parking=stays) == to_multiset(
        [("粤BD12345", "c", "k", "e", "k", STAY["intime"], 1)]
    )
    assert ("c", date(2020, 3, 1), 0, 1, STAY["intime"]) in run(parking_peak_occupancy)


def test_slice_audit_matches_rows_selected_by_daily_loads(spark, tmp_path, run):
    outcomes = {
        None: "never",
        "": "never",
        " ": "never",
        " 2020-03-01 08:00:00": "never",
        "n/a": "never",
    }
    outcomes |= {
        "2020-03-01": "twice",
        "2020-03-01T08": "once",
        "2020-02-30 08": "astray",
        "2020/03/01": "astray",
    }
    audit = run(
        nightly_slice_audit,
        ic_card=make_row_variants(CARD, *({"updatetime": time} for time in outcomes)),
    )
    digit_mask = str.maketrans("012345678", "9" * 9)
    assert audit == to_multiset(
        ("ic_card", time and time.translate(digit_mask), outcome, 1)
        for time, outcome in outcomes.items()
    )

    daily_load = Load.daily(date(2020, 1, 1), date(2021, 2, 1))
    load_counts = to_multiset(
        daily_load.slice_by_text(
            read_table(spark, tmp_path, "ic_card"), "updatetime"
        ).select("updatetime")
    )
    expected_counts = {"never": 0, "once": 1, "astray": 1, "twice": 2}
    assert {time: load_counts[(time,)] for time in outcomes} == {
        time: expected_counts[outcome] for time, outcome in outcomes.items()
    }


def test_topic_delay_uses_only_first_message_per_exit(run):
    messages = [
        {
            "msg_time": datetime(2020, 3, 1, 10, 0, second),
            "msg_value": json.dumps({**STAY, "rowkey": key}),
        }
        for key, second in (("a", 7), ("a", 50), ("b", 7))
    ]
    ((court, exit_count, *delay_seconds),) = run(car_topic_delays, car_stream=messages)
    assert (court, exit_count, delay_seconds) == ("c", 2, [7] * 4)


def test_debt_recovery_is_capped_at_amount_due(run):
    stays = make_row_variants(
        STAY,
        {},
        {"payedmoney": "12"},
        {"rowkey": "j", "payedmoney": "0"},
        {"rowkey": "j", "payedmoney": "2"},
    )
    stays += make_row_variants(STAY, {"rowkey": "paid up", "payedmoney": "10"})
    assert run(parking_debt_recovery, car_parking=stays) == to_multiset(
        [("c", 2, 1, 16, 8, 0.5)]
    )


def test_refund_rates_use_deduplicated_payments(run):
    records = make_row_variants(
        PAYMENT_RECORD,
        {},
        {},
        {"total_amount": "-4"},
        {"out_trade_no": "u", "total_amount": "-1"},
    )
    orders = make_row_variants(ORDER, {}, {"payment_type": 6}, {"out_trade_no": "u"})
    expected = [("c", "临时停车", 2, 2, 1, 10, 5, 0.5)]
    assert run(
        payment_refund_rates, payment_record=records, payment_order=orders
    ) == to_multiset(expected)


def test_nightly_run_is_stale_only_if_late_rows_change_results(run):
    cutoff = datetime(2020, 3, 2, 2)
    on_time = {"arrival_time": cutoff - timedelta(microseconds=1)}
    late = {"arrival_time": cutoff}
    late_zero_fee = {**late, "consumemoney": "0"}
    stale_results = run(
        nightly_stale_nights,
        device_access_arrivals=make_row_variants(ACCESS_EVENT, on_time, late),
        ic_card_arrivals=make_row_variants(
            {**CARD, "updatetime": "2020-03-01 08:00:00"},
            on_time,
            {**late, "cardstatustext": "挂失"},
        ),
        car_parking_arrivals=[
            *make_row_variants(STAY, on_time, {**late_zero_fee, "payedmoney": "0.004"}),
            *make_row_variants(
                {**STAY, "courtid": "d"},
                on_time,
                {**late_zero_fee, "payedmoney": "0.005"},
            ),
        ],
        payment_record_arrivals=make_row_variants(PAYMENT_RECORD, on_time),
        payment_order_arrivals=make_row_variants(ORDER, late),
    )
    assert stale_results == to_multiset(
        [
            ("2020-03-02", "ic_card_status_result", 1, 2, 0, 1),
            ("2020-03-02", "car_parking_pay_result", 2, 2, 1, 1),
            ("2020-03-02", "payment_times_result", 0, 1, 0, 1),
            ("2020-03-02", "payment_money_result", 0, 1, 0, 1),
        ]
    )
