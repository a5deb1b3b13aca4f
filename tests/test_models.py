"""Tests that models score the expected rows, beat naive baselines on held-out data, and have no target leakage."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, when

from courtlens.models.parking import parking_duration_model, parking_underpayment_model
from courtlens.models.people import (
    access_routine_clusters,
    access_unusual_people,
    access_usertype_model,
    build_behaviour_features,
)
from courtlens.models.traffic import court_traffic_forecast
from courtlens.sources import read_table
from tests.support import query_duckdb, to_multiset, make_source_df

STAY_DURATIONS_SQL = """
    SELECT rowkey, date_diff('second', min(entered_at), max(left_at)) / 60 FROM stays WHERE left_at > entered_at
    GROUP BY rowkey
"""


@pytest.fixture(params=["odd_tables", "sample_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def is_realistic(tables, sample_tables):
    """Return whether the sample tables are in use. The edge-case tables are random and have no learnable signal."""
    return tables == sample_tables


def test_parking_duration_model(spark, tables, is_realistic):
    rows = parking_duration_model(spark, tables).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        query_duckdb(
            tables, f"{STAY_DURATIONS_SQL} HAVING min(entered_at) >= DATE '2020-03-02'"
        )
    )
    actual, predicted = np.log1p([row[1:] for row in rows]).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    if is_realistic:
        median = np.median(
            [
                minutes
                for _, minutes in query_duckdb(
                    tables,
                    f"{STAY_DURATIONS_SQL} HAVING max(left_at) < DATE '2020-03-02'",
                )
            ]
        )
        assert (
            np.abs(actual - predicted).mean()
            <= 0.75 * np.abs(actual - np.log1p(median)).mean()
        )


def test_parking_underpayment_model(spark, tables, is_realistic):
    rows = parking_underpayment_model(spark, tables).collect()
    expected_sql = """
        SELECT rowkey, min(paid) < max(due) FROM stays WHERE left_at IS NOT NULL AND due > 0 AND paid IS NOT NULL
        GROUP BY rowkey HAVING min(left_at) >= DATE '2020-03-02'
    """
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        query_duckdb(tables, expected_sql)
    )
    underpaid = np.array([row.underpaid for row in rows])
    risk = np.array([row.risk_score for row in rows])
    assert ((risk >= 0) & (risk <= 1)).all()
    if is_realistic:
        roc_auc = (np.sign(risk[underpaid, None] - risk[~underpaid]).mean() + 1) / 2
        assert roc_auc >= 0.7
        assert risk.mean() == pytest.approx(underpaid.mean(), abs=0.06)


def test_underpayment_model_has_no_target_leakage(spark, sample_tables):
    parking_df = (
        read_table(spark, sample_tables, "car_parking")
        .dropDuplicates(["rowkey"])
        .cache()
    )
    is_holdout = col("outtime") >= "2020-03-02"
    scores = []
    for paid in ("0", "999"):
        source = {
            "car_parking": parking_df.withColumn(
                "payedmoney", when(is_holdout, paid).otherwise(col("payedmoney"))
            )
        }
        scores.append(
            {
                row.rowkey: row.risk_score
                for row in parking_underpayment_model(spark, source).collect()
            }
        )
    assert scores[0] == pytest.approx(scores[1], abs=1e-4)


def test_access_usertype_model(spark, tables, is_realistic):
    rows = access_usertype_model(spark, tables).collect()
    expected_sql = """
        SELECT userid, first(code ORDER BY code IS NULL, records DESC, code) AS actual
        FROM (
            SELECT userid, CASE WHEN usertype GLOB '[1-7]' THEN usertype::INTEGER END AS code,
                count(DISTINCT rowkey) AS records
            FROM device_access WHERE userid <> '' GROUP BY ALL
        )
        GROUP BY userid HAVING userid GLOB '*[0-3]' OR actual IS NULL
    """
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        query_duckdb(tables, expected_sql)
    )
    assert {row.predicted_type for row in rows} <= set(range(1, 8))
    if is_realistic:
        actual, predicted = np.array([row[1:] for row in rows if row.actual_type]).T
        assert (actual == predicted).mean() >= np.bincount(actual).max() / len(
            actual
        ) + 0.2


def test_usertype_model_has_no_target_leakage(spark, sample_tables):
    access_df = read_table(spark, sample_tables, "device_access")
    corrupted_label = when(col("userid").rlike("[0-3]$"), "5").otherwise(
        col("usertype")
    )
    rows = access_usertype_model(
        spark, {"device_access": access_df.withColumn("usertype", corrupted_label)}
    ).collect()
    assert np.mean([row.predicted_type == 5 for row in rows]) < 0.15


def test_active_days_feature_does_not_saturate(spark):
    access_events = [
        {
            "userid": str(active_days),
            "updatetime": str(datetime(2019, 1, 1) + timedelta(days=i % active_days)),
        }
        for active_days in (100, 300)
        for i in range(300)
    ]
    feature_rows = build_behaviour_features(
        make_source_df(spark, "device_access", access_events)
    ).collect()
    assert {row.userid: row.features[1] for row in feature_rows} == pytest.approx(
        {"100": 100, "300": 300}, rel=0.15
    )


def test_access_routine_clusters(spark, tables, is_realistic):
    band_shares_sql = ", ".join(
        f"avg((hour(passed_at) BETWEEN {start_hour} AND {end_hour})::INTEGER)"
        for start_hour, end_hour in [
            (0, 7),
            (8, 9),
            (10, 11),
            (12, 13),
            (14, 17),
            (18, 21),
            (22, 23),
        ]
    )
    people = query_duckdb(
        tables,
        f"""
        SELECT userid, count(*) AS n, [{band_shares_sql}]
        FROM (SELECT DISTINCT userid, passed_at FROM passes WHERE userid <> '' AND passed_at IS NOT NULL)
        GROUP BY userid HAVING n >= 20
        """,
    )
    rows = sorted(access_routine_clusters(spark, tables).collect())
    assert [row[:2] for row in rows] == [person[:2] for person in sorted(people)]

    profiles = np.array([person[2] for person in sorted(people)])
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.9
    if is_realistic:
        assert ((profiles - centroids[segments]) ** 2).sum() <= 0.5 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()


@pytest.mark.parametrize("tables", ["odd_tables", "larger_tables"], indirect=True)
def test_court_traffic_forecast(spark, tables, larger_tables):
    rows = court_traffic_forecast(spark, tables).collect()
    expected_sql = """
        SELECT courtuuid, wanted, count(DISTINCT rowkey) FILTER (WHERE passed_at::DATE = wanted),
            count(DISTINCT rowkey) FILTER (WHERE passed_at::DATE = wanted - 7)
        FROM (SELECT *, DATE '2020-03-09' + unnest(range(7))::INTEGER AS wanted FROM passes WHERE courtuuid <> '')
        GROUP BY courtuuid, wanted HAVING min(passed_at) < DATE '2020-03-09'
    """
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        query_duckdb(tables, expected_sql)
    )
    actual, last_week, forecast = np.array([row[2:] for row in rows]).T
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    if tables == larger_tables:
        assert np.abs(actual - forecast).sum() < 0.9 * np.abs(actual - last_week).sum()


def test_forecast_beats_seasonal_naive_with_three_weeks_of_history(
    spark, larger_tables
):
    recent_df = read_table(spark, larger_tables, "device_access").filter(
        col("updatetime") >= "2020-02-17"
    )
    rows = court_traffic_forecast(spark, {"device_access": recent_df}).collect()
    actual, last_week, forecast = np.array([row[2:] for row in rows]).T
    assert np.abs(actual - forecast).sum() < np.abs(actual - last_week).sum()


def test_forecast_handles_varying_history_lengths_and_outlier_timestamps(spark):
    rng, forecast_start, access_events = (
        np.random.default_rng(1),
        datetime(2020, 3, 9),
        [],
    )
    history_lengths = (2, 21, 49, 140)
    for history_days in history_lengths:
        for court in range(8):
            days = [
                forecast_start + timedelta(days=offset)
                for offset in range(-history_days, 7)
            ]
            timestamps = [datetime(2000, 1, 1)] * (court % 2) + [
                day for day in days for _ in range(rng.poisson(30))
            ]
            access_events += [(f"{history_days} {court}", str(ts)) for ts in timestamps]
    access_events += [
        ("0 opened yesterday", "2020-03-08 10:00:00"),
        ("0 long gone", "0001-01-01 10:00:00"),
    ]
    rows = (
        {"rowkey": str(key), "courtuuid": court, "updatetime": ts}
        for key, (court, ts) in enumerate(access_events)
    )
    result = court_traffic_forecast(
        spark, {"device_access": make_source_df(spark, "device_access", rows)}
    ).collect()

    assert (
        len(result) == 7 * 34
        and np.isfinite([row.forecast_passes for row in result]).all()
    )
    for history_days in history_lengths:
        actual, last_week, forecast = np.array(
            [row[2:] for row in result if row[0].startswith(f"{history_days} ")]
        ).T
        assert np.abs(actual - forecast).sum() < np.abs(actual - last_week).sum()
        assert forecast.mean() == pytest.approx(30, rel=0.1)


def test_forecast_has_no_target_leakage(spark, sample_tables):
    history_df = read_table(spark, sample_tables, "device_access").filter(
        col("updatetime") < "2020-03-09"
    )
    with_holdout_df, without_holdout_df = (
        court_traffic_forecast(spark, source)
        for source in (sample_tables, {"device_access": history_df})
    )
    assert to_multiset(with_holdout_df.drop("actual_passes")) == to_multiset(
        without_holdout_df.drop("actual_passes")
    )


def test_injected_anomalies_score_highest_with_expected_reasons(spark, sample_tables):
    def make_owner_events(user_id, hours, num_courts, devices):
        return [
            {
                "rowkey": f"{user_id}{i}",
                "userid": user_id,
                "usertype": "1",
                "courtuuid": f"court{i % num_courts}",
                "devicename": devices[i % len(devices)],
                "updatetime": str(
                    datetime(2020, 2, 1, hours[i % len(hours)]) + timedelta(days=i)
                ),
            }
            for i in range(40)
        ]

    home_devices = ["1栋1单元门禁", "1栋电梯"]
    anomalous_events = [
        *make_owner_events("night owl", [2, 3], 1, home_devices),
        *make_owner_events("roamer", [7, 18], 8, home_devices),
        *make_owner_events("back door", [7, 18], 1, ["配电房"]),
    ]
    access_df = read_table(spark, sample_tables, "device_access").union(
        make_source_df(spark, "device_access", anomalous_events)
    )
    scores_df = access_unusual_people(spark, {"device_access": access_df}).filter(
        col("declared_type") == 1
    )
    top_anomalies = (
        scores_df.orderBy(desc("unusual_score")).select("userid", "main_reason").take(3)
    )
    assert dict(top_anomalies) == {
        "night owl": "hours",
        "roamer": "courts",
        "back door": "doors",
    }


def test_each_user_has_one_finite_anomaly_score(spark, tables):
    rows = access_unusual_people(spark, tables).collect()
    valid_filter = "trim(userid) <> '' AND courtuuid <> '' AND devicename <> '' AND passed_at IS NOT NULL"
    assert to_multiset(row[:1] for row in rows) == to_multiset(
        query_duckdb(tables, f"SELECT DISTINCT userid FROM passes WHERE {valid_filter}")
    )
    assert len(rows) > 30
    assert np.isfinite([row[3:7] for row in rows]).all()
