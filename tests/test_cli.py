"""Test the command-line interface."""

import signal
from datetime import date

import pytest

from courtlens.cli import main
from courtlens.streaming.stays import CarsInside, stream_cars_inside
from tests.support import assert_matches_sql


def test_nightly_runs_full_load_on_go_live_date(spark, odd_tables, tmp_path):
    main(
        f"nightly --source {odd_tables} --target {tmp_path} --run-date 2020-03-02 --go-live 2020-03-02".split()
    )
    assert (
        len(list(tmp_path.glob("*/version=1/load_mode=full/run_date=2020-03-02"))) == 16
    )


def test_run_passes_typed_parameters(spark, odd_tables, tmp_path):
    main(
        f"run parking_top_debtors --source {odd_tables} --set per_court=2 --output {tmp_path}/out".split()
    )
    assert {
        row.debtor_rank for row in spark.read.parquet(f"{tmp_path}/out").collect()
    } == {1, 2}


def test_stream_once(spark, odd_tables, tmp_path):
    main(f"stream CarsInside --source {odd_tables} --target {tmp_path} --once".split())
    assert_matches_sql(
        CarsInside(spark, str(tmp_path)).read(), stream_cars_inside, odd_tables
    )


def test_list_prints_job_descriptions(capsys):
    main(["list"])
    output = capsys.readouterr().out
    assert "run access_sessions\n    One row per trip" in output
    assert "stream TopicConsole\n" in output


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("run access_sessions", "Give either --source"),
        ("run access_sessions --source x --set pause=1", "it takes: max_pause"),
        (
            "run access_sessions --database-table device_access=passes",
            "needs --database",
        ),
        (
            "run access_sessions --source x --split device_access=id,1,9,2",
            "is no --database-table",
        ),
        (
            "run nightly_run --source x --set with_device_auth=maybe",
            "'maybe' is no bool",
        ),
        (
            "stream PaymentTotals --kafka broker.example:9092 --topic t --target x",
            "reads the parking topic",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(command, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main(command.split())
