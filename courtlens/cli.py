"""Run the nightly load, a backfill, a single job or a stream."""

import argparse
import inspect
import logging
import os
import signal
import typing
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from threading import Event

from pyspark.sql import SparkSession

from courtlens.loads import GO_LIVE_DATE
from courtlens.plans.job import Job
from courtlens.plans.nightly import ALL_JOBS, LIVE_JOBS, run_backfill, run_nightly
from courtlens.plans.payment import job_in_database
from courtlens.registry import job_functions, stream_jobs
from courtlens.session import build_session
from courtlens.sinks import DatabaseTarget, FolderTarget, Target
from courtlens.sources import (
    SCHEMAS,
    Database,
    Partitioning,
    Source,
    read_topic,
    stream_table,
)
from courtlens.sources.database import Bound
from courtlens.sources.payments import PaymentDatabase
from courtlens.streaming.job import DEFAULT_INTERVAL


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Any failure exits the process with a non-zero status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.action(options)


def _nightly(options: argparse.Namespace) -> None:
    spark, source = _create_session_and_source(options)
    with _graceful_shutdown() as stop_event:
        run_nightly(
            spark,
            source,
            _create_target(options.target),
            options.run_date,
            options.go_live,
            with_device_auth=options.with_device_auth,
            variants=_build_job_overrides(spark, options),
            resume=options.resume,
            stop_before=lambda _: stop_event.is_set(),
        )


def _backfill(options: argparse.Namespace) -> None:
    jobs = [job for job in ALL_JOBS if job.name in options.job] or LIVE_JOBS
    spark, source = _create_session_and_source(options)
    date_args = (options.first, options.last, options.go_live)
    run_backfill(
        spark,
        source,
        _create_target(options.target),
        *date_args,
        jobs=jobs,
        variants=_build_job_overrides(spark, options),
    )


def _build_job_overrides(spark: SparkSession, options: argparse.Namespace) -> list[Job]:
    if not options.payments_in_database:
        return []
    if not options.database:
        raise SystemExit("--payments-in-database needs --database.")
    payment_db = PaymentDatabase(
        _create_database_config(options.database, "SOURCE"),
        *options.payments_in_database,
    )
    return [job_in_database(spark, payment_db)]


def _run(options: argparse.Namespace) -> None:
    job = job_functions()[options.name]
    parameters = _parse_job_parameters(job, dict(options.set))
    result_df = job(*_create_session_and_source(options), **parameters)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _stream(options: argparse.Namespace) -> None:
    job_class = stream_jobs()[options.name]
    if options.kafka and (not options.topic or job_class.INPUTS != ("car_stream",)):
        raise SystemExit(
            "--kafka needs --topic, and a job that reads the parking topic."
        )
    spark = build_session(f"courtlens {options.name}")
    if options.kafka:
        streams = [
            read_topic(
                spark,
                options.kafka,
                options.topic,
                starting_offsets=options.starting_offsets,
            )
        ]
    else:
        streams = [
            stream_table(spark, options.source, table) for table in job_class.INPUTS
        ]

    job = job_class(spark, options.target)
    if options.once:
        job.catch_up(*streams)
        return
    with _graceful_shutdown() as stop_event:
        job.follow(*streams, stop=stop_event, interval=options.interval)


@contextmanager
def _graceful_shutdown() -> Iterator[Event]:
    """Yield an event that is set on the first SIGINT or SIGTERM, so a job can stop at a safe point."""
    stop_event = Event()

    def request_stop(signum: int, _frame: object) -> None:
        stop_event.set()
        signal.signal(signum, original_handlers[signum])

    original_handlers = {
        signum: signal.signal(signum, request_stop)
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in original_handlers.items():
            signal.signal(signum, handler)


def _list(options: argparse.Namespace) -> None:
    for command, jobs in (("run", job_functions()), ("stream", stream_jobs())):
        for name, job in jobs.items():
            print(f"{command} {name}\n    {inspect.getdoc(job).splitlines()[0]}")


def _create_session_and_source(
    options: argparse.Namespace,
) -> tuple[SparkSession, Source]:
    table_mappings = options.catalog_table or options.database_table
    if (options.source and table_mappings) or not (
        options.source or table_mappings or vars(options).get("payments_in_database")
    ):
        raise SystemExit(
            "Give either --source, or --catalog-table and --database-table for each table."
        )
    if options.database_table and not options.database:
        raise SystemExit("--database-table needs --database.")
    partitioning = dict(options.split)
    if unknown_tables := sorted(
        partitioning.keys() - dict(options.database_table).keys()
    ):
        raise SystemExit(
            f"--split names {unknown_tables[0]}, which is no --database-table."
        )
    spark = build_session(hive=bool(options.catalog_table))
    if options.source:
        return spark, options.source
    database = _create_database_config(options.database, "SOURCE")
    jdbc_tables = {
        table: database.read_table(spark, name, partitioning.get(table))
        for table, name in options.database_table
    }
    return spark, {**dict(options.catalog_table), **jdbc_tables}


def _create_target(location: str) -> Target:
    return (
        DatabaseTarget(_create_database_config(location, "TARGET"))
        if location.startswith("jdbc:")
        else FolderTarget(location)
    )


def _create_database_config(url: str, role: str) -> Database:
    """Build a config with credentials from the environment, keeping them out of process listings and shell history."""
    env_vars = {
        name: f"COURTLENS_{role}_{name.upper()}" for name in ("user", "password")
    }
    return Database(
        url,
        {
            name: os.environ[env_var]
            for name, env_var in env_vars.items()
            if env_var in os.environ
        },
    )


def _parse_job_parameters(
    job: Callable, raw_params: dict[str, str]
) -> dict[str, object]:
    param_types = {
        name: parameter.annotation
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.default is not parameter.empty
    }
    if unknown_params := sorted(raw_params.keys() - param_types.keys()):
        raise SystemExit(
            f"{job.__name__} has no parameter {unknown_params[0]}; it takes: {', '.join(param_types) or 'none'}."
        )
    return {
        name: _parse_value(text, param_types[name]) for name, text in raw_params.items()
    }


def _parse_value(text: str, value_type: type) -> object:
    if typing.get_origin(value_type) is Sequence:
        return [
            _parse_value(part, *typing.get_args(value_type)) for part in text.split(",")
        ]
    parsers = {
        date: date.fromisoformat,
        int: int,
        float: float,
        bool: {"true": True, "false": False}.__getitem__,
    }
    try:
        return parsers.get(value_type, str)(text)
    except (KeyError, ValueError):
        raise SystemExit(f"{text!r} is no {value_type.__name__}.") from None


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _split(text: str) -> tuple[str, Partitioning]:
    table, spec = _assignment(text)
    try:
        column, lower, upper, num_partitions = spec.rsplit(",", 3)
        return table, Partitioning(
            column, _parse_bound(lower), _parse_bound(upper), int(num_partitions)
        )
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"expected COLUMN,LOWER,UPPER,CONNECTIONS, got {spec!r}"
        ) from None


def _parse_bound(text: str) -> Bound:
    if text.lstrip("-").isdigit():
        return int(text)
    return datetime.fromisoformat(text) if ":" in text else date.fromisoformat(text)


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {"action": "append", "default": [], "type": _assignment}
    source_parser = argparse.ArgumentParser(add_help=False)
    source_group = source_parser.add_argument_group(
        "sources", f"The source tables are: {', '.join(SCHEMAS)}."
    )
    source_group.add_argument(
        "--source", metavar="FOLDER", help="folder that holds <table>.parquet"
    )
    source_group.add_argument(
        "--catalog-table",
        metavar="TABLE=NAME",
        help="read a table from the metastore",
        **key_value_kwargs,
    )
    source_group.add_argument(
        "--database-table",
        metavar="TABLE=NAME",
        help="read a table from --database",
        **key_value_kwargs,
    )
    source_group.add_argument(
        "--database",
        metavar="JDBC_URL",
        help="with COURTLENS_SOURCE_USER and _PASSWORD",
    )
    source_group.add_argument(
        "--split",
        action="append",
        default=[],
        type=_split,
        metavar="TABLE=COLUMN,LOWER,UPPER,CONNECTIONS",
        help="read a large database table over several connections",
    )
    target_parser = argparse.ArgumentParser(add_help=False)
    target_parser.add_argument(
        "--target",
        required=True,
        help="folder, or JDBC URL with COURTLENS_TARGET_USER and _PASSWORD",
    )
    target_parser.add_argument(
        "--go-live",
        type=date.fromisoformat,
        default=GO_LIVE_DATE,
        help="last date that loads in full",
    )
    target_parser.add_argument(
        "--payments-in-database",
        nargs=2,
        metavar=("RECORDS", "ORDERS"),
        help="let --database pair and total these two tables, and fetch only the totals",
    )

    parser = argparse.ArgumentParser(prog="courtlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    nightly_parser = subparsers.add_parser(
        "nightly",
        parents=[source_parser, target_parser],
        help="load the result tables for one night",
    )
    nightly_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    nightly_parser.add_argument(
        "--with-device-auth",
        action="store_true",
        help="also run the device-authorisation job",
    )
    nightly_parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the tables that already hold this night",
    )
    nightly_parser.set_defaults(action=_nightly)

    backfill_parser = subparsers.add_parser(
        "backfill",
        parents=[source_parser, target_parser],
        help="load a range of nights in one pass",
    )
    backfill_parser.add_argument(
        "--first", type=date.fromisoformat, required=True, help="first run date"
    )
    backfill_parser.add_argument(
        "--last", type=date.fromisoformat, required=True, help="last run date"
    )
    backfill_parser.add_argument(
        "--job", action="append", default=[], choices=[job.name for job in ALL_JOBS]
    )
    backfill_parser.set_defaults(action=_backfill)

    run_parser = subparsers.add_parser(
        "run", parents=[source_parser], help="run one job or report"
    )
    run_parser.add_argument(
        "name", choices=job_functions(), metavar="NAME", help="see the list command"
    )
    run_parser.add_argument(
        "--set",
        metavar="PARAMETER=VALUE",
        help="lists are separated by commas",
        **key_value_kwargs,
    )
    run_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="new folder for the result; default: show its first rows",
    )
    run_parser.set_defaults(action=_run)

    stream_parser = subparsers.add_parser(
        "stream", help="run a streaming job until it is interrupted"
    )
    stream_parser.add_argument(
        "name", choices=stream_jobs(), metavar="NAME", help="see the list command"
    )
    stream_source_group = stream_parser.add_mutually_exclusive_group(required=True)
    stream_source_group.add_argument(
        "--source",
        metavar="FOLDER",
        help="folder in which files of <table>.parquet arrive",
    )
    stream_source_group.add_argument(
        "--kafka", metavar="SERVERS", help="brokers that hold --topic"
    )
    stream_parser.add_argument("--topic", help="name of the parking topic")
    stream_parser.add_argument(
        "--starting-offsets",
        default="earliest",
        help="where a first start begins in the topic",
    )
    stream_parser.add_argument(
        "--target",
        metavar="FOLDER",
        required=True,
        help="folder for the job's tables and progress",
    )
    stream_parser.add_argument(
        "--interval",
        default=DEFAULT_INTERVAL,
        help="time between batches; default: %(default)s",
    )
    stream_parser.add_argument(
        "--once", action="store_true", help="stop after what has arrived so far"
    )
    stream_parser.set_defaults(action=_stream)

    subparsers.add_parser("list", help="list all jobs").set_defaults(action=_list)
    return parser
