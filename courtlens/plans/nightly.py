"""Nightly orchestration: run all jobs in order with the same run date."""

import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    sequence,
    when,
)

from courtlens.loads import GO_LIVE_DATE, Load
from courtlens.operators.frames import union_by_name
from courtlens.plans import (
    car_parking,
    device_access,
    device_auth,
    dimensions,
    ic_card,
    payment,
)
from courtlens.plans.job import DEFAULT_RUN_DATE, Job, RunStopped
from courtlens.sinks import FolderTarget, Target
from courtlens.sources import Source
from courtlens.storage import checkpoint, new_temp_path

log = logging.getLogger(__name__)

ALL_JOBS = (
    ic_card.JOB,
    car_parking.JOB,
    device_auth.JOB,
    device_access.JOB,
    payment.JOB,
    dimensions.COURT_JOB,
    dimensions.UNIT_JOB,
)
LIVE_JOBS = tuple(job for job in ALL_JOBS if job is not device_auth.JOB)

# Result columns that hold source record counts and amounts collected, respectively.
_COUNT_COLUMNS = ("countnum", "total_times")
_MONEY_COLUMNS = ("payedmoney_total", "total_money")


def run_nightly(
    spark: SparkSession,
    source: Source,
    target: Target,
    run_date: date,
    go_live: date = GO_LIVE_DATE,
    *,
    with_device_auth: bool = False,
    variants: Sequence[Job] = (),
    resume: bool = False,
    stop_before: Callable[[str], bool] | None = None,
) -> Load:
    """Run every job: a full load on or before ``go_live``, and an incremental load of the previous day after it.

    The first job failure aborts the run and its error propagates. A failed run can be restarted, with
    ``resume`` to skip the tables it already wrote. See :meth:`Job.run` for ``stop_before``.
    Jobs in ``variants`` override the jobs with the same name.
    """
    load = Load.for_night(run_date, go_live)
    for job in _apply_job_overrides(_select_jobs(with_device_auth), variants):
        job.run(spark, source, target, load, resume=resume, stop_before=stop_before)
    return load


def run_backfill(
    spark: SparkSession,
    source: Source,
    target: Target,
    first: date,
    last: date,
    go_live: date = GO_LIVE_DATE,
    *,
    jobs: Sequence[Job] = LIVE_JOBS,
    variants: Sequence[Job] = (),
) -> None:
    """Backfill the daily loads for run dates ``first`` to ``last``, inclusive, in a single pass."""
    if first <= go_live:
        raise ValueError(
            f"The full load covers the nights up to {go_live}; a backfill must begin after that."
        )
    for job in _apply_job_overrides(jobs, variants):
        job.run(spark, source, target, Load.daily(first, last))


def nightly_run(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_dates: Sequence[date] = (GO_LIVE_DATE, GO_LIVE_DATE + timedelta(days=1)),
    go_live: date = GO_LIVE_DATE,
    with_device_auth: bool = False,
) -> DataFrame:
    """Run the jobs for each date in order, and report each table's written and total row counts after each run."""
    folder_target = FolderTarget(target or new_temp_path(spark, "nightly"))
    reports = []
    for run_date in run_dates:
        load = run_nightly(
            spark,
            source,
            folder_target,
            run_date,
            go_live,
            with_device_auth=with_device_auth,
        )
        is_current_run = col("run_date") == run_date
        report = (
            _read_result_metrics(spark, folder_target, _select_jobs(with_device_auth))
            .groupBy(
                lit(str(run_date)).alias("night"),
                "result_table",
                lit(load.mode.value).alias("load_mode"),
            )
            .agg(
                count_if(is_current_run).alias("rows_written"),
                count("run_date").alias("rows_after"),
                F.sum(when(is_current_run, col("records"))).alias("count_total"),
            )
        )
        reports.append(checkpoint(report.withColumnRenamed("night", "run_date")))
    return union_by_name(reports)


def nightly_backfill(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first: date = date(2020, 2, 26),
    last: date = date(2020, 3, 16),
    go_live: date = GO_LIVE_DATE,
) -> DataFrame:
    """Backfill a date range, and report row counts, source record counts and amounts per run date and table."""
    folder_target = FolderTarget(target or new_temp_path(spark, "backfill"))
    run_backfill(spark, source, folder_target, first, last, go_live)
    # Expand each table's placeholder row (null run_date) to every date, so dates with no rows are still reported.
    report_dates = when(isnull("run_date"), sequence(lit(first), lit(last))).otherwise(
        array("run_date")
    )
    return (
        _read_result_metrics(spark, folder_target, LIVE_JOBS)
        .withColumn("night", explode(report_dates))
        .filter(col("night").between(first, last))
        .groupBy(col("night").cast("string"), "result_table")
        .agg(
            count("run_date").alias("stored_rows"),
            F.sum("records").alias("count_total"),
            F.sum("money").alias("money_total"),
        )
        .withColumnRenamed("night", "run_date")
    )


def nightly_run_restart(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    stop_at: str = "car_parking_parkingtype_result",
) -> DataFrame:
    """Simulate an interrupted run and its restart in a temporary folder, and report each table's final counts.

    The run for the day before ``run_date`` completes normally. The run for ``run_date`` is then stopped
    before writing the table ``stop_at``, and resumed.
    """
    folder_target = FolderTarget(new_temp_path(spark, "restart"))
    previous_run_date = run_date - timedelta(days=1)
    run_nightly(spark, source, folder_target, previous_run_date)
    try:
        run_nightly(
            spark,
            source,
            folder_target,
            run_date,
            stop_before=lambda table: table == stop_at,
        )
    except RunStopped as exc:
        log.warning("Run failed and is started again: %s", exc)
        run_nightly(spark, source, folder_target, run_date, resume=True)
    return (
        _read_result_metrics(spark, folder_target, LIVE_JOBS)
        .groupBy("result_table")
        .agg(
            count_if(col("run_date") == previous_run_date).alias("earlier_rows"),
            count_if(col("run_date") == run_date).alias("restarted_rows"),
            F.sum("records").alias("count_total"),
        )
    )


def _select_jobs(with_device_auth: bool) -> Sequence[Job]:
    return ALL_JOBS if with_device_auth else LIVE_JOBS


def _apply_job_overrides(jobs: Sequence[Job], variants: Sequence[Job]) -> list[Job]:
    overrides_by_name = {job.name: job for job in variants}
    return [overrides_by_name.get(job.name, job) for job in jobs]


def _read_result_metrics(
    spark: SparkSession, folder_target: FolderTarget, jobs: Sequence[Job]
) -> DataFrame:
    """Read the table name, run date, record count and amount of every stored row.

    Each table also gets a placeholder row with a null run date, so that empty tables are still reported.
    """
    schemas = {table: schema for job in jobs for table, schema in job.tables.items()}
    table_metrics = (
        folder_target.read(spark, table, schema).select(
            lit(table).alias("result_table"),
            "run_date",
            *(
                col(name).alias("records")
                for name in _COUNT_COLUMNS
                if name in schema.names
            ),
            *(
                col(name).cast("double").alias("money")
                for name in _MONEY_COLUMNS
                if name in schema.names
            ),
        )
        for table, schema in schemas.items()
    )
    placeholder_rows = spark.range(1, numPartitions=1).select(
        explode(lit(list(schemas))).alias("result_table")
    )
    return union_by_name([*table_metrics, placeholder_rows])
