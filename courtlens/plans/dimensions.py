"""Court and organisation dimension jobs, which load every version of each row.

For tables with one current row per id, see :mod:`courtlens.merges.dimensions`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from courtlens.loads import GO_LIVE_DATE, Load
from courtlens.plans.job import DEFAULT_RUN_DATE, Job
from courtlens.records.dimensions import (
    format_courts_for_dashboard,
    format_units_for_dashboard,
)
from courtlens.sources import Source, table_schema
from courtlens.storage import checkpoint

COURT_SCHEMA = table_schema(
    "uuid", "name", "province", "city", "district", "update_time"
)
UNIT_SCHEMA = table_schema(
    "uuid",
    "name",
    "parent_uuid",
    "description",
    "court_uuid",
    "court_name",
    "org_type",
    "update_time",
)


def court_results(load: Load, courts: DataFrame) -> dict[str, DataFrame]:
    """Return the court rows updated in the load period."""
    return {
        "base_court": checkpoint(
            format_courts_for_dashboard(load.slice_by_timestamp(courts, "update_time"))
        )
    }


def unit_results(load: Load, units: DataFrame) -> dict[str, DataFrame]:
    """Return the active organisation unit rows updated in the load period."""
    return {
        "erp_org": checkpoint(
            format_units_for_dashboard(load.slice_by_timestamp(units, "update_time"))
        )
    }


COURT_JOB = Job(
    "base_court", ["base_court"], {"base_court": COURT_SCHEMA}, court_results
)
UNIT_JOB = Job("erp_org", ["erp_org"], {"erp_org": UNIT_SCHEMA}, unit_results)


def base_court_job_full(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the court table and return its rows."""
    return _run_and_read_table(
        COURT_JOB, spark, source, Load.full(GO_LIVE_DATE), target
    )


def base_court_job_daily(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Incrementally load the courts updated on the previous day and return the new rows."""
    return _run_and_read_table(COURT_JOB, spark, source, Load.daily(run_date), target)


def erp_org_job_full(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the organisation table and return its rows."""
    return _run_and_read_table(UNIT_JOB, spark, source, Load.full(GO_LIVE_DATE), target)


def erp_org_job_daily(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Incrementally load the units updated on the previous day and return the new rows."""
    return _run_and_read_table(UNIT_JOB, spark, source, Load.daily(run_date), target)


def _run_and_read_table(
    job: Job, spark: SparkSession, source: Source, load: Load, target: str | None
) -> DataFrame:
    return job.run_and_read(spark, source, load, target)[job.name].select(
        *job.tables[job.name].names
    )
