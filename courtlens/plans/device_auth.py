"""Optional device authorisation job: grant counts per court by user type, devices and credentials."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from courtlens.functions.labels import user_type
from courtlens.loads import GO_LIVE_DATE, Load
from courtlens.plans.job import (
    DEFAULT_RUN_DATE,
    Job,
    count_records,
    build_count_schema,
    union_result_tables,
)
from courtlens.records.acceptance import filter_rows_for_load
from courtlens.sources import Source

TABLES = {
    "device_auth_usertype_result": build_count_schema(
        "usertype", "courtuuid", "credencetype"
    ),
    "device_auth_devicetype_result": build_count_schema("devicename", "courtuuid"),
    "device_auth_credencetype_result": build_count_schema("credencetype", "courtuuid"),
}


def grant_results(load: Load, grants: DataFrame) -> dict[str, DataFrame]:
    """Count the grants saved in the load period. List-valued columns are grouped as strings, not exploded."""
    period_grants = filter_rows_for_load(grants, "device_auth", load)
    return count_records(
        period_grants.withColumn("usertype", user_type("usertype")), TABLES
    )


JOB = Job("device_auth", ["device_auth"], TABLES, grant_results)


def device_auth_job_full(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the three grant tables and return their rows."""
    return _combine_results(
        JOB.run_and_read(spark, source, Load.full(GO_LIVE_DATE), target)
    )


def device_auth_job_daily(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Incrementally load the previous day's grants into the three grant tables and return the new rows."""
    return _combine_results(
        JOB.run_and_read(spark, source, Load.daily(run_date), target)
    )


def _combine_results(tables: dict[str, DataFrame]) -> DataFrame:
    return union_result_tables(
        tables, ["courtuuid", "usertype", "devicename", "credencetype", "countnum"]
    )
