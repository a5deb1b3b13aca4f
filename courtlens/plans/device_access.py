"""Door access job: daily access event counts per court by user type, device and opening method."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from courtlens.functions.labels import user_type, written_day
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

# Dashboards expect the per-device counts under two table names. Counts by time of day are a separate report.
TABLES = {
    "device_access_usertype_result": build_count_schema(
        "usertype", "updatetimeday", "courtuuid"
    ),
    "device_access_devicetype_result": build_count_schema(
        "devicename", "updatetimeday", "courtuuid"
    ),
    "device_access_description_result": build_count_schema(
        "description", "updatetimeday", "courtuuid"
    ),
    "device_access_updatetime_result": build_count_schema(
        "devicename", "updatetimeday", "courtuuid"
    ),
}


def access_results(load: Load, access: DataFrame) -> dict[str, DataFrame]:
    """Count the access events in the load period."""
    events = filter_rows_for_load(access, "device_access", load)
    labelled_events = events.withColumns(
        {"usertype": user_type("usertype"), "updatetimeday": written_day("updatetime")}
    )
    return count_records(labelled_events, TABLES)


JOB = Job("device_access", ["device_access"], TABLES, access_results)


def device_access_job_full(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the four access tables and return their rows."""
    return _combine_results(
        JOB.run_and_read(spark, source, Load.full(GO_LIVE_DATE), target)
    )


def device_access_job_daily(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Incrementally load the previous day's events into the four access tables and return the new rows."""
    return _combine_results(
        JOB.run_and_read(spark, source, Load.daily(run_date), target)
    )


def _combine_results(tables: dict[str, DataFrame]) -> DataFrame:
    column_renames = dict.fromkeys(("usertype", "devicename", "description"), "label")
    return union_result_tables(
        tables, ["courtuuid", "updatetimeday", "label", "countnum"], column_renames
    )
