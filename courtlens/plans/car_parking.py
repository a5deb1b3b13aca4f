"""Parking job: stay durations, entry hours, exit modes, car types, revenue and new-energy plates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType

from courtlens.functions.labels import written_day
from courtlens.functions.money import lenient_amount
from courtlens.loads import GO_LIVE_DATE, Load
from courtlens.plans.job import (
    DEFAULT_RUN_DATE,
    Job,
    count_records,
    build_count_schema,
    union_result_tables,
)
from courtlens.records.acceptance import filter_rows_for_load
from courtlens.records.parking import stay_labels
from courtlens.sources import Source, table_schema

# In these tables, outtime holds the exit date.
TABLES = {
    "car_parking_stoptime_result": build_count_schema("stoptimelevel", "courtid"),
    "car_parking_intime_result": build_count_schema("intimelevel", "courtid"),
    "car_parking_exitmode_result": build_count_schema("exitmodetext", "courtid"),
    "car_parking_parkingtype_result": build_count_schema("carporttypetext", "courtid"),
    "car_parking_pay_result": table_schema(
        "outtime",
        "courtid",
        payedmoney_total=DoubleType(),
        consumemoney_total=DoubleType(),
    ),
    "car_parking_energy_result": build_count_schema(
        "outtime", "courtid", "carnum", "car_energy", "car_sub_energy"
    ),
}


def parking_results(load: Load, parking: DataFrame) -> dict[str, DataFrame]:
    """Aggregate the stays that ended in the load period. Amounts are summed without deduplication."""
    stays = filter_rows_for_load(parking, "car_parking", load).withColumns(
        {
            **stay_labels(),
            "outtime": written_day("outtime"),
            "paid": lenient_amount("payedmoney"),
            "due": lenient_amount("consumemoney"),
        }
    )
    revenue_measures = {
        "payedmoney_total": F.sum("paid").cast("double"),
        "consumemoney_total": F.sum("due").cast("double"),
    }
    return count_records(stays, TABLES, "paid", "due", **revenue_measures)


JOB = Job("car_parking", ["car_parking"], TABLES, parking_results)


def car_parking_job_full(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the six parking tables and return their rows."""
    return _combine_results(
        JOB.run_and_read(spark, source, Load.full(GO_LIVE_DATE), target)
    )


def car_parking_job_daily(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Incrementally load the previous day's exits into the six parking tables and return the new rows."""
    return _combine_results(
        JOB.run_and_read(spark, source, Load.daily(run_date), target)
    )


def car_parking_backfill(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first: date = date(2020, 2, 26),
    last: date = date(2020, 3, 16),
) -> DataFrame:
    """Backfill a range of run dates in one pass, as if the job had run on each, and return the loaded rows."""
    results = _combine_results(
        JOB.run_and_read(spark, source, Load.daily(first, last), target), "run_date"
    )
    return results.select(
        col("run_date").cast("string"), *results.drop("run_date").columns
    )


def _combine_results(tables: dict[str, DataFrame], *extra_columns: str) -> DataFrame:
    label_columns = (
        "stoptimelevel",
        "intimelevel",
        "exitmodetext",
        "carporttypetext",
        "car_energy",
    )
    column_renames = {
        **dict.fromkeys(label_columns, "label"),
        "car_sub_energy": "sublabel",
        "outtime": "out_day",
    }
    measure_columns = ("countnum", "payedmoney_total", "consumemoney_total")
    return union_result_tables(
        tables,
        [
            "courtid",
            "label",
            "out_day",
            "carnum",
            "sublabel",
            *measure_columns,
            *extra_columns,
        ],
        column_renames,
    )
