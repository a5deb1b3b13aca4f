"""Detection of nightly partitions made stale by late-arriving source rows."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    forall,
    least,
    lit,
    struct,
    to_json,
    when,
    zip_with,
)
from pyspark.sql.types import DoubleType, StructType

from courtlens.loads import Load
from courtlens.operators.frames import union_by_name
from courtlens.plans.job import Job
from courtlens.plans.nightly import ALL_JOBS, LIVE_JOBS
from courtlens.sinks import FolderTarget
from courtlens.sources import Source
from courtlens.sources.schemas import ARRIVAL_TABLES
from courtlens.storage import new_temp_path

_AMOUNT_TOLERANCE = 0.005

# The five event jobs, configured to read the sources that record each row's arrival time.
_ARRIVAL_JOBS = tuple(
    replace(job, sources=[ARRIVAL_TABLES[table] for table in job.sources])
    for job in ALL_JOBS
    if set(job.sources) <= ARRIVAL_TABLES.keys()
)


def nightly_stale_nights(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first: date = date(2020, 2, 26),
    last: date = date(2020, 3, 16),
    cutoff_hour: float = 2.0,
) -> DataFrame:
    """Replay each nightly load as of ``cutoff_hour`` on its run date and report the partitions that are now stale."""
    folder = FolderTarget(target or new_temp_path(spark, "as-it-stood"))
    for job in _ARRIVAL_JOBS:
        job.run(
            spark, source, folder, Load.daily(first, last, timedelta(hours=cutoff_hour))
        )
    return find_stale_partitions(spark, source, folder, first, last, _ARRIVAL_JOBS)


def find_stale_partitions(
    spark: SparkSession,
    source: Source,
    target: FolderTarget,
    first: date,
    last: date,
    jobs: Sequence[Job] = LIVE_JOBS,
) -> DataFrame:
    """Return the run dates and tables whose stored rows differ from results recomputed from the sources.

    Equal rows are matched one to one. ``outdated_rows`` counts unmatched stored rows and ``missing_rows``
    counts unmatched current rows, so a changed total counts in both. Stored data is not modified;
    backfill the listed run dates to repair it.
    """
    load, comparison_dfs = Load.daily(first, last), []
    load_filter = (col("load_mode") == load.mode.value) & col("run_date").between(
        first, last
    )
    for job in jobs:
        for table, current in job.results(spark, source, load).items():
            stored = target.read(spark, table, job.tables[table]).filter(load_filter)
            combined = union_by_name(
                [
                    stored.withColumn("is_stored", lit(True)),
                    current.withColumn("is_stored", lit(False)),
                ]
            )
            comparison_dfs.append(
                combined.select(
                    "run_date",
                    "is_stored",
                    *_comparison_columns(table, job.tables[table])
                )
            )

    is_stored = col("is_stored")
    stored = count_if(is_stored)
    current = count_if(~is_stored)
    # Tables with floating-point totals have one row per key, so each side has at most one totals array.
    stored_totals, current_totals = (
        F.max(when(side, col("totals"))) for side in (is_stored, ~is_stored)
    )
    matched_count = when(
        forall(
            zip_with(stored_totals, current_totals, _amounts_match),
            lambda is_match: is_match,
        ),
        least(stored, current),
    )
    return (
        union_by_name(comparison_dfs)
        .groupBy("run_date", "result_table", "exact")
        .agg(
            stored.alias("stored"),
            current.alias("current"),
            matched_count.otherwise(0).alias("paired"),
        )
        .groupBy(col("run_date").cast("string"), "result_table")
        .agg(
            F.sum("stored").alias("stored_rows"),
            F.sum("current").alias("current_rows"),
            F.sum(col("stored") - col("paired")).alias("outdated_rows"),
            F.sum(col("current") - col("paired")).alias("missing_rows"),
        )
        .filter(col("outdated_rows") + col("missing_rows") > 0)
    )


def _comparison_columns(table: str, schema: StructType) -> list[Column]:
    """Project any result table onto a common schema so that all tables are compared in a single shuffle."""
    double_columns = [field.name for field in schema if field.dataType == DoubleType()]
    exact_match_key = to_json(
        struct(*(name for name in schema.names if name not in double_columns))
    )
    totals = array(*double_columns).cast("array<double>")
    return [
        lit(table).alias("result_table"),
        exact_match_key.alias("exact"),
        totals.alias("totals"),
    ]


def _amounts_match(then: Column, now: Column) -> Column:
    # Round first so that floating-point error cannot hide a difference of exactly half a cent.
    return then.eqNullSafe(now) | (F.round(F.abs(then - now), 7) < _AMOUNT_TOLERANCE)
