"""Row-level audits of the source tables: rejected rows, duplicate keys and unknown courts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from courtlens.concurrency import map_concurrently
from courtlens.functions.text import loose_id, join_matching_names
from courtlens.operators.frames import union_by_name
from courtlens.operators.repeats import filter_duplicate_candidates
from courtlens.records.acceptance import EVENT_TABLES, validation_rules
from courtlens.sinks.parquet import overwrite_and_read_table
from courtlens.sources import Source, check_columns, read_table
from courtlens.storage import new_temp_path

# The court ID column in each table.
COURT_COLUMNS = {
    "ic_card": "courtid",
    "car_parking": "courtid",
    "device_auth": "courtuuid",
    "device_access": "courtuuid",
    "payment_order": "court_uuid",
}

ACCEPTED = "none"


def rejected_rows_quarantine(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the rows rejected by the event jobs, with their ``failed_columns``, to ``<table>_quarantine``.

    Returns row counts per table and combination of failed columns, using ``none`` for accepted rows.
    """
    for table in EVENT_TABLES:
        check_columns(spark, source, table)
    root = target or new_temp_path(spark, "quarantine")

    def quarantine_and_count(table: str) -> DataFrame:
        df = read_table(spark, source, table)
        quarantine = overwrite_and_read_table(
            find_rejected_rows(df, table), f"{root}/{table}_quarantine"
        )
        rejected = _to_count_rows(quarantine, table, col("failed_columns"), 1)
        # Count accepted rows as total minus rejected to avoid reading any source column again.
        accepted = [
            _to_count_rows(df, table, lit(ACCEPTED), 1),
            _to_count_rows(quarantine, table, lit(ACCEPTED), -1),
        ]
        return union_by_name([rejected, *accepted])

    weighted_dfs = map_concurrently(
        spark, quarantine_and_count, EVENT_TABLES, at_once=len(EVENT_TABLES)
    )
    counts = (
        union_by_name(weighted_dfs)
        .groupBy("source_table", "failed_columns")
        .agg(F.sum("weight").alias("row_count"))
    )
    return counts.filter(col("row_count") > 0)


def find_rejected_rows(df: DataFrame, table: str) -> DataFrame:
    """Return the rows that fail the table's validation rules, unchanged apart from an added ``failed_columns``."""
    failures = {
        name: ~coalesce(rule, lit(False))
        for name, rule in validation_rules(table).items()
    }
    return df.withColumn("failed_columns", join_matching_names(failures)).filter(
        col("failed_columns") != ""
    )


def repeated_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report every duplicate ``rowkey`` in each event table and the columns in which its rows differ."""

    def audit_table(table: str) -> DataFrame:
        return find_duplicate_keys(read_table(spark, source, table), "rowkey").select(
            lit(table).alias("source_table"), "*"
        )

    return union_by_name(
        map_concurrently(spark, audit_table, EVENT_TABLES, at_once=len(EVENT_TABLES))
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key with its ``row_count``, ``distinct_rows`` and ``differing_columns``."""
    # Wrap values in a struct so that min and max compare nulls instead of skipping them.
    differs = {
        name: F.min(struct(name)) != F.max(struct(name))
        for name in df.columns
        if name != key
    }
    versions = (
        filter_duplicate_candidates(df, [key])
        .groupBy(*df.columns)
        .agg(count("*").alias("copies"))
    )
    key_stats = versions.groupBy(key).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("distinct_rows"),
        join_matching_names(differs).alias("differing_columns"),
    )
    return key_stats.filter(col("row_count") > 1)


def unknown_court_references(spark: SparkSession, source: Source) -> DataFrame:
    """Report court IDs missing from the court table, suggesting a match where only case or padding differs."""
    references = union_by_name(
        read_table(spark, source, table).select(
            lit(table).alias("source_table"), col(column).alias("uuid")
        )
        for table, column in COURT_COLUMNS.items()
    )
    courts = read_table(spark, source, "base_court").select("uuid").distinct()
    suggestions = courts.groupBy(loose_id("uuid").alias("loose")).agg(
        F.min("uuid").alias("suggested_uuid")
    )
    return (
        references.groupBy("source_table", "uuid")
        .agg(count("*").alias("row_count"))
        .join(courts, "uuid", "left_anti")
        .join(suggestions, loose_id("uuid") == col("loose"), "left")
        .select(
            "source_table",
            col("uuid").alias("court_value"),
            "row_count",
            "suggested_uuid",
        )
    )


def _to_count_rows(
    df: DataFrame, table: str, failed_columns: Column, weight: int
) -> DataFrame:
    return df.select(
        lit(table).alias("source_table"),
        failed_columns.alias("failed_columns"),
        lit(weight).alias("weight"),
    )
