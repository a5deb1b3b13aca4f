"""Organisation hierarchy reports. The source data can contain orphaned units and cycles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    count,
    get,
    lit,
    nullif,
    when,
)

from courtlens.functions.money import sum_amounts
from courtlens.functions.text import filled
from courtlens.operators.frames import join_summary
from courtlens.operators.hierarchy import find_ancestors, find_root_paths
from courtlens.records.dimensions import get_latest_versions, is_active_unit
from courtlens.records.payments import (
    aggregate_orders,
    join_records_to_orders,
    read_payments,
    aggregate_records,
)
from courtlens.sources import Source, read_table
from courtlens.storage import checkpoint


def org_hierarchy_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Return each active unit with its top-level ancestor, depth and path.

    The status is ``rooted`` if the ancestor chain ends at a unit without a parent, ``orphan`` if it ends at
    a unit whose parent is missing or inactive, and ``loop`` if it contains a cycle.
    """
    path = col("path")
    status = (
        when(path.isNull(), "loop")
        .when(col("top_parent").isNull(), "rooted")
        .otherwise("orphan")
    )
    return find_root_paths(
        _build_unit_edges(read_table(spark, source, "erp_org"))
    ).select(
        col("node").alias("uuid"),
        status.alias("status"),
        get(path, 0).alias("top_uuid"),
        (array_size(path) - 1).alias("depth"),
        array_join(path, "/").alias("uuid_path"),
    )


def org_subtree_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up unit counts, court counts and payments over each active unit's subtree, counting each court once."""
    units = checkpoint(
        _build_unit_edges(read_table(spark, source, "erp_org"), "court_uuid")
    )
    unit_courts = units.select(
        "node", nullif("court_uuid", lit("")).alias("court_uuid")
    )
    subtrees = (
        find_ancestors(units)
        .join(unit_courts, "node")
        .groupBy("ancestor", "court_uuid")
        .agg(count("*").alias("units"))
    )

    records, orders = read_payments(spark, source)
    court_totals = (
        join_records_to_orders(
            aggregate_records(records),
            aggregate_orders(orders.filter(filled("court_uuid")), "court_uuid"),
        )
        .groupBy("court_uuid")
        .agg(F.sum("payments").alias("payments"), F.sum("money").alias("money"))
    )
    return (
        join_summary(subtrees, court_totals, "court_uuid", "left")
        .groupBy(col("ancestor").alias("uuid"))
        .agg(
            F.sum("units").alias("units"),
            count("court_uuid").alias("courts"),
            coalesce(F.sum("payments"), lit(0)).alias("payments"),
            sum_amounts("money").alias("total_money"),
        )
    )


def _build_unit_edges(units: DataFrame, *extra_cols: str) -> DataFrame:
    latest_units = get_latest_versions(
        units.filter(is_active_unit()), "parent_uuid", *extra_cols
    )
    return latest_units.select(
        col("uuid").alias("node"),
        nullif("parent_uuid", lit("")).alias("parent"),
        *extra_cols
    )
