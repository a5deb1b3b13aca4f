"""Court and organisation dimension tables with one current row per ID (SCD Type 1)."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import BooleanType, StructType

from courtlens.functions.times import start_of_day
from courtlens.loads import GO_LIVE_DATE
from courtlens.records.dimensions import (
    is_active_unit,
    format_courts_for_dashboard,
    format_units_for_dashboard,
)
from courtlens.sinks import KeyedTable
from courtlens.sources import SCHEMAS, Source, read_table, table_schema
from courtlens.storage import new_temp_path


class CourtDimension:
    """Dimension table holding the latest version of each court, stored under a base path."""

    # Keep the latest update_time; the other columns are only tie-breakers.
    ORDER = ("update_time", "name", "province", "city", "district")

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.table = KeyedTable(
            spark, f"{base_path}/current_courts", SCHEMAS["base_court"], ["uuid"]
        )

    def merge(self, changes: DataFrame) -> None:
        """Upsert ``base_court`` rows. The merge is idempotent and order-independent."""
        _upsert_latest(self.table, changes, self.ORDER)

    def read(self) -> DataFrame:
        """Return the courts with standardised province names."""
        return format_courts_for_dashboard(self.table.read())


class UnitDimension:
    """Dimension table holding the latest version of each active organisation unit, stored under a base path.

    Deactivated units are soft-deleted so that an older change cannot reactivate them.
    """

    ORDER = (
        "update_time",
        "active",
        "name",
        "parent_uuid",
        "description",
        "court_uuid",
        "court_name",
        "org_type",
    )

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        schema = StructType([*SCHEMAS["erp_org"], *table_schema(active=BooleanType())])
        self.table = KeyedTable(spark, f"{base_path}/current_units", schema, ["uuid"])

    def merge(self, changes: DataFrame) -> None:
        """Upsert ``erp_org`` rows. The merge is idempotent and order-independent."""
        _upsert_latest(
            self.table,
            changes.withColumn("active", coalesce(is_active_unit(), lit(False))),
            self.ORDER,
        )

    def read(self) -> DataFrame:
        """Return the active units with their type labels."""
        return format_units_for_dashboard(self.table.read().drop("active"))


def base_court_upsert(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    changes_from: date = GO_LIVE_DATE,
) -> DataFrame:
    """Initialize the court dimension from rows updated before ``changes_from``, upsert later rows, and return it."""
    dimension = CourtDimension(spark, target or new_temp_path(spark, "courts"))
    return _initialize_and_merge(
        dimension, read_table(spark, source, "base_court"), changes_from
    )


def erp_org_merge(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    changes_from: date = GO_LIVE_DATE,
) -> DataFrame:
    """Initialize the unit dimension from rows updated before ``changes_from``, upsert later rows, and return it."""
    dimension = UnitDimension(spark, target or new_temp_path(spark, "units"))
    return _initialize_and_merge(
        dimension, read_table(spark, source, "erp_org"), changes_from
    )


def _initialize_and_merge(
    dimension: CourtDimension | UnitDimension, df: DataFrame, changes_from: date
) -> DataFrame:
    is_change = col("update_time") >= start_of_day(changes_from)
    dimension.merge(df.filter(col("update_time").isNull() | ~is_change))
    dimension.merge(df.filter(is_change))
    return dimension.read()


def _upsert_latest(
    table: KeyedTable, changes: DataFrame, order_by: Sequence[str]
) -> None:
    """Upsert the latest row per key. Labels are applied on read because later tie-breaks need the raw values."""
    batch_id = table.next_batch()
    table.upsert(table.newer(changes, order_by, before=batch_id), batch_id)
