"""Court and organisation unit dimensions, whose source tables hold multiple versions per ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from courtlens.functions import labels
from courtlens.functions.times import format_date
from courtlens.operators.frames import join_summary
from courtlens.operators.latest import get_latest_rows


def is_active_unit() -> Column:
    """Return a predicate matching active units. Despite the column's name, a ``delete_flag`` of 1 means active."""
    return col("delete_flag") == 1


def get_latest_versions(df: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from the latest version of each ``uuid``, breaking ties by those columns in order."""
    return get_latest_rows(df, ["uuid"], ["update_time", *columns]).drop("update_time")


def join_court_columns(
    df: DataFrame, join_key: str, courts: DataFrame, *columns: str
) -> DataFrame:
    """Left join columns from the latest version of each row's court; they are null for unknown courts."""
    return join_summary(
        df,
        get_latest_versions(courts, *columns).withColumnRenamed("uuid", join_key),
        join_key,
        "left",
    )


def format_courts_for_dashboard(courts: DataFrame) -> DataFrame:
    """Standardise province names and format ``update_time`` as a date for dashboards."""
    return courts.withColumns(
        {
            "province": labels.standard_province("province"),
            "update_time": format_date("update_time"),
        }
    )


def format_units_for_dashboard(units: DataFrame) -> DataFrame:
    """Keep active units, label their types and format ``update_time`` as a date for dashboards."""
    active_units = units.filter(is_active_unit()).drop("delete_flag")
    return active_units.withColumns(
        {
            "org_type": labels.unit_type("org_type"),
            "update_time": format_date("update_time"),
        }
    )
