"""Row validation rules that the nightly jobs apply to the event tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from courtlens.functions.text import all_of, filled
from courtlens.loads import Load

# Columns that must be non-null and non-empty.
REQUIRED_COLUMNS = {
    "ic_card": ("cardtype", "owneruuid", "ownertypetext", "courtid", "cardstatustext"),
    "car_parking": (
        "carnum",
        "stoptime",
        "intime",
        "outtime",
        "courtid",
        "entermodetext",
        "exitmodetext",
        "carporttypetext",
        "payedmoney",
    ),
    "device_auth": ("usertype", "courtuuid"),
    "device_access": (
        "courtuuid",
        "userid",
        "usertype",
        "devicename",
        "updatetime",
        "description",
    ),
}

# Columns that hold serialised lists and must start with "[".
LIST_COLUMNS = {"device_auth": ("devicename", "credencetype")}

# The timestamp column, compared as a string, that assigns each row to a nightly load.
TIME_COLUMNS = {
    "ic_card": "updatetime",
    "car_parking": "outtime",
    "device_auth": "updatetime",
    "device_access": "updatetime",
}

EVENT_TABLES = tuple(REQUIRED_COLUMNS)


def validation_rules(table: str) -> dict[str, Column]:
    """Return a table's validation predicates by column name; a null result counts as a failure."""
    required_rules = {name: filled(name) for name in REQUIRED_COLUMNS[table]}
    return required_rules | {
        name: col(name).startswith("[") for name in LIST_COLUMNS.get(table, ())
    }


def is_valid_row(table: str) -> Column:
    """Return a predicate matching rows that pass all of a table's validation rules."""
    return all_of(validation_rules(table).values())


def filter_rows_for_load(df: DataFrame, table: str, load: Load) -> DataFrame:
    """Return the valid rows of a table that belong to a load, with their ``run_date``."""
    return load.slice_by_text(df.filter(is_valid_row(table)), TIME_COLUMNS[table])
