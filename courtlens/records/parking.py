"""Parsing of parking stays from table rows or topic messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length

from courtlens.functions import labels
from courtlens.functions.json_text import parse_json_object
from courtlens.functions.text import filled
from courtlens.functions.times import to_moment
from courtlens.functions.vocabulary import STANDARD_PLATE_LENGTH
from courtlens.operators.frames import parse_and_drop_nulls, with_parsed_columns
from courtlens.sources import SCHEMAS

# Sort key that orders a stay's messages from earliest to latest.
MESSAGE_ORDER = ("msg_time", "msg_partition", "msg_offset")


def has_valid_plate() -> Column:
    """Return a predicate that excludes the short placeholders gates write when they cannot read a plate."""
    return length("carnum") >= STANDARD_PLATE_LENGTH


def parse_stay_timestamps(parking: DataFrame) -> DataFrame:
    """Parse entry and exit times into ``start`` and ``end``, keeping rows where both are valid and ``end > start``."""
    parsed = parse_and_drop_nulls(
        parking, start=to_moment("intime"), end=to_moment("outtime")
    )
    return parsed.filter(col("end") > col("start"))


def stay_labels() -> dict[str, Column]:
    """Return the expressions that categorise a stay for reporting, keyed by column name."""
    return {
        "car_energy": labels.energy_class("carnum"),
        "car_sub_energy": labels.drive_class("carnum"),
        "stoptimelevel": labels.stay_band("stoptime"),
        "intimelevel": labels.entry_hour_band("intime"),
    }


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each payload into a ``stay`` struct with the parking table's schema; null if not a JSON object."""
    return with_parsed_columns(
        messages, stay=parse_json_object("msg_value", SCHEMAS["car_parking"])
    )


def stay_messages(messages: DataFrame) -> DataFrame:
    """Flatten parseable messages into parking table rows, with their arrival time, partition and offset."""
    return (
        parse_messages(messages)
        .filter(col("stay").isNotNull())
        .select(*MESSAGE_ORDER, "stay.*")
    )


def may_be_exit() -> Column:
    """Return a prefilter on the raw payload that avoids parsing most entry messages.

    Payloads with Unicode escapes are kept too, because the field name may be escaped.
    """
    return col("msg_value").contains("outtime") | col("msg_value").contains("\\u00")


def filter_exit_messages(messages: DataFrame) -> DataFrame:
    """Return the rows from :func:`stay_messages` that have an exit time."""
    return stay_messages(messages.filter(may_be_exit())).filter(filled("outtime"))
