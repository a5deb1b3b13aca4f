"""Map raw codes and strings to the dashboard labels in :mod:`courtlens.functions.vocabulary`."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    length,
    lit,
    ltrim,
    map_from_arrays,
    nullif,
    regexp_extract,
    substring,
    substring_index,
    translate,
    try_element_at,
    when,
)

from courtlens.functions import vocabulary as words
from courtlens.functions.text import ColumnOrName, as_column


def map_values(column: ColumnOrName, mapping: Mapping[int | str, str]) -> Column:
    """Look up each value in ``mapping`` by exact string match, returning null if it is not found."""
    keys = lit([str(key) for key in mapping])
    return try_element_at(map_from_arrays(keys, lit(list(mapping.values()))), column)


def user_type(column: ColumnOrName) -> Column:
    """Map a user type code to its label. A sign and fractional part are allowed; unparseable codes return null."""
    code = _extract_integer(column, r"\A([+-]?\d+)(?:\.\d*)?\z")
    # Fast path: nearly all codes are plain integers, so the direct lookup skips the regex.
    return coalesce(
        map_values(column, words.USER_TYPES), _map_code_to_label(code, words.USER_TYPES)
    )


def credential(code: ColumnOrName) -> Column:
    """Map a credential code to its label, preserving nulls."""
    return _map_code_to_label(code, words.CREDENTIALS)


def fee_type(code: ColumnOrName) -> Column:
    """Map a payment type code to its label, preserving nulls."""
    return _map_code_to_label(code, words.FEE_TYPES)


def unit_type(column: ColumnOrName) -> Column:
    """Map an organisation unit type code to its label. Null and padded codes map to "other"."""
    return _coalesce_to_other(map_values(column, words.UNIT_TYPES))


def stay_band(column: ColumnOrName) -> Column:
    """Bucket a gate-reported stay duration by the largest time unit in the string."""
    text = as_column(column)
    hours = _extract_integer(text, rf"\A([+-]?\d+){words.HOURS_UNIT}")
    return _coalesce_to_other(
        when(text.contains(words.DAYS_UNIT), words.A_DAY_OR_MORE)
        .when(
            text.contains(words.HOURS_UNIT),
            _bucket_hour(hours, words.STAY_DURATION_BUCKETS),
        )
        .when(text.isNotNull(), words.UNDER_AN_HOUR)
    )


def entry_hour_band(column: ColumnOrName) -> Column:
    """Bucket a vehicle entry time by hour of day."""
    return _coalesce_to_other(
        _bucket_hour(_extract_hour(column), words.ENTRY_HOUR_BUCKETS)
    )


def pass_hour_band(column: ColumnOrName) -> Column:
    """Bucket a door access time by hour of day."""
    return _coalesce_to_other(
        _bucket_hour(_extract_hour(column), words.ACCESS_HOUR_BUCKETS)
    )


def written_day(column: ColumnOrName) -> Column:
    """Extract the unvalidated date part before the first space. Null and space-only values map to "other"."""
    text = as_column(column)
    is_only_spaces = text.startswith(" ") & (ltrim(text) == "")
    return _coalesce_to_other(when(~is_only_spaces, substring_index(text, " ", 1)))


def energy_class(plate: ColumnOrName) -> Column:
    """Classify a licence plate as new-energy or conventional."""
    return _classify_by_plate_length(plate, lit(words.NEW_ENERGY))


def drive_class(plate: ColumnOrName) -> Column:
    """Classify new-energy plates as battery electric or hybrid. Other plates keep their :func:`energy_class`."""
    return _classify_by_plate_length(
        plate, map_values(substring(plate, 3, 1), words.POWERTRAIN_BY_LETTER)
    )


def standard_province(column: ColumnOrName) -> Column:
    """Normalize a free-text province to its full name. Null and blank values map to "other"."""
    text = as_column(column)
    full_name = coalesce(
        map_values(text, words.PROVINCE_BY_CITY),
        *(
            when(text.contains(short_name), region_name)
            for short_name, region_name in words.REGION_NAMES.items()
        ),
        when(substring(text, -1, 1).isin(*words.REGION_SUFFIXES), text),
        concat(text, lit(words.PROVINCE_SUFFIX)),
    )
    return _coalesce_to_other(when(text.rlike(r"[^\x00-\x20]"), full_name))


def city_or_other(column: ColumnOrName) -> Column:
    """Return the city name, or "other" if it is null or empty."""
    return _coalesce_to_other(nullif(column, lit("")))


def device_kind(column: ColumnOrName) -> Column:
    """Strip building and unit numbers from a device name so devices are comparable across courts."""
    return translate(column, "0123456789 ", "")


def _coalesce_to_other(label: Column) -> Column:
    return coalesce(label, lit(words.OTHER))


def _map_code_to_label(code: ColumnOrName, labels: Mapping[int, str]) -> Column:
    code = as_column(code)
    return when(
        code.isNotNull(), _coalesce_to_other(map_values(code.cast("string"), labels))
    )


def _extract_integer(column: ColumnOrName, pattern: str) -> Column:
    return nullif(regexp_extract(column, pattern, 1), lit("")).try_cast("int")


def _extract_hour(column: ColumnOrName) -> Column:
    return _extract_integer(column, r"\A[^ ]* ([+-]?\d+)(?:[ :]|\z)")


def _bucket_hour(hour: Column, buckets: Mapping[range, str]) -> Column:
    label_by_hour = {h: label for hours, label in buckets.items() for h in hours}
    return get(lit([label_by_hour.get(h) for h in range(24)]), hour)


def _classify_by_plate_length(plate: ColumnOrName, new_energy_label: Column) -> Column:
    is_conventional = length(plate) <= words.STANDARD_PLATE_LENGTH
    return _coalesce_to_other(
        when(is_conventional, words.CONVENTIONAL).when(
            ~is_conventional, new_energy_label
        )
    )
