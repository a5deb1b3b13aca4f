"""Strict parsing of JSON string columns.

``from_json`` alone is too permissive: it ignores trailing content after the first value and coerces
elements of the wrong type. These parsers return null unless the whole string has the expected structure.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    md5,
    regexp_extract_all,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from courtlens.functions.text import ColumnOrName, as_column

# JSON token patterns. Possessive quantifiers let long arrays match without recursion.
_WHITESPACE_PATTERN = r"[ \t\n\r]*+"
_INTEGER_PATTERN = r"-?(?:0|[1-9]\d*+)"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def integer_list(column: ColumnOrName) -> Column:
    """Parse a JSON array of integers, keeping the elements as strings to avoid overflow."""
    text = as_column(column)
    return when(
        text.rlike(_build_array_pattern(_INTEGER_PATTERN)),
        regexp_extract_all(text, lit(_INTEGER_PATTERN), 0),
    )


def string_list(column: ColumnOrName) -> Column:
    """Parse a JSON array of strings, decoding escape sequences."""
    text = as_column(column)
    return when(
        text.rlike(_build_array_pattern(_STRING_PATTERN)),
        from_json(text, ArrayType(StringType())),
    )


def parse_json_object(column: ColumnOrName, schema: StructType) -> Column:
    """Parse exactly one complete JSON object using ``schema``. Missing fields are null."""
    # Wrap the object in an array with a sentinel element to reject trailing content. The sentinel is
    # the input's own hash, so the input cannot forge it and close the array early.
    sentinel = md5(column)
    wrapped_json = concat(lit("["), column, lit(',{"_seal":"'), sentinel, lit('"}]'))
    parsed = from_json(
        wrapped_json,
        ArrayType(StructType([*schema]).add("_seal", StringType())),
        _STRICT_JSON_OPTIONS,
    )
    validated = F.filter(array(parsed), lambda pair: get(pair, 1)["_seal"] == sentinel)
    return get(transform(validated, lambda pair: pair[0].dropFields("_seal")), 0)


def _build_array_pattern(element_pattern: str) -> str:
    item = f"{element_pattern}{_WHITESPACE_PATTERN}"
    return rf"\A{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}(?:{item}(?:,{_WHITESPACE_PATTERN}{item})*+)?\]{_WHITESPACE_PATTERN}\z"
