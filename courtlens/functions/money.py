"""Parse and aggregate monetary strings. Amounts are decimals, so totals do not depend on summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, pmod, try_multiply, when
from pyspark.sql.types import DecimalType

from courtlens.functions.text import ColumnOrName, as_column

AMOUNT_TYPE = DecimalType(38, 12)

_DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"


def amount(column: ColumnOrName) -> Column:
    """Parse a plain decimal with an optional sign and surrounding spaces. Return null for any other string."""
    return _parse_matching_number(column, rf"\A *{_DECIMAL_PATTERN} *\z")


def lenient_amount(column: ColumnOrName) -> Column:
    """Parse like :func:`amount`, but also accept an exponent and any surrounding whitespace."""
    return _parse_matching_number(
        column, rf"\A\s*{_DECIMAL_PATTERN}(?:[eE][+-]?\d{{1,2}})?\s*\z"
    )


def multiplied(column: ColumnOrName, count: ColumnOrName) -> Column:
    """Multiply an amount by a count, preserving its scale. Spark would round a plain product to six decimal places."""
    value = as_column(column)
    multiplier = as_column(count)
    integer_product = try_multiply(floor(value), multiplier).try_cast(
        DecimalType(25, 0)
    )
    return (
        integer_product
        + pmod(value, lit(1)).cast(DecimalType(AMOUNT_TYPE.scale, AMOUNT_TYPE.scale))
        * multiplier
    )


def round_to_cents(column: ColumnOrName, digits: int = 18) -> Column:
    """Round an amount half up to cents. Return null if its precision exceeds ``digits``."""
    return as_column(column).try_cast(DecimalType(digits, 2))


def sum_amounts(column: ColumnOrName) -> Column:
    """Sum the amounts in a group and round to cents, returning 0 if there are none."""
    return round_to_cents(coalesce(F.sum(column), lit(0)))


def _parse_matching_number(column: ColumnOrName, pattern: str) -> Column:
    text = as_column(column)
    return when(text.rlike(pattern), text.try_cast(AMOUNT_TYPE))
