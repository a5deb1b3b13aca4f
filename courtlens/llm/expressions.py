"""Column expressions for text and arrays. All run in subquadratic time on long texts."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    zip_with,
)

# In Java regex, this matches any run of characters other than space and U+0009 to U+000D.
WORD_PATTERN = r"\S+"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression at every reference, and once per element inside a lambda.
    """
    return transform(array(value), lambda x: func(x))[0]


def matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of ``pattern`` from left to right, or an empty array for null text."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def words(text: Column) -> Column:
    """Tokenize text on ASCII whitespace, returning an empty array for null text."""
    return matches(text, WORD_PATTERN)


def word_count(text: Column) -> Column:
    """Count the tokens returned by :func:`words`."""
    return size(words(text)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def ngrams(
    items: Column,
    width: int,
    combine: Callable[..., Column],
    whole_if_short: bool = False,
) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` consecutive items, in order.

    An array shorter than ``width`` produces no n-grams, or one null-padded n-gram if ``whole_if_short`` is set.
    """

    def build_ngrams(items: Column) -> Column:
        first_items = F.slice(
            items, 1, greatest(size(items) - (width - 1), lit(int(whole_if_short)))
        )
        return transform(
            first_items,
            lambda first, i: combine(
                first, *(get(items, i + k) for k in range(1, width))
            ),
        )

    return evaluate_once(items, build_ngrams)


def prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = lambda a, b: a + b
) -> Column:
    """Compute the inclusive prefix scan of an array, by default its cumulative sum.

    Uses a Hillis-Steele scan, doubling the stride on each pass. Appending one element at a time would
    copy the result on every append.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        def combine_at_stride(stride: Column) -> Column:
            left = F.slice(acc, 1, size(acc) - stride)
            right = F.slice(acc, stride + 1, size(acc))
            return concat(
                F.slice(acc, 1, stride),
                zip_with(left, right, lambda a, b: combine(a, b)),
            )

        return evaluate_once(
            least(F.pow(2, step).cast("int"), size(acc)), combine_at_stride
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(values) + 1))), values, scan_step
        )

    return evaluate_once(numbers, scan)
