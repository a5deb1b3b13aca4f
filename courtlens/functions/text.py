"""Predicates and simple transformations for raw string columns."""

import operator
import string
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, translate, trim, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column or column name to a ``Column``, as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def filled(*columns: ColumnOrName) -> Column:
    """Return true where no column is null or ``''``. Whitespace counts as non-empty."""
    return all_of(as_column(column) != "" for column in columns)


def is_empty(column: ColumnOrName) -> Column:
    """Return true for null or ``''``. The result is never null."""
    return coalesce(column, lit("")) == ""


def loose_id(column: ColumnOrName) -> Column:
    """Normalize an identifier by trimming spaces and lowercasing ASCII letters."""
    return translate(trim(column), string.ascii_uppercase, string.ascii_lowercase)


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions as a sorted, comma-separated string."""
    return concat_ws(
        ",", *(when(conditions[name], name) for name in sorted(conditions))
    )
