"""Common DataFrame helpers shared across jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType

from courtlens.functions.text import all_of


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    return rows.select(*(col(field.name).cast(field.dataType) for field in schema))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any query plan that uses it."""
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*columns).filter(lit(False))


def with_parsed_columns(rows: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns from expensive expressions, evaluating each only once per row.

    Uses a generator because predicate pushdown would inline a plain projection into every filter that uses it.
    """
    values = struct(*(expr.alias(name) for name, expr in exprs.items()))
    return rows.select("*", inline(array(values)))


def parse_and_drop_nulls(rows: DataFrame, **exprs: Column) -> DataFrame:
    """Apply :func:`with_parsed_columns` and drop rows where any new column is null."""
    return with_parsed_columns(rows, **exprs).filter(
        all_of(col(name).isNotNull() for name in exprs)
    )


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    join_keys: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join rows to a summary aggregated by the join keys, avoiding task skew from hot keys.

    Adaptive query execution (AQE) broadcasts the summary if it is small at runtime, and otherwise splits
    skewed partitions. Splitting requires both sides to come directly from a shuffle, so the summary is
    rebalanced to stop the join from reusing its partitioning. AQE detects skew by compressed size, so
    exact duplicates in ``rows`` should be aggregated first.
    """
    return rows.join(
        summary.hint("rebalance"),
        join_keys if isinstance(join_keys, str) else list(join_keys),
        how,
    )
