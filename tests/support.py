"""Test helpers for building source tables and comparing results."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtlens.plain_sql import prepend_shared_views, load_job_sql
from courtlens.sources import SCHEMAS


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the source table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table]))


def write_tables(data_dir: Path, **rows: list[dict]) -> Path:
    """Append one Parquet file with the given rows to each named table, and create other missing tables as empty."""
    for table in SCHEMAS:
        table_dir = data_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_count = len(list(table_dir.iterdir()))
        if table in rows or not file_count:
            pq.write_table(
                make_arrow_table(table, rows.get(table, [])),
                table_dir / f"part-{file_count}.parquet",
            )
    return data_dir


def make_source_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = data_dir / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def query_duckdb(data_dir: Path, query: str) -> list[tuple]:
    """Run a DuckDB query against the parsed source tables and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(prepend_shared_views(query)).fetchall()


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison, rounding floats to ignore numerical noise."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(_round_if_float(value) for value in row) for row in rows)


def assert_matches_sql(result_df: DataFrame, job, data_dir: Path) -> Counter:
    """Assert that a result matches the job's reference SQL over the tables in ``data_dir``, and return its rows."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_job_sql(job))
        assert result_df.columns == expected.columns
        rows = to_multiset(result_df)
        assert rows == to_multiset(expected.fetchall())
    return rows


def physical_plan(rows: DataFrame) -> str:
    """Return the formatted ``explain`` output. After an action, this shows the final adaptive (AQE) plan."""
    with redirect_stdout(StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def shuffled_bytes(rows: DataFrame) -> float:
    """Collect ``rows`` and sum the shuffle sizes reported by ``explain``, counting reused exchanges once."""
    rows.collect()
    stage_pattern = r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+).*\n\W*Exchange"
    sizes = re.findall(stage_pattern, physical_plan(rows))
    assert sizes, "the plan shows no shuffle"
    return sum(
        float(size) * 1024 ** ["B", "KiB", "MiB", "GiB"].index(unit)
        for size, unit in sizes
    )


def data_files(data_dir: Path) -> set[Path]:
    return set(data_dir.rglob("part-*.parquet"))


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _round_if_float(value):
    # Add an epsilon so that floating-point noise cannot change how exact ties, such as 1/128, are rounded.
    return round(value + 1e-9, 6) if isinstance(value, float) else value
