"""Helpers for building corpus tables in tests. All generated text is synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from courtlens.plain_sql import get_sql_path
from tests.support import make_df

BLANK_TEXTS = [None, "", " \t\n\x0b\x0c\r"]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "document key content size words fingerprint component position shard slot kept counts score spans cut anchors "
    "n_words n_rows hash guess rank order origin weight host rule verdict part chosen mark a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal names, plus a map column, which Spark can neither hash nor sort."""
    conflicting_cols = (lit("given").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return df.select(
        "*", *conflicting_cols, create_map(lit("a"), lit(1)).alias("extra")
    )


def run_reference_sql(query, folder: Path) -> list[tuple]:
    """Run a query's reference SQL file in DuckDB and return the result rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(str(folder / f"{table}.parquet")).create_view(table)
        return connection.sql(
            get_sql_path(query).read_text(encoding="utf-8")
        ).fetchall()
