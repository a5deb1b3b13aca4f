"""Read corpus tables and join operator results back to the full documents.

Operators work on narrow rows and shuffle the text once, at the end. ``doc_id`` alone is not a safe
join key because it may be null or duplicated, so the keys also include a content hash.
"""

from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json, xxhash64

DirectoryPath = str | PathLike


def read_corpus_table(
    spark: SparkSession, source: DirectoryPath, table: str
) -> DataFrame:
    """Read all columns of ``<table>.parquet`` from the ``source`` directory."""
    return spark.read.parquet(f"{source}/{table}.parquet")


def text_key() -> Column:
    """Build a null-safe join key from ``doc_id`` and a hash of ``text``."""
    return struct("doc_id", xxhash64("text").alias("content"))


def row_key() -> Column:
    """Build a join key from ``doc_id`` and a hash of all columns."""
    return struct(
        "doc_id",
        xxhash64("text", to_json(struct("*").dropFields("text"))).alias("content"),
    )


def pack(documents_df: DataFrame, **helper_cols: Column) -> DataFrame:
    """Nest the input columns in a ``document`` struct and add ``helper_cols`` alongside it, avoiding name collisions."""
    return documents_df.select(
        struct("*").alias("document"),
        *(value.alias(name) for name, value in helper_cols.items()),
    )


def unpack_documents(packed_df: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``document`` struct and add ``result_cols``, replacing columns with the same name."""
    document = col("document")
    for name, value in result_cols.items():
        document = document.withField(name, value)
    return packed_df.select(document.alias("document")).select("document.*")


def join_documents(documents_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Join each result row to the deduplicated ``document`` struct whose :func:`row_key` matches its ``key``."""
    # Stored keys have nullable fields. Cast up front, since a cast in the join would shuffle the text again.
    join_key = row_key().cast(results_df.schema["key"].dataType)
    return (
        pack(documents_df, key=join_key).dropDuplicates(["key"]).join(results_df, "key")
    )
