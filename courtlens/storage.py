"""Helpers for persisting intermediate results to shared storage, where they survive executor loss.

All data is written under the folder set in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="courtlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so it can be reused without recomputation."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def snapshot(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Materialize ``rows`` like :func:`checkpoint`, but as a Parquet table that is deleted on application exit.

    The optimizer uses a table's actual size, whereas a checkpoint inherits an estimate. This matters in
    loops, where estimates compound, and after ``explode``, where an underestimate can cause a large
    result to be broadcast. Readers also benefit from column and partition pruning.
    """
    spark = rows.sparkSession
    folder = new_temp_path(spark, "snapshot")
    # Dictionary encoding would make repeated IDs look much smaller on disk than they are when broadcast.
    rows.write.option("parquet.enable.dictionary", "false").partitionBy(
        *partition_columns
    ).parquet(folder)
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    filesystem.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists. Supports any Hadoop-compatible file system."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """The names of the files and folders in ``folder``; none if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        [entry.getPath().getName() for entry in filesystem.listStatus(hadoop_path)]
        if exists(spark, folder)
        else []
    )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
