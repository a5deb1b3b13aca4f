"""SparkSession factory with the recommended settings for this library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings never affect results; they improve the performance and stability of large, long-running jobs.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Neither feature is needed here, and both slow down query plan construction and compilation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Streams accept arbitrarily late data and never evict keys, so keep their state on disk in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    name: str = "courtlens",
    *,
    hive: bool = False,
    settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Configure the master and resources through ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if hive:
        builder = builder.enableHiveSupport()
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark
