"""Kafka source for the parking topic, using the ``car_stream`` schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from courtlens.sources.schemas import TIMESTAMP_NTZ


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    *,
    starting_offsets: str = "earliest",
    messages_per_batch: int = 10_000_000,
    **options: str,
) -> DataFrame:
    """Read a topic as a stream. Requires the ``spark-sql-kafka`` connector; ``options`` are passed through to it.

    ``starting_offsets`` applies only to a job's first run; restarts resume from the checkpoint.
    Batches are split into at least one offset range per core, so a skewed partition is read by multiple tasks.
    """
    kafka_df = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .options(
            subscribe=topic,
            startingOffsets=starting_offsets,
            maxOffsetsPerTrigger=messages_per_batch,
        )
        .option("minPartitions", spark.sparkContext.defaultParallelism)
        .options(**options)
        .load()
    )
    return decode_kafka_records(kafka_df)


def decode_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Decode Kafka keys and values as strings.

    Arrival timestamps use the session time zone, which should match that of the parking gates.
    """
    return kafka_df.select(
        col("offset").alias("msg_offset"),
        col("partition").alias("msg_partition"),
        col("timestamp").cast(TIMESTAMP_NTZ).alias("msg_time"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )
