"""Parking duration and gate mode reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if

from courtlens.functions.text import filled
from courtlens.functions.times import HOUR
from courtlens.functions.vocabulary import BARRIER_MODES
from courtlens.operators.percentiles import weighted_percentiles
from courtlens.records.acceptance import is_valid_row
from courtlens.records.parking import parse_stay_timestamps
from courtlens.sources import Source, read_table

PERCENTILES = {"p50_seconds": 50, "p90_seconds": 90, "p99_seconds": 99}


def parking_duration_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean and exact 50th, 90th and 99th percentiles of stay duration per court and car type."""
    group_cols = ["courtid", "carporttypetext"]
    parking = read_table(spark, source, "car_parking").filter(filled(*group_cols))
    stays = (
        parse_stay_timestamps(parking)
        .select("rowkey", *group_cols, "start", "end")
        .distinct()
    )
    histogram = stays.groupBy(
        *group_cols, (col("end") - col("start")).alias("seconds")
    ).agg(count("*").alias("stays"))
    percentiles = weighted_percentiles(
        histogram, group_cols, "seconds", "stays", PERCENTILES, block_size=HOUR
    )
    return percentiles.withColumnRenamed("mean", "mean_seconds")


def car_gate_mode_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Count stays by exit mode for each court and entry mode, with the share of manual exits.

    A stay recorded with multiple exit modes is counted once for each mode.
    """
    exit_mode = col("exitmodetext")
    mode_conditions = {
        f"by_{name}": exit_mode == label for name, label in BARRIER_MODES.items()
    }
    mode_conditions["by_other"] = ~exit_mode.isin(*BARRIER_MODES.values())
    return (
        read_table(spark, source, "car_parking")
        .filter(is_valid_row("car_parking"))
        .groupBy("courtid", "entermodetext", "rowkey")
        .agg(
            *(
                bool_or(condition).alias(name)
                for name, condition in mode_conditions.items()
            )
        )
        .groupBy("courtid", "entermodetext")
        .agg(
            count("*").alias("stays"),
            *(count_if(name).alias(name) for name in mode_conditions),
        )
        .withColumn("hand_share", col("by_hand") / col("stays"))
    )
