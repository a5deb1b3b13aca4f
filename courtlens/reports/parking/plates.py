"""Number plate reports. Placeholder values for unrecognised plates are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, trunc

from courtlens.functions.labels import drive_class, energy_class, city_or_other
from courtlens.functions.text import filled
from courtlens.functions.times import parse_strict_timestamp, format_epoch_seconds
from courtlens.functions.vocabulary import BATTERY_ELECTRIC, HYBRID, NEW_ENERGY
from courtlens.operators.frames import parse_and_drop_nulls
from courtlens.operators.intervals import find_overlapping_pairs
from courtlens.records.dimensions import join_court_columns
from courtlens.records.parking import has_valid_plate, parse_stay_timestamps
from courtlens.sources import Source, read_table


def new_energy_share_by_city(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct plates that exited a court per city and week, with the share of new-energy vehicles."""
    parking = read_table(spark, source, "car_parking").filter(has_valid_plate())
    exits = parse_and_drop_nulls(
        parking,
        week_start=trunc(parse_strict_timestamp("outtime").cast("date"), "week"),
    )
    court_plates = exits.select("courtid", "week_start", "carnum").distinct()
    with_city = join_court_columns(
        court_plates, "courtid", read_table(spark, source, "base_court"), "city"
    )
    city_plates = with_city.select(
        city_or_other("city").alias("city"), "week_start", "carnum"
    ).distinct()
    counts = city_plates.groupBy("city", "week_start").agg(
        count("*").alias("plates"),
        count_if(energy_class("carnum") == NEW_ENERGY).alias("new_energy_plates"),
        count_if(drive_class("carnum") == BATTERY_ELECTRIC).alias("battery_plates"),
        count_if(drive_class("carnum") == HYBRID).alias("hybrid_plates"),
    )
    return counts.withColumn(
        "new_energy_share", col("new_energy_plates") / col("plates")
    )


def plate_overlapping_stays(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of overlapping stays for a plate in different courts, indicating a cloned plate or a missed exit."""
    parking = read_table(spark, source, "car_parking").filter(
        filled("courtid") & has_valid_plate()
    )
    stays = (
        parse_stay_timestamps(parking)
        .groupBy("courtid", "rowkey", "carnum")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    # Structs compare field by field and courtid comes first, so this orders each pair by court.
    stay_a = least("earlier", "later")
    stay_b = greatest("earlier", "later")
    return find_overlapping_pairs(stays, key="carnum", place="courtid").select(
        "later.carnum",
        stay_a["courtid"].alias("courtid_a"),
        stay_a["rowkey"].alias("rowkey_a"),
        stay_b["courtid"].alias("courtid_b"),
        stay_b["rowkey"].alias("rowkey_b"),
        format_epoch_seconds("later.start").alias("overlap_start"),
        (least("earlier.end", "later.end") - col("later.start")).alias(
            "overlap_seconds"
        ),
    )
