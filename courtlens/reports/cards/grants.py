"""Grant counts per credential and device, computed by exploding each grant's list columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count_distinct,
    explode,
    inline,
    try_divide,
)

from courtlens.functions.json_text import integer_list, string_list
from courtlens.functions.labels import credential, map_values
from courtlens.functions.text import filled
from courtlens.functions.vocabulary import DOOR_OPEN_METHODS
from courtlens.records.acceptance import is_valid_row
from courtlens.sources import Source, read_table


def device_auth_credential_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct grants per court and credential name, skipping lists with non-integer elements."""
    grants = read_table(spark, source, "device_auth").filter(
        is_valid_row("device_auth")
    )
    return _count_per_credential(_granted_credentials(grants), "countnum")


def device_auth_device_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct grants per court, device and subdevice (the reader at the same list index, if any)."""
    grants = read_table(spark, source, "device_auth").filter(
        is_valid_row("device_auth")
    )
    subdevices = coalesce(string_list("subdevicename"), array())
    device_pairs = inline(arrays_zip(string_list("devicename"), subdevices)).alias(
        "device", "subdevice"
    )
    return (
        grants.select("courtuuid", "rowkey", device_pairs)
        .filter(col("device").isNotNull())
        .groupBy("courtuuid", "device", "subdevice")
        .agg(count_distinct("rowkey").alias("countnum"))
    )


def credential_granted_vs_used(spark: SparkSession, source: Source) -> DataFrame:
    """Return the grant count, access event count and events per grant for each court and door credential."""
    grants = _granted_credentials(
        read_table(spark, source, "device_auth").filter(filled("courtuuid"))
    )
    grant_counts = _count_per_credential(
        grants.filter(col("credential").isin(*DOOR_OPEN_METHODS.values())),
        "grant_count",
    )

    access = read_table(spark, source, "device_access")
    events = access.filter(
        filled("courtuuid") & col("description").isin(*DOOR_OPEN_METHODS)
    )
    usage_counts = _count_per_credential(
        events.withColumn("credential", map_values("description", DOOR_OPEN_METHODS)),
        "pass_count",
    )

    joined = grant_counts.join(
        usage_counts, ["courtuuid", "credential"], "full"
    ).fillna(0, ["grant_count", "pass_count"])
    return joined.withColumn(
        "passes_per_grant", try_divide("pass_count", "grant_count")
    )


def _granted_credentials(grants: DataFrame) -> DataFrame:
    codes = grants.select(
        "courtuuid", "rowkey", explode(integer_list("credencetype")).alias("code")
    )
    return codes.withColumn("credential", credential("code"))


def _count_per_credential(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy("courtuuid", "credential").agg(
        count_distinct("rowkey").alias(count_col)
    )
