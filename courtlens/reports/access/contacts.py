"""Companion detection and contact tracing based on co-occurring door access events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    count,
    explode,
    lit,
    pmod,
    struct,
)

from courtlens.functions.times import (
    MINUTE,
    date_to_epoch_seconds,
    format_epoch_seconds,
    period,
)
from courtlens.functions.vocabulary import CLUBHOUSE_DOOR
from courtlens.operators.components import connected_components
from courtlens.operators.frames import join_summary
from courtlens.operators.keys import compact_key
from courtlens.operators.meetings import find_recurring_pairs
from courtlens.records.access import parse_access_timestamps
from courtlens.sources import Source, read_table
from courtlens.storage import checkpoint, snapshot

CONTACT_SLOT = 10 * MINUTE

# Each door's exposed time slots are stored in blocks, with one 64-bit bitmask per block.
_SLOTS_PER_BLOCK = 64

# Hops in one query plan reuse the access event shuffles, but plan size grows quadratically with the hop count.
_HOPS_PER_PLAN = 4


def access_companion_groups(
    spark: SparkSession, source: Source, within_seconds: int = 5, min_days: int = 3
) -> DataFrame:
    """Estimate households as connected components of users who access doors together on multiple days.

    Returns one row per user with a companion. The group ID is the group's minimum ``userid``.
    """
    events = parse_access_timestamps(
        read_table(spark, source, "device_access"), "userid", "courtuuid", "devicename"
    )
    visits = events.select(
        col("userid").alias("person"),
        struct("courtuuid", "devicename").alias("place"),
        "moment",
    )
    companions = snapshot(find_recurring_pairs(visits, within_seconds, min_days))

    degrees = (
        companions.select(explode(array("a", "b")).alias("node"))
        .groupBy("node")
        .count()
    )
    members = checkpoint(connected_components(companions).join(degrees, "node"))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return join_summary(members, groups, "component").select(
        col("node").alias("userid"),
        "group_id",
        "group_size",
        col("count").alias("companions"),
    )


def access_contact_tracing(
    spark: SparkSession,
    source: Source,
    device: str = CLUBHOUSE_DOOR,
    before: date = date(2020, 2, 3),
    max_hops: int = 4,
) -> DataFrame:
    """Trace contacts forward in time, starting from the users who accessed ``device`` before a date.

    Users are in contact when they use the same device in the same ten-minute slot. Each row gives a user's
    minimum hop count and earliest exposure slot over all paths. Each hop joins users to the slots they
    exposed and then to the users in those slots, which avoids materialising user pairs.
    Users and doors are shuffled as compact keys, and user IDs are only joined back at the end.
    """
    access = read_table(spark, source, "device_access")
    users = snapshot(access.select("userid").distinct())
    user_key = compact_key(users).alias("person")
    door_key = compact_key(access.select("courtuuid", "devicename")).alias("door")

    events = parse_access_timestamps(access, "userid", "courtuuid", "devicename")
    slot = period("moment", CONTACT_SLOT)
    at_origin = (col("devicename") == device) & (
        slot < date_to_epoch_seconds(before) // CONTACT_SLOT
    )
    visits = snapshot(
        events.select(
            user_key, door_key, slot.alias("slot"), at_origin.alias("at_origin")
        ).distinct()
    )

    reached = frontier = snapshot(_earliest_exposures(visits.filter("at_origin"), 0))
    for hops in range(1, max_hops + 1):
        frontier = _earliest_exposures(_find_exposures(frontier, visits), hops)
        reached = reached.unionByName(frontier)
        if hops % _HOPS_PER_PLAN == 0 and hops < max_hops:
            reached = snapshot(reached)
            frontier = reached.filter(col("hops") == hops)

    contacts = (
        reached.groupBy("person")
        .agg(
            F.min("hops").alias("hops"),
            format_epoch_seconds(F.min("since") * CONTACT_SLOT).alias("first_contact"),
        )
        .filter(col("hops") > 0)
    )
    return users.select("userid", user_key).join(contacts, "person").drop("person")


def _find_exposures(frontier: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the ``visits`` at any door and slot that a ``frontier`` user visited after their own exposure."""
    block = period("slot", _SLOTS_PER_BLOCK).alias("block")
    slot_mask = call_function(
        "shiftleft",
        lit(1).cast("long"),
        pmod("slot", lit(_SLOTS_PER_BLOCK)).cast("int"),
    )
    carrier_visits = join_summary(visits, frontier, "person").filter(
        col("slot") > col("since")
    )
    exposed_slots = carrier_visits.groupBy("door", block).agg(
        bit_or(slot_mask).alias("slots")
    )
    candidates = join_summary(
        visits.select("*", block), exposed_slots, ["door", "block"]
    )
    return candidates.filter(col("slots").bitwiseAND(slot_mask) != 0)


def _earliest_exposures(contacts: DataFrame, hops: int) -> DataFrame:
    """Return each user's earliest exposure slot for one hop count.

    Every hop count matters, because a longer path may reach a user earlier.
    """
    return (
        contacts.groupBy("person")
        .agg(F.min("slot").alias("since"))
        .withColumn("hops", lit(hops))
    )
