"""Set overlap join: find pairs of sets with common members."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from courtlens.storage import checkpoint


def find_overlapping_sets(memberships: DataFrame, tile_size: int = 256) -> DataFrame:
    """Return pairs ``set_a < set_b`` with at least two common members, with ``shared``, ``size_a`` and ``size_b``.

    ``memberships`` must contain distinct (``set``, ``member``) rows.

    A member that belongs to every set would turn the self-join into a cross join. Since one common member
    is never enough to qualify, each set's most frequent member is excluded from candidate generation. This
    misses at most one common member per pair, the less frequent of the two excluded, which is then looked up
    for each candidate pair. The counts are exact.
    """
    member_window = Window.partitionBy("member").orderBy("set")
    member_frequency = count("*").over(
        member_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    tile = floor((row_number().over(member_window) - 1) / tile_size)
    members = checkpoint(
        memberships.withColumns({"breadth": member_frequency, "tile": tile})
    )
    set_stats = checkpoint(
        members.groupBy("set").agg(
            count("*").alias("size"), F.max(struct("breadth", "member")).alias("widest")
        )
    )

    multi_set_members = members.filter(col("breadth") > 1)
    candidate_members = multi_set_members.join(
        set_stats.select("set", "widest.member"), ["set", "member"], "left_anti"
    )
    pairs = _count_common_members(candidate_members, tile_size)
    for side in ("a", "b"):
        pairs = pairs.join(
            set_stats.toDF(f"set_{side}", f"size_{side}", f"widest_{side}"),
            f"set_{side}",
        )

    excluded_member_keys = {
        "member": least("widest_a", "widest_b")["member"],
        "set": when(col("widest_a") < col("widest_b"), col("set_b")).otherwise(
            col("set_a")
        ),
    }
    membership_lookup = multi_set_members.select("set", "member", lit(1).alias("found"))
    shared_count = col("common") + coalesce("found", lit(0))
    return (
        pairs.withColumns(excluded_member_keys)
        .join(membership_lookup, ["set", "member"], "left")
        .select("set_a", "set_b", shared_count.alias("shared"), "size_a", "size_b")
        .filter(col("shared") >= 2)
    )


def _count_common_members(members: DataFrame, tile_size: int) -> DataFrame:
    """Count common members per pair of sets, tiling each member's sets to spread the self-join across tasks."""
    target_tiles = sequence("tile", floor((col("breadth") - 1) / tile_size))
    left = members.select(
        "member", col("set").alias("set_a"), explode(target_tiles).alias("tile")
    )
    right = members.select("member", col("set").alias("set_b"), "tile")
    pairs = left.join(right.hint("merge"), ["member", "tile"]).filter(
        col("set_a") < col("set_b")
    )
    return pairs.groupBy("set_a", "set_b").agg(count("*").alias("common"))
