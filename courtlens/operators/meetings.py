"""Co-occurrence detection for people who repeatedly visit the same place at nearly the same time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from courtlens.functions.times import DAY, period
from courtlens.operators.repeats import filter_duplicate_candidates
from courtlens.storage import checkpoint

# Visits are only compared within a time slot. The slot length divides a day evenly, so no slot spans midnight.
_SLOT_SECONDS = 20
_SLOT_KEYS = ["place", "slot"]


def find_recurring_pairs(
    visits: DataFrame, within_seconds: int, min_days: int, crowd_size: int = 500
) -> DataFrame:
    """Return the pairs of people ``a < b`` who meet on at least ``min_days`` distinct days.

    ``visits`` has the columns ``person``, ``place`` and ``moment``. Two people meet when they visit the same
    place at most ``within_seconds`` apart. The meeting is dated by the earlier visit.

    Crowded slots, those with more than ``crowd_size`` visits (caused by clock resets, for example), are
    excluded from the full self-join. :func:`_find_crowd_meetings` handles them, so the result stays exact.
    """
    timestamp = col("moment")
    # Replicate each visit into every slot that could contain the earlier visit of a meeting.
    slots = sequence(
        period(timestamp - within_seconds, _SLOT_SECONDS),
        period(timestamp, _SLOT_SECONDS),
    )
    slotted_visits = visits.withColumn("slot", explode(slots))
    candidates = checkpoint(
        filter_duplicate_candidates(slotted_visits, _SLOT_KEYS)
        .withColumnRenamed("repeats", "size")
        .distinct()
    )

    uncrowded_visits = candidates.filter(col("size") <= crowd_size)
    crowded_visits = candidates.filter(col("size") > crowd_size)
    meetings = _filter_meetings(
        _select_join_side(uncrowded_visits, "a")
        .join(_select_join_side(uncrowded_visits, "b").hint("merge"), _SLOT_KEYS)
        .filter("a < b"),
        within_seconds,
    )
    if not crowded_visits.isEmpty():
        meetings = checkpoint(meetings.distinct())
        meetings = meetings.unionByName(
            _find_crowd_meetings(
                crowded_visits, meetings, within_seconds, min_days, crowd_size
            )
        )

    day_counts = meetings.groupBy("a", "b").agg(count_distinct("day").alias("days"))
    return day_counts.filter(col("days") >= min_days).select("a", "b")


def _find_crowd_meetings(
    crowded_visits: DataFrame,
    uncrowded_meetings: DataFrame,
    within_seconds: int,
    min_days: int,
    crowd_size: int,
) -> DataFrame:
    """Return meetings in crowded slots for the pairs that could reach ``min_days``.

    A qualifying pair either also met in an uncrowded slot, or both people were in crowded slots on at least
    ``min_days`` days. Pairs of the first kind are looked up directly, so only the frequent visitors need
    a self-join.
    """
    person_stats = checkpoint(
        crowded_visits.groupBy("person").agg(
            count("*").alias("visits"),
            count_distinct(period(col("slot") * _SLOT_SECONDS, DAY)).alias("days"),
        )
    )

    known_pairs = uncrowded_meetings.select("a", "b").distinct()
    for side in ("a", "b"):
        known_pairs = known_pairs.join(
            person_stats.select("person", "visits").toDF(side, f"visits_{side}"), side
        )
    # Join on the person with fewer visits first, to limit fan-out from very active accounts.
    a_has_fewer_visits = col("visits_a") <= col("visits_b")
    ordered_pairs = known_pairs.select(
        when(a_has_fewer_visits, col("a")).otherwise(col("b")).alias("a"),
        when(a_has_fewer_visits, col("b")).otherwise(col("a")).alias("b"),
    )
    known_candidates = ordered_pairs.join(
        _select_join_side(crowded_visits, "a"), "a"
    ).join(_select_join_side(crowded_visits, "b"), [*_SLOT_KEYS, "b"])

    frequent_visitors = crowded_visits.join(
        person_stats.filter(col("days") >= min_days), "person", "left_semi"
    )
    num_tiles = ceil(col("size") / crowd_size)
    salted_side = _select_join_side(
        frequent_visitors.withColumn("tile", pmod(xxhash64("person"), num_tiles)),
        "a",
        "tile",
    )
    replicated_side = _select_join_side(
        frequent_visitors.withColumn("tile", explode(sequence(lit(0), num_tiles - 1))),
        "b",
        "tile",
    )
    frequent_candidates = salted_side.join(
        replicated_side.hint("merge"), [*_SLOT_KEYS, "tile"]
    ).filter("a < b")

    return _filter_meetings(known_candidates, within_seconds).unionByName(
        _filter_meetings(frequent_candidates, within_seconds)
    )


def _select_join_side(visits: DataFrame, side: str, *extra_columns: str) -> DataFrame:
    return visits.select(
        *_SLOT_KEYS,
        *extra_columns,
        col("person").alias(side),
        col("moment").alias(f"moment_{side}"),
    )


def _filter_meetings(candidates: DataFrame, within_seconds: int) -> DataFrame:
    is_within_window = F.abs(col("moment_a") - col("moment_b")) <= within_seconds
    return candidates.filter(is_within_window).select(
        least("a", "b").alias("a"),
        greatest("a", "b").alias("b"),
        period(least("moment_a", "moment_b"), DAY).alias("day"),
    )
