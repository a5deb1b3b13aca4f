"""Point-in-interval range joins implemented as equi-joins.

Time is bucketed into cells of 1, 8, 64, ... seconds. Each interval decomposes exactly into a few cells,
and each timestamp belongs to one cell of each size. A timestamp is therefore inside an interval if and
only if they share a cell, and they never share more than one. Joining on cells produces no false
candidates and distributes a hot key across its time range. The joins use sort-merge hints because Spark
underestimates the size of exploded rows and might otherwise broadcast them.

Intervals are half-open: the ``start`` column is inclusive and the ``end`` column is exclusive.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from courtlens.functions.times import DAY, MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS, period
from courtlens.operators.frames import join_summary
from courtlens.storage import checkpoint

_BITS_PER_LEVEL = 3
_CELL_KEYS = ["_shift", "_cell"]


def aggregate_covering_intervals(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str],
    maxima: Sequence[str],
) -> DataFrame:
    """For each distinct point, aggregate the intervals with the same key that contain its ``moment``.

    Points with no matching interval are dropped. Intervals are pre-aggregated per cell before the join,
    so the cost stays linear even when every interval contains every point.
    """
    max_duration = MAX_EPOCH_SECONDS - MIN_EPOCH_SECONDS
    agg_exprs = [
        *(F.sum(name).alias(name) for name in sums),
        *(F.max(name).alias(name) for name in maxima),
    ]
    interval_cells = _covering_cells(intervals, col("start"), col("end"), max_duration)
    cell_aggregates = interval_cells.groupBy(*keys, *_CELL_KEYS).agg(*agg_exprs)
    point_cells = _enclosing_cells(points, col("moment"), max_duration)
    return (
        join_summary(point_cells.hint("merge"), cell_aggregates, [*keys, *_CELL_KEYS])
        .groupBy(*points.columns)
        .agg(*agg_exprs)
    )


def find_overlapping_pairs(intervals: DataFrame, key: str, place: str) -> DataFrame:
    """Return pairs of overlapping intervals with the same ``key`` but a different ``place``.

    Each pair is returned as the structs ``earlier`` and ``later``. Two intervals overlap when the later one
    starts inside the earlier one. Only days on which a key has multiple places are searched, and same-place
    pairs are never generated, so the cost scales with the number of output pairs.
    """
    start = col("start")
    end = col("end")
    day = col("_day")
    daily_intervals = intervals.withColumn(
        "_day", explode(sequence(period(start, DAY), period(end - 1, DAY)))
    )
    multi_place_days = (
        daily_intervals.groupBy(key, "_day")
        .agg((F.min(place) != F.max(place)).alias("_several"))
        .filter("_several")
    )
    candidates = checkpoint(
        join_summary(daily_intervals, multi_place_days, [key, "_day"], "left_semi")
    )

    interval_struct = struct(*intervals.columns)
    interval_cells = _covering_cells(
        candidates, greatest(start, day * DAY), least(end, (day + 1) * DAY), DAY
    )
    earlier = interval_cells.select(
        key, *_CELL_KEYS, place, interval_struct.alias("earlier")
    )
    start_cells = _enclosing_cells(
        candidates.filter(period(start, DAY) == day), start, DAY
    )
    later = start_cells.select(key, *_CELL_KEYS, interval_struct.alias("later"))

    cell_places = earlier.select(key, *_CELL_KEYS, place).distinct()
    cross_place_matches = later.join(
        cell_places.hint("merge"), [key, *_CELL_KEYS]
    ).filter(col(place) != col("later")[place])
    pairs = cross_place_matches.join(earlier.hint("merge"), [key, *_CELL_KEYS, place])
    is_canonical_order = (col("earlier.start") < col("later.start")) | (
        col(place) < col("later")[place]
    )
    return pairs.filter(is_canonical_order).select("earlier", "later")


def _with_levels(df: DataFrame, max_duration: int) -> DataFrame:
    """Explode to one row per cell size (``2 ** _shift``) needed for intervals of up to ``max_duration`` seconds."""
    num_levels = ceil(max_duration.bit_length() / _BITS_PER_LEVEL)
    return df.withColumn(
        "_shift", explode(lit([level * _BITS_PER_LEVEL for level in range(num_levels)]))
    )


def _cell_index(timestamp: Column) -> Column:
    return call_function("shiftright", timestamp, col("_shift"))


def _enclosing_cells(df: DataFrame, timestamp: Column, max_duration: int) -> DataFrame:
    return _with_levels(df, max_duration).withColumn("_cell", _cell_index(timestamp))


def _covering_cells(
    df: DataFrame, start: Column, end: Column, max_duration: int
) -> DataFrame:
    """Decompose each interval into the largest cells that fit entirely inside it, one row per cell."""
    low = _cell_index(start - 1) + 1
    high = _cell_index(end)
    parent_mask = -(1 << _BITS_PER_LEVEL)
    parent_low = -(-low).bitwiseAND(parent_mask)
    parent_high = high.bitwiseAND(parent_mask)
    cells = concat(
        _range_array(low, least(parent_low, high)),
        _range_array(greatest(parent_low, parent_high), high),
    )
    return _with_levels(df, max_duration).withColumn("_cell", explode(cells))


def _range_array(start: Column, stop: Column) -> Column:
    return when(start < stop, sequence(start, stop - 1)).otherwise(array())
