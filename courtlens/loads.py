"""Select the source rows for a run: all rows for a full load, or the previous day's for each daily run date."""

from dataclasses import dataclass
from datetime import date, timedelta
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    date_add,
    explode,
    greatest,
    lit,
    sequence,
    substring,
)

from courtlens.functions.times import exact_date, start_of_day

GO_LIVE_DATE = date(2020, 2, 25)

_ONE_DAY = timedelta(days=1)


class LoadMode(StrEnum):
    """A full load overwrites the result table; a daily load appends to it."""

    FULL = "full"
    DAILY = "daily"


@dataclass(frozen=True)
class Load:
    """A load mode and the range of run dates, ``first`` to ``last``, under which results are stored.

    If ``cutoff`` is set, sources must have an ``arrival_time``, and each run includes only rows that arrived
    before that time of day on its run date. This supports point-in-time backfills.
    """

    mode: LoadMode
    first: date
    last: date
    cutoff: timedelta | None = None

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"The last run date, {self.last}, is before the first, {self.first}."
            )

    @classmethod
    def full(cls, run_date: date) -> "Load":
        """Create a load of all source rows, regardless of timestamp."""
        return cls(LoadMode.FULL, run_date, run_date)

    @classmethod
    def daily(
        cls, first: date, last: date | None = None, cutoff: timedelta | None = None
    ) -> "Load":
        """Create an incremental load for one run date, or for a range computed in a single pass over the sources."""
        return cls(LoadMode.DAILY, first, last or first, cutoff)

    @classmethod
    def for_night(cls, run_date: date, go_live: date = GO_LIVE_DATE) -> "Load":
        """Create a full load if ``run_date`` is on or before ``go_live``, otherwise a daily load."""
        return cls.full(run_date) if run_date <= go_live else cls.daily(run_date)

    @property
    def run_dates(self) -> list[date]:
        """All run dates in order."""
        return [
            self.first + offset * _ONE_DAY
            for offset in range((self.last - self.first).days + 1)
        ]

    def first_night(self) -> Column:
        """Return the earliest run date on which a source row is available."""
        if self.cutoff is None:
            return lit(self.first)
        return greatest(
            date_add((col("arrival_time") - lit(self.cutoff)).cast("date"), 1),
            lit(self.first),
        )

    def slice_by_timestamp(self, df: DataFrame, column: str) -> DataFrame:
        """Filter to this load's rows and add ``run_date``, which for daily loads is the day after the timestamp."""
        if self.mode is LoadMode.FULL:
            return df.withColumn("run_date", lit(self.first))
        timestamp = col(column)
        in_range = (timestamp >= start_of_day(self.first - _ONE_DAY)) & (
            timestamp < start_of_day(self.last)
        )
        return self._arrived(
            df.filter(in_range).withColumn(
                "run_date", date_add(timestamp.cast("date"), 1)
            )
        )

    def slice_by_text(self, df: DataFrame, column: str) -> DataFrame:
        """Filter to this load's rows and add ``run_date``, for timestamps stored as strings.

        Each daily run selects values from the previous date to its run date inclusive, compared lexicographically.
        A date-only value therefore falls into two runs, and a malformed timestamp is assigned by its sort order.
        """
        if self.mode is LoadMode.DAILY:
            df = df.filter(
                col(column).between(str(self.first - _ONE_DAY), str(self.last))
            )
        if self.first == self.last:
            return self._arrived(df.withColumn("run_date", lit(self.first)))
        exploded = df.withColumn("run_date", explode(self._nights_of(col(column))))
        return self._arrived(
            exploded.filter(col("run_date").between(self.first, self.last))
        )

    def _arrived(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.cutoff is None
            else df.filter(self.first_night() <= col("run_date"))
        )

    def _nights_of(self, timestamp_str: Column) -> Column:
        days = sequence(lit(self.first - _ONE_DAY), lit(self.last))
        fallback_day = array_max(
            F.filter(days, lambda day: day.cast("string") <= timestamp_str)
        )
        day = coalesce(exact_date(substring(timestamp_str, 1, 10)), fallback_day)
        return array(date_add(day, 1), exact_date(timestamp_str))
