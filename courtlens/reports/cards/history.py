"""Access card status history and cardholder activity reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from courtlens.functions.text import filled
from courtlens.functions.times import (
    MAX_EPOCH_SECONDS,
    WEEK,
    date_to_epoch_seconds,
    format_epoch_seconds,
    to_moment,
)
from courtlens.functions.vocabulary import CARD_STATUS_NORMAL, OPENED_BY_CARD
from courtlens.operators.frames import join_summary, parse_and_drop_nulls
from courtlens.operators.intervals import aggregate_covering_intervals
from courtlens.operators.latest import get_latest_rows
from courtlens.operators.sequences import in_order
from courtlens.records.access import parse_access_timestamps
from courtlens.sinks.parquet import overwrite_and_read_table
from courtlens.sources import Source, read_table
from courtlens.storage import checkpoint, new_temp_path

# Tie-breakers for updates to a card in the same second: the row with the greatest values is kept.
_STATE_COLUMNS = ("cardstatustext", "owneruuid", "courtid")

# Join keys that identify a cardholder, and the mapping from the equivalent access event columns.
_HOLDER_KEYS = ("owneruuid", "courtid")
_ACCESS_TO_HOLDER_COLUMNS = {"userid": "owneruuid", "courtuuid": "courtid"}


def ic_card_status_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write and return each card's status history as numbered, contiguous validity periods (SCD Type 2)."""
    updates = _parse_card_timestamps(
        read_table(spark, source, "ic_card").filter(filled("cardstatustext"))
    )
    states = get_latest_rows(updates, ["rowkey", "moment"], ["cardstatustext"])
    with_previous = in_order(
        states, ["rowkey"], "moment", WEEK, previous={"was": "cardstatustext"}
    )
    changes = checkpoint(
        with_previous.filter(~col("cardstatustext").eqNullSafe(col("was"))).drop("was")
    )

    periods = in_order(
        changes,
        ["rowkey"],
        "moment",
        WEEK,
        following={"end": "moment"},
        totals={"number": lit(1)},
    )
    history = periods.select(
        "rowkey",
        col("number").cast("int").alias("period_no"),
        "cardstatustext",
        format_epoch_seconds("moment").alias("valid_from"),
        format_epoch_seconds("end").alias("valid_to"),
        col("end").isNull().alias("is_current"),
    )
    output_dir = target or new_temp_path(spark, "card-history")
    return overwrite_and_read_table(history, f"{output_dir}/ic_card_status_history")


def ic_card_idle_holders(
    spark: SparkSession,
    source: Source,
    run_date: date = date(2020, 3, 16),
    idle_days: int = 30,
) -> DataFrame:
    """Return active cards whose holder had no access event at that court in the ``idle_days`` before ``run_date``."""
    before_run_date = col("updatetime") < run_date.isoformat()
    updates = _parse_card_timestamps(
        read_table(spark, source, "ic_card").filter(before_run_date)
    )
    cards = get_latest_rows(updates, ["rowkey"], ["moment", *_STATE_COLUMNS])
    active_cards = cards.filter(
        (col("cardstatustext") == CARD_STATUS_NORMAL) & filled(*_HOLDER_KEYS)
    )

    events = _holder_access_events(
        read_table(spark, source, "device_access").filter(before_run_date)
    )
    last_seen = events.groupBy(*_HOLDER_KEYS).agg(F.max("moment").alias("seen"))
    is_idle = col("seen").isNull() | (
        col("seen") < date_to_epoch_seconds(run_date - timedelta(days=idle_days))
    )
    return (
        join_summary(active_cards, last_seen, _HOLDER_KEYS, "left")
        .filter(is_idle)
        .select(
            "rowkey", *_HOLDER_KEYS, format_epoch_seconds("seen").alias("last_pass")
        )
    )


def blocked_card_passes(spark: SparkSession, source: Source) -> DataFrame:
    """Return card access events where the user held cards for that court but none was active at event time."""
    states = checkpoint(_build_state_intervals(read_table(spark, source, "ic_card")))
    events = _holder_access_events(
        read_table(spark, source, "device_access").filter(
            col("description") == OPENED_BY_CARD
        )
    )
    in_interval = (col("moment") >= col("start")) & (col("moment") < col("end"))
    distinct_events = events.select("rowkey", *_HOLDER_KEYS, "moment").distinct()
    matched_events = join_summary(
        distinct_events, _candidate_blocked_intervals(states), _HOLDER_KEYS
    ).filter(in_interval)
    candidates = checkpoint(matched_events.drop("start", "end"))

    with_card_counts = aggregate_covering_intervals(
        candidates,
        _clip_states_to_access_range(states, candidates),
        _HOLDER_KEYS,
        sums=["cards", "in_order"],
        maxima=["saved"],
    )
    return with_card_counts.filter(col("in_order") == 0).select(
        "rowkey",
        *(
            col(holder_col).alias(access_col)
            for access_col, holder_col in _ACCESS_TO_HOLDER_COLUMNS.items()
        ),
        format_epoch_seconds("moment").alias("updatetime"),
        col("cards").alias("cards_held"),
        format_epoch_seconds("saved").alias("last_change"),
    )


def _parse_card_timestamps(cards: DataFrame) -> DataFrame:
    return parse_and_drop_nulls(cards, moment=to_moment("updatetime"))


def _holder_access_events(access: DataFrame) -> DataFrame:
    return parse_access_timestamps(
        access, *_ACCESS_TO_HOLDER_COLUMNS
    ).withColumnsRenamed(_ACCESS_TO_HOLDER_COLUMNS)


def _build_state_intervals(cards: DataFrame) -> DataFrame:
    """Return each state's holder and validity interval, which ends at the card's next state regardless of holder."""
    states = get_latest_rows(
        _parse_card_timestamps(cards.filter(filled(*_STATE_COLUMNS))),
        ["rowkey", "moment"],
        _STATE_COLUMNS,
    )
    return in_order(
        states, ["rowkey"], "moment", WEEK, following={"end": "moment"}
    ).select(
        *_HOLDER_KEYS,
        col("moment").alias("start"),
        coalesce("end", lit(MAX_EPOCH_SECONDS)).alias("end"),
        lit(1).alias("cards"),
        (col("cardstatustext") == CARD_STATUS_NORMAL).cast("int").alias("in_order"),
    )


def _candidate_blocked_intervals(states: DataFrame) -> DataFrame:
    """Return one interval per holder bounding any blocked-card access, as a cheap pre-filter that drops most events.

    It runs from the first blocked state to the end of the last, or until a card becomes permanently active if earlier.
    """
    is_blocked = col("in_order") == 0
    is_permanently_active = ~is_blocked & (col("end") == MAX_EPOCH_SECONDS)
    intervals = states.groupBy(*_HOLDER_KEYS).agg(
        F.min(when(is_blocked, col("start"))).alias("start"),
        least(
            F.max(when(is_blocked, col("end"))),
            F.min(when(is_permanently_active, col("start"))),
        ).alias("end"),
    )
    return intervals.filter(col("start") < col("end"))


def _clip_states_to_access_range(states: DataFrame, events: DataFrame) -> DataFrame:
    """Clip state intervals to the holder's first and last access event, keeping the original start as ``saved``."""
    access_ranges = events.groupBy(*_HOLDER_KEYS).agg(
        F.min("moment").alias("first"), F.max("moment").alias("last")
    )
    clipped_cols = {
        "saved": col("start"),
        "start": greatest("start", "first"),
        "end": least("end", col("last") + 1),
    }
    return (
        join_summary(states, access_ranges, _HOLDER_KEYS)
        .withColumns(clipped_cols)
        .filter(col("start") < col("end"))
    )
