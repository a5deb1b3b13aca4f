"""Formatting of chosen/rejected conversation pairs for preference training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    floor,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from courtlens.llm.expressions import prefix_scan
from courtlens.llm.skew import broadcast_if_small
from courtlens.operators.frames import with_parsed_columns
from courtlens.storage import snapshot

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``opening``, role, ``after_role``, text, ``closing`` and ``separator``.

    The loss mask covers the text and closing marker of each ``trained_role`` turn.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of ``(role, text)`` turns as a single string."""
        return array_join(transform(turns, lambda turn: self._render_turn(turn)), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask spans of the rendered turns: ``start`` and exclusive ``end`` in code points."""

        def build_span(turn: Column, turn_end: Column) -> Column:
            end = turn_end - len(self.separator)
            start = end - len(self.closing) - length(turn.text)
            return when(
                turn.role == self.trained_role,
                struct(start.alias("start"), end.alias("end")),
            )

        lengths = transform(turns, lambda turn: length(self._render_turn(turn)))
        return array_compact(zip_with(turns, prefix_scan(lengths), build_span))

    def is_imitated(self, turns: Column) -> Column:
        """Return whether any role or text contains a template marker, which could inject a fake turn."""
        markers = lit(
            [marker for marker in (self.opening, self.closing) if marker.strip()]
        ).cast("array<string>")
        contents = concat(turns.role, turns.text)
        return exists(
            markers,
            lambda marker: exists(contents, lambda content: content.contains(marker)),
        )

    def _render_turn(self, turn: Column) -> Column:
        return concat(
            lit(self.opening),
            turn.role,
            lit(self.after_role),
            turn.text,
            lit(self.closing + self.separator),
        )


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Build one training record per pair from rows of ``(pair_id, side, turn, role, text)``.

    ``side`` is ``chosen`` or ``rejected``, and ``turn`` is zero-based. The common prefix of ``prompt_turns``
    turns is rendered once, as ``prompt``. The remaining turns become the completions ``chosen`` and
    ``rejected``, with their loss mask spans in ``chosen_mask`` and ``rejected_mask``. Prompt and completion
    concatenate to the full conversation. ``status`` is ``ok``, or the reason to exclude the record from
    training: ``identical`` sides, ``no_answer`` in a completion, or ``markup`` in a text.

    To bound record size without dropping turns, a pair with more than ``turns_per_part`` turns is split
    into rows numbered by ``part``, whose texts can be concatenated. Each part has its own status.

    Rows are deduplicated. Null turn numbers sort first, and ties are broken by role and text. A null text
    becomes an empty string, a null role becomes ``unknown``, and null is a valid pair id. Rows with any
    other side are filtered out. Other columns are ignored, and empty input produces empty output.
    """
    message = struct(
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    keyed_turns = turns.filter(col("side").isin(*SIDES)).select(
        struct("pair_id").alias("pair"),
        floor(greatest("turn", lit(0)) / turns_per_part).alias("part"),
        "side",
        struct("turn", message.alias("message")).alias("entry"),
    )
    parts = _collect_turns(keyed_turns).join(
        broadcast_if_small(_find_divergent_parts(keyed_turns)), "pair", "left"
    )
    prefix_length = when(col("part") > col("fork"), 0).otherwise(
        common_prefix_length(*map(col, SIDES))
    )
    parts = with_parsed_columns(parts, prompt_turns=prefix_length)

    completions = {
        side: F.slice(side, col("prompt_turns") + 1, size(side)) for side in SIDES
    }
    has_answer = [
        array_contains(completions[side].role, template.trained_role) for side in SIDES
    ]
    status = (
        when(
            size(completions["chosen"]) + size(completions["rejected"]) == 0,
            "identical",
        )
        .when(~(has_answer[0] & has_answer[1]), "no_answer")
        .when(template.is_imitated(concat(*SIDES)), "markup")
        .otherwise("ok")
    )
    return parts.select(
        "pair.pair_id",
        "part",
        status.alias("status"),
        "prompt_turns",
        template.render(F.slice("chosen", 1, col("prompt_turns"))).alias("prompt"),
        *(template.render(completions[side]).alias(side) for side in SIDES),
        *(template.mask(completions[side]).alias(f"{side}_mask") for side in SIDES),
    )


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two arrays."""
    is_equal = zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return (array_position(array_append(is_equal, False), False) - 1).cast("int")


def _collect_turns(keyed_turns: DataFrame) -> DataFrame:
    def collect_sorted_messages(side: str) -> Column:
        return sort_array(
            collect_set(when(col("side") == side, col("entry")))
        ).message.alias(side)

    return keyed_turns.groupBy("pair", "part").agg(*map(collect_sorted_messages, SIDES))


def _find_divergent_parts(keyed_turns: DataFrame) -> DataFrame:
    """Return the first part where the sides differ for each multi-part pair. Such pairs are expected to be rare."""
    pair_flags = keyed_turns.groupBy("pair").agg(
        (F.min("part") < F.max("part")).alias("is_long")
    )
    multipart_pairs = broadcast_if_small(
        snapshot(pair_flags.filter("is_long").select("pair"))
    )
    divergent_parts = _collect_turns(keyed_turns.join(multipart_pairs, "pair")).filter(
        col("chosen") != col("rejected")
    )
    return snapshot(divergent_parts.groupBy("pair").agg(F.min("part").alias("fork")))
