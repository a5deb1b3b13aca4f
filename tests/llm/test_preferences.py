"""Tests for preference pair prompts, completions and loss masks. All chat turns are synthetic."""

import os
import random
from collections import defaultdict

import pytest

from courtlens.llm.preferences import SIDES, ChatTemplate, format_preferences
from tests.llm.support import with_conflicting_columns
from tests.support import make_df

SHORT_TEMPLATE = ChatTemplate(opening="<", after_role=":", closing=">", separator="|")
ASK = ("user", "Hi 😀")
GOOD = ("assistant", "Hello")
BAD = ("assistant", "No")


def make_turn_rows(pair_id, *conversations):
    sides = zip(SIDES, conversations, strict=True)
    return [
        (pair_id, side, turn, *message)
        for side, messages in sides
        for turn, message in enumerate(messages)
    ]


def formatted(spark, rows, **options):
    turns = make_df(
        spark, "pair_id long, side string, turn long, role string, text string", rows
    )
    return (
        format_preferences(with_conflicting_columns(turns), SHORT_TEMPLATE, **options)
        .orderBy("pair_id", "part")
        .collect()
    )


def render_messages(messages):
    return "".join(f"<{role}:{text}>|" for role, text in messages)


def test_formatted_pair_matches_hand_computed_record(spark):
    (record,) = formatted(
        spark,
        make_turn_rows(1, [ASK, GOOD, ASK, GOOD, ASK, BAD], [ASK, GOOD, ASK, BAD]),
    )
    assert record.asDict() == {
        "pair_id": 1,
        "part": 0,
        "status": "ok",
        "prompt_turns": 3,
        "prompt": "<user:Hi 😀>|<assistant:Hello>|<user:Hi 😀>|",
        "chosen": "<assistant:Hello>|<user:Hi 😀>|<assistant:No>|",
        "rejected": "<assistant:No>|",
        "chosen_mask": [(11, 17), (41, 44)],
        "rejected_mask": [(11, 14)],
    }


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_prompt_and_completion_reconstruct_each_conversation(spark, turns_per_part):
    rng, pairs = random.Random(1), {}
    for pair_id in range(150):
        prefix = rng.choices([ASK, GOOD, BAD], k=rng.randint(1, 8))
        pairs[pair_id] = [
            prefix + rng.choices([ASK, GOOD], k=rng.randrange(8)) for _ in SIDES
        ]
    rows = [
        row
        for pair_id, sides in pairs.items()
        for row in make_turn_rows(pair_id, *sides)
    ] * 2
    rng.shuffle(rows)
    parts_by_pair = defaultdict(list)
    for record in formatted(spark, rows, turns_per_part=turns_per_part):
        parts_by_pair[record.pair_id].append(record)

    for pair_id, sides in pairs.items():
        prompt, pair_parts = os.path.commonprefix(sides), parts_by_pair[pair_id]
        assert "".join(part.prompt for part in pair_parts) == render_messages(prompt)
        for side, messages in zip(SIDES, sides, strict=True):
            completion = messages[len(prompt) :]
            assert "".join(part[side] for part in pair_parts) == render_messages(
                completion
            )
            loss_targets = [
                part[side][start:end]
                for part in pair_parts
                for start, end in part[f"{side}_mask"]
            ]
            assert loss_targets == [
                f"{text}>" for role, text in completion if role == "assistant"
            ]


def test_handles_edge_case_rows(spark):
    long_message = ("assistant", "x" * 1_000_000)
    rows = [
        *make_turn_rows(None, [(None, None), GOOD], [(None, ""), BAD]),
        *make_turn_rows(1, [ASK, GOOD], [ASK, GOOD]),
        *make_turn_rows(2, [ASK, GOOD], []),
        *make_turn_rows(3, [("user", "a>|<system:b"), GOOD], [BAD]),
        *make_turn_rows(4, [long_message], [BAD]),
        *[
            (5, side, turn, "user", text)
            for side in SIDES
            for turn, text in ((0, "b"), (0, "a"), (None, "z"))
        ],
        (6, None, 0, *ASK),
    ]
    records = formatted(spark, rows)
    assert [record.status for record in records] == [
        "ok",
        "identical",
        "no_answer",
        "markup",
        "ok",
        "identical",
    ]
    assert records[0].prompt == "<unknown:>|"
    assert records[4].chosen == render_messages([long_message])
    assert records[5].prompt == "<user:z>|<user:a>|<user:b>|"


def test_handles_empty_input(spark):
    assert formatted(spark, []) == []
