"""Tests for data mix targets, epochs and training positions against hand-computed values."""

from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException

from courtlens.llm.curriculum import (
    MixBudget,
    assign_schedules,
    mix_documents,
    plan_mix,
)
from courtlens.llm.queries import source_mix
from tests.llm.support import (
    BLANK_TEXTS,
    random_text,
    split_words,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df


def make_source_documents_df(spark, rows):
    return make_df(spark, "doc_id long, text string, source string", rows)


def make_schedules_df(spark, *rows):
    return make_df(spark, "source string, schedule array<double>", rows)


def test_assigns_schedules_round_robin_in_code_point_order_with_nulls_last(spark):
    documents = make_source_documents_df(
        spark, [(0, "", source) for source in ("b", None, "😀", "B", "～", "", "b")]
    )
    weights = {
        source: weight
        for source, (weight,) in assign_schedules(documents, [[5], [2], [1]]).collect()
    }
    assert weights == {"": 5, "B": 2, "b": 1, "～": 5, "😀": 2, None: 1}


def test_redistributes_excess_budget_until_no_source_exceeds_max_epochs(spark):
    sizes = {"tiny": 10, "small": 70, "large": 120, None: 100, "unscheduled": 20}
    documents = make_source_documents_df(
        spark,
        [
            (doc_id, "word", source)
            for source, size in sizes.items()
            for doc_id in range(size)
        ],
    )
    schedules = make_schedules_df(
        spark,
        ("tiny", [5.0]),
        ("small", [4.0, 0.0]),
        ("large", [1.0]),
        (None, [0.0, 2.0, 0.0]),
    )
    plan = plan_mix(documents, schedules, MixBudget(share=1.5, max_epochs=2))
    expected = {"tiny": 20, "small": 140, "large": 160, None: 160, "unscheduled": 0}
    assert to_multiset(plan.groupBy("source", "target").sum("taken")) == to_multiset(
        (s, float(n), n) for s, n in expected.items()
    )


def test_positions_follow_inverse_schedule_cdf_and_order_documents(spark):
    documents = make_source_documents_df(
        spark,
        [
            (doc_id, "a b", source)
            for source in ("rising", "flat", "late")
            for doc_id in range(50)
        ],
    )
    schedules = make_schedules_df(
        spark, ("rising", [0.0, 2.0]), ("flat", [1.0]), ("late", [0.0, 0.0, 4.0])
    )
    mixed = mix_documents(documents, schedules, position_column="time").collect()
    assert [row.time for row in mixed] == sorted(row.time for row in mixed)
    inverse_cdfs = {
        "flat": lambda q: q,
        "rising": lambda q: q**0.5,
        "late": lambda q: (1 + q**0.5) / 2,
    }
    for source, inverse_cdf in inverse_cdfs.items():
        expected = [inverse_cdf((rank + 0.5) / 50) for rank in range(50)]
        assert [row.time for row in mixed if row.source == source] == pytest.approx(
            expected
        )


def test_plan_for_edge_case_rows_is_independent_of_partitioning(spark):
    rows = [(doc_id, text, "wordless") for doc_id, text in enumerate(BLANK_TEXTS)]
    rows += [
        (None, None, None),
        (4, random_text(1, 100_000), None),
        *[(5, "a b c", "s")] * 3,
        (5, "d e", "s"),
    ]
    schedules = make_schedules_df(
        spark, ("wordless", [1.0]), (None, [1.0]), ("s", [1.0])
    )
    budget = MixBudget(9, max_epochs=2)
    documents = with_conflicting_columns(make_source_documents_df(spark, rows))
    plan, repartitioned_plan = (
        plan_mix(df, schedules, budget).collect()
        for df in (documents, documents.repartition(3))
    )
    sizes = [(doc_id, len(split_words(text))) for doc_id, text, _ in rows]
    assert to_multiset(
        (row.doc_id, row.size, row.taken) for row in plan
    ) == to_multiset((doc_id, size, 2 * size) for doc_id, size in sizes)
    assert Counter(map(repr, plan)) == Counter(map(repr, repartitioned_plan))


@pytest.mark.parametrize(
    "schedules", [[[1.0, -1.0]], [[1.0], [2.0]]], ids=["negative", "two of them"]
)
def test_rejects_invalid_schedules(spark, schedules):
    with pytest.raises(PySparkException, match="needs one schedule"):
        plan_mix(
            make_source_documents_df(spark, [(1, "a", "s")]),
            make_schedules_df(spark, *(("s", schedule) for schedule in schedules)),
        )


def test_source_mix_report_on_sample_data(spark, sample_tables):
    by_source = defaultdict(list)
    for row in source_mix(spark, sample_tables).collect():
        by_source[row.source].append(row)
    target_weight_ratios = set()
    for source_index, (_, rows) in enumerate(sorted(by_source.items())):
        size, target = rows[0].source_size, rows[0].target
        assert size == sum(row.size for row in rows) and target <= 2 * size
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        if target < 2 * size:
            target_weight_ratios.add(round(target / (5, 2, 1)[source_index % 3], 6))
    assert len(target_weight_ratios) == 1
    first_rows = [rows[0] for rows in by_source.values()]
    assert sum(row.target for row in first_rows) == pytest.approx(
        1.5 * sum(row.source_size for row in first_rows)
    )
