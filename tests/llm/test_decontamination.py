"""Tests for benchmark containment search against a brute-force reference."""

import random
import re

import pytest
from pyspark.sql.functions import col

from courtlens.llm import skew
from courtlens.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
    partition_upper_bound,
    signature_length,
)
from courtlens.llm.queries import benchmark_leaks
from tests.llm.support import (
    BLANK_TEXTS,
    run_reference_sql,
    random_text,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df


def benchmark(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


def reference_leaks(documents, items):
    def build_shingles(rows):
        tokenized = [
            (row_id, re.findall(r"[^\W_]+", (text or "").lower()))
            for row_id, text in set(rows)
        ]
        return [
            (row_id, {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))})
            for row_id, words in tokenized
            if words
        ]

    item_shingles = build_shingles(items)
    scores = (
        (doc_id, item_id, len(doc & item) / len(item))
        for doc_id, doc in build_shingles(documents)
        for item_id, item in item_shingles
    )
    return [pair for pair in scores if pair[2] >= 0.8]


def test_recall_at_threshold_across_document_sizes(spark):
    rng = random.Random(1)
    items = [
        (item_id, random_text(item_id, 4 + 5 * rng.randint(3, 12)))
        for item_id in range(120)
    ]
    documents = []
    for item_id, text in items:
        words = text.split()
        min_words = 4 + (len(words) - 4) * 4 // 5
        padding = random_text(-item_id - 1000, rng.choice([0, 30, 400, 3000]))
        documents += [
            (
                2 * item_id + shortfall,
                f"{padding} {' '.join(words[: min_words - shortfall])}",
            )
            for shortfall in (0, 1)
        ]
    expected = set(reference_leaks(documents, items))
    actual = set(
        find_contamination(
            make_documents_df(spark, documents), benchmark(spark, items)
        ).collect()
    )
    assert len(expected) == 120
    assert actual <= expected and len(actual) >= 0.99 * len(expected)


@pytest.mark.parametrize(
    "broadcast_rows", [skew.BROADCAST_ROWS, 0], ids=["broadcast", "shuffled"]
)
def test_handles_edge_case_rows(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    item = random_text(1, 44)
    words = random_text(1, 44).split()
    items = [
        *enumerate([*BLANK_TEXTS, "?!", "Two words", item, item, "la " * 30]),
        (5, item),
        (None, random_text(2, 20)),
    ]
    fragmented = f"{' '.join(words[22:])} {random_text(3, 500)} {' '.join(words[:22])}"
    texts = [
        *BLANK_TEXTS,
        "two, WORDS.",
        "two words more",
        item.upper().replace(" ", ",\n"),
        fragmented,
        "la " * 5,
    ]
    rows = [
        *enumerate([*texts, f"{random_text(4, 100_000)} {item}", random_text(5, 90)]),
        (None, item),
        *[(20, random_text(2, 20))] * 2,
    ]
    actual = find_contamination(
        with_conflicting_columns(make_documents_df(spark, rows)),
        with_conflicting_columns(benchmark(spark, items)),
    )
    assert (
        to_multiset(actual) == to_multiset(reference_leaks(rows, items))
        and len(reference_leaks(rows, items)) == 11
    )


def test_flag_and_drop_distinguish_rows_with_duplicate_ids(spark):
    item = random_text(1, 30)
    documents = make_documents_df(
        spark, [(1, item), (1, item), (1, "clean"), (None, item), (None, None)]
    )
    items = benchmark(spark, [(7, item), (3, item), (2, f"{item} longer")])
    contaminated = (True, 3, 3, 1.0)
    clean = (False, 0, None, None)
    expected = [
        (1, *contaminated),
        (1, *contaminated),
        (1, *clean),
        (None, *contaminated),
        (None, *clean),
    ]
    assert to_multiset(flag_contaminated(documents, items)) == to_multiset(expected)
    assert to_multiset(drop_contaminated(documents, items)) == to_multiset(
        [(1, "clean"), (None, None)]
    )


def test_signature_length_grows_with_partition_bound_and_shrinks_with_item_size(spark):
    bound = partition_upper_bound(col("size"))
    sizes = make_df(spark, "size int", [(0,), (1,), (900,), (1000,), (1025,)])
    lengths = sizes.select(
        bound, signature_length(bound, 8, 0.001), signature_length(bound, 80, 0.001)
    ).collect()
    assert lengths == [
        (1, 1, 1),
        (1, 1, 1),
        (1024, 593, 85),
        (1024, 593, 85),
        (1218, 705, 101),
    ]


def test_empty_benchmark_flags_no_documents(spark):
    assert to_multiset(
        flag_contaminated(make_documents_df(spark, [(1, "a")]), benchmark(spark, []))
    ) == to_multiset([(1, False, 0, None, None)])


def test_report_matches_reference_sql(spark, sample_tables):
    expected = run_reference_sql(benchmark_leaks, sample_tables)
    assert to_multiset(benchmark_leaks(spark, sample_tables)) == to_multiset(expected)
    assert any(contaminated for _, contaminated, *_ in expected)
