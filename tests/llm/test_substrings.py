"""Test that anchor-based substring deduplication matches a brute-force comparison of every window."""

from collections import Counter
from itertools import product

import pytest

from courtlens.llm.queries import repeated_passages
from courtlens.llm.substrings import (
    DIFFERENCE_COVERS,
    Anchoring,
    remove_repeated_passages,
)
from tests.llm.support import (
    BLANK_TEXTS,
    run_reference_sql,
    random_text,
    split_words,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import to_multiset


def reference_substring_dedup(rows, window):
    doc_words = [split_words(text) for _, text in rows]
    window_hashes = [
        [hash(tuple(words[i : i + window])) for i in range(len(words) - window + 1)]
        for words in doc_words
    ]
    counts = Counter(window_hash for hashes in window_hashes for window_hash in hashes)
    for (doc_id, _), words, hashes in zip(rows, doc_words, window_hashes, strict=True):
        removed = {
            i + k
            for i, window_hash in enumerate(hashes)
            if counts[window_hash] > 1
            for k in range(window)
        }
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def run_substring_dedup(documents, window):
    rows = remove_repeated_passages(documents, window).collect()
    return to_multiset(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in rows
    )


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_anchor_density_is_below_one_quarter():
    assert len(Anchoring.for_window(35).anchors(10_000)) < 2500


def test_removes_only_full_window_matches_at_every_offset(spark):
    texts = []
    for *prefix_lengths, length in product(range(21), range(21), (34, 35)):
        passage = random_text(len(texts), length)
        for prefix_length in prefix_lengths:
            texts.append(f"{random_text(10_000 + len(texts), prefix_length)} {passage}")
    rows = list(enumerate(texts))
    actual = run_substring_dedup(make_documents_df(spark, rows).repartition(5), 35)
    assert actual == to_multiset(reference_substring_dedup(rows, 35))
    assert Counter(n_removed for _, _, n_removed, _ in actual) == {0: 882, 35: 882}


@pytest.mark.parametrize("window", [1, 12, 35, 50])
def test_matches_reference_on_edge_cases(spark, window):
    shared = random_text(1, 60)
    texts = [
        *BLANK_TEXTS,
        "short",
        "short",
        "la " * window,
        "ho " * (window + 1),
        shared.replace(" ", "\n\t"),
    ]
    texts += [
        f"{random_text(seed, seed)} {shared} é{seed}" for seed in range(2, 40)
    ] + [shared.upper()]
    texts += [random_text(seed, 300, vocabulary=2) for seed in range(5)] + [
        f"{random_text(50, 60_000)} {random_text(50, 55)}"
    ]
    rows = [
        *enumerate(texts),
        *[(99, random_text(99, 70))] * 2,
        (99, random_text(98, 70)),
        (None, shared),
        (None, random_text(97, 60)),
    ]
    assert run_substring_dedup(
        with_conflicting_columns(make_documents_df(spark, rows)), window
    ) == to_multiset(reference_substring_dedup(rows, window))


def test_handles_skew_from_heavily_duplicated_row(spark):
    duplicated_text = random_text(1, 80)
    overlapping_rows = [
        (seed, f"{random_text(seed, 40)} {random_text(1, 20 + seed % 30)}")
        for seed in range(2, 402)
    ]
    rows = [*[(1, duplicated_text)] * 200, *overlapping_rows]
    assert run_substring_dedup(
        make_documents_df(spark, rows).repartition(5), 35
    ) == to_multiset(reference_substring_dedup(rows, 35))


def test_preserves_whitespace_around_removed_spans(spark):
    rows = [(1, "Ä\n\nx y  z\tmid x y z\nend\n"), (2, None), (3, " untouched  text\n")]
    result = sorted(
        remove_repeated_passages(make_documents_df(spark, rows), window=3).collect()
    )
    assert [(row.text, row.removed) for row in result] == [
        ("Ä\n\n\tmid \nend\n", [(1, 4), (5, 8)]),
        (None, []),
        (" untouched  text\n", []),
    ]


def test_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, sample_tables):
    assert to_multiset(repeated_passages(spark, sample_tables)) == to_multiset(
        run_reference_sql(repeated_passages, sample_tables)
    )
