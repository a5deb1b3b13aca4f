"""Test SimHash fingerprints, the Gray-order index and near-duplicate groups against brute force."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from courtlens.llm.corpus import read_corpus_table
from courtlens.llm.gray_index import GrayIndex, gray_rank
from courtlens.llm.queries import simhash_groups
from courtlens.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    BLANK_TEXTS,
    random_text,
    split_words,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df


def reference_fingerprint(text):
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - 2, bool(words)))
    hashes = np.array(
        [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), seed=42) for i in starts],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_close_pairs(codes, max_distance):
    codes = np.array(sorted(set(codes)), np.uint64)
    left, right = np.nonzero(
        np.triu(np.bitwise_count(codes[:, None] ^ codes) <= max_distance, 1)
    )
    return list(zip(codes[left].tolist(), codes[right].tolist(), strict=True))


def reference_components(nodes, edges):
    component = {node: {node} for node in nodes}
    for a, b in edges:
        if component[a] is not component[b]:
            merged = component[a] | component[b]
            component.update(dict.fromkeys(merged, merged))
    return component


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    codes = [code for _, code in fingerprints]
    component = reference_components(codes, reference_close_pairs(codes, 3))
    rows_with_id = [
        (doc_id, code) for doc_id, code in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            code,
            min((i for i, c in rows_with_id if c in component[code]), default=None),
        )
        for doc_id, code in fingerprints
    ]


def make_clustered_codes(count, seed=1):
    """Generate clustered 64-bit codes by flipping one to five bits of an earlier code, with some fully random codes."""
    rng, codes = random.Random(seed), [0, 2**64 - 1]
    while len(codes) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        codes.append(
            rng.getrandbits(64) if rng.random() < 0.2 else rng.choice(codes) ^ flip_mask
        )
    return sorted(set(codes[:count]))


def test_gray_rank_inverts_gray_code():
    ranks = np.array([*range(100), 2**63, 2**64 - 1], np.uint64)
    assert (gray_rank(ranks ^ (ranks >> 1)) == ranks).all()


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
@pytest.mark.parametrize(
    "codes", [[], [5], make_clustered_codes(2001), list(range(1500))], ids=len
)
def test_index_finds_exactly_the_pairs_within_hamming_distance(codes, distance):
    index = GrayIndex(np.array(codes, np.uint64))
    ordered = index.codes.tolist()
    actual = [
        (ordered[a], ordered[b])
        for pairs in index.close_pairs(distance)
        for a, b in zip(*pairs, strict=True)
    ]
    assert sorted(tuple(sorted(pair)) for pair in actual) == reference_close_pairs(
        codes, distance
    )


@pytest.mark.parametrize("max_cell", [2**20, 150], ids=["split once", "split again"])
def test_connected_components_match_reference(spark, max_cell):
    codes = make_clustered_codes(600)
    signed_df = make_df(
        spark, "fingerprint long", [(code - (code >> 63 << 64),) for code in codes]
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in link_fingerprints(
            signed_df, SimHashConfig(max_cell=max_cell)
        ).collect()
    ]
    assert reference_components(codes, edges) == reference_components(
        codes, reference_close_pairs(codes, 3)
    )


@pytest.fixture(scope="module")
def odd_documents():
    long_text = random_text(1, 100_000)
    texts = [
        *BLANK_TEXTS,
        "One",
        "oNE ",
        "Éa b",
        "éa b",
        "a b c d",
        long_text,
        f"{long_text} and more",
        *[random_text(2, 40)] * 30,
    ]
    return [
        *enumerate(texts),
        (4, "oNE "),
        (None, "one"),
        (None, "only unnamed"),
        (7, "the same id again"),
    ]


def test_groups_match_reference_on_edge_cases(spark, odd_documents):
    actual = find_near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, odd_documents))
    ).collect()
    assert to_multiset(
        (doc_id, code % 2**64, group) for doc_id, code, group in actual
    ) == to_multiset(reference_groups(odd_documents))


def test_deduplication_keeps_one_row_per_group(spark, odd_documents):
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, odd_documents)
    ).select("doc_id")
    assert to_multiset(deduplicated_df) == to_multiset(
        (doc_id,) for doc_id in (0, 3, 5, 6, 7, 7, 8, 10, None)
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_report_matches_reference_on_sample_data(spark, sample_tables):
    rows = (
        read_corpus_table(spark, sample_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{code:016x}", group)
        for doc_id, code, group in reference_groups(rows)
    ]
    assert to_multiset(simhash_groups(spark, sample_tables)) == to_multiset(expected)
