"""Test bin packing against an item-by-item best-fit reference, and the resulting shard assignments."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from courtlens.llm.bin_packing import best_fit_decreasing
from courtlens.llm.queries import shard_manifest
from courtlens.llm.sharding import ShardConfig, plan_shards, shard_documents
from tests.llm.support import random_text, make_documents_df, with_conflicting_columns
from tests.support import to_multiset, make_df


def reference_bin_packing(sizes, capacity):
    """Yield the best-fit bin index for each item, in decreasing order of size."""
    free_space = []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (remaining, bin_id)
            for bin_id, remaining in enumerate(free_space)
            if remaining >= size
        ]
        remaining, bin_id = min(candidates, default=(capacity, len(free_space)))
        free_space[bin_id : bin_id + 1] = [remaining - size]
        yield bin_id


def total_size_per_bin(sizes_and_bins):
    totals = Counter()
    for size, bin_id in sizes_and_bins:
        totals[bin_id] += size
    return [totals[bin_id] for bin_id in range(len(totals))]


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("seed", range(10))
def test_best_fit_decreasing_matches_reference(seed):
    rng = random.Random(seed)
    sizes = [rng.randint(1, rng.choice([5, 60, 130])) for _ in range(seed * 100)]
    bins = [
        bin_id
        for count, bin_id in best_fit_decreasing(Counter(sizes), 100)
        for _ in range(count)
    ]
    assert bins == list(reference_bin_packing(sizes, 100))


def test_packing_cost_is_independent_of_item_count():
    runs = list(best_fit_decreasing({7: 10**11, 3: 10**11}, capacity=10**9))
    assert sum(count for count, _ in runs) == 2 * 10**11
    assert len(runs) < 2000 and max(bin_id for _, bin_id in runs) == 1000


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ([5] * 10, [10, 10, 15, 15]),
        ([900] + [1] * 30, [10, 10, 10, 900]),
        ([3, 4], [3, 4]),
        ([], []),
    ],
    ids=["ties", "oversized", "too few", "none"],
)
def test_fixed_shard_count_balances_sizes(sizes, expected):
    bins = [
        bin_id
        for count, bin_id in ShardConfig(count=4).pack(Counter(sizes))
        for _ in range(count)
    ]
    assert (
        sorted(total_size_per_bin(zip(sorted(sizes, reverse=True), bins, strict=True)))
        == expected
    )


@pytest.mark.parametrize("arguments", [{}, {"capacity": 5, "count": 2}, {"count": 0}])
def test_shard_config_requires_exactly_one_positive_limit(arguments):
    with pytest.raises(ValueError, match="either"):
        ShardConfig(**arguments)


def test_plan_colocates_duplicate_texts_and_matches_best_fit(spark):
    rng = random.Random(1)
    texts = [random_text(seed, rng.randint(1, 25)) for seed in range(150)]
    texts += rng.choices(texts, k=60)
    sizes = sorted(
        (copies * (len(text) + 1) for text, copies in Counter(texts).items()),
        reverse=True,
    )
    plan = plan_shards(
        make_documents_df(spark, enumerate(texts)), ShardConfig(capacity=700)
    ).collect()
    assert total_size_per_bin(
        (row.size, row.shard) for row in plan
    ) == total_size_per_bin(zip(sizes, reference_bin_packing(sizes, 700), strict=True))
    assert len({(texts[row.doc_id], row.shard) for row in plan}) == len(set(texts))
    assert_contiguous_slots(plan)


def test_plan_handles_edge_cases(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "é😀"),
        (3, random_text(1, 100_000)),
        *[(4, "again")] * 40,
        (4, "other"),
    ]
    plan = plan_shards(
        with_conflicting_columns(make_documents_df(spark, rows)), ShardConfig(count=8)
    ).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert to_multiset(row[:3] for row in plan) == to_multiset(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded
    )
    distinct_texts = {data for _, data in encoded}
    assert (
        len({(row.text_crc32, row.shard) for row in plan})
        == len({row.shard for row in plan})
        == len(distinct_texts)
    )
    assert_contiguous_slots(plan)


def test_sharding_preserves_rows_and_applies_sort_order(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (2, "b", None), (3, None, "z")]
    documents = make_df(spark, "doc_id long, text string, source string", rows)
    sharded = (
        shard_documents(documents, ShardConfig(count=1), order=-col("doc_id"))
        .orderBy("slot")
        .collect()
    )
    assert to_multiset(row[:3] for row in sharded) == to_multiset(rows)
    assert [row.doc_id for row in sharded] == [3, 2, 1, 1, 1]


def test_manifest_is_balanced_on_sample_data(spark, sample_tables):
    manifest = shard_manifest(spark, sample_tables).collect()
    sizes = total_size_per_bin((row.size, row.shard) for row in manifest)
    assert len(sizes) == 8 and max(sizes) < 1.002 * min(sizes)
    assert {(row.law, row.grown_shard) for row in manifest} == {("bytes", None)}
    assert_contiguous_slots(manifest)
