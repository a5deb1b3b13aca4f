"""End-to-end tests on a synthetic corpus with injected defects, and per-stage tests on edge-case rows."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from courtlens.llm.corpus import read_corpus_table
from courtlens.storage import snapshot
from tests.llm.support import BLANK_TEXTS, random_text, with_conflicting_columns
from tests.support import make_df

COLUMNS = "doc_id long, text string, lang string, source string"
BENCHMARK_ITEM = random_text(1000, 30, vocabulary=40)
CLEAN_TEXTS = [random_text(seed, 1500, vocabulary=40) for seed in range(30)]
FAULTY_TEXTS = {
    "short": "too short",
    "repetitive": "again " * 100,
    "decorated": random_text(50, 400, vocabulary=40).replace(" ", "### "),
    "copy": CLEAN_TEXTS[0],
    "near copy": f"{CLEAN_TEXTS[1]} w1",
    "leak": f"{random_text(51, 400, vocabulary=40)} {BENCHMARK_ITEM} {random_text(52, 400, vocabulary=40)}",
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    documents = [
        (doc_id, text, "en", f"s{doc_id % 3}")
        for doc_id, text in enumerate([*CLEAN_TEXTS, *FAULTY_TEXTS.values()])
    ]
    tables = {
        "documents": make_df(spark, COLUMNS, documents),
        "labels": make_df(
            spark,
            "doc_id long, quality int, toxic int",
            [(doc_id, 1, 0) for doc_id in range(15)],
        ),
        "benchmark": make_df(spark, "item_id long, text string", [(0, BENCHMARK_ITEM)]),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_pipeline_drops_faulty_documents_then_mixes_and_writes_shards(
    spark, corpus, tmp_path
):
    corpus_pipeline.main([str(corpus), f"{tmp_path}/shards"])
    shards = [
        pq.read_table(tmp_path / "shards" / f"shard={shard_id}").to_pylist()
        for shard_id in range(8)
    ]
    assert all(
        [row["slot"] for row in shard] == list(range(len(shard))) for shard in shards
    )
    rows = [row for shard in shards for row in shard]
    assert all(row["text"] == CLEAN_TEXTS[row["doc_id"]] for row in rows)
    # The budget equals 45 documents: the first source is capped at 20, and the others split the remaining 25 at 2:1.
    assert Counter(row["source"] for row in rows) == {"s0": 20, "s1": 17, "s2": 8}
    assert sum(len({row["doc_id"] for row in shard}) for shard in shards) == 28


def test_shard_slots_preserve_stored_row_order(spark, corpus):
    documents = read_corpus_table(spark, corpus, "documents")
    sorted_df = snapshot(
        documents.repartitionByRange(4, "text").sortWithinPartitions("text")
    )
    rows = (
        corpus_pipeline.pack_shards(spark, sorted_df, corpus)
        .orderBy("shard", "slot")
        .collect()
    )
    assert [(row.shard, row.text) for row in rows] == sorted(
        (row.shard, row.text) for row in rows
    )


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("quality_rules", 4),
        ("simhash_near_dedup", 4),
        ("benchmark_decontamination", 6),
        ("source_mixing", 6),
        ("sharding", 7),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus, name, rows_left
):
    stage = dict(corpus_pipeline.STAGES)[name]
    contaminated_text = f"{random_text(53, 1470, vocabulary=40)} {BENCHMARK_ITEM}"
    rows = [
        (doc_id, text, None, None)
        for doc_id, text in enumerate([*BLANK_TEXTS, contaminated_text])
    ]
    rows += [*[(5, CLEAN_TEXTS[0], None, None)] * 2, (None, CLEAN_TEXTS[1], None, None)]
    input_df = with_conflicting_columns(make_df(spark, COLUMNS, rows))
    result = stage(spark, input_df, corpus)
    assert result.columns == input_df.columns
    assert [(row.key, row.size, row["a.b"]) for row in result.collect()] == [
        ("given",) * 3
    ] * rows_left
    assert stage(spark, make_df(spark, COLUMNS, []), corpus).collect() == []
