"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and a Gray-order index.

Fingerprints are deduplicated, then assigned to buckets (the ``cell`` column) so that every near-duplicate
pair shares a bucket and each bucket fits in one task. Each task searches its bucket with a :class:`GrayIndex`
and emits at most one edge per fingerprint. Spark then computes connected components from the edges.
"""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_and,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    lit,
    log2,
    posexplode,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from courtlens.llm.corpus import join_documents, row_key, unpack_documents
from courtlens.llm.expressions import evaluate_once
from courtlens.llm.gray_index import GrayIndex
from courtlens.llm.skew import skew_join
from courtlens.operators.components import connected_components
from courtlens.operators.frames import union_by_name
from courtlens.storage import snapshot

SEED = 42
# Target number of fingerprints per bucket after a split: enough to amortize the Python UDF call overhead.
_TYPICAL_BUCKET_SIZE = 4096
_SHINGLE_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash near-duplicate detection.

    Texts match if the Hamming distance between their word-shingle fingerprints is at most ``max_distance``.
    ``max_cell`` is the maximum number of fingerprints one task indexes. It does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    max_cell: int = 2**20

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or self.max_cell < 2**self.max_distance
        ):
            raise ValueError(
                "Need shingle_words >= 1, max_distance >= 0 and max_cell >= 2 ** max_distance."
            )


def find_near_duplicate_groups(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts are never truncated. Null, empty and blank texts have fingerprint 0, which is matched like any
    other. Duplicate rows are preserved, and ``component_id`` is null only if every id in the component
    is null. Other columns are ignored, and empty input yields empty output.
    """
    fingerprint_col = fingerprint(col("text"), config.shingle_words)
    fingerprints = snapshot(
        documents.select("doc_id", fingerprint_col.alias("fingerprint"))
    )
    nodes = _with_components(fingerprints, F.min("doc_id"), config)
    agg_exprs = [F.min("first").alias("component_id"), count("*").alias("n_rows")]
    component_ids = snapshot(nodes.groupBy("component").agg(*agg_exprs))
    labelled = skew_join(
        nodes.withColumnRenamed("n_rows", "copies"), component_ids, "component"
    )
    component_lookup = snapshot(
        labelled.select("fingerprint", "component_id", col("copies").alias("n_rows"))
    )
    return skew_join(fingerprints, component_lookup, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep one row per group from :func:`find_near_duplicate_groups`, with all columns unchanged.

    The row with the smallest ``doc_id`` is kept (nulls last). Identical rows are deduplicated, and a
    row hash breaks ties between different rows with the same id.
    """
    fingerprint_col = fingerprint(col("text"), config.shingle_words)
    fingerprints = snapshot(
        documents.select(row_key().alias("key"), fingerprint_col.alias("fingerprint"))
    )
    nodes = _with_components(
        fingerprints,
        F.min(struct(isnull("key.doc_id").alias("unnamed"), "key")),
        config,
    )
    retained_keys = nodes.groupBy("component").agg(F.min("first")["key"].alias("key"))
    return unpack_documents(join_documents(documents, retained_keys))


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the text's 64-bit SimHash as a long.

    A bit is set if it is set in the XXH64 hash of more than half the shingles. ASCII letters are
    lowercased. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return arrow_udf(hash_batch, "long")(text.cast("binary"))


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _with_components(
    fingerprints: DataFrame, first_agg: Column, config: SimHashConfig
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``n_rows``, ``first`` (from ``first_agg``) and ``component``."""
    nodes = snapshot(
        fingerprints.groupBy("fingerprint").agg(
            count("*").alias("n_rows"), first_agg.alias("first")
        )
    )
    components = connected_components(snapshot(link_fingerprints(nodes, config)))
    labelled = nodes.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return snapshot(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    )


def link_fingerprints(
    distinct_fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``(a, b)`` edges with the same connected components as the graph of all near-duplicate fingerprint pairs."""
    max_distance = config.max_distance

    def find_edges(bucket: pa.Table) -> pa.Table:
        index = GrayIndex(np.unique(bucket["fingerprint"].to_numpy()).view(np.uint64))
        representatives = index.representatives(max_distance)
        needs_edge = representatives != index.codes
        return pa.table(
            {
                "a": representatives[needs_edge].view(np.int64),
                "b": index.codes[needs_edge].view(np.int64),
            }
        )

    return (
        _assign_buckets(distinct_fingerprints, config)
        .groupBy("cell")
        .applyInArrow(find_edges, "a long, b long")
        .distinct()
    )


def _assign_buckets(
    distinct_fingerprints: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Return ``(cell, fingerprint)`` rows by splitting the input once, then splitting oversized buckets until all fit."""
    varying_mask = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    agg_exprs = [count("*").alias("n_rows"), varying_mask.alias("varying")]
    masks = _build_disjoint_masks(config.max_distance + 1)
    is_oversized = col("n_rows") > config.max_cell

    initial_masks = lit(
        distinct_fingerprints.agg(*agg_exprs).select(masks).first()[0]
    ).cast("array<long>")
    finalized = []
    pending = _split_buckets(
        distinct_fingerprints.withColumns({"cell": lit(0), "masks": initial_masks})
    )
    while True:
        bucket_stats = pending.groupBy("cell").agg(*agg_exprs)
        if bucket_stats.filter(is_oversized).isEmpty():
            return union_by_name([*finalized, pending])
        with_stats = skew_join(
            pending,
            snapshot(bucket_stats.withColumn("masks", when(is_oversized, masks))),
            "cell",
        )
        finalized.append(with_stats.filter(~is_oversized).select("cell", "fingerprint"))
        pending = _split_buckets(with_stats)


def _split_buckets(assignments: DataFrame) -> DataFrame:
    """Assign each fingerprint to one child bucket per entry in its ``masks``."""
    exploded = assignments.select(
        "cell", "fingerprint", posexplode("masks").alias("way", "mask")
    )
    bucket_id = xxhash64("cell", "way", col("fingerprint").bitwiseAND(col("mask")))
    return snapshot(exploded.select(bucket_id.alias("cell"), "fingerprint"))


def _build_disjoint_masks(n_masks: int) -> Column:
    """Distribute a bucket's varying bits round-robin across ``n_masks`` disjoint masks.

    Fingerprints that differ in fewer than ``n_masks`` bits are equal under at least one mask.
    """
    bits_per_mask = greatest(
        ceil(log2(col("n_rows") / _TYPICAL_BUCKET_SIZE)), lit(2)
    ).cast("int")
    single_bits = expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    varying_bits = F.filter(
        single_bits, lambda bit: bit.bitwiseAND(col("varying")) != 0
    )

    def build_mask(bits: Column, mask_idx: int) -> Column:
        return aggregate(
            F.filter(bits, lambda _, i: i % n_masks == mask_idx),
            expr("0L"),
            lambda acc, x: acc.bitwiseOR(x),
        )

    return evaluate_once(
        F.slice(varying_bits, 1, n_masks * bits_per_mask),
        lambda bits: array(*(build_mask(bits, i) for i in range(n_masks))),
    )
