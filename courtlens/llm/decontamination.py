"""Benchmark contamination detection using size-partitioned MinHash containment search.

An item is *contained* in a document that has a given fraction of its distinct word shingles. A single
MinHash signature length is not enough, since the same overlap is a smaller fraction of a longer document.
As in Zhu et al., "LSH Ensemble" (VLDB 2016), documents are therefore partitioned by size, and each
partition's upper bound determines its signature length. Signatures are bottom-k sketches, which need
only one hash per shingle. Candidate pairs with overlapping signatures are verified on the exact shingles.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    lit,
    log2,
    lower,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from courtlens.llm.corpus import pack, text_key, unpack_documents
from courtlens.llm.expressions import evaluate_once, matches, ngrams
from courtlens.llm.skew import broadcast_if_small
from courtlens.storage import snapshot

# Case, punctuation and spacing are ignored, because a leaked item is often reformatted.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_PARTITIONS_PER_DOUBLING = 4


@dataclass(frozen=True)
class ContainmentConfig:
    """Containment search settings.

    A document contains an item if it has at least a ``threshold`` fraction of the item's shingles, each
    ``shingle_words`` words long. ``miss_rate`` bounds the false negative probability in the worst case:
    the shortest item, exactly at the threshold. The probability decreases exponentially for longer items.
    There are no false positives.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 0.001

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 <= self.miss_rate < 1
        ):
            raise ValueError(
                "Need shingle_words >= 1, 0 < threshold <= 1 and 0 <= miss_rate < 1."
            )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for each item ``(item_id, text)`` found in a document.

    Texts are not truncated. A text with fewer words than the shingle size becomes a single shingle, so such
    an item only matches a document with exactly the same words. Texts that are null or have no words never
    match. Rows are deduplicated by id and text, and null ids are valid. Other columns are ignored.
    If either input is empty, the result is empty.
    """
    return _find_contaminated_pairs(documents, benchmark, config).select(
        "key.doc_id", "item_id", "containment"
    )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and the ``n_items`` matched by :func:`find_contamination`.

    ``item_id`` and ``containment`` describe the item with the highest containment, with ties broken by
    smallest id. Both are null for a clean document.
    """
    top_item_id = F.min(struct((-col("containment")).alias("order"), "item_id"))[
        "item_id"
    ]
    aggregations = [
        count("*").alias("n_items"),
        top_item_id.alias("item_id"),
        F.max("containment").alias("containment"),
    ]
    match_stats = snapshot(
        _find_contaminated_pairs(documents, benchmark, config)
        .groupBy("key")
        .agg(*aggregations)
    )
    flagged = documents.select(text_key().alias("key")).join(
        broadcast_if_small(match_stats), "key", "left"
    )
    is_contaminated = col("n_items").isNotNull().alias("contaminated")
    n_items = zeroifnull("n_items").alias("n_items")
    return flagged.select(
        "key.doc_id", is_contaminated, n_items, "item_id", "containment"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Drop the rows matched by :func:`find_contamination`, leaving all columns unchanged."""
    contaminated_keys = snapshot(
        _find_contaminated_pairs(documents, benchmark, config).select("key").distinct()
    )
    return unpack_documents(
        pack(documents, key=text_key()).join(
            broadcast_if_small(contaminated_keys), "key", "left_anti"
        )
    )


def partition_upper_bound(size: Column) -> Column:
    """Return the maximum shingle count of the size partition for a document with ``size`` shingles."""
    partition = ceil(log2(greatest(size, lit(1))) * _PARTITIONS_PER_DOUBLING)
    return ceil(F.pow(2, partition / _PARTITIONS_PER_DOUBLING))


def signature_length(upper_bound: Column, min_overlap: int, miss_rate: float) -> Column:
    """Return the number of hashes to keep in each document signature of a size partition.

    Out of ``upper_bound`` shingles, the probability that the ``k`` smallest hashes miss every shared
    shingle is below ``(1 - k / upper_bound) ** min_overlap``.
    """
    return ceil(upper_bound * (1 - miss_rate ** (1 / min_overlap))).cast("int")


def _find_contaminated_pairs(
    documents: DataFrame, benchmark: DataFrame, config: ContainmentConfig
) -> DataFrame:
    texts = documents.select(text_key().alias("key"), "text")
    items = _shingle_benchmark_items(benchmark, config)
    return _verify_candidates(
        _find_candidate_pairs(texts, items, config), texts, items, config
    )


def _shingle_benchmark_items(
    benchmark: DataFrame, config: ContainmentConfig
) -> DataFrame:
    """Return each ``item`` with its distinct ``shingles`` and the overlap ``needed`` for a match."""
    deduplicated = benchmark.select("item_id", "text").distinct()
    items = deduplicated.select(
        struct("item_id", xxhash64("text").alias("content")).alias("item"),
        _build_shingles(col("text"), config).alias("shingles"),
        (F.size(_tokenize(col("text"))) < config.shingle_words).alias("is_fragment"),
    )
    # Use decimal arithmetic to avoid floating-point error: 0.55 * 100 must be exactly 55.
    required_overlap = ceil(
        F.size("shingles") * lit(config.threshold).cast("decimal(10,9)")
    ).cast("int")
    return snapshot(items.withColumn("needed", required_overlap)).filter(
        col("needed") > 0
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, config: ContainmentConfig
) -> DataFrame:
    """Return the ``(key, item)`` pairs whose signatures share a hash."""
    # An item's signature has one more hash than the number of shingles allowed to be missing,
    # so it always includes the smallest shared hash.
    item_hashes = sort_array(transform("shingles", lambda shingle: xxhash64(shingle)))
    item_signature = F.slice(item_hashes, 1, F.size("shingles") - col("needed") + 1)
    inverted_index = snapshot(
        items.select("item", "needed", explode(item_signature).alias("minimum"))
    )
    min_overlap = items.filter(~col("is_fragment")).agg(F.min("needed")).first()[0] or 1

    def build_signature(hashes: Column) -> Column:
        upper_bound = partition_upper_bound(F.size(hashes))
        min_hashes = F.slice(
            sort_array(hashes),
            1,
            signature_length(upper_bound, min_overlap, config.miss_rate),
        )
        return array(struct(upper_bound.alias("bound"), min_hashes.alias("minima")))

    hashes = ngrams(
        _tokenize(col("text")), config.shingle_words, _hash_shingle, whole_if_short=True
    )
    signatures = texts.select(
        "key", inline(evaluate_once(array_distinct(hashes), build_signature))
    )
    hash_matches = signatures.select(
        "key", "bound", explode("minima").alias("minimum")
    ).join(broadcast_if_small(inverted_index), "minimum")
    return snapshot(
        hash_matches.filter(col("bound") >= col("needed"))
        .select("key", "item")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, items: DataFrame, config: ContainmentConfig
) -> DataFrame:
    """Verify candidate pairs by counting shared shingles. Only shingles found in the benchmark are shuffled."""
    item_shingles = items.select(
        "item",
        "needed",
        F.size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    item_hashes = snapshot(
        item_shingles.select(xxhash64("shingle").alias("hash")).distinct()
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("key")), "key", "left_semi"
    )
    doc_shingles = candidate_texts.select(
        "key", explode(_build_shingles(col("text"), config)).alias("shingle")
    )
    doc_shingles = doc_shingles.join(
        broadcast_if_small(item_hashes), xxhash64("shingle") == col("hash"), "left_semi"
    ).distinct()

    shared_shingles = candidates.join(item_shingles, "item").join(
        doc_shingles, ["key", "shingle"]
    )
    verified = (
        shared_shingles.groupBy("key", "item", "needed", "size")
        .count()
        .filter(col("count") >= col("needed"))
    )
    return verified.select(
        "key", "item.item_id", (col("count") / col("size")).alias("containment")
    )


def _tokenize(text: Column) -> Column:
    return matches(lower(text), _WORD_PATTERN)


def _build_shingles(text: Column, config: ContainmentConfig) -> Column:
    return array_distinct(
        ngrams(_tokenize(text), config.shingle_words, _join_words, whole_if_short=True)
    )


def _join_words(*words: Column) -> Column:
    return concat_ws(" ", *words)


def _hash_shingle(*words: Column) -> Column:
    return xxhash64(_join_words(*words))
