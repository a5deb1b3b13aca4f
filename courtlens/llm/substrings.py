"""Exact substring deduplication across a corpus using difference-cover anchors.

A difference cover is a set of residues modulo a period whose pairwise differences include every residue.
Any two word positions can therefore be shifted into the cover by a common offset smaller than the period
(Burkhardt and Kärkkäinen, CPM 2003). So two identical windows share an *anchor*: a shorter window that
starts at a cover position in both.

1. Hash anchors at cover positions only, and keep those that occur more than once.
2. Extend each to all the full windows that contain it, and compare these candidates by 128-bit hash.
3. Remove the words covered by duplicate windows.

Occurrences are counted rather than compared pairwise, so the cost is linear in the number of occurrences.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    struct,
    when,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_64_digest, xxh3_128_digest

from courtlens.llm.corpus import pack, text_key, unpack_documents
from courtlens.llm.expressions import word_count
from courtlens.storage import releasing_shuffles, snapshot

# Perfect difference sets, keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}
_REMOVAL_RESULT_SCHEMA = (
    "struct<text: binary, removed: array<struct<start: int, end: int>>>"
)
_TEXT_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Anchoring:
    """Anchor positions and length for windows of ``window`` words."""

    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> "Anchoring":
        """Choose the largest period whose anchors span at least a third of the window.

        Shorter anchors would produce too many false-positive matches.
        """
        if window < 1:
            raise ValueError("A window needs at least one word.")
        return cls(
            window,
            max(
                period
                for period in DIFFERENCE_COVERS
                if 3 * (window - period + 1) >= window
            ),
        )

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1

    def anchors(self, n_words: int) -> np.ndarray:
        """Return a text's anchor start positions. A text shorter than one window has none."""
        n_positions = n_words - self.anchor_words + 1 if n_words >= self.window else 0
        starts = np.add.outer(
            np.arange(0, n_positions, self.period), DIFFERENCE_COVERS[self.period]
        ).ravel()
        return starts[starts < n_positions]

    def extend(self, anchors: np.ndarray, n_words: int) -> np.ndarray:
        """Return the sorted start positions of all full windows that contain any of ``anchors``."""
        starts = np.unique(np.subtract.outer(anchors, np.arange(self.period)))
        return starts[(starts >= 0) & (starts + self.window <= n_words)]


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document, and matching uses the original input.
    Words must match exactly; whitespace is ignored when matching and preserved around removed spans.
    Adds ``n_words``, ``n_removed`` and ``removed``, a list of end-exclusive word position ranges.

    Null, empty and short texts are unchanged, and long texts are never truncated. A duplicate row counts
    as another occurrence. Ids may be null or duplicated, and empty input yields empty output. Other
    columns pass through, but output columns overwrite input columns of the same name.
    """
    anchoring = Anchoring.for_window(window)
    packed = pack(documents, key=text_key(), text=col("text"))
    with releasing_shuffles(documents.sparkSession):
        anchors = snapshot(_find_duplicate_anchors(packed, anchoring))
    unique_windows = _find_unique_windows(packed.join(anchors, "key"), anchoring)

    joined = packed.join(anchors, "key", "left").join(unique_windows, "key", "left")
    candidate_text = when(col("anchors").isNotNull(), col("text").cast("binary"))
    removed_spans = coalesce("cut.removed", array())
    return unpack_documents(
        joined.withColumn(
            "cut",
            _remove_duplicate_windows(
                anchoring, candidate_text, col("anchors"), col("alone")
            ),
        ),
        doc_id=col("key.doc_id"),
        text=coalesce(col("cut.text").cast("string"), "text"),
        n_words=word_count(col("text")),
        n_removed=aggregate(
            removed_spans, expr("0L"), lambda acc, span: acc + span.end - span.start
        ),
        removed=removed_spans,
    )


def _find_duplicate_anchors(packed: DataFrame, anchoring: Anchoring) -> DataFrame:
    """Return the start positions of duplicate anchors for each ``key``, in the ``anchors`` column."""

    def hash_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            starts, digests = [], []
            for words in map(_TokenizedText, batch["text"]):
                starts.append(anchoring.anchors(len(words)))
                digests.append(
                    b"".join(
                        map(
                            xxh3_64_digest,
                            words.windows(starts[-1], anchoring.anchor_words),
                        )
                    )
                )
            hashes, is_batch_duplicate = _salt_duplicate_hashes(
                np.frombuffer(b"".join(digests), np.int64)
            )
            yield _build_offset_batch(
                batch, starts, hash=hashes, repeated=is_batch_duplicate
            )

    anchor_hashes = _map_text_batches(
        packed, hash_anchors, "start int, hash long, repeated boolean"
    )
    flagged = anchor_hashes.withColumn(
        "met", count("*").over(Window.partitionBy("hash")) > 1
    )
    duplicates = flagged.filter(col("repeated") | col("met"))
    # Duplicate rows share a key. Deduplicate while ``start`` is still part of the shuffle key to avoid skew.
    return _collect_starts_by_key(
        duplicates.select("doc_id", "content", "start").distinct(), "anchors"
    )


def _salt_duplicate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flag hashes that repeat within this batch and salt all but the first occurrence of each.

    These are already known duplicates, and one unsalted copy is enough to match other batches. A very
    common passage therefore sends only one row per batch to the task that counts its hash.
    """
    _, first_indices, inverse, counts = np.unique(
        hashes, return_index=True, return_inverse=True, return_counts=True
    )
    salted = np.arange(len(hashes)) + hashes.sum()
    salted[first_indices] = hashes[first_indices]
    return salted, counts[inverse] > 1


def _find_unique_windows(candidates: DataFrame, anchoring: Anchoring) -> DataFrame:
    """Return the start positions of candidate windows that occur only once for each ``key``, in the ``alone`` column.

    Finding unique windows rather than duplicates needs only an aggregation: ``any_value`` recovers the
    sole row of a single-row group.
    """

    def hash_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            starts, digests = [], []
            for words, anchors in zip(
                map(_TokenizedText, batch["text"]), batch["anchors"], strict=True
            ):
                starts.append(anchoring.extend(anchors.values.to_numpy(), len(words)))
                digests.append(
                    b"".join(
                        map(
                            xxh3_128_digest, words.windows(starts[-1], anchoring.window)
                        )
                    )
                )
            high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            yield _build_offset_batch(batch, starts, high=high, low=low)

    window_hashes = _map_text_batches(
        candidates, hash_windows, "start int, high long, low long", "anchors"
    )
    location_aggs = [
        any_value(name).alias(name) for name in ("doc_id", "content", "start")
    ]
    window_counts = window_hashes.groupBy("high", "low").agg(
        count("*").alias("count"), *location_aggs
    )
    return _collect_starts_by_key(window_counts.filter(col("count") == 1), "alone")


def _remove_duplicate_windows(
    anchoring: Anchoring, text: Column, anchors: Column, unique_starts: Column
) -> Column:
    """Return a struct of the deduplicated text and the merged removed ranges, or null if nothing is removed."""

    def deduplicate_text(
        text: bytes, anchors: np.ndarray, unique_starts: list[int]
    ) -> dict | None:
        word_starts, word_ends = _find_word_offsets(text)
        starts = np.setdiff1d(
            anchoring.extend(anchors, len(word_starts)),
            unique_starts,
            assume_unique=True,
        )
        if not len(starts):
            return None
        has_gap = np.diff(starts) > anchoring.window
        span_starts = starts[np.r_[True, has_gap]]
        span_ends = starts[np.r_[has_gap, True]] + anchoring.window
        retained_ranges = zip(
            [0, *word_ends[span_ends - 1]],
            [*word_starts[span_starts], len(text)],
            strict=True,
        )
        removed_spans = list(zip(span_starts.tolist(), span_ends.tolist(), strict=True))
        return {
            "text": b"".join(text[start:end] for start, end in retained_ranges),
            "removed": removed_spans,
        }

    def deduplicate_batch(
        texts: pa.Array, anchors: pa.Array, unique_starts: pa.Array
    ) -> pa.Array:
        results = [
            (
                deduplicate_text(
                    text.as_py(),
                    row_anchors.values.to_numpy(),
                    row_unique_starts.as_py() or [],
                )
                if text.is_valid
                else None
            )
            for text, row_anchors, row_unique_starts in zip(
                texts, anchors, unique_starts, strict=True
            )
        ]
        span_type = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array(
            results,
            pa.struct([("text", pa.binary()), ("removed", pa.list_(span_type))]),
        )

    return arrow_udf(deduplicate_batch, _REMOVAL_RESULT_SCHEMA)(
        text, anchors, unique_starts
    )


class _TokenizedText:
    """Text with whitespace normalized to single spaces, so that each word window is a byte slice."""

    def __init__(self, text: pa.BinaryScalar):
        self._joined = b" ".join((text.as_py() or b"").split())
        self._begins, self._ends = _find_word_offsets(self._joined)

    def __len__(self) -> int:
        return len(self._begins)

    def windows(self, starts: np.ndarray, width: int) -> Iterator[bytes]:
        slices = map(
            slice,
            self._begins[starts].tolist(),
            self._ends[starts + width - 1].tolist(),
        )
        return map(self._joined.__getitem__, slices)


def _find_word_offsets(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word."""
    byte_values = np.frombuffer(b" " + text + b" ", np.uint8)
    is_whitespace = (byte_values == 0x20) | (
        (byte_values >= 0x09) & (byte_values <= 0x0D)
    )
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    return boundaries[0::2], boundaries[1::2]


def _map_text_batches(
    packed: DataFrame, map_func, output_ddl: str, *extra_columns: str
) -> DataFrame:
    """Map Arrow batches of texts to rows containing the key fields and the ``output_ddl`` columns.

    The key is flattened because top-level fields produce less shuffle data than a struct.
    """
    schema = StructType(
        [*packed.schema["key"].dataType, *StructType.fromDDL(output_ddl)]
    ).toNullable()
    return packed.select(
        "key.*", col("text").cast("binary"), *extra_columns
    ).mapInArrow(map_func, schema)


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _TEXT_BATCH_SIZE):
            yield batch.slice(start, _TEXT_BATCH_SIZE)


def _build_offset_batch(
    batch: pa.RecordBatch, starts: list[np.ndarray], **columns: np.ndarray
) -> pa.RecordBatch:
    row_indices = np.repeat(
        np.arange(len(batch)), [len(row_starts) for row_starts in starts]
    )
    keys = {name: batch[name].take(row_indices) for name in ("doc_id", "content")}
    return pa.record_batch(
        {**keys, "start": np.concatenate(starts).astype(np.int32), **columns}
    )


def _collect_starts_by_key(df: DataFrame, output_column: str) -> DataFrame:
    """Collect already distinct start positions into one list per ``key``, so list size is bounded by text length.

    The input is partitioned by hash, which spreads each text across all partitions. Repartition by key
    first; otherwise partial aggregation would build a tiny list for every text in every partition.
    """
    keyed = df.select(struct("doc_id", "content").alias("key"), "start")
    return (
        keyed.repartition("key")
        .groupBy("key")
        .agg(collect_list("start").alias(output_column))
    )
