"""Document sharding by best-fit decreasing bin packing, with identical texts colocated in one shard.

Spark sorts the groups of identical texts by size. Bin packing needs only a histogram of those sizes
and returns runs of consecutive groups, which Spark joins back to the groups by rank.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    greatest,
    input_file_block_start,
    input_file_name,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    unhex,
)

from courtlens.llm.bin_packing import best_fit_decreasing, compute_balanced_capacity
from courtlens.llm.corpus import (
    DirectoryPath,
    join_documents,
    row_key,
    text_key,
    unpack_documents,
)
from courtlens.llm.skew import BROADCAST_ROWS, skew_join, with_exclusive_prefix_sum
from courtlens.storage import snapshot

# Group sizes are rounded up to this many significant bits, which adds less than 0.05%. For any corpus,
# this limits the histogram to 2,048 entries per doubling of size.
_SIZE_BITS = 12


@dataclass(frozen=True)
class ShardConfig:
    """Shard sizing: either as few shards as possible of ``capacity`` bytes, or ``count`` shards of similar size."""

    capacity: int | None = None
    count: int | None = None

    def __post_init__(self):
        if (self.capacity is None) == (self.count is None) or (
            self.capacity or self.count or 0
        ) < 1:
            raise ValueError("Give either a positive capacity or a positive count.")

    def pack(self, size_counts: Mapping[int, int]) -> Iterable[tuple[int, int]]:
        """Pack a ``{size: n_groups}`` histogram into ``(n_groups, shard)`` runs, largest groups first."""
        return best_fit_decreasing(
            size_counts,
            self.capacity or compute_balanced_capacity(size_counts, self.count),
            self.count,
        )


def plan_shards(
    documents: DataFrame, config: ShardConfig, order: Column | None = None
) -> DataFrame:
    """Build a manifest with each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 byte length plus one for a separator. Null text is treated as empty.
    Identical texts, including duplicate rows, form a group that is never split, even if it exceeds the
    shard capacity. Slots are contiguous from 0, sorted by ``order``, then ``doc_id`` (nulls first), then
    content. Other columns are ignored, and empty input yields empty output.
    """
    return _build_shard_plan(documents, text_key(), config, order).select(
        "key.doc_id", "size", "text_crc32", "shard", "slot"
    )


def shard_documents(
    documents: DataFrame, config: ShardConfig, order: Column | None = None
) -> DataFrame:
    """Add ``shard`` and ``slot`` as defined by :func:`plan_shards`, overwriting any columns with those names."""
    plan = _build_shard_plan(documents, row_key(), config, order).select(
        "key", "shard", "slot"
    )
    return unpack_documents(
        join_documents(documents, plan), shard=col("shard"), slot=col("slot")
    )


def write_shards(sharded: DataFrame, output_dir: DirectoryPath) -> None:
    """Write Parquet to a new ``output_dir``, partitioned as ``shard=<n>``, with consecutive slots in each file."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(str(output_dir))


def stored_order() -> Column:
    """Return an ``order`` expression that preserves the row order of input files written by Spark."""
    file_name = input_file_name()
    # Spark only pads part numbers to five digits, so a longer file name has a higher number.
    sort_keys = (
        length(file_name),
        file_name,
        input_file_block_start(),
        monotonically_increasing_id(),
    )
    return struct(*sort_keys)


def _build_shard_plan(
    documents: DataFrame, key: Column, config: ShardConfig, order: Column | None
) -> DataFrame:
    content = coalesce("text", lit("")).cast("binary")
    metadata = documents.select(
        key.alias("key"),
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        unhex(sha2(content, 256)).alias("digest"),
        (lit(0) if order is None else order).alias("order"),
        monotonically_increasing_id().alias("copy"),
    )
    metadata = snapshot(metadata)
    groups = metadata.groupBy("digest").agg(
        _round_up_size(F.sum("size")).alias("weight"), F.count("*").alias("n_rows")
    )
    assignments = skew_join(
        metadata, _assign_groups_to_shards(snapshot(groups), config), "digest"
    ).drop("digest", "n_rows")
    return with_exclusive_prefix_sum(
        assignments, "slot", lit(1), ["order", "key", "copy"], within=["shard"]
    )


def _round_up_size(size: Column) -> Column:
    step = F.pow(2, greatest(length(F.bin(size)) - _SIZE_BITS, lit(0))).cast("long")
    return size + pmod(-size, step)


def _assign_groups_to_shards(groups: DataFrame, config: ShardConfig) -> DataFrame:
    """Return each group's ``digest``, ``n_rows`` and assigned ``shard``."""
    size_counts = dict(groups.groupBy("weight").count().collect())
    runs = list(config.pack(size_counts))
    # Bin the ranks into about as many tiles as there are runs, so the range join can run as an equi-join.
    tile_size = sum(size_counts.values()) // max(1, len(runs)) + 1
    tiles, first_rank = [], 0
    for run_length, shard in runs:
        last_rank = first_rank + run_length - 1
        tiles += [
            (tile, first_rank, last_rank, shard)
            for tile in range(first_rank // tile_size, last_rank // tile_size + 1)
        ]
        first_rank = last_rank + 1
    fields = [
        ("tile", pa.int64()),
        ("first", pa.int64()),
        ("last", pa.int64()),
        ("shard", pa.int32()),
    ]
    shard_lookup = groups.sparkSession.createDataFrame(
        pa.Table.from_struct_array(pa.array(tiles, pa.struct(fields)))
    )

    ranked = with_exclusive_prefix_sum(
        groups, "rank", lit(1), [col("weight").desc(), "digest"]
    )
    join_condition = (expr(f"rank div {tile_size}") == col("tile")) & col(
        "rank"
    ).between(col("first"), col("last"))
    assignments = ranked.join(
        broadcast(shard_lookup) if len(tiles) <= BROADCAST_ROWS else shard_lookup,
        join_condition,
    )
    return snapshot(assignments.select("digest", "n_rows", "shard"))
