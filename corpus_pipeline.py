"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and pack.

    spark-submit --conf spark.checkpoint.dir=<shared dir> corpus_pipeline.py <corpus dir> <new output dir>

The corpus directory contains ``documents``, ``labels`` and ``benchmark``. Every stage except the last
preserves its input columns, regardless of their names. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from courtlens.llm.corpus import DirectoryPath, read_corpus_table
from courtlens.llm.curriculum import assign_schedules, mix_documents
from courtlens.llm.decontamination import drop_contaminated
from courtlens.llm.quality import fit_likelihood_ratio, filter_by_quality
from courtlens.llm.queries import (
    MIX_BUDGET,
    SIMHASH_CONFIG,
    SCHEDULES,
    SHARD_CONFIG,
    read_trusted_ids,
)
from courtlens.llm.sharding import shard_documents, stored_order, write_shards
from courtlens.llm.simhash import drop_near_duplicates
from courtlens.session import build_session
from courtlens.storage import snapshot


def filter_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: DirectoryPath
) -> DataFrame:
    """Drop texts that are null, short, repetitive or unlike the trusted set. Duplicate rows get the same result."""
    return filter_by_quality(
        docs, fit_likelihood_ratio(docs, read_trusted_ids(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: DirectoryPath
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, SIMHASH_CONFIG)


def decontaminate(
    spark: SparkSession, docs: DataFrame, sf_dir: DirectoryPath
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(
    spark: SparkSession, docs: DataFrame, sf_dir: DirectoryPath
) -> DataFrame:
    """Sample each row up to twice in curriculum order, skipping texts with no words. Null counts as a source."""
    return mix_documents(docs, assign_schedules(docs, SCHEDULES), MIX_BUDGET)


def pack_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: DirectoryPath
) -> DataFrame:
    """Assign each row a ``shard``, shared by identical texts, and a ``slot`` that preserves input order."""
    return shard_documents(docs, SHARD_CONFIG, stored_order())


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", pack_shards),
]


def run(spark: SparkSession, sf_dir: DirectoryPath) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = snapshot(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument("source", help="the folder of the corpus tables")
    parser.add_argument("target", help="a new folder for the shards")
    options = parser.parse_args(argv)
    write_shards(run(build_session("corpus pipeline"), options.source), options.target)


if __name__ == "__main__":
    main()
