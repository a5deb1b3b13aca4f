"""Report queries that run the operators with production settings on a directory of corpus tables.

The tables are ``documents (doc_id, text, lang, source)``, ``labels (doc_id, quality, toxic)``,
``benchmark (item_id, text)`` and ``pages (page_id, url, html)``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from courtlens.llm.corpus import DirectoryPath, read_corpus_table
from courtlens.llm.curriculum import MixBudget, assign_schedules, plan_mix
from courtlens.llm.decontamination import flag_contaminated
from courtlens.llm.expressions import words
from courtlens.llm.language import fit_language_model, identify_languages
from courtlens.llm.personal_data import detect_pii
from courtlens.llm.quality import fit_likelihood_ratio, evaluate_quality
from courtlens.llm.sharding import ShardConfig, plan_shards
from courtlens.llm.simhash import SimHashConfig, find_near_duplicate_groups
from courtlens.llm.substrings import remove_repeated_passages
from courtlens.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    extract_host_links,
    block_hosts_by_keyword,
    classify_urls,
)

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# Hostname keywords that mark a host as a seed for distrust propagation.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)
# Source weights at the start, middle and end of training, averaging 5, 2 and 1. Over the course of
# training, the mix shifts from the highest-weighted sources toward the lowest-weighted ones.
SCHEDULES = ((6, 5.5, 3), (2, 2, 2), (0.5, 0.5, 2.5))
MIX_BUDGET = MixBudget(share=1.5, max_epochs=2)
SIMHASH_CONFIG = SimHashConfig(shingle_words=3, max_distance=3)
SHARD_CONFIG = ShardConfig(count=8)
PASSAGE_WORDS = 35
COUNTED_PII_TYPES = ("email", "ip", "card", "phone")


def url_verdicts(
    spark: SparkSession, source: DirectoryPath, links: DataFrame | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked using URL rules and host reputation in the ``links`` graph.

    ``links`` defaults to the links extracted from the pages.
    """
    pages = read_corpus_table(spark, source, "pages")
    links = extract_host_links(pages) if links is None else links
    return classify_urls(
        pages, links, URL_RULES, block_hosts_by_keyword(pages, BLOCKED_HOST_WORDS)
    )


def benchmark_leaks(spark: SparkSession, source: DirectoryPath) -> DataFrame:
    """Flag each document that contains at least 80% of a benchmark item's five-word shingles."""
    return flag_contaminated(
        _read_texts(spark, source), read_corpus_table(spark, source, "benchmark")
    )


def source_mix(spark: SparkSession, source: DirectoryPath) -> DataFrame:
    """Return each document's sampled word count and its first and last positions in the curriculum."""
    documents = read_corpus_table(spark, source, "documents")
    plan = plan_mix(documents, assign_schedules(documents, SCHEDULES), MIX_BUDGET)
    position_bounds = {
        "first_position": array_min("positions"),
        "last_position": array_max("positions"),
    }
    return plan.withColumns(position_bounds).drop("positions")


def document_languages(spark: SparkSession, source: DirectoryPath) -> DataFrame:
    """Predict each document's language. One third of the corpus is ``held_out`` from training to measure accuracy."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    documents = read_corpus_table(spark, source, "documents")
    documents = documents.select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = fit_language_model(documents.filter(~col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, source: DirectoryPath) -> DataFrame:
    """Return each document's count of words removed by passage deduplication and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(_read_texts(spark, source), PASSAGE_WORDS)
    digest = sha2(array_join(words(col("text")), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def personal_data_spans(spark: SparkSession, source: DirectoryPath) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest for the four most common types."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detect_pii(_read_texts(spark, source)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_PII_TYPES
        ),
        sha2(format_spans(filter_spans(*COUNTED_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, source: DirectoryPath) -> DataFrame:
    """Return each document's hex-encoded fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_texts(spark, source), SIMHASH_CONFIG)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, source: DirectoryPath) -> DataFrame:
    """Return each document's text statistics and quality filter result, using a model fit on the trusted documents."""
    documents = _read_texts(spark, source)
    return evaluate_quality(
        documents, fit_likelihood_ratio(documents, read_trusted_ids(spark, source))
    ).drop("text")


def shard_manifest(spark: SparkSession, source: DirectoryPath) -> DataFrame:
    """Assign each document a slot in one of eight shards.

    ``law`` names the balancing strategy, which is always ``bytes``. ``grown_shard`` is always null,
    because changing the shard count requires a full repack rather than an incremental reassignment.
    """
    manifest = plan_shards(_read_texts(spark, source), SHARD_CONFIG)
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def read_trusted_ids(spark: SparkSession, source: DirectoryPath) -> DataFrame:
    """Return the ``doc_id`` of documents labelled high quality, excluding those labelled toxic."""
    labels = read_corpus_table(spark, source, "labels")
    return labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )


def _read_texts(spark: SparkSession, source: DirectoryPath) -> DataFrame:
    return read_corpus_table(spark, source, "documents").select("doc_id", "text")
