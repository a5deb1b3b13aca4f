"""Quality filtering based on text statistics and a hashed n-gram likelihood ratio.

The ratio follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
Here it is normalized by text length and thresholded, so the decision for each document is deterministic.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from courtlens.llm.expressions import (
    WORD_PATTERN,
    evaluate_once,
    matches,
    ngrams,
    words,
)
from courtlens.operators.frames import with_parsed_columns

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Punctuation runs are separate tokens, so the model learns formatting independently of the adjacent words.
TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    ``min_log_ratio`` is in nats per n-gram. It is negative because even in a uniformly high-quality
    corpus, half the documents score slightly below zero.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.15


@dataclass(frozen=True)
class LikelihoodRatioModel:
    """Log ratio of trusted to raw corpus probability for each hash bucket of unigrams and bigrams."""

    log_ratios: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Return the mean log ratio of the text's n-grams, or 0 if it has none."""
        # A single string that Spark constant-folds into an array is far cheaper to plan than one literal per bucket.
        ratio_lookup = split(
            lit(",".join(f"{ratio:.4f}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")

        def mean_log_ratio(hashes: Column, ratios: Column) -> Column:
            def score_token(token_hash: Column, i: Column) -> Column:
                unigram_bucket, bigram_bucket = _ngram_buckets(
                    get(hashes, i - 1), token_hash, len(self.log_ratios)
                )
                return ratios[unigram_bucket] + coalesce(
                    ratios[bigram_bucket], lit(0.0)
                )

            total = aggregate(
                transform(hashes, score_token), lit(0.0), lambda acc, x: acc + x
            )
            return total / greatest(2 * size(hashes) - 1, lit(1))

        token_hashes = transform(
            matches(text, TOKEN_PATTERN), lambda token: xxhash64(token)
        )
        return evaluate_once(
            token_hashes,
            lambda hashes: evaluate_once(
                ratio_lookup, lambda ratios: mean_log_ratio(hashes, ratios)
            ),
        )


def fit_likelihood_ratio(
    documents: DataFrame,
    trusted_ids: DataFrame,
    buckets: int = 2**16,
    smoothing: float = 8.0,
    max_trusted: int = 250_000,
) -> LikelihoodRatioModel:
    """Fit the model by counting n-grams in all ``documents`` and in the ``trusted_ids`` subset in one pass.

    At most ``max_trusted`` ids are sampled by hash. This bounds the size of the broadcast join, which
    avoids shuffling text. Raw counts are scaled to the trusted total, and ``smoothing`` is added to both
    counts in every bucket. If there is no trusted text, every log ratio is therefore 0.
    """
    trusted_sample = _sample_ids(
        trusted_ids.select("doc_id").distinct(), max_trusted
    ).withColumn("mark", lit(1))
    flagged = documents.select("doc_id", "text").join(
        broadcast(trusted_sample), "doc_id", "left"
    )
    counts = (
        hashed_ngrams(flagged, buckets)
        .groupBy("bucket")
        .agg(count("mark"), count("*"))
        .collect()
    )

    scale = sum(n_trusted for _, n_trusted, _ in counts) / max(
        1, sum(n_raw for _, _, n_raw in counts)
    )
    log_ratios = [0.0] * buckets
    for bucket, n_trusted, n_raw in counts:
        log_ratios[bucket] = math.log(
            (n_trusted + smoothing) / (n_raw * scale + smoothing)
        )
    return LikelihoodRatioModel(tuple(log_ratios))


def evaluate_quality(
    documents: DataFrame,
    model: LikelihoodRatioModel,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add the :func:`text_statistics` columns, ``base_failed``, ``kept`` and ``log_ratio`` to each row.

    ``base_failed`` flags texts that are too short or too repetitive; the rest are kept if their log ratio
    meets the threshold. Null or empty text has all-zero metrics and fails. Rows, including duplicates,
    are evaluated independently on their full text, and empty input yields empty output. Other columns
    pass through, but output columns overwrite input columns of the same name.
    """
    passthrough = documents.drop(*STATISTIC_COLUMNS, "base_failed", "kept", "log_ratio")
    return passthrough.select(
        "*", inline(array(_evaluate_text(col("text"), model, rules)))
    )


def filter_by_quality(
    documents: DataFrame,
    model: LikelihoodRatioModel,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns unchanged."""
    return documents.filter(_evaluate_text(col("text"), model, rules).kept)


def text_statistics(text: Column) -> Column:
    """Return a struct of word, symbol and repetition counts.

    ``n_words`` and ``word_chars`` count words and their code points, ``n_symbols`` counts matches of
    ``SYMBOL_PATTERN``, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    """
    nonblank_lines = F.filter(
        split(coalesce(text, lit("")), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def compute_stats(tokens: Column) -> Column:
        counts = (
            size(tokens),
            length(array_join(tokens, "")),
            size(matches(text, SYMBOL_PATTERN)),
            evaluate_once(
                nonblank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            _count_repeated_ngram_words(tokens, width=3),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(STATISTIC_COLUMNS, counts, strict=True)
            )
        )

    return evaluate_once(words(text), compute_stats)


def hashed_ngrams(documents: DataFrame, buckets: int) -> DataFrame:
    """Explode ``text`` into one row per unigram and bigram, replacing it with the n-gram's hash ``bucket``.

    Tokens are hashed after ``explode`` to benefit from codegen; Spark interprets higher-order array functions.
    """
    tokenized = with_parsed_columns(
        documents, tokens=matches(col("text"), TOKEN_PATTERN)
    ).select("*", posexplode("tokens"))
    prev_hash = when(col("pos") > 0, xxhash64(get("tokens", col("pos") - 1)))
    bucketed = tokenized.withColumn(
        "bucket", explode(array(*_ngram_buckets(prev_hash, xxhash64("col"), buckets)))
    )
    return bucketed.filter(col("bucket").isNotNull()).drop(
        "text", "tokens", "pos", "col"
    )


def _ngram_buckets(
    prev_hash: Column, token_hash: Column, buckets: int
) -> tuple[Column, Column]:
    """Map 64-bit token hashes to unigram and bigram buckets. The bigram bucket is null for the first token."""
    bigram_hash = shiftrightunsigned(prev_hash, 32).bitwiseXOR(token_hash)
    return pmod(token_hash, lit(buckets)), pmod(bigram_hash, lit(buckets))


def _sample_ids(ids: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` ids deterministically by hash.

    Prefilters to about twice the sample size; otherwise every partition would return its own top ``sample_size`` rows.
    """
    hash_fraction = pmod(xxhash64("doc_id"), lit(2**52)) / 2**52
    return (
        ids.filter(hash_fraction * ids.count() < 2 * sample_size)
        .orderBy(hash_fraction, "doc_id")
        .limit(sample_size)
    )


def _evaluate_text(
    text: Column, model: LikelihoodRatioModel, rules: QualityRules
) -> Column:
    def apply_rules(metrics: Column) -> Column:
        counts = metrics.counts
        log_ratio = metrics.log_ratio
        too_repetitive = (
            100 * counts.n_repeat_words > rules.max_repeat_percent * counts.n_words
        )
        base_failed = (counts.n_words < rules.min_words) | too_repetitive
        return struct(
            *(counts[name].alias(name) for name in STATISTIC_COLUMNS),
            base_failed.alias("base_failed"),
            (~base_failed & (log_ratio >= rules.min_log_ratio)).alias("kept"),
            log_ratio.alias("log_ratio"),
        )

    return evaluate_once(
        struct(
            text_statistics(text).alias("counts"), model.score(text).alias("log_ratio")
        ),
        apply_rules,
    )


def _count_repeated_ngram_words(tokens: Column, width: int) -> Column:
    """Count the words covered by repeated n-grams. Sorting by 64-bit hash makes duplicate n-grams adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.hash == get(sorted_ngrams, i - 1).hash) | (
                ngram.hash == get(sorted_ngrams, i + 1).hash
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(width))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeated_words(hashes: Column) -> Column:
        indexed_ngrams = transform(
            hashes,
            lambda ngram_hash, i: struct(ngram_hash.alias("hash"), i.alias("start")),
        )
        n_repeated = evaluate_once(
            evaluate_once(sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        )
        return when(size(array_distinct(hashes)) == size(hashes), 0).otherwise(
            n_repeated
        )

    return evaluate_once(ngrams(tokens, width, xxhash64), count_repeated_words)
