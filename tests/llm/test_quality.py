"""Test text statistics against brute force, and the likelihood ratio against its formula and held-out labels."""

import math
from collections import Counter

import pytest

from courtlens.llm.corpus import read_corpus_table
from courtlens.llm.quality import (
    STATISTIC_COLUMNS,
    LikelihoodRatioModel,
    fit_likelihood_ratio,
    hashed_ngrams,
    evaluate_quality,
    filter_by_quality,
)
from courtlens.llm.queries import quality_verdicts, read_trusted_ids
from tests.llm.support import (
    BLANK_TEXTS,
    random_text,
    split_words,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import physical_plan

NEUTRAL_MODEL = LikelihoodRatioModel((0.0,))


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + k
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_statistics_match_reference_on_edge_cases(spark):
    half_repeated = f"{random_text(1, 25)} {random_text(2, 50)} {random_text(1, 25)}"
    texts = [
        *BLANK_TEXTS,
        "a a",
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "x\n \nx\n \nx \nx\r\n",
        "😀#<é>\u00a0|",
    ]
    texts += [
        random_text(3, 49),
        random_text(3, 50),
        half_repeated,
        half_repeated.replace(random_text(2, 1) + " ", ""),
    ]
    texts += [random_text(seed, 80, vocabulary=6) for seed in range(5)] + [
        random_text(4, 150_000, vocabulary=70)
    ]
    rows = [*enumerate(texts), (None, "a b"), (4, texts[4])]
    result = evaluate_quality(
        with_conflicting_columns(make_documents_df(spark, rows)), NEUTRAL_MODEL
    ).collect()
    assert [
        tuple(row[name] for name in (*STATISTIC_COLUMNS, "base_failed"))
        for row in result
    ] == [reference_quality_metrics(text) for _, text in rows]
    assert [row.kept for row in result[9:13]] == [False, True, True, False]
    assert {row.counts for row in result} == {"given"}


def test_score_is_mean_multinomial_log_likelihood_ratio(spark):
    documents = make_documents_df(
        spark, enumerate(["a b a", "a b, c", "x!! y!!", None])
    )
    ngram_rows = hashed_ngrams(documents, 64).collect()
    doc_ngrams = [
        [row.bucket for row in ngram_rows if row.doc_id == doc_id]
        for doc_id in range(4)
    ]
    assert [len(ngrams) for ngrams in doc_ngrams] == [5, 7, 7, 0]
    raw_counts = Counter(sum(doc_ngrams, []))
    trusted_counts = Counter(doc_ngrams[0])
    log_ratios = {
        ngram: math.log((trusted_counts[ngram] + 1) / (raw_counts[ngram] * 5 / 19 + 1))
        for ngram in raw_counts
    }

    model = fit_likelihood_ratio(
        documents,
        make_documents_df(spark, [(0, ""), (0, ""), (None, ""), (9, "")]),
        64,
        smoothing=1,
    )
    scores = [row.log_ratio for row in evaluate_quality(documents, model).collect()]
    assert scores == pytest.approx(
        [
            sum(map(log_ratios.get, ngrams)) / max(1, len(ngrams))
            for ngrams in doc_ngrams
        ],
        abs=1e-4,
    )


def test_classifies_held_out_documents_by_quality(spark, sample_tables):
    documents = read_corpus_table(spark, sample_tables, "documents")
    model = fit_likelihood_ratio(
        documents, read_trusted_ids(spark, sample_tables).filter("doc_id % 2 = 0")
    )
    holdout_df = documents.join(
        read_corpus_table(spark, sample_tables, "labels").filter("doc_id % 2 = 1"),
        "doc_id",
    )
    predictions_df = (
        evaluate_quality(holdout_df, model)
        .filter("NOT base_failed AND toxic = 0")
        .select("quality", "kept")
    )
    assert set(predictions_df.collect()) == {(0, False), (1, True)}


def test_applies_only_heuristic_rules_without_trusted_documents(spark):
    documents = make_documents_df(spark, [(1, random_text(1, 60)), (2, "short")])
    filtered_df = filter_by_quality(
        documents, fit_likelihood_ratio(documents, documents.limit(0), buckets=16)
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]
    assert "Exchange" not in physical_plan(filtered_df)


def test_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        evaluate_quality(
            empty_df, fit_likelihood_ratio(empty_df, empty_df, buckets=16)
        ).collect()
        == []
    )


def test_report_matches_reference_on_sample_data(spark, sample_tables):
    documents = read_corpus_table(spark, sample_tables, "documents").collect()
    report = quality_verdicts(spark, sample_tables).collect()
    assert {row[0]: row[1:7] for row in report} == {
        row.doc_id: reference_quality_metrics(row.text) for row in documents
    }
    assert not any(row.kept and row.base_failed for row in report)
