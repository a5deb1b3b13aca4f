"""Tests for trigram profiles and for language predictions on held-out and edge-case texts."""

import zlib
from collections import Counter

import numpy as np
import pytest

from courtlens.llm.corpus import read_corpus_table
from courtlens.llm.language import (
    TrigramEncoder,
    fit_language_model,
    identify_languages,
)
from courtlens.llm.queries import document_languages
from tests.llm.support import (
    BLANK_TEXTS,
    random_text,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import make_df

# These sentences are synthetic test data.
EXAMPLES = [
    ("en", "the weather is fine and the children are playing in the garden"),
    ("de", "das Wetter ist schön und die Kinder spielen im Garten"),
    ("ru", "погода хорошая и дети играют в саду"),
    ("zh", "今天天气很好孩子们在花园里玩"),
]


def make_labelled_df(spark, rows):
    return make_df(spark, "lang string, text string", rows)


def test_profile_sums_products_of_rotated_letter_vectors():
    encoder = TrigramEncoder(dimensions=64)
    text = f" {random_text(1, 300)} aaaaaa 😀é "

    def rotate(letter, shift):
        return np.roll(
            1 - 2 * np.unpackbits(encoder.letter_vectors([ord(letter)])).astype(int),
            8 * shift,
        )

    trigrams = Counter(zip(text, text[1:], text[2:], strict=False))
    expected = sum(
        n.bit_length() * rotate(a, 2) * rotate(b, 1) * rotate(c, 0)
        for (a, b, c), n in trigrams.items()
    )
    assert (
        encoder.profiles([[text], [""], [text, text]])
        == [expected, 0 * expected, 2 * expected]
    ).all()


def test_handles_edge_case_rows(spark):
    examples = [
        *EXAMPLES,
        ("tie", EXAMPLES[0][1]),
        (None, "unlabelled"),
        ("xx", None),
        ("xx", "123"),
    ]
    model = fit_language_model(
        with_conflicting_columns(make_labelled_df(spark, examples))
    )
    assert model.languages == ("de", "en", "ru", "tie", "zh")

    mixed_language_text = (
        "the children are playing " + "123 " * 100_000 + EXAMPLES[2][1] * 50
    )
    expected = dict.fromkeys([*BLANK_TEXTS, "12 ½ 😀 \u0301"], "und")
    expected |= {
        "THE CHILDREN": "en",
        "die Kinder spielen": "de",
        "孩子们在花园": "zh",
        mixed_language_text: "ru",
    }
    rows = identify_languages(
        with_conflicting_columns(
            make_documents_df(spark, [(None, text) for text in expected] * 2)
        ),
        model,
    ).collect()
    assert [row.lang_pred for row in rows] == [*expected.values()] * 2
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1 for row in rows
    )


def test_model_is_independent_of_partitioning(spark):
    examples = make_labelled_df(spark, EXAMPLES * 100)
    assert (
        fit_language_model(examples.coalesce(1)).prototypes
        == fit_language_model(examples.repartition(3)).prototypes
    ).all()


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(make_labelled_df(spark, []))
    assert identify_languages(
        make_documents_df(spark, [(1, "a")]), model
    ).collect() == [(1, "a", "und", 0.0)]
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 3"):
        fit_language_model(make_labelled_df(spark, EXAMPLES), max_languages=3)


def test_held_out_accuracy_on_sample_data(spark, sample_tables):
    labels = dict(
        read_corpus_table(spark, sample_tables, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    report = document_languages(spark, sample_tables).collect()
    assert {row.doc_id: row.held_out for row in report} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in report if row.held_out])
        >= 0.98
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (
            doc_id,
            "some words",
            "secret" if zlib.crc32(b"%d" % doc_id) % 3 == 1 else "taught",
        )
        for doc_id in range(12)
    ]
    make_df(spark, "doc_id long, text string, lang string", rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert {row.lang_pred for row in document_languages(spark, tmp_path).collect()} == {
        "taught"
    }
