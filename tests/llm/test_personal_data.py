"""Tests for PII detection: spans against reference regexes, checksums, context scoring and redaction.

All addresses and numbers are synthetic or are standard example values for their formats.
"""

import hashlib
import random
import re

from courtlens.llm.corpus import read_corpus_table
from courtlens.llm.personal_data import detect_pii
from courtlens.llm.queries import personal_data_spans
from tests.llm.support import BLANK_TEXTS, make_documents_df, with_conflicting_columns
from tests.support import physical_plan


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(match):
    return (
        sum(
            sum(divmod(digit << (i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(match)))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_personal_data(spark, texts):
    return detect_pii(
        with_conflicting_columns(
            make_documents_df(spark, [(None, text) for text in texts])
        )
    ).collect()


def test_common_pii_types_match_reference_regexes(spark):
    fragments = [
        "a",
        "b.c",
        "@",
        "x@y.z",
        ".",
        "-",
        "+",
        " ",
        "_",
        "1",
        "25",
        "256",
        "007",
        "1.2.3.4",
        "😀",
        "\n",
        "(",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
        "0" * 12,
        "version ",
        "order ",
    ]
    rng = random.Random(1)
    texts = [
        *BLANK_TEXTS,
        "a@b.c+d@e.f",
        "999.1.2.3.4",
        "1.2.3." + "0" * 30,
        "1.2.3.4@a.b",
        "1.2.3.4@a.b",
    ]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(1500)]
    actual = [
        [(s.kind, s.start, s.end) for s in row.spans if s.kind in REFERENCE_RULES]
        for row in collect_personal_data(spark, texts)
    ]
    assert actual == [reference_spans(text) for text in texts]
    assert {kind for spans in actual for kind, _, _ in spans} == REFERENCE_RULES.keys()


def test_additional_pii_types_are_validated_by_checksum_and_context(spark):
    expected = {
        "to GB82 WEST 1234 5698 7654 32 TODAY": "to [IBAN] TODAY",
        "to GB82 WEST 1234 5698 7654 33 TODAY": "to GB82 WEST 1234 5698 7654 33 TODAY",
        "DE89370400440532013000": "[IBAN]",
        "身份证11010519491231002X。": "身份证[RESIDENT]。",
        "身份证11010519491231003X。": "身份证11010519491231003X。",
        "SSN: 123-45-6789, 123-45-6780": "SSN: [SSN], [SSN]",
        "SSN: 666-45-6789": "SSN: 666-45-6789",
        "part 123-45-6789": "part 123-45-6789",
        "Call (555) 010-0199 now": "Call [LOCALPHONE] now",
        "555-010-0199 (mobile)": "[LOCALPHONE] (mobile)",
        "recall 555-010-0199": "recall 555-010-0199",
        "call about order 555-010-0199": "call about order 555-010-0199",
        "call +1 (555) 010-0199": "call [PHONE]",
    }
    rows = collect_personal_data(spark, expected)
    assert {row.text: row.redacted for row in rows} == expected
    assert [span.kind for span in rows[-1].spans] == ["phone"]


def test_context_words_adjust_score(spark):
    texts = [
        "at 10.0.0.1",
        "client 10.0.0.1",
        "version 10.0.0.1",
        "client" + " " * 50 + "10.0.0.1",
    ]
    assert [row.spans[0].score for row in collect_personal_data(spark, texts)] == [
        0.8,
        1.0,
        0.55,
        0.8,
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    expected = {
        None: None,
        "": "",
        "😀 1.2.3.4@a.example\né 10.0.0.1": "😀 [EMAIL]\né [IP]",
    }
    assert {
        row.text: row.redacted for row in collect_personal_data(spark, expected)
    } == expected


def test_handles_long_tokens_and_many_spans(spark):
    texts = [
        "a" * 500_000 + " a@b.example",
        "1" * 300_000,
        "a@b" + ".c" * 100_000,
        "a@b.example " * 20_000,
    ]
    rows = collect_personal_data(spark, texts)
    assert [len(row.spans) for row in rows] == [1, 0, 1, 20_000]
    assert (
        rows[3].spans[-1][:2] == (239_988, 239_999)
        and rows[3].redacted == "[EMAIL] " * 20_000
    )


def test_handles_empty_input(spark):
    assert collect_personal_data(spark, []) == []


def test_report_matches_reference_without_shuffles_or_python_udfs(spark, sample_tables):
    expected = {}
    for row in read_corpus_table(spark, sample_tables, "documents").collect():
        spans = reference_spans(row.text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected[row.doc_id] = (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
    report = personal_data_spans(spark, sample_tables)
    assert {row[0]: row[1:] for row in report.collect()} == expected
    assert not re.search("Exchange|Python", physical_plan(report))
