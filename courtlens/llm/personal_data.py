"""Row-level detection and redaction of personal data (PII), without a shuffle.

Regex patterns find candidate spans, checksums validate them, and context keywords adjust their scores.
The supported PII types are listed in :mod:`courtlens.llm.recognizers`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    col,
    concat,
    concat_ws,
    element_at,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from courtlens.llm.expressions import evaluate_once, matches, prefix_scan
from courtlens.llm.recognizers import RECOGNIZERS, Recognizer
from courtlens.operators.frames import with_parsed_columns

# Context window around a span, in characters, and the score adjustments for keywords found in it.
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
SUPPORT, OPPOSITION = 0.4, -0.25


def detect_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the PII ``spans`` detected in each row's full ``text``, and the ``redacted`` text.

    A span has a ``start`` and an exclusive ``end`` in code points, a ``kind`` and a ``score`` of at least
    ``min_score``. Spans are sorted by start, with ties broken by recognizer order. Spans of different kinds
    may overlap. At the default threshold, context cannot suppress a validated span of a high-confidence kind.

    Null or empty texts have no spans and are unchanged. Duplicate rows get the same result, and empty
    input produces empty output. Other columns pass through, except that output columns overwrite existing
    columns of the same name.
    """
    text = col("text")
    candidate_spans = concat(
        *(
            _find_spans(text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        )
    )
    accepted_spans = sort_array(
        F.filter(candidate_spans, lambda span: span.score >= min_score)
    )
    with_spans = with_parsed_columns(
        documents.drop("spans"),
        spans=transform(accepted_spans, lambda span: span.dropFields("rank")),
    )
    return with_spans.withColumn("redacted", redact(text, col("spans")))


def redact(text: Column, spans: Column) -> Column:
    """Replace each of the sorted spans with a tag like ``[EMAIL]``. Overlapping spans are merged under the first tag."""

    def replace_spans(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def render_segment(span: Column, i: Column) -> Column:
            segment = concat(
                slice_text(max_ends[i], span.start),
                lit("["),
                upper(span.kind),
                lit("]"),
            )
            return when(span.start >= max_ends[i], segment)

        suffix = slice_text(element_at(max_ends, -1), size(characters))
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    # Slice a character array, because each substring call would rescan the text from the beginning.
    ends = array_prepend(prefix_scan(spans.end, greatest), 0)
    redacted = evaluate_once(
        split(text, ""),
        lambda characters: evaluate_once(
            ends, lambda max_ends: replace_spans(characters, max_ends)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def _find_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return a span for each regex match, with a null score if the match fails validation.

    Spark does not expose match offsets, so they are computed from the cumulative lengths of the matches
    and the gaps between them.
    """

    def build_spans(candidates: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            score = evaluate_once(
                _extract_context(candidates, gaps, i),
                lambda context: _score(recognizer, context),
            )
            return struct(
                (end - length(candidates[i])).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                (
                    when(recognizer.confirm(candidates[i]), score)
                    if recognizer.confirm
                    else score
                ).alias("score"),
            )

        return transform(
            prefix_scan(
                transform(candidates, lambda match, i: length(gaps[i]) + length(match))
            ),
            build_span,
        )

    def build_spans_if_matched(candidates: Column) -> Column:
        spans = evaluate_once(
            split(text, recognizer.pattern), lambda gaps: build_spans(candidates, gaps)
        )
        return when(size(candidates) > 0, spans).otherwise(array())

    return evaluate_once(matches(text, recognizer.pattern), build_spans_if_matched)


def _extract_context(candidates: Column, gaps: Column, index: Column) -> Column:
    """Return the text around a match, including up to two previous matches so that a keyword can apply to a list."""
    preceding = [
        get(segments, index - offset)
        for offset in (2, 1)
        for segments in (gaps, candidates)
    ]
    left_context = right(concat_ws("", *preceding, gaps[index]), lit(CONTEXT_BEFORE))
    return concat_ws(" ", left_context, left(gaps[index + 1], lit(CONTEXT_AFTER)))


def _score(recognizer: Recognizer, context: Column) -> Column:
    score = lit(recognizer.score)
    for keywords, adjustment in (
        (recognizer.supporting, SUPPORT),
        (recognizer.opposing, OPPOSITION),
    ):
        if keywords:
            keyword_pattern = "|".join(rf"\Q{keyword}\E" for keyword in keywords)
            has_keyword = context.rlike(
                rf"(?iu)(?<!\p{{IsLatin}})(?:{keyword_pattern})(?!\p{{IsLatin}})"
            )
            score += when(has_keyword, adjustment).otherwise(0)
    return F.round(greatest(least(score, lit(1.0)), lit(0.0)), 6)
