"""Language identification with hyperdimensional text profiles.

Based on Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter has a
random sign vector. A trigram *binds* its letters: their vectors are rotated by position and multiplied
elementwise. A text *bundles* its trigrams by summing them, and a language's prototype bundles its texts.
Each text is assigned to the prototype with the highest cosine similarity.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from courtlens.llm.corpus import pack, unpack_documents

UNDETERMINED = "und"
# Three 21-bit code points are packed into one integer.
_LETTER_BITS = 21
# These batch sizes bound per-task memory usage and keep every partial sum exact in float32.
_TRIGRAM_BATCH_SIZE = 128
_TRAINING_BATCH_SIZE = 256
_PROFILE_BATCH_SIZE = 32
# Lookup table from each byte to the eight signs it encodes.
_BYTE_TO_SIGNS = 1 - 2 * np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1
).astype(np.float32)


@dataclass(frozen=True)
class TrigramEncoder:
    """Encodes texts as profiles of ``dimensions`` integers. Letter vectors are hash-derived, so any script works."""

    dimensions: int = 2048
    seed: int = 0

    def __post_init__(self):
        if self.dimensions < 24 or self.dimensions % 8:
            raise ValueError("The dimensions must be a multiple of 8, and at least 24.")

    def profiles(self, text_groups: Sequence[Sequence[str]]) -> np.ndarray:
        """Return one row per group of texts, containing the weighted sum of their trigram vectors.

        Term frequency is scaled sublinearly: a trigram's weight increases by one for each doubling of its
        count within a text, so that a few frequent words cannot dominate the profile.
        """
        trigram_counts = [
            (row, *_count_trigrams(text))
            for row, texts in enumerate(text_groups)
            for text in texts
        ]
        rows = np.concatenate(
            [np.full(len(trigrams), row) for row, trigrams, _ in trigram_counts]
        )
        trigrams, columns = np.unique(
            np.concatenate([trigrams for _, trigrams, _ in trigram_counts]),
            return_inverse=True,
        )
        log_counts = np.frexp(
            np.concatenate([counts for _, _, counts in trigram_counts])
        )[1]
        weights = np.zeros((len(text_groups), len(trigrams)), np.float32)
        np.add.at(
            weights.ravel(),
            rows * len(trigrams) + columns,
            log_counts.astype(np.float32),
        )

        code_points = np.stack(
            [(trigrams >> _LETTER_BITS * shift) % 2**_LETTER_BITS for shift in range(3)]
        )
        alphabet, letter_indices = np.unique(code_points, return_inverse=True)
        vectors = self.letter_vectors(alphabet.tolist())
        rotated = [np.roll(vectors, shift, axis=1) for shift in range(3)]

        profiles = np.zeros((len(text_groups), self.dimensions))
        sign_buffer = np.empty(
            (_TRIGRAM_BATCH_SIZE, self.dimensions // 8, 8), np.float32
        )
        for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
            batch = slice(start, start + _TRIGRAM_BATCH_SIZE)
            last, middle, first = (
                rotated[shift][letter_indices[shift, batch]] for shift in range(3)
            )
            trigram_vectors = _BYTE_TO_SIGNS.take(
                first ^ middle ^ last, axis=0, out=sign_buffer[: len(last)], mode="clip"
            )
            profiles += weights[:, batch] @ trigram_vectors.reshape(-1, self.dimensions)
        return profiles

    def letter_vectors(self, code_points: Iterable[int]) -> np.ndarray:
        """Return one sign vector per letter, packed eight signs per byte so that multiplication becomes XOR."""
        num_bytes = self.dimensions // 8
        digests = b"".join(
            hashlib.shake_128(f"{self.seed}:{code_point}".encode()).digest(num_bytes)
            for code_point in code_points
        )
        return np.frombuffer(digests, np.uint8).reshape(-1, num_bytes)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Sorted language labels, each with a unit-length prototype vector."""

    encoder: TrigramEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def classify(self, texts: Sequence[str]) -> Iterator[tuple[str, float]]:
        """Yield the closest language and its cosine similarity for texts preprocessed by :func:`normalize_letters`."""
        for profile in self.encoder.profiles([[text] for text in texts]):
            if self.languages and profile.any():
                similarities = self.prototypes @ profile / np.linalg.norm(profile)
                yield self.languages[similarities.argmax()], min(
                    1.0, max(0.0, similarities.max())
                )
            else:
                yield UNDETERMINED, 0.0


def fit_language_model(
    examples: DataFrame,
    encoder: TrigramEncoder = TrigramEncoder(),
    max_languages: int = 2000,
) -> LanguageModel:
    """Fit one prototype per ``lang`` from the full ``text`` of its rows.

    Rows without a language or without letters are ignored, and duplicate rows each contribute. All sums
    are integers, so the model does not depend on partitioning. The model is serialized with every task,
    so more than ``max_languages`` labels raises ``ValueError``.
    """

    def sum_partition_profiles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        profile_sums = defaultdict(int)
        for batch in batches:
            for start in range(0, len(batch), _TRAINING_BATCH_SIZE):
                texts_by_language = defaultdict(list)
                for row in batch.slice(start, _TRAINING_BATCH_SIZE).to_pylist():
                    texts_by_language[row["lang"]].append(row["text"])
                for language, texts in texts_by_language.items():
                    profile_sums[language] += encoder.profiles([texts])[0].astype(
                        np.int64
                    )
        for language, profile in profile_sums.items():
            yield pa.record_batch({"lang": [language], "profile": [profile]})

    labelled = examples.filter(col("lang").isNotNull()).select(
        "lang", normalize_letters(col("text")).alias("text")
    )
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(f"The examples have more than {max_languages} languages.")
    partial_sums = labelled.mapInArrow(
        sum_partition_profiles, "lang string, profile array<long>"
    ).select("lang", posexplode("profile"))
    totals = partial_sums.groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    profiles_df = totals.groupBy("lang").agg(
        sort_array(collect_list(struct("pos", "total")))["total"]
    )
    profiles = {
        language: profile
        for language, profile in sorted(profiles_df.collect())
        if any(profile)
    }
    matrix = np.array(list(profiles.values()), float).reshape(
        len(profiles), encoder.dimensions
    )
    return LanguageModel(
        encoder, tuple(profiles), matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its cosine similarity ``score`` to each row, based only on its full ``text``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties go to the first language in code point order, and negative similarities are clipped
    to 0. Duplicate rows get the same result, and empty input produces empty output. Other columns pass
    through, except that output columns overwrite existing columns of the same name.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        chunks = (
            texts.slice(start, _PROFILE_BATCH_SIZE)
            for start in range(0, len(texts), _PROFILE_BATCH_SIZE)
        )
        predictions = [
            prediction
            for chunk in chunks
            for prediction in model.classify(chunk.to_pylist())
        ]
        return pa.array(
            predictions,
            pa.struct([("language", pa.string()), ("cosine", pa.float64())]),
        )

    prediction = arrow_udf(predict_batch, "struct<language: string, cosine: double>")(
        normalize_letters(col("text"))
    )
    return unpack_documents(
        pack(documents, guess=prediction),
        lang_pred=col("guess.language"),
        score=F.round("guess.cosine", 9),
    )


def normalize_letters(text: Column) -> Column:
    """Return the lowercased runs of letters and marks with a space around each, or ``""`` if there are no letters."""
    normalized = regexp_replace(
        concat(lit(" "), lower(text), lit(" ")), r"[^\p{L}\p{M}]+", " "
    )
    return when(text.rlike(r"\p{L}"), normalized).otherwise("")


def _count_trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    letters = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    return np.unique(
        letters[:-2] << 2 * _LETTER_BITS | letters[1:-1] << _LETTER_BITS | letters[2:],
        return_counts=True,
    )
