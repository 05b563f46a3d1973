"""Language identification using hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a random bipolar vector. An n-gram vector *binds* its letter vectors by rotating
each by its position and multiplying them. A profile *bundles* n-gram vectors by summing them,
weighted by the square root of their counts so that repeated words do not dominate. A document is
assigned the language whose prototype (its training text profile) has the highest cosine similarity.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specimill.functions.columns import bind_once
from specimill.llm.tables import collect_at_most
from specimill.llm.texts import normalize_code_points, make_text_udf, readable
from specimill.shipping import ship_package

UNDETERMINED = "und"

_NGRAM_SIZE = 3
_BITS_PER_LETTER = 21
_NGRAM_BIND_BATCH_SIZE = 64
_NGRAM_COUNT_BATCH_SIZE = 2**21
# Exceeds the number of real languages; a column with more distinct values is not a language label.
_MAX_LANGUAGES = 10_000
_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language names and their unit-length prototype vectors."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, text: str) -> tuple[str, float]:
        """Return the nearest language (first on ties) and its cosine similarity, clipped to [0, 1]."""
        ngrams, counts = np.unique(_extract_ngrams(text), return_counts=True)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = _bundle_ngrams(ngrams, counts, self.prototypes.shape[1], np.float32)
        scores = self.prototypes @ profile / (np.linalg.norm(profile) or 1)
        return self.languages[scores.argmax()], min(1.0, max(0.0, float(scores.max())))


def fit_language_model(docs: DataFrame, dimensions: int = 2048) -> LanguageModel:
    """Fit one prototype per ``lang`` from all of its ``text``.

    Rows with a null language or no letters are ignored. Rows are not deduplicated.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")
    ship_package(docs.sparkSession)

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, rows in batch.to_pandas().groupby("lang"):
                sums = _bundle_ngrams(
                    rows["gram"].to_numpy(), rows["n"].to_numpy(), dimensions, float
                )
                yield pa.record_batch({"lang": [lang], "sums": [sums.astype(np.int64)]})

    prototypes_df = (
        docs.where(F.isnotnull("lang"))
        .select("lang", readable("text").alias("text"))
        .mapInArrow(_count_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(bundle_partition, "lang string, sums array<long>")
        .select("lang", F.posexplode("sums").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("dimension", "value")))["value"].alias(
                "sums"
            )
        )
    )
    rows = sorted(collect_at_most(prototypes_df, _MAX_LANGUAGES, "languages"))
    sums = np.array([row.sums for row in rows], np.float64).reshape(
        len(rows), dimensions
    )
    norms = np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
    return LanguageModel(tuple(row.lang for row in rows), sums / norms)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based only on its full ``text``.

    Text that is null or has no letters is labelled ``und`` with score 0, as is all text if the
    model has no languages. Duplicate rows and rows with a null id are scored like any other.
    """
    return docs.select("doc_id", _predict_language(docs, model).alias("it")).select(
        "doc_id", "it.*"
    )


def keep_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    allowed_languages: Collection[str] | None = None,
    sigmas: float = 3.0,
) -> DataFrame:
    """Keep rows whose ``text`` matches one of ``allowed_languages`` (default: all) above chance.

    The cosine similarity of unrelated profiles has mean 0 and standard deviation
    ``1 / sqrt(dimensions)``; a score must exceed ``sigmas`` standard deviations. This threshold
    only rejects text with no letters or in an unseen script. Other text is assigned its nearest
    language, even if its actual language is not in the model.
    A model with no languages only rejects text with no letters.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    min_score = sigmas / model.prototypes.shape[1] ** 0.5
    languages = list(
        model.languages if allowed_languages is None else allowed_languages
    )

    def is_accepted(prediction: Column) -> Column:
        return prediction["lang_pred"].isin(languages) & (
            prediction["score"] > min_score
        )

    return docs.where(bind_once(_predict_language(docs, model), is_accepted))


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return make_text_udf(
        docs.sparkSession,
        lambda text: broadcast_model.value.predict(text),
        _PREDICTION_TYPE,
    )("text")


def _extract_ngrams(text: str) -> np.ndarray:
    """Extract trigrams of letters and word separators, packing each one's code points in an int64."""
    code_points = normalize_code_points(text, str.isalpha).astype(np.int64)
    count = max(0, len(code_points) - _NGRAM_SIZE + 1)
    return sum(
        code_points[i : i + count] << _BITS_PER_LETTER * i for i in range(_NGRAM_SIZE)
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def emit_counts(buffer: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for lang, chunks in buffer.items():
            ngrams, counts = np.unique(np.concatenate(chunks), return_counts=True)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
            )

    buffer, buffer_size = {}, 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            buffer.setdefault(lang, []).append(_extract_ngrams(text.as_py()))
            buffer_size += len(buffer[lang][-1]) + 1
            if buffer_size >= _NGRAM_COUNT_BATCH_SIZE:
                yield from emit_counts(buffer)
                buffer, buffer_size = {}, 0
    yield from emit_counts(buffer)


@lru_cache(maxsize=2**14)
def _letter_vectors(point: int, dimensions: int) -> bytes:
    """Return a letter's bit-packed vector, rotated for each n-gram position. A set bit means -1."""
    bits = hashlib.shake_128(point.to_bytes(4)).digest(dimensions // 8)
    return b"".join(bits[shift:] + bits[:shift] for shift in range(_NGRAM_SIZE))


def _bundle_ngrams(
    ngrams: np.ndarray, counts: np.ndarray, dimensions: int, dtype: type
) -> np.ndarray:
    """Sum the weighted n-gram vectors. XOR multiplies sign bits; integer weights keep sums exact."""
    positions = np.arange(_NGRAM_SIZE)[:, None]
    code_points = (ngrams >> _BITS_PER_LETTER * positions) & (1 << _BITS_PER_LETTER) - 1
    alphabet, letter_indices = np.unique(code_points, return_inverse=True)
    packed = b"".join(
        [_letter_vectors(point, dimensions) for point in alphabet.tolist()]
    )
    vectors = np.frombuffer(packed, np.uint64).reshape(-1, dimensions // 64)
    row_indices = letter_indices.reshape(code_points.shape) * _NGRAM_SIZE + positions

    weights = np.rint(4 * np.sqrt(counts)).astype(dtype)
    negative_sums = np.zeros(dimensions)
    for start in range(0, len(ngrams), _NGRAM_BIND_BATCH_SIZE):
        batch_slice = slice(start, start + _NGRAM_BIND_BATCH_SIZE)
        ngram_vectors = np.bitwise_xor.reduce(
            vectors.take(row_indices[:, batch_slice], axis=0)
        )
        bits = np.unpackbits(ngram_vectors.view(np.uint8)).reshape(-1, dimensions)
        negative_sums += weights[batch_slice] @ bits.astype(dtype)
    return weights.sum(dtype=np.float64) - 2 * negative_sums
