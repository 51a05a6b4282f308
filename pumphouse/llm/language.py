"""Language identification using kernel ridge regression with a string kernel.

The kernel is a blended spectrum kernel over binary features: it counts the byte n-grams of length
one to four shared by two texts, normalised so that self-similarity is 1. The Nystroem approximation
restricts the regression to the span of a set of landmark passages, and a one-vs-rest output is
fitted for each language.

Texts are scored in windows, so that the binary features do not saturate on long inputs and a quoted
passage contributes only in proportion to its length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumphouse.llm.batches import (
    byte_ranges,
    get_bytes_and_offsets,
    expand_run_indices,
    sum_arrays,
    select_texts,
    sanitize_text,
)
from pumphouse.llm.words import read_overlapping_ints
from pumphouse.operators.joins import join_lookup
from pumphouse.sources.scratch import materialise

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_FEATURE_BITS = 15
_WINDOW_BYTES = 2048
# (byte mask, hash multiplier) for each n-gram length.
_NGRAM_HASHES = (
    (0x000000FF, 0x9E3779B1),
    (0x0000FFFF, 0x85EBCA77),
    (0x00FFFFFF, 0xC2B2AE3D),
    (0xFFFFFFFF, 0x27D4EB2F),
)
# Lookup table that maps ASCII non-letters (digits, punctuation, whitespace) to a space.
_LETTERS_ONLY = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)
# Excerpt lengths for landmarks and augmented examples, so the model also handles short texts.
_EXCERPT_CHARS = (12, 48, 192, 480)


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased text bytes and offsets, collapsing each run of non-letters to a space."""
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    data = _LETTERS_ONLY.take(data)
    follows_letter = np.append(False, data != ord(" "))
    follows_letter[offsets] = False
    keep_indices = np.flatnonzero((data != ord(" ")) | follows_letter[:-1])
    offsets = np.searchsorted(keep_indices, offsets)
    # Pad with spaces so that no n-gram spans two texts.
    pad_width = len(_NGRAM_HASHES) - 1
    padded = np.insert(data.take(keep_indices), np.repeat(offsets, pad_width), ord(" "))
    return padded, offsets + pad_width * np.arange(len(offsets))


def iter_ngram_windows(
    texts: pa.Array, at_once: int = 8
) -> Iterator[tuple[np.ndarray, ...]]:
    """Split the texts into windows and yield them in batches of up to ``at_once``.

    A batch holds each window's source row, fraction of the text and binary n-gram features.
    """
    data, offsets = _normalize_letters(texts)
    fourgrams = read_overlapping_ints(data, "<u4")

    lengths = np.diff(offsets)
    n_windows = -(-lengths // _WINDOW_BYTES)
    rows, window_indices = expand_run_indices(n_windows)
    bounds = np.append(
        offsets[rows] + lengths[rows] * window_indices // n_windows[rows], offsets[-1]
    )
    for start in range(0, len(rows), at_once):
        batch_rows = rows[start : start + at_once]
        batch_bounds = bounds[start : start + at_once + 1]
        batch_fourgrams = fourgrams[batch_bounds[0] : batch_bounds[-1]].copy()
        sizes = np.diff(batch_bounds)
        features = np.zeros((len(sizes), 1 << _FEATURE_BITS), np.float32)
        row_offsets = np.repeat(np.arange(len(sizes)) << _FEATURE_BITS, sizes)
        for mask, multiplier in _NGRAM_HASHES:
            features.ravel()[
                row_offsets
                + ((batch_fourgrams & mask) * multiplier >> 32 - _FEATURE_BITS)
            ] = 1
        yield batch_rows, sizes / lengths[batch_rows], features


def _row_norms(features: np.ndarray) -> np.ndarray:
    return np.sqrt(np.vecdot(features, features))[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier with one row of n-gram weights per language.

    The kernel is an inner product, so the landmarks and their coefficients are premultiplied into
    the weights, and scoring takes one matrix multiplication per batch of windows.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def outputs(self, texts: pa.Array) -> np.ndarray:
        """Return a row of scores per text, near 1 for its language and near 0 for the others."""
        scores = np.zeros((len(texts), len(self.languages)))
        for start, end in byte_ranges(texts):
            for rows, fractions, features in iter_ngram_windows(texts[start:end]):
                window_scores = (
                    features
                    @ self.weights.T
                    * fractions[:, None]
                    / _row_norms(features)
                )
                np.add.at(scores, start + rows, window_scores)
        return scores


def _sample_excerpts() -> Column:
    """Return one excerpt per length in ``_EXCERPT_CHARS``, at an offset derived from ``draw``."""

    def sample_excerpt(n_chars: int) -> Column:
        n_positions = F.greatest(F.length("text") - n_chars, F.lit(1))
        return F.substring("text", F.pmod(F.hash("draw"), n_positions) + 1, n_chars)

    return F.array(*map(sample_excerpt, _EXCERPT_CHARS))


def _sample_landmark_passages(
    training_texts: DataFrame, language_sizes: DataFrame, landmarks: int
) -> pa.Array:
    """Sample excerpts from the texts with the lowest ``draw``, round-robin across languages."""
    # Downsample to a small multiple of the target first, so no task has to rank an entire language.
    return (
        join_lookup(training_texts, language_sizes, ["lang"])
        .filter(F.col("draw") * F.col("texts") < 4 * landmarks + 64)
        .distinct()
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text")),
        )
        .orderBy("rank", "lang")
        .limit(landmarks)
        .select(_sample_excerpts()[F.pmod(-F.col("rank"), len(_EXCERPT_CHARS))])
        .toArrow()[0]
        .combine_chunks()
    )


def fit_language_model(
    labelled_texts: DataFrame,
    per_language: int = 1000,
    landmarks: int = 384,
    ridge: float = 1e-5,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    All distinct texts of a language are used for training. Their total weight is capped at that of
    ``per_language`` texts to limit class imbalance. Executors accumulate the normal equations,
    whose size depends on ``landmarks`` rather than the number of texts. If there are no valid
    rows, the returned model has no languages.
    """
    spark = labelled_texts.sparkSession
    training_texts = labelled_texts.select(
        F.col("lang").cast("string").alias("lang"),
        sanitize_text().alias("text"),
        (F.pmod(F.xxhash64("text"), 1 << 52) / (1 << 52)).alias("draw"),
    ).filter(F.isnotnull("lang") & F.col("text").rlike(_LETTER))
    text_counts = training_texts.groupBy("lang").agg(
        F.count_distinct("draw").alias("texts")
    )
    language_sizes = materialise(text_counts, "language-sizes")
    n_texts = dict(language_sizes.collect())
    if not (languages := sorted(n_texts)):
        return LanguageModel((), np.zeros((0, 1 << _FEATURE_BITS), np.float32))

    class_weights = np.array(
        [min(1, per_language / n_texts[language]) for language in languages]
    )
    landmark_batches = iter_ngram_windows(
        _sample_landmark_passages(training_texts, language_sizes, landmarks)
    )
    basis = np.concatenate(
        [features / _row_norms(features) for _, _, features in landmark_batches]
    )
    active_columns = np.flatnonzero(basis.any(axis=0))
    broadcast_basis = spark.sparkContext.broadcast(basis[:, active_columns])
    basis_size = len(basis)

    def accumulate_normal_equations(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        chunks = [
            (
                rows,
                (
                    features.take(active_columns, axis=1)
                    @ broadcast_basis.value.T
                    / _row_norms(features)
                ).astype(float),
            )
            for rows, _, features in iter_ngram_windows(batch["text"], at_once=128)
        ]
        rows, kernel = map(np.concatenate, zip(*chunks))
        labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()[rows]
        acc += (kernel.T * class_weights[labels]) @ np.hstack(
            [kernel, np.eye(len(languages))[labels]]
        )

    examples = training_texts.distinct().select(
        "lang",
        F.explode(F.array_append(_sample_excerpts(), F.col("text"))).alias("text"),
    )
    equations = sum_arrays(
        examples, accumulate_normal_equations, (basis_size, basis_size + len(languages))
    )
    broadcast_basis.destroy()
    gram = equations[:, :basis_size]
    targets = equations[:, basis_size:]
    penalty = (
        ridge
        * np.trace(gram)
        / basis_size
        * (basis @ basis.T + 1e-3 * np.eye(basis_size))
    )
    coefficients = np.linalg.solve(gram + penalty, targets)
    return LanguageModel(tuple(languages), coefficients.T.astype(np.float32) @ basis)


def _predict_language(documents: DataFrame, model: LanguageModel) -> Column:
    """Return a struct column with the predicted language (``lang_pred``) and its ``score``."""
    languages = model.languages
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(model.weights)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = pa.nulls(len(texts), pa.string())
        scores = np.zeros(len(texts))
        if languages:
            class_scores = LanguageModel(languages, broadcast_weights.value).outputs(
                texts
            )
            predictions = pa.array(languages).take(class_scores.argmax(axis=1))
            scores = class_scores.max(axis=1).clip(0, 1).round(4)
        has_letter = pc.match_substring_regex(texts, _LETTER)
        fields = pc.if_else(has_letter, predictions, UNDETERMINED), pc.if_else(
            has_letter, scores, 0.0
        )
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    return predict(sanitize_text())


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from its full text, without a shuffle.

    Returns ``doc_id``, ``lang_pred`` and ``score``. The score is the top language's output clipped
    to [0, 1], and is low for text that resembles no known language. Ties resolve to the first
    language in the model. Null texts and texts without letters get 'und' with score 0. If the model
    has no languages, all other texts get null with score 0. Duplicate rows and rows with a null id
    are scored normally. Empty input produces an empty result.
    """
    texts = select_texts(documents)
    return texts.withColumn("guess", _predict_language(texts, model)).select(
        "doc_id", "guess.*"
    )


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.2
) -> DataFrame:
    """Keep documents whose predicted language scores at least ``min_score``, with all columns.

    If the model has no languages, only texts without letters are dropped.
    """
    prediction = _predict_language(documents, model)
    is_identified = (prediction["lang_pred"] != UNDETERMINED) & (
        prediction["score"] >= min_score
    )
    return documents.filter(prediction["lang_pred"].isNull() | is_identified)
