"""Language identification for possibly multilingual documents (based on Lui, Lau and Baldwin, TACL 2014).

Each language is a distribution over hashed character n-grams, which gives every word a likelihood. A document is a
mixture that draws each word from one of its languages. Expectation-maximisation estimates the mixture weights, and a
language is added to the document's set only if it improves the log-likelihood by more than a penalty.
"""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm.arrays import (
    GOLDEN_RATIO_64,
    bounded_batches,
    bounded_slices,
    flat_bytes,
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from ledgerlight.llm.documents import select_id_and_text, text_or_empty
from ledgerlight.llm.words import split_words
from ledgerlight.tasks import map_batches, ship_library

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Log-likelihood gain required to add another language, as a multiple of the log of the word count.
PENALTY = 2.0

_ORDERS = 4
_FEATURE_BITS = 18
_FEATURES = 1 << _FEATURE_BITS
_BACKGROUND_SHARE = 0.01
_MIN_LOG_LIKELIHOOD = -14
_TOLERANCE = 1e-3
_CONVERGENCE_CHECK_INTERVAL = 4
_BATCH_BYTES = 8 << 20
_PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram feature log-probabilities, with one row of about 1 MB for each of ``languages``."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train on the n-gram counts of rows with a non-null ``lang``. Languages whose text has no letters are skipped."""
    labelled = docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna(subset="lang")
    profiles = (
        map_batches(labelled, _count_ngrams, "lang string, feature long, count double")
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .groupBy("lang")
        .agg(F.collect_list(F.struct("feature", "count")).alias("counts"))
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    frequencies = np.zeros((len(profiles), _FEATURES + 1), np.float32)
    for row, profile in zip(frequencies, profiles["counts"]):
        features, counts = (column.to_numpy() for column in profile.values.flatten())
        row[features] = counts / counts.sum()
    # Smooth towards a shared background so unseen n-grams do not favour the language with the least training text.
    background = (frequencies.sum(axis=0) + 1 / _FEATURES) / (len(frequencies) + 1)
    smoothed = (1 - _BACKGROUND_SHARE) * frequencies + _BACKGROUND_SHARE * background
    return LanguageModel(tuple(profiles["lang"].to_pylist()), np.log(smoothed))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = PENALTY
) -> DataFrame:
    """Return ``doc_id``, the primary language ``lang_pred``, a ``score`` and all ``languages`` for each input row.

    ``languages`` lists each selected language with its share of the words that contain letters, ordered by descending
    share and then by name. ``score`` is the primary language's share of all words. Text that is null or has no letters
    is labelled ``und`` with score 0, as is all text if the model has no languages. Predictions depend only on the text,
    which is never truncated, so null or duplicate ids have no effect. Other columns are ignored, and empty input gives
    an empty result.
    """
    prediction = _prediction_column(docs.sparkSession, model, penalty)
    return (
        select_id_and_text(docs)
        .select("doc_id", prediction.alias("prediction"))
        .select("doc_id", "prediction.*")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Keep the rows for which ``identify_languages`` predicts a ``wanted`` language with at least ``min_score``.

    ``wanted`` defaults to every language in the model. Preserves all columns and requires no shuffle.
    """
    prediction = _prediction_column(docs.sparkSession, model, PENALTY)
    scored_docs = docs.select(
        F.struct("*").alias("document"), prediction.alias("prediction")
    )
    is_wanted = F.col("prediction.lang_pred").isin(
        list(model.languages if wanted is None else wanted)
    )
    return scored_docs.filter(
        is_wanted & (F.col("prediction.score") >= min_score)
    ).select("document.*")


def _prediction_column(
    spark: SparkSession, model: LanguageModel, penalty: float
) -> Column:
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)
    batch_bytes = _BATCH_BYTES // max(len(model.languages), _ORDERS)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        slices = bounded_slices(texts, batch_bytes)
        return pa.concat_arrays(
            [
                _predict_languages(texts[rows], broadcast_model.value, penalty)
                for rows in slices
            ]
        )

    # Mark the UDF nondeterministic so Spark does not duplicate the call into every filter on its result.
    return predict.asNondeterministic()(text_or_empty())


def _ngram_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-gram of each order starting at each character of the words, and the word offsets.

    Word boundaries and runs of non-letters collapse to one boundary character, so a word without letters has length
    one. An n-gram that would extend past its word gets the sentinel feature ``_FEATURES``.
    """
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(vocabulary).cast(pa.string()), "", " "
    )
    code_points = np.frombuffer(
        flat_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    alphabet = np.flatnonzero(np.bincount(code_points))
    letter_lookup = np.zeros(alphabet.max(initial=0) + 1, np.uint32)
    letter_lookup[alphabet] = [
        code_point * chr(code_point).isalpha() for code_point in alphabet
    ]
    code_points = letter_lookup[code_points]
    padded_offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    keep_mask = code_points > 0
    keep_mask[1:] |= code_points[:-1] > 0
    keep_mask[padded_offsets[:-1]] = True
    code_points = code_points[keep_mask]
    offsets = lengths_to_offsets(segment_sums(keep_mask, padded_offsets))

    features = np.full((_ORDERS, len(code_points)), _FEATURES, np.int32)
    hashes = np.ones(len(code_points), np.uint64)
    for shift, row in enumerate(features):
        hashes = hashes[: len(code_points[shift:])]
        hashes += code_points[shift:]
        hashes *= GOLDEN_RATIO_64
        row[: len(hashes)] = hashes >> 64 - _FEATURE_BITS
    for shift in range(_ORDERS - 1):
        features[shift + 1 :, np.maximum(offsets[1:] - 1 - shift, offsets[:-1])] = (
            _FEATURES
        )
    return features, offsets


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            totals = np.zeros(_FEATURES + 1)
            for chunk in bounded_batches(
                [batch.filter(pc.equal(batch["lang"], language))], _BATCH_BYTES // 2
            ):
                words = split_words(chunk["text"])
                features, offsets = _ngram_features(words.spellings)
                lengths = np.diff(offsets)
                weights = np.repeat(
                    np.bincount(words.codes).astype(float) * (lengths > 1), lengths
                )
                for row in features:
                    totals += np.bincount(row, weights, len(totals))
            seen = np.flatnonzero(totals[:_FEATURES])
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(seen)),
                    "feature": seen,
                    "count": totals[seen],
                }
            )


class _Evidence(NamedTuple):
    """Per-language likelihoods and counts of each document's distinct words, concatenated across documents."""

    likelihoods: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    def of(self, doc_mask: np.ndarray) -> "_Evidence":
        """Return the evidence for the documents selected by a boolean mask."""
        rows = np.flatnonzero(np.repeat(doc_mask, self.sizes))
        return _Evidence(
            self.likelihoods.take(rows, axis=1), self.counts[rows], self.sizes[doc_mask]
        )

    def total(self, values: np.ndarray | int) -> np.ndarray:
        """Sum per-word values within each document, weighted by word count."""
        return segment_sums(values * self.counts, lengths_to_offsets(self.sizes))

    def under(self, weights: np.ndarray) -> np.ndarray:
        """Return the likelihood of each word under its document's mixture weights."""
        return np.einsum(
            "lw,lw->w", self.likelihoods, np.repeat(weights, self.sizes, axis=1)
        )


def _fit_mixture(
    evidence: _Evidence, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each document's mixture of allowed languages by EM, returning the weights and their log-likelihood."""
    weights = (allowed / allowed.sum(axis=0)).astype(np.float32)
    active_docs = np.arange(weights.shape[1])
    active_evidence = evidence
    while len(active_docs):
        current = weights[:, active_docs]
        for _ in range(_CONVERGENCE_CHECK_INTERVAL):
            expected_counts = current * active_evidence.total(
                active_evidence.likelihoods / active_evidence.under(current)
            )
            previous = current
            current = expected_counts / expected_counts.sum(axis=0)
            current[current < _TOLERANCE**3] = 0
        weights[:, active_docs] = current
        unconverged = np.abs(current - previous).max(axis=0) > _TOLERANCE
        active_docs = active_docs[unconverged]
        active_evidence = active_evidence.of(unconverged)
    return weights, evidence.total(np.log(evidence.under(weights)))


def _select_languages(evidence: _Evidence, penalty: float) -> np.ndarray:
    """Run forward selection from the best single language, trying the others by descending full-mixture weight."""
    monolingual_loglik = evidence.total(np.log(evidence.likelihoods))
    languages = np.arange(len(monolingual_loglik))[:, None]
    weights = (languages == monolingual_loglik.argmax(axis=0)).astype(np.float32)
    loglik = monolingual_loglik.max(axis=0)
    full_weights, full_loglik = _fit_mixture(
        evidence, np.ones(monolingual_loglik.shape, bool)
    )
    min_gain = penalty * np.log1p(evidence.total(1))
    for candidate in np.argsort(
        np.where(weights > 0, 1, -full_weights), axis=0, kind="stable"
    )[:-1]:
        if not (can_improve := full_loglik - loglik > min_gain).any():
            break
        new_weights, new_loglik = _fit_mixture(
            evidence.of(can_improve),
            ((weights > 0) | (languages == candidate))[:, can_improve],
        )
        improved = new_loglik - loglik[can_improve] > min_gain[can_improve]
        accepted = np.flatnonzero(can_improve)[improved]
        weights[:, accepted], loglik[accepted] = (
            new_weights[:, improved],
            new_loglik[improved],
        )
    return weights


def _predict_languages(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> pa.StructArray:
    words = split_words(texts)
    features, offsets = _ngram_features(words.spellings)
    has_letters = (np.diff(offsets) > 1)[words.codes]
    pairs, counts = np.unique(
        (offsets_to_segment_ids(words.offsets) << 32 | words.codes)[has_letters],
        return_counts=True,
    )
    sizes = np.bincount(pairs >> 32, minlength=len(texts))

    labels = pa.array([UNDETERMINED, *model.languages])
    weights = np.zeros((len(texts), len(labels)))
    if model.languages and len(pairs):
        # Each character appears in an n-gram of every order, so average over the orders to count it once.
        scores = np.stack(
            [
                segment_sums(sum(map(row.take, features)), offsets)
                for row in model.log_probabilities
            ]
        )
        likelihoods = np.exp(
            np.maximum((scores - scores.max(axis=0)) / _ORDERS, _MIN_LOG_LIKELIHOOD)
        )
        evidence = _Evidence(
            likelihoods.take(pairs & 0xFFFFFFFF, axis=1),
            counts.astype(np.float32),
            sizes[sizes > 0],
        )
        weights[sizes > 0, 1:] = _select_languages(evidence, penalty).T

    ranking = np.argsort(-weights, axis=1, kind="stable")
    ranked = np.take_along_axis(weights, ranking, axis=1)
    selected = pa.StructArray.from_arrays(
        [labels.take(ranking[ranked > 0]), ranked[ranked > 0]], ["lang", "share"]
    )
    score = (
        ranked[:, 0]
        * segment_sums(has_letters, words.offsets)
        / np.maximum(np.diff(words.offsets), 1)
    )
    columns = [
        labels.take(ranking[:, 0]),
        score,
        list_array(selected, lengths_to_offsets((ranked > 0).sum(axis=1))),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "languages"])
