"""Language identification for multilingual documents, based on Lui, Lau and Baldwin (2014).

Each language is a distribution over the hashed byte n-grams of words. A document is modelled as a mixture of a
few languages: expectation-maximisation (EM) estimates their proportions, and a language is added to the mixture
only if it raises the log-likelihood by more than a penalty.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmix.llm.batches import (
    BLOCK_BYTES,
    add_batch_columns,
    block_slices,
    sanitize_text,
)
from fundmix.llm.ragged import (
    to_list_array,
    lengths_to_bounds,
    count_distinct_pairs,
    segment_ids,
    segment_sums,
)
from fundmix.llm.words import Words, raw_bytes

UNDETERMINED = "und"

# The model stores one value per language and hash bucket, so these two limits cap its size at 128 MB.
MAX_LANGUAGES = 256
BUCKET_BITS = 17

MAX_NGRAM_LENGTH = 4

# Log-likelihood gain required to add a language, on top of the BIC term (half the log of the word count).
LANGUAGE_PENALTY = 10.0

_SMOOTHING = 0.01
_TOLERANCE = 1e-3
# In scripts without spaces a run of letters spans many words, so count one word per this many bytes.
_WORD_BYTES = 16
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalpha())


@dataclass(frozen=True)
class LanguageModel:
    """``log_probabilities[i, b]`` is the log-probability of an n-gram in bucket ``b`` under ``languages[i]``."""

    languages: list[str]
    log_probabilities: np.ndarray


def _normalize_words(words: Words) -> pa.Array:
    """Lowercase the vocabulary and strip non-letters. Words with no letters become empty strings."""
    return pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"^\PL+|[^\pL\pM]+", ""
    )


def _hash_ngrams(normalized_words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash buckets of all n-grams and the per-word bounds into them."""
    padded = pc.if_else(
        pc.equal(normalized_words, ""),
        "",
        pc.binary_join_element_wise(" ", normalized_words, " ", ""),
    )
    data, bounds = raw_bytes(padded)
    bytes_left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
    hashes = np.zeros(len(data), np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes + np.roll(data, -offset)) * np.uint32(0x9E3779B1)
        yield hashes[bytes_left > offset] >> np.uint32(
            32 - BUCKET_BITS
        ), lengths_to_bounds(np.maximum(np.diff(bounds) - offset, 0))


def train_language_model(
    examples: DataFrame, text: str = "text", language: str = "lang"
) -> LanguageModel:
    """Train on the n-gram counts of rows with a non-null language. Languages whose texts have no letters are dropped."""
    non_null_df = examples.filter(F.isnotnull(language))
    labelled_df = non_null_df.select(
        sanitize_text(text), F.col(language).cast("string").alias("language")
    )
    languages = sorted(
        row[0]
        for row in labelled_df.select("language")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) << BUCKET_BITS, np.int64)
        for batch in batches:
            row_lang_ids = pc.index_in(
                batch[1], pa.array(languages, pa.string())
            ).to_numpy()
            for block in block_slices(batch[0], 2 * BLOCK_BYTES):
                words = Words(batch[0][block], _SEPARATORS)
                lang_ids, word_ids, term_freqs = count_distinct_pairs(
                    row_lang_ids[block][words.text_numbers], words.ids
                )
                for buckets, bounds in _hash_ngrams(
                    _normalize_words(words).take(word_ids)
                ):
                    pair_ids = segment_ids(bounds)
                    np.add.at(
                        counts,
                        lang_ids[pair_ids] << BUCKET_BITS | buckets,
                        term_freqs[pair_ids],
                    )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts[cells]})

    totals = (
        labelled_df.mapInArrow(count_ngrams, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros((len(languages), 2**BUCKET_BITS), np.float32)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    observed_ids = np.flatnonzero(counts.any(axis=1))
    probs = counts[observed_ids] / counts[observed_ids].sum(axis=1, keepdims=True)
    return LanguageModel(
        [languages[i] for i in observed_ids],
        np.log((1 - _SMOOTHING) * probs + _SMOOTHING / 2**BUCKET_BITS),
    )


class _Evidence(NamedTuple):
    """Likelihoods (language by word) and weights for each document's distinct words. No document may be empty."""

    likelihoods: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def of(self, doc_mask: np.ndarray) -> "_Evidence":
        if doc_mask.all():
            return self
        sizes = np.diff(self.bounds)
        word_mask = np.repeat(doc_mask, sizes)
        return _Evidence(
            self.likelihoods.compress(word_mask, axis=1),
            self.weights[word_mask],
            lengths_to_bounds(sizes[doc_mask]),
        )

    def joint(self, proportions: np.ndarray) -> np.ndarray:
        return np.repeat(proportions, np.diff(self.bounds), axis=1) * self.likelihoods

    def log_likelihood(self, proportions: np.ndarray) -> np.ndarray:
        return segment_sums(
            self.weights * np.log(self.joint(proportions).sum(axis=0)), self.bounds
        )

    def fit(self, is_allowed: np.ndarray) -> np.ndarray:
        """Estimate the proportions of the allowed languages, running EM until each document converges."""
        proportions = (is_allowed / is_allowed.sum(axis=0)).astype(np.float32)
        active_docs = np.arange(proportions.shape[1])
        evidence = self
        while len(active_docs):
            joint = evidence.joint(proportions[:, active_docs])
            joint *= evidence.weights / joint.sum(axis=0)
            expected_counts = segment_sums(joint, evidence.bounds)
            updated = expected_counts / expected_counts.sum(axis=0)
            not_converged = (
                np.abs(updated - proportions[:, active_docs]).max(axis=0) > _TOLERANCE
            )
            proportions[:, active_docs] = updated
            active_docs = active_docs[not_converged]
            evidence = evidence.of(not_converged)
        return proportions


def _compute_evidence(
    texts: pa.Array, log_probabilities: np.ndarray
) -> tuple[np.ndarray, _Evidence]:
    """Return the indices of the texts that contain a letter, along with their evidence."""
    words = Words(texts, _SEPARATORS)
    normalized_words = _normalize_words(words)
    # Every byte appears in an n-gram of each length, so scores are averaged over the lengths.
    scores = sum(
        segment_sums(log_probabilities.take(buckets, axis=1), bounds)
        for buckets, bounds in _hash_ngrams(normalized_words)
    )
    likelihoods = np.exp(
        np.maximum((scores - scores.max(axis=0)) / MAX_NGRAM_LENGTH, -LANGUAGE_PENALTY)
    )
    length_weights = -(-pc.binary_length(normalized_words).to_numpy() // _WORD_BYTES)
    has_letter = length_weights[words.ids] > 0
    text_ids, word_ids, term_freqs = count_distinct_pairs(
        words.text_numbers[has_letter], words.ids[has_letter]
    )
    counts = np.bincount(text_ids, minlength=len(texts))
    weights = (term_freqs * length_weights[word_ids]).astype(np.float32)
    return np.flatnonzero(counts), _Evidence(
        likelihoods.take(word_ids, axis=1),
        weights,
        lengths_to_bounds(counts[counts > 0]),
    )


def _fit_mixtures(evidence: _Evidence, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's mixture proportions and its log-likelihood under each single language.

    Uses greedy forward selection, starting from the best single language. The rest are tried in descending order
    of their proportion in the full mixture, until the log-likelihood gain no longer exceeds the penalty.
    """
    single_loglik = segment_sums(
        evidence.weights * np.log(evidence.likelihoods), evidence.bounds
    )
    is_best = np.arange(len(single_loglik))[:, None] == single_loglik.argmax(axis=0)
    ranks = np.argsort(
        np.argsort(-(evidence.fit(np.ones_like(is_best)) + 2 * is_best), axis=0), axis=0
    )
    penalties = penalty + np.log(segment_sums(evidence.weights, evidence.bounds)) / 2
    proportions = is_best.astype(np.float32)
    best_loglik = single_loglik.max(axis=0)
    active_docs = np.arange(single_loglik.shape[1])
    for rank in range(1, len(single_loglik)):
        if not len(active_docs):
            break
        candidate = evidence.fit(ranks[:, active_docs] <= rank)
        candidate_loglik = evidence.log_likelihood(candidate)
        is_accepted = (
            candidate_loglik - best_loglik[active_docs] > penalties[active_docs]
        )
        active_docs = active_docs[is_accepted]
        evidence = evidence.of(is_accepted)
        proportions[:, active_docs], best_loglik[active_docs] = (
            candidate[:, is_accepted],
            candidate_loglik[is_accepted],
        )
    return proportions, single_loglik


def _identify_batch(
    texts: pa.Array, languages: list[str], log_probabilities: np.ndarray, penalty: float
) -> list:
    proportions = np.zeros((len(texts), len(languages)))
    predictions = np.full(len(texts), len(languages))
    scores = np.zeros(len(texts))
    if languages:
        valid_rows, evidence = _compute_evidence(texts, log_probabilities)
        fitted, single_loglik = _fit_mixtures(evidence, penalty)
        proportions[valid_rows], predictions[valid_rows] = fitted.T, fitted.argmax(
            axis=0
        )
        margins = np.minimum(
            single_loglik
            - single_loglik[predictions[valid_rows], np.arange(len(valid_rows))],
            0,
        )
        scores[valid_rows] = fitted.max(axis=0) / (
            1 + (np.exp(margins) * (fitted == 0)).sum(axis=0)
        )
    labels, (text_ids, lang_ids) = pa.array([*languages, UNDETERMINED]), np.nonzero(
        proportions
    )
    lang_ids = lang_ids[np.lexsort([-proportions[text_ids, lang_ids], text_ids])]
    components = pa.StructArray.from_arrays(
        [labels.take(lang_ids), proportions[text_ids, lang_ids]], ["lang", "proportion"]
    )
    return [
        labels.take(predictions),
        scores,
        to_list_array(text_ids, components, len(texts)),
    ]


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    penalty: float = LANGUAGE_PENALTY,
    text: str = "text",
) -> DataFrame:
    """Identify each document's languages, adding ``lang_pred``, ``score`` and ``languages`` columns.

    ``languages`` lists (``lang``, ``proportion`` of words) in descending order of proportion. ``lang_pred`` is the
    top language, with ties broken alphabetically. ``score``, from 0 to 1, is its proportion times its probability
    relative to the languages excluded from the mixture. Null texts, texts with no letters and all texts scored by
    an empty model get ``und``, a score of 0 and no languages.

    Texts are never truncated and no shuffle is needed. Returns one row per input row, including duplicates and
    rows with nulls; empty input gives empty output. Output columns overwrite input columns of the same name.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.languages, model.log_probabilities)
    )
    schema = "lang_pred string, score double, languages array<struct<lang: string, proportion: double>>"
    block_bytes = 8 * BLOCK_BYTES // max(len(model.languages), 8)

    def identify(texts: pa.Array) -> list:
        return _identify_batch(texts, *broadcast_model.value, penalty)

    return add_batch_columns(
        documents, sanitize_text(text), identify, schema, block_bytes
    )
