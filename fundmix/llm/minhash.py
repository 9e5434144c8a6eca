"""Per-task computations for near-deduplication: shingle sets, signatures, candidate pruning and exact verification.

Pruning uses the BayesLSH-Lite sequential test (Satuluri and Parthasarathy, 2012) on one-byte MinHash values (Li
and König, 2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fundmix.llm.ragged import (
    lengths_to_bounds,
    count_distinct_pairs,
    segment_ids,
    concat_ranges,
    slice_by_budget,
    segment_sums,
)
from fundmix.llm.words import Words

# Signatures are compared this many values at a time.
HASHES_PER_BATCH = 32

# Hash shingles in chunks that fit in the CPU cache.
_CACHED_SHINGLES = 2**16
_MIXER_64 = np.uint64(0x9E3779B97F4A7C15)
_MIXER_32 = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity and recall settings for near-duplicate detection.

    Texts are linked if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at least
    ``threshold``. ``miss_probability`` bounds the false negative rate at the threshold and is split evenly between
    LSH banding and pruning; more similar pairs are missed far less often. A longer signature allows wider bands
    and so fewer false positive candidates, which matters at lower thresholds.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    signature_size: int = 256

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold < 1
            or self.signature_size % HASHES_PER_BATCH
        ):
            raise ValueError(
                f"Shingles need words, a threshold between 0 and 1, and whole batches of {HASHES_PER_BATCH}"
            )
        if not self.band_size:
            raise ValueError(
                "The signature is too short for this threshold and miss probability"
            )

    @cached_property
    def band_size(self) -> int:
        """The largest band size whose false negative rate at the threshold is at most ``miss_probability / 2``."""
        sizes = range(1, self.signature_size + 1)
        miss_probs = {
            size: (1 - self.threshold**size) ** (self.signature_size // size)
            for size in sizes
        }
        return max(
            (size for size in sizes if miss_probs[size] <= self.miss_probability / 2),
            default=0,
        )

    @property
    def bands(self) -> int:
        return self.signature_size // self.band_size

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative number of matching values a pair needs after each batch to avoid being pruned.

        Under a uniform prior, the posterior probability of a similarity of at least t after m matches among n
        values is P(Binomial(n + 1, t) <= m). Pruning below e drops a true pair with probability at most
        e / (1 - t) per batch. Collisions between one-byte values only make a pair more likely to be kept.
        """
        hash_counts = range(HASHES_PER_BATCH, self.signature_size + 1, HASHES_PER_BATCH)
        t = self.threshold
        epsilon = self.miss_probability / 2 * (1 - t) / len(hash_counts)

        def binomial_pmf(n: int, k: int) -> float:
            return math.exp(
                math.log(math.comb(n, k)) + k * math.log(t) + (n - k) * math.log(1 - t)
            )

        return [
            sum(
                p < epsilon
                for p in accumulate(binomial_pmf(n + 1, m) for m in range(n))
            )
            for n in hash_counts
        ]


class Shingles:
    """Word shingles for a block of texts. A text with at least one word but fewer than ``width`` has one shingle."""

    def __init__(self, texts: pa.Array, width: int):
        self.words = Words(pc.ascii_lower(texts))
        self.width = width
        self.counts = np.maximum(
            self.words.counts - width + 1, np.minimum(self.words.counts, 1)
        )
        self.bounds = lengths_to_bounds(self.counts)

    def _word_columns(self) -> Iterator[np.ndarray]:
        """Yield the word ids of all shingles, one position at a time. Ids are 1-based, with 0 for padding."""
        ids = np.append(self.words.ids + 1, np.zeros(self.width, np.int32))
        starts = concat_ranges(self.words.bounds[:-1], self.counts)
        for offset in range(self.width):
            column = ids[offset:][starts]
            column[
                self.bounds[:-1][
                    (0 < self.words.counts) & (self.words.counts <= offset)
                ]
            ] = 0
            yield column

    def sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as collision-free ids, along with the per-text bounds."""
        base = len(self.words.vocabulary) + 1
        shingle_ids = np.zeros(self.bounds[-1], np.int64)
        id_range = 1
        for column in self._word_columns():
            if id_range * base * len(self.counts) >= 2**63:
                shingle_ids, uniques = pd.factorize(shingle_ids)
                id_range = len(uniques)
            shingle_ids = shingle_ids * base + column
            id_range = id_range * base
        text_ids, shingle_ids, _ = count_distinct_pairs(
            segment_ids(self.bounds), shingle_ids
        )
        return shingle_ids, np.searchsorted(text_ids, np.arange(len(self.bounds)))

    def signatures(self, n_hashes: int) -> np.ndarray:
        """Return each text's MinHash signature, with one byte for each of ``n_hashes`` hash functions."""
        word_bytes = self.words.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, [b"", *word_bytes]), np.uint64
        )
        hashes = np.zeros(self.bounds[-1], np.uint64)
        for column in self._word_columns():
            hashes = (hashes + word_hashes[column]) * _MIXER_64
        hashes = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)

        multipliers = [
            np.uint32(xxhash.xxh32_intdigest(b"", seed) | 1) for seed in range(n_hashes)
        ]
        min_hashes = np.zeros((n_hashes, len(self.counts)), np.uint32)
        non_empty_ids = np.flatnonzero(self.counts)
        for chunk in slice_by_budget(self.counts[non_empty_ids], _CACHED_SHINGLES):
            texts = non_empty_ids[chunk]
            values = hashes[self.bounds[texts[0]] : self.bounds[texts[-1] + 1]]
            starts, permuted = self.bounds[texts] - self.bounds[
                texts[0]
            ], np.empty_like(values)
            min_hashes[:, texts] = [
                np.minimum.reduceat(np.multiply(values, multiplier, permuted), starts)
                for multiplier in multipliers
            ]
        return np.ascontiguousarray(
            (min_hashes * _MIXER_32 >> np.uint32(24)).astype(np.uint8).T
        )


def filter_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    similarity: MinHashConfig,
) -> np.ndarray:
    """Return the indices of the pairs that pass the sequential test. Most others are pruned after the first batch."""
    candidates = np.arange(len(left))
    matches = np.zeros(len(left), np.int64)
    for i, min_matches in enumerate(similarity.least_matches):
        batch = signatures[:, i * HASHES_PER_BATCH : (i + 1) * HASHES_PER_BATCH]
        matches += (batch[left[candidates]] == batch[right[candidates]]).sum(axis=1)
        candidates = candidates[matches >= min_matches]
        matches = matches[matches >= min_matches]
    return candidates


def first_shared_band(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray, config: MinHashConfig
) -> np.ndarray:
    """Return the index of each pair's first matching band. Assumes every pair shares at least one."""
    bands = np.ascontiguousarray(signatures[:, : config.bands * config.band_size])
    return (
        (bands[left] == bands[right])
        .reshape(len(left), config.bands, config.band_size)
        .all(axis=2)
        .argmax(axis=1)
    )


class ExactPairVerifier:
    """Verifies pairs in a block of texts by exact Jaccard similarity, skipping pairs that are already connected."""

    def __init__(self, texts: pa.Array, similarity: MinHashConfig):
        shingle_ids, self.bounds = Shingles(texts, similarity.shingle_words).sets()
        self.shingles, uniques = pd.factorize(shingle_ids)
        self.sizes = np.diff(self.bounds)
        self.is_held = np.zeros(len(uniques), bool)
        self.threshold = Fraction(similarity.threshold).limit_denominator(10**6)
        self.components = np.arange(len(texts))

    def link(self, text_id: int, candidates: np.ndarray) -> np.ndarray:
        """Connect a text to the candidates that meet the threshold, and return one per newly merged component."""
        candidates = candidates[self.components[candidates] != self.components[text_id]]
        if not len(candidates):
            return candidates
        text_shingles = self.shingles[self.bounds[text_id] : self.bounds[text_id + 1]]
        sizes = self.sizes[candidates]
        self.is_held[text_shingles] = True
        intersection = segment_sums(
            self.is_held[self.shingles[concat_ranges(self.bounds[candidates], sizes)]],
            lengths_to_bounds(sizes),
        )
        self.is_held[text_shingles] = False
        union = len(text_shingles) + sizes - intersection
        matches = candidates[
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        ]
        matched_components, first_indices = np.unique(
            self.components[matches], return_index=True
        )
        self.components[np.isin(self.components, matched_components)] = self.components[
            text_id
        ]
        return matches[first_indices]
