"""Shingle sets, 8-bit MinHash signatures, and pigeonhole blocking keys for finding near-duplicate candidates."""

from dataclasses import dataclass
from itertools import combinations
from math import comb
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tallyhall.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    run_start_mask,
    mix64,
    concat_ranges,
)
from tallyhall.llm.words import tokenize_whitespace

NEGLIGIBLE_PROBABILITY = 1e-9

Sizes = TypeVar("Sizes", np.ndarray, Column)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and signature layout for near-duplicate detection.

    Texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent`` percent. A signature has ``chunks`` chunks of ``chunk_symbols`` one-byte symbols. Two signatures are a
    candidate pair if any chunk differs in at most ``chunk_errors`` symbols, which is guaranteed within Hamming distance
    ``radius``. Check ``miss_chance`` after changing any parameter.
    """

    shingle_words: int = 5
    percent: int = 80
    chunks: int = 16
    chunk_symbols: int = 6
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if not (self.shingle_words > 0 and 0 < self.percent <= 100 and self.chunks > 0):
            raise ValueError(
                "shingle_words and chunks must be positive, and percent between 1 and 100"
            )
        if not 0 <= self.chunk_errors < self.chunk_symbols <= 8:
            raise ValueError(
                "a chunk has at most 8 symbols, and more symbols than errors"
            )

    @property
    def symbols(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The Hamming distance up to which the pigeonhole principle guarantees that two signatures share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def miss_chance(self) -> float:
        """The false negative probability: that two sets exactly at the threshold share no key (4e-8 by default)."""
        return (
            self._chance_of_more(self.chunk_errors, self.chunk_symbols) ** self.chunks
        )

    @property
    def max_distance(self) -> int:
        """The Hamming distance beyond which a match is too unlikely to be worth verifying. Never below ``radius``."""
        distances = range(self.radius, self.symbols + 1)
        return next(
            distance
            for distance in distances
            if self._chance_of_more(distance, self.symbols) < NEGLIGIBLE_PROBABILITY
        )

    def links(self, intersection_size: Sizes, size_sum: Sizes) -> Sizes:
        """Return whether two sets meet the Jaccard threshold, using exact integer arithmetic."""
        return 100 * intersection_size >= self.percent * (size_sum - intersection_size)

    def _chance_of_more(self, max_errors: int, num_symbols: int) -> float:
        p_match = self.percent / 100
        return sum(
            comb(num_symbols, k) * (1 - p_match) ** k * p_match ** (num_symbols - k)
            for k in range(max_errors + 1, num_symbols + 1)
        )


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array and per-text offsets.

    A text with fewer than ``shingle_words`` words has a single shingle of all its words. A text with no words has none.
    """
    words = tokenize_whitespace(texts)
    hashes = words.hashes()
    word_counts = np.diff(words.bounds)
    # Zero padding stops shingles from spanning texts, and completes the single shingle of a short text.
    starts = words.bounds[:-1] + np.arange(len(word_counts)) * shingle_words
    padded = np.zeros(len(hashes) + (len(word_counts) + 1) * shingle_words, np.uint64)
    padded[concat_ranges(starts, word_counts)] = hashes
    rolling_hashes = padded[:-shingle_words].copy()
    for shift in range(1, shingle_words):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[shift : shift - shingle_words]
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    shingles = mix64(rolling_hashes[concat_ranges(starts, shingle_counts)])
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first_occurrence = run_start_mask(shingles)
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    distinct_indices = np.flatnonzero(is_first_occurrence)
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def packed(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Serialize each shingle set to bytes for storage and shuffling."""
    return [shingles[start:end].tobytes() for start, end in zip(offsets, offsets[1:])]


def unpack_shingle_sets(packed_sets: pa.Array) -> list[np.ndarray]:
    """Deserialize a binary column of shingle sets produced by ``packed``."""
    return [np.frombuffer(data, np.uint64) for data in packed_sets.to_pylist()]


def signature_matrix(signatures: pa.Array) -> np.ndarray:
    """Convert a binary column of signatures to a matrix with one row of symbols per signature."""
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
        len(signatures), -1
    )


def minhash(
    shingles: np.ndarray, offsets: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Return one signature row per set, holding an 8-bit hash of its minimum shingle under each permutation."""
    is_nonempty = np.diff(offsets) > 0
    starts = offsets[:-1][is_nonempty]
    values = shingles.astype(np.uint32)
    multipliers = mix64(
        np.arange(1, num_permutations + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ).astype(np.uint32) | np.uint32(1)
    min_hashes = np.zeros((num_permutations, len(is_nonempty)), np.uint64)
    permuted = np.empty_like(values)
    for i, multiplier in enumerate(multipliers):
        min_hashes[i, is_nonempty] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    return np.ascontiguousarray(mix64(min_hashes).T.astype(np.uint8))


def pigeonhole_keys(signatures: np.ndarray, config: SimilarityConfig) -> np.ndarray:
    """Return one row of blocking keys per signature: a key per chunk and choice of ``chunk_errors`` masked symbols."""
    padded = np.zeros((len(signatures), config.chunks, 8), np.uint8)
    padded[:, :, : config.chunk_symbols] = signatures.reshape(
        len(signatures), config.chunks, -1
    )
    position_sets = combinations(range(config.chunk_symbols), config.chunk_errors)
    masks = ~np.array(
        [
            sum(0xFF << 8 * position for position in positions)
            for positions in position_sets
        ],
        np.uint64,
    )
    masked_chunks = (padded.view("<u8") & masks).reshape(len(signatures), -1)
    return mix64(
        mix64(masked_chunks) + np.arange(masked_chunks.shape[1], dtype=np.uint64)
    ).view(np.int64)
