"""Binary codes from learned rotations, and multi-index hashing over them (Norouzi, Punjani and Fleet, 2012)."""

from math import comb

import numpy as np

from tallyhall.llm.arrays import normalize_rows

# Must be a multiple of 64, and below 256 so that a Hamming distance fits in a byte.
BITS = 192
# Each byte of a code is one substring with its own hash table.
TABLES = BITS // 8
BYTE_VALUES = np.arange(256, dtype=np.uint8)
ROTATION_ROUNDS = 30
ANGLE_STEPS = 512


def learn_rotation(sample: np.ndarray, seed: int = 0) -> np.ndarray:
    """Learn a rotation that minimizes binarization error, using iterative quantization (Gong and Lazebnik, 2011).

    The vectors are not mean-centered, so Hamming distances track the angles between the original vectors.
    """
    unit_vectors = normalize_rows(sample)
    components = np.linalg.eigh(unit_vectors.T @ unit_vectors)[1][:, -BITS:]
    projected = unit_vectors @ components
    dim = components.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))[0]
    # Run fewer iterations in low dimensions, where different seeds converge sooner and would produce duplicate bits.
    for _ in range(min(ROTATION_ROUNDS, 1 + dim**2 // 128)):
        u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
        rotation = u @ vt
    return components @ rotation


def learn_projection(sample: np.ndarray) -> np.ndarray:
    """Learn a projection with one column per bit. Below ``BITS`` dimensions, rotations from several seeds are stacked."""
    return np.hstack(
        [learn_rotation(sample, seed) for seed in range(-(-BITS // sample.shape[1]))]
    )[:, :BITS]


def encode(vectors: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Encode each vector as a binary code, packed into a row of bytes."""
    return np.packbits(vectors @ projection > 0, axis=1)


def compute_search_radii(recall: float) -> np.ndarray:
    """Return the Hamming radius needed to reach ``recall`` at each of the evenly spaced angles from 0 to pi."""
    flip_prob = np.linspace(0, 1, ANGLE_STEPS + 1)[:, None]
    distances = np.arange(BITS + 1)
    pmf = (
        np.array([float(comb(BITS, distance)) for distance in distances])
        * flip_prob**distances
        * (1 - flip_prob) ** (BITS - distances)
    )
    return np.minimum((np.cumsum(pmf, axis=1) < recall).sum(axis=1), BITS)


class MultiIndex:
    """A multi-index hash with one table per code substring, where each bucket is a bitmap of rows.

    With m substrings, a code within distance m * e + t differs in at most e bits in one of the first t + 1 substrings,
    or in fewer bits in one of the others. Many queries share a substring value, so the union of the buckets within e
    bit flips of each value is computed lazily and cached. A query then reads one bitmap per table.
    """

    def __init__(self, codes: np.ndarray):
        self.words = np.ascontiguousarray(codes.view(np.uint64).T)
        self.united = [
            np.stack(
                [
                    np.packbits(column == BYTE_VALUES[:, None], axis=1)
                    for column in codes.T.copy()
                ]
            )
        ]

    def probe(self, code: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate rows, including every row within ``radius``, and their Hamming distances."""
        max_flips, num_wide_tables = divmod(radius + 1, TABLES)
        buckets = (
            [
                self._united(max_flips)[
                    np.arange(num_wide_tables), code[:num_wide_tables]
                ]
            ]
            if num_wide_tables
            else []
        )
        if max_flips:
            buckets.append(
                self._united(max_flips - 1)[
                    np.arange(num_wide_tables, TABLES), code[num_wide_tables:]
                ]
            )
        candidate_mask = np.unpackbits(
            np.bitwise_or.reduce(np.concatenate(buckets)), count=self.words.shape[1]
        )
        candidates = candidate_mask.view(bool).nonzero()[0]
        # Gathering a code costs about three times as much as comparing it, so use a full scan for many candidates.
        if 4 * len(candidates) > len(candidate_mask):
            return candidates, _hamming_distances(self.words, code).take(candidates)
        return candidates, _hamming_distances(self.words.take(candidates, axis=1), code)

    def _united(self, max_flips: int) -> np.ndarray:
        """Return, per table and byte value, the bitmap of rows whose substring is within ``max_flips`` bits of it."""
        while len(self.united) <= max_flips:
            expanded = self.united[-1].copy()
            for table, previous_table in zip(expanded, self.united[-1]):
                for bit in range(8):
                    table |= previous_table[BYTE_VALUES ^ (1 << bit)]
            self.united.append(expanded)
        return self.united[max_flips]


def _hamming_distances(words: np.ndarray, code: np.ndarray) -> np.ndarray:
    return sum(
        np.bitwise_count(column ^ word)
        for column, word in zip(words, code.view(np.uint64))
    )
