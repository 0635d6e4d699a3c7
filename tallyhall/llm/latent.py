"""A latent semantic space for short passages, from a distributed randomized SVD of their TF-IDF matrix.

Each text is split into consecutive passages of a few words, which form the rows of a matrix A with one column per
hashed term. The first pass over the corpus counts passage frequencies. The second computes A'A times a Gaussian matrix,
from which the leading right singular vectors are derived as in the two-pass method (Halko, Martinsson and Tropp, 2011).
Each task emits one fixed-size matrix, so passages are never shuffled or collected.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhall.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    normalize_rows,
)
from tallyhall.llm.frames import sum_over_texts
from tallyhall.llm.words import tokenize_multilingual

NUM_TERMS = 1 << 15
# Pads the last passage of a text. Its weight is zero.
PADDING_TERM_ID = 0
OVERSAMPLING = 4
SLICE_BYTES = 1 << 21


@dataclass(frozen=True)
class LatentSpace:
    """A fitted latent space: each term's passage-level IDF and its IDF-weighted vector."""

    passage_words: int
    idf: np.ndarray
    term_vectors: np.ndarray

    def embed(self, passages: np.ndarray) -> np.ndarray:
        """Embed each passage, given as a column of term ids, as a unit vector."""
        return normalize_rows(_sum_rows(self.term_vectors, passages))


def term_ids(hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to its column index in the TF-IDF matrix."""
    return np.maximum(hashes.view(np.int64) & (NUM_TERMS - 1), PADDING_TERM_ID + 1)


def split_into_passages(
    terms: np.ndarray, text_offsets: np.ndarray, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the passages of all texts, as columns of ``passage_words`` terms, and the offset of each one's first word."""
    word_counts = np.diff(text_offsets)
    passage_offsets = lengths_to_offsets(-(-word_counts // passage_words))
    padded = np.full(passage_offsets[-1] * passage_words, PADDING_TERM_ID)
    padded[concat_ranges(passage_offsets[:-1] * passage_words, word_counts)] = terms
    starts = (text_offsets - passage_offsets * passage_words)[
        offsets_to_segment_ids(passage_offsets)
    ] + np.arange(passage_offsets[-1]) * passage_words
    return np.ascontiguousarray(padded.reshape(-1, passage_words).T), starts


def fit_latent_space(
    texts: DataFrame, passage_words: int, rank: int, seed: int = 0
) -> LatentSpace:
    """Fit a latent space on all passages in the ``text`` column."""
    idf = compute_passage_idf(texts, passage_words)
    singular_vectors, _ = compute_truncated_svd(texts, idf, passage_words, rank, seed)
    # Rare terms have low-norm rows in the singular vectors but are the most discriminative, so normalize each row.
    # Then center and whiten the vectors, or all passages in the same language would have similar embeddings.
    vectors = normalize_rows(singular_vectors) * idf[:, None]
    term_probs = np.exp(-idf) * (idf > 0)
    vectors -= np.outer(idf, term_probs @ vectors / max(term_probs @ idf, 1e-12))
    eigenvalues, eigenvectors = np.linalg.eigh(
        vectors.T @ (vectors * term_probs[:, None])
    )
    whitened = normalize_rows(
        vectors
        @ eigenvectors
        / np.sqrt(np.maximum(eigenvalues, 1e-6 * eigenvalues.max() + 1e-12))
    )
    return LatentSpace(passage_words, idf, (whitened * idf[:, None]).astype(np.float32))


def compute_passage_idf(texts: DataFrame, passage_words: int) -> np.ndarray:
    """Compute each term's smoothed IDF: the log of the total passage count over the count of passages containing it."""

    def update_frequencies(frequencies: np.ndarray, passages: np.ndarray) -> None:
        num_passages = frequencies[PADDING_TERM_ID] + passages.shape[1]
        for position, terms in enumerate(passages):
            frequencies += np.bincount(
                terms[(passages[:position] != terms).all(axis=0)], minlength=NUM_TERMS
            )
        frequencies[PADDING_TERM_ID] = num_passages

    frequencies = _sum_over_passages(
        texts, passage_words, (NUM_TERMS,), update_frequencies, np.float64
    )
    idf = np.log((frequencies[PADDING_TERM_ID] + 2) / (frequencies + 1))
    idf[PADDING_TERM_ID] = 0
    return idf


def compute_truncated_svd(
    texts: DataFrame, idf: np.ndarray, passage_words: int, rank: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading right singular vectors, as columns, and singular values of the passage TF-IDF matrix."""
    random_matrix = np.random.default_rng(seed).standard_normal(
        (NUM_TERMS, rank + OVERSAMPLING)
    )
    weighted_random_matrix = (random_matrix * idf[:, None]).astype(np.float32)

    def update_sketch(sketch: np.ndarray, passages: np.ndarray) -> None:
        projected = np.ascontiguousarray(
            _sum_rows(weighted_random_matrix, passages).T, np.float64
        )
        for sketch_row, projected_row in zip(sketch, projected):
            for terms in passages:
                np.add.at(sketch_row, terms, projected_row)

    sketch = (
        _sum_over_passages(
            texts, passage_words, random_matrix.T.shape, update_sketch, np.float32
        ).T
        * idf[:, None]
    )
    # For the random matrix P, P'A'AP is the Gram matrix of AP. Whitening by it gives A'Q for an orthonormal basis Q
    # of AP.
    eigenvalues, eigenvectors = np.linalg.eigh(random_matrix.T @ sketch)
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    whitening_matrix = (
        eigenvectors
        * is_significant
        / np.sqrt(np.where(is_significant, eigenvalues, 1))
    )
    singular_vectors, singular_values, _ = np.linalg.svd(
        sketch @ whitening_matrix, full_matrices=False
    )
    return singular_vectors[:, :rank], singular_values[:rank]


def _sum_rows(matrix: np.ndarray, passages: np.ndarray) -> np.ndarray:
    total = matrix.take(passages[0], axis=0)
    for terms in passages[1:]:
        total += matrix.take(terms, axis=0)
    return total


def _sum_over_passages(
    texts: DataFrame,
    passage_words: int,
    shape: tuple[int, ...],
    update_fn: Callable[[np.ndarray, np.ndarray], None],
    shuffle_dtype: type,
) -> np.ndarray:
    def update_from_texts(total: np.ndarray, text_batch: pa.Array) -> None:
        words = tokenize_multilingual(text_batch)
        update_fn(
            total,
            split_into_passages(term_ids(words.hashes()), words.bounds, passage_words)[
                0
            ],
        )

    return sum_over_texts(texts, shape, update_from_texts, shuffle_dtype, SLICE_BYTES)
