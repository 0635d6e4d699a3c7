"""Exact top-k search within score windows using a vertical scan: BOND (de Vries, Mamoulis, Nes and Kersten, 2002).

Vectors are stored column-wise. A query scans dimensions in descending order of its absolute values and accumulates
partial inner products. Lower and upper bounds on the remaining dimensions' contribution bound each final score, so rows
are pruned from the candidate bitmap once they cannot reach the top k of any window. The remaining rows get exact scores.
"""

from collections.abc import Sequence

import numpy as np

DIMENSIONS_PER_STEP = 8
# Inclusive (minimum, maximum) score range.
ScoreWindow = tuple[int, int]


class ColumnShard:
    """Columnar shard of integer vectors sorted by id. ``columns[d]`` holds dimension ``d`` of every vector."""

    def __init__(self, columns: np.ndarray):
        self.columns = columns
        self.extremes = np.stack((columns.min(axis=1), columns.max(axis=1))).astype(
            np.int64
        )

    def best_within(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        windows: Sequence[ScoreWindow],
        k: int,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the top ``k`` rows of the ``candidates`` bitmap and their scores for each window.

        Ties are broken by the lower row index.
        """
        order = np.argsort(-np.abs(query), kind="stable")[: np.count_nonzero(query)]
        contribution_bounds = np.sort(self.extremes[:, order] * query[order], axis=0)
        remaining_bounds = contribution_bounds.sum(axis=1)
        is_active = candidates.copy()
        rows = np.flatnonzero(is_active)
        scores = np.zeros(len(rows), np.int64)
        for start in range(0, len(order), DIMENSIONS_PER_STEP):
            is_candidate = _candidate_mask(scores, *remaining_bounds, windows, k)
            if not is_candidate.all():
                is_active[rows] = is_candidate
                rows, scores = np.flatnonzero(is_active), scores[is_candidate]
            if not len(rows):
                break
            step = slice(start, start + DIMENSIONS_PER_STEP)
            scores += self.partial_scores(order[step], query, rows)
            remaining_bounds -= contribution_bounds[:, step].sum(axis=1)
        top_k_per_window = (_top_k_in_window(scores, window, k) for window in windows)
        return [(rows[indices], scores[indices]) for indices in top_k_per_window]

    def partial_scores(
        self, dimensions: np.ndarray, query: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the inner products of ``rows`` over ``dimensions``. Full column scans are faster while many rows remain."""
        columns = self.columns[dimensions]
        weights = query[dimensions]
        if 3 * len(rows) > columns.shape[1]:
            return np.einsum("d,dr->r", weights, columns).take(rows)
        return np.einsum("d,dr->r", weights, columns.take(rows, axis=1))


def _candidate_mask(
    partial_scores: np.ndarray,
    min_remaining: int,
    max_remaining: int,
    windows: Sequence[ScoreWindow],
    k: int,
) -> np.ndarray:
    """Return whether each row can still reach the top ``k`` of any window, given bounds on its remaining score."""
    is_candidate = np.zeros(len(partial_scores), bool)
    for low, high in windows:
        if high - low >= max_remaining - min_remaining:
            guaranteed_in_window = partial_scores[
                (partial_scores >= low - min_remaining)
                & (partial_scores <= high - max_remaining)
            ]
            if len(guaranteed_in_window) >= k:
                low = np.partition(guaranteed_in_window, -k)[-k] + min_remaining
        is_candidate |= (partial_scores >= low - max_remaining) & (
            partial_scores <= high - min_remaining
        )
        if is_candidate.all():
            break
    return is_candidate


def _top_k_in_window(scores: np.ndarray, window: ScoreWindow, k: int) -> np.ndarray:
    indices = np.flatnonzero((scores >= window[0]) & (scores <= window[1]))
    if len(indices) > k:
        indices = indices[scores[indices] >= np.partition(scores[indices], -k)[-k]]
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]
