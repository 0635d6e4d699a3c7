"""Exact top-k cosine search over sparse vectors with a block-max inverted index (Ding and Suel, 2011)."""

from dataclasses import dataclass

import numpy as np

from tallyhall.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)

# Round cosine similarities to this many decimals so that identical vectors tie exactly.
ROUND_DECIMALS = 12
# The longest posting lists cover almost every row, so they are stored densely and scored by matrix multiplication.
DENSE_TERMS = 512


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix of positive weights. Row ``i`` has the ``terms`` and ``weights`` in ``bounds[i]:bounds[i + 1]``."""

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        lengths = np.diff(self.bounds)[rows]
        entry_idx = concat_ranges(self.bounds[rows], lengths)
        return SparseRows(
            self.terms[entry_idx], self.weights[entry_idx], lengths_to_offsets(lengths)
        )

    def unit(self) -> "SparseRows":
        """Return the L2-normalized rows."""
        row_ids = offsets_to_segment_ids(self.bounds)
        return SparseRows(
            self.terms,
            self.weights / np.sqrt(np.bincount(row_ids, self.weights**2))[row_ids],
            self.bounds,
        )


class BlockMaxIndex:
    """Inverted index partitioned into blocks of consecutive rows, storing each term's maximum weight per block.

    The maxima give an upper bound on the cosine similarity between a query and any row in a block. Each query scores
    the block with the highest bound first, then only blocks that can still affect its top k. Pruning works best when
    similar rows are adjacent. Except for the ``dense_terms`` most frequent terms, a term uses memory only in the
    blocks where it occurs. The ``piece`` arrays describe those per-block segments of the posting lists.
    """

    def __init__(
        self,
        rows: SparseRows,
        num_terms: int,
        block_rows: int = 512,
        dense_terms: int = DENSE_TERMS,
    ):
        self.block_rows = block_rows
        self.blocks = max(1, -(-(len(rows.bounds) - 1) // block_rows))
        block_ids, slots = np.divmod(
            offsets_to_segment_ids(rows.bounds).astype(np.int32), block_rows
        )
        top_terms = np.argsort(
            -np.bincount(rows.terms, minlength=num_terms), kind="stable"
        )[:dense_terms]
        self.dense_place = np.full(num_terms, -1, np.int16)
        self.dense_place[top_terms] = np.arange(len(top_terms))
        is_dense = self.dense_place[rows.terms] >= 0
        self.dense = np.zeros((self.blocks, len(top_terms), block_rows))
        self.dense[
            block_ids[is_dense], self.dense_place[rows.terms[is_dense]], slots[is_dense]
        ] = rows.weights[is_dense]
        self.dense_maxima = self.dense.max(axis=2).T

        order = np.flatnonzero(~is_dense)[
            np.argsort(rows.terms[~is_dense], kind="stable")
        ]
        self.slots = slots[order].astype(np.uint16)
        self.weights = rows.weights[order]
        self.piece_bounds = find_run_offsets(
            rows.terms[order], block_ids[order]
        ).astype(np.int32)
        first_entry_idx = order[self.piece_bounds[:-1]]
        self.piece_blocks = block_ids[first_entry_idx].astype(
            np.min_scalar_type(self.blocks)
        )
        self.piece_maxima = np.maximum.reduceat(self.weights, self.piece_bounds[:-1])
        self.term_pieces = np.searchsorted(
            rows.terms[first_entry_idx], np.arange(num_terms + 1)
        ).astype(np.int32)

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` row indices and positive cosine similarities, padded with -1 and 0.

        Ties are broken by the lower row index.
        """
        probes = _Probes(self, queries)
        top_rows = np.full((len(probes.dense), k), -1)
        top_scores = np.zeros((len(probes.dense), k))
        is_best_block = probes.ceilings.argmax(axis=1)[:, None] == np.arange(
            self.blocks
        )
        for block_mask in (is_best_block, ~is_best_block):
            for block_id, upper_bounds in enumerate((probes.ceilings * block_mask).T):
                if len(
                    active_queries := np.flatnonzero(
                        (upper_bounds > 0)
                        & (upper_bounds + 10**-ROUND_DECIMALS >= top_scores[:, -1])
                    )
                ):
                    scores = self._cosines(probes, active_queries, block_id)
                    query_idx, slots = np.nonzero(
                        (scores >= top_scores[active_queries, -1:]) & (scores > 0)
                    )
                    _merge_top_k(
                        top_rows,
                        top_scores,
                        active_queries[query_idx],
                        block_id * self.block_rows + slots,
                        scores[query_idx, slots],
                    )
        return top_rows, top_scores

    def _cosines(
        self, probes: "_Probes", query_ids: np.ndarray, block_id: int
    ) -> np.ndarray:
        """Compute the cosine similarity of each given query with every row in a block, using that block's postings."""
        query_positions = np.full(len(probes.dense), -1)
        query_positions[query_ids] = np.arange(len(query_ids))
        probe_idx = probes.by_block[
            slice(*probes.block_bounds[block_id : block_id + 2])
        ]
        probe_idx = probe_idx.compress(
            query_positions.take(probes.queries.take(probe_idx)) >= 0
        )
        starts = self.piece_bounds.take(segment_ids := probes.pieces.take(probe_idx))
        lengths = self.piece_bounds.take(segment_ids + 1) - starts
        posting_idx = concat_ranges(starts, lengths)
        flat_idx = np.repeat(
            query_positions.take(probes.queries.take(probe_idx)) * self.block_rows,
            lengths,
        )
        flat_idx += self.slots.take(posting_idx)
        products = np.repeat(probes.weights.take(probe_idx), lengths)
        products *= self.weights.take(posting_idx)
        scores = probes.dense[query_ids] @ self.dense[block_id]
        scores += np.bincount(flat_idx, products, scores.size).reshape(scores.shape)
        return scores.round(ROUND_DECIMALS)


class _Probes:
    """Precomputed query state: dense weights, posting segments matched by sparse terms, and per-block upper bounds."""

    def __init__(self, index: BlockMaxIndex, queries: SparseRows):
        query_ids = offsets_to_segment_ids(queries.bounds).astype(np.int32)
        dense_idx = index.dense_place[queries.terms]
        self.dense = np.zeros((len(queries.bounds) - 1, index.dense.shape[1]))
        self.dense[query_ids[dense_idx >= 0], dense_idx[dense_idx >= 0]] = (
            queries.weights[dense_idx >= 0]
        )
        starts = index.term_pieces[queries.terms]
        counts = index.term_pieces[queries.terms + 1] - starts
        self.pieces = concat_ranges(starts, counts).astype(np.int32)
        self.queries = np.repeat(query_ids, counts)
        self.weights = np.repeat(queries.weights, counts)
        block_ids = index.piece_blocks.take(self.pieces)
        self.ceilings = self.dense @ index.dense_maxima
        flat_idx = self.queries * index.blocks + block_ids
        max_products = self.weights * index.piece_maxima.take(self.pieces)
        self.ceilings += np.bincount(
            flat_idx, max_products, self.ceilings.size
        ).reshape(self.ceilings.shape)
        self.by_block = np.argsort(block_ids, kind="stable")
        self.block_bounds = np.searchsorted(
            block_ids[self.by_block], np.arange(index.blocks + 1)
        )


def _merge_top_k(
    top_rows: np.ndarray,
    top_scores: np.ndarray,
    query_ids: np.ndarray,
    rows: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge candidates into the sorted top-k arrays in place. Candidates must be grouped by query."""
    offsets = find_run_offsets(query_ids)
    k = top_scores.shape[1]
    updated_queries = query_ids[offsets[:-1]]
    segment_ids = offsets_to_segment_ids(offsets)
    pad_width = ((0, 0), (0, np.diff(offsets).max(initial=0)))
    all_rows = np.pad(top_rows[updated_queries], pad_width, constant_values=-1)
    all_scores = np.pad(top_scores[updated_queries], pad_width)
    insert_idx = segment_ids, k + np.arange(len(segment_ids)) - offsets[segment_ids]
    all_rows[insert_idx], all_scores[insert_idx] = rows, scores
    top_idx = np.lexsort((all_rows, -all_scores))[:, :k]
    top_rows[updated_queries], top_scores[updated_queries] = np.take_along_axis(
        all_rows, top_idx, 1
    ), np.take_along_axis(all_scores, top_idx, 1)
