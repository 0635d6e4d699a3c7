"""Final stage of near-duplicate detection: find the remaining edges within candidate cells, using bounded-size tasks.

Each cell is keyed by its pivot. A member is flagged ``outside`` if it is not yet known to be in the pivot's group.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.arrays import lookup_sorted, find_run_offsets
from tallyhall.llm.components import local_connected_components
from tallyhall.llm.frames import prepare_lookup_table, map_batches
from tallyhall.llm.signatures import (
    SimilarityConfig,
    signature_matrix,
    unpack_shingle_sets,
)
from tallyhall.scratch import materialize

# Fixed per-node cost added to the shingle count, which limits a block of tiny sets to a few hundred nodes.
NODE_WEIGHT = 1_000
SLAB_SHINGLES = 4_096


def find_edges_within_cells(
    groups_df: DataFrame,
    sets_df: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return group-level edges (a, b) that preserve the connectivity of all node-level edges within each cell.

    ``groups_df`` is (node, n_shingles, pivots, best_pivot, group), and ``sets_df`` is (node, signature, shingles).
    """
    pivot_groups_df = prepare_lookup_table(
        groups_df.selectExpr("node AS pivot", "group AS pivot_group")
    )
    members_df = groups_df.withColumn("pivot", F.explode("pivots")).join(
        pivot_groups_df, "pivot"
    )
    members_df = materialize(
        members_df.withColumn("outside", F.expr("group != pivot_group")).drop(
            "pivots", "pivot_group"
        )
    )
    cells_df = _find_candidate_cells(members_df, block_shingles)
    # Pruning never changes the result. It is only worthwhile when a cell needs more than one inner or outer block.
    if not cells_df.filter("greatest(inner_blocks, outer_blocks) > 1").isEmpty():
        members_df = materialize(
            _prune_unmatchable_members(members_df, cells_df, sets_df, similarity)
        )
        cells_df = _find_candidate_cells(members_df, block_shingles)

    # Inner blocks (the pivot's group) have negative IDs. They only need comparing with outer blocks, not each other.
    is_outside = F.col("outside")
    node_hash = F.xxhash64("node")
    block_id = F.when(is_outside, F.pmod(node_hash, "outer_blocks")).otherwise(
        -1 - F.pmod(node_hash, "inner_blocks")
    )
    partner_blocks = F.sequence(
        F.when(is_outside, -F.col("inner_blocks")).otherwise(0),
        F.col("outer_blocks") - 1,
    )
    candidates_df = members_df.join(prepare_lookup_table(cells_df), "pivot")
    assignments_df = candidates_df.select(
        "pivot",
        "node",
        "group",
        block_id.alias("block"),
        partner_blocks.alias("partners"),
    )
    tiles_df = (
        assignments_df.join(sets_df, "node")
        .withColumn("partner", F.explode("partners"))
        .drop("partners", "node")
    )
    tiles_df = tiles_df.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    max_distance = similarity.max_distance

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return pa.table(list(_span_tile(tile, similarity, max_distance)), ["a", "b"])

    return tiles_df.groupBy("pivot", "low", "high").applyInArrow(
        find_tile_edges, "a long, b long"
    )


def _find_candidate_cells(members_df: DataFrame, block_shingles: int) -> DataFrame:
    """Return the cells that may contain a new edge, with their block counts and minimum set size."""

    def count_blocks(condition: Column) -> Column:
        weight = F.sum(F.when(condition, F.col("n_shingles") + NODE_WEIGHT))
        return F.least(F.count_if(condition), F.ceil(weight / block_shingles))

    cells_df = members_df.groupBy("pivot").agg(
        count_blocks(~F.col("outside")).alias("inner_blocks"),
        count_blocks(F.col("outside")).alias("outer_blocks"),
        F.min("n_shingles").alias("smallest"),
        F.expr("min(group) != max(group) AS divided"),
        # If all members share a best pivot other than this one, they are already compared in that pivot's cell.
        F.expr(
            "min(best_pivot) = max(best_pivot) AND min(best_pivot) != pivot AS contained"
        ),
    )
    return materialize(
        cells_df.filter("divided AND NOT contained").drop("divided", "contained")
    )


def _prune_unmatchable_members(
    members_df: DataFrame,
    cells_df: DataFrame,
    sets_df: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Keep the members of ``cells_df`` that could reach the similarity threshold if all their non-unique shingles matched."""

    def find_shingle_owners(batch: pa.RecordBatch) -> list:
        shingle_sets = unpack_shingle_sets(batch["shingles"])
        shingles, first_idx, node_counts = np.unique(
            np.concatenate(shingle_sets), return_index=True, return_counts=True
        )
        nodes = np.repeat(
            batch["node"].to_numpy(), [len(shingle_set) for shingle_set in shingle_sets]
        )
        return [
            shingles.view(np.int64),
            np.where(node_counts == 1, nodes[first_idx], -1),
        ]

    members_df = members_df.join(
        prepare_lookup_table(cells_df.select("pivot", "smallest")), "pivot"
    )
    member_sets_df = sets_df.select("node", "shingles").join(
        members_df, "node", "left_semi"
    )
    owners_by_shingle = map_batches(
        member_sets_df, find_shingle_owners, "shingle long, node long"
    ).groupBy("shingle")
    unique_shingles_df = owners_by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("batches")
    ).filter("node >= 0 AND batches = 1")
    member_counts_df = members_df.join(
        unique_shingles_df.groupBy("node").count(), "node", "left"
    )
    max_overlap = F.col("n_shingles") - F.coalesce("count", F.lit(0))
    can_match = similarity.links(
        max_overlap, F.col("n_shingles") + F.greatest("smallest", max_overlap)
    )
    return member_counts_df.filter(can_match).drop("smallest", "count")


def _span_tile(
    tile: pa.Table, similarity: SimilarityConfig, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of the edges between groups in a tile (a pair of blocks)."""
    block_ids = tile["block"].to_numpy()
    group_ids = tile["group"].to_numpy()
    left_rows, right_rows = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    signatures = signature_matrix(tile["signature"])
    distances = (signatures[left_rows, None] != signatures[right_rows]).sum(
        axis=2, dtype=np.uint16
    )
    is_candidate = (distances <= max_distance) & (
        group_ids[left_rows, None] != group_ids[right_rows]
    )
    if not is_candidate.any():
        return group_ids[:0], group_ids[:0]
    left_rows, right_rows = (
        left_rows[is_candidate.any(axis=1)],
        right_rows[is_candidate.any(axis=0)],
    )
    shingle_sets = unpack_shingle_sets(tile["shingles"])
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    overlaps = _intersection_sizes(
        [shingle_sets[row] for row in left_rows],
        [shingle_sets[row] for row in right_rows],
    )
    left_idx, right_idx = np.nonzero(
        similarity.links(overlaps, sizes[left_rows, None] + sizes[right_rows])
    )
    return local_connected_components(
        group_ids[left_rows[left_idx]], group_ids[right_rows[right_idx]]
    )


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of every (left, right) pair of sets by multiplying incidence matrices."""
    shingle_sets = left + right
    sorted_shingles = np.sort(np.concatenate(shingle_sets))
    duplicates = sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
    shared_shingles = duplicates[find_run_offsets(duplicates)[:-1]]
    rows = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    columns = lookup_sorted(shared_shingles, np.concatenate(shingle_sets))
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_shingles), SLAB_SHINGLES):
        in_chunk = (columns >= start) & (columns < start + SLAB_SHINGLES)
        incidence = np.zeros(
            (len(shingle_sets), min(SLAB_SHINGLES, len(shared_shingles) - start)),
            np.float32,
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return overlaps
