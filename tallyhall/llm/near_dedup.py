"""Near-duplicate detection by a multi-index Hamming join of b-bit MinHash signatures.

1. Documents with the same shingle set are deduplicated into one *node*, so exact duplicates add no further cost.
2. Each signature is bucketed by its pigeonhole keys. Any two signatures within the radius share at least one bucket.
3. The most central node of a bucket is its *pivot*, and all buckets with the same pivot form a *cell*.
4. Every node is compared with its best pivot, which resolves a near-duplicate group of any size in linear time.
5. Nodes with too many unique shingles to match any other node are pruned from their cells. These are texts that only
   share a passage, and heavily edited copies.
6. Cells that still contain multiple groups are split into blocks of bounded size. Each block pair that may contain a
   new edge is compared in a task, which returns a spanning forest instead of all pairs. No bucket is capped and no
   candidate is skipped.

Every edge is verified against the full shingle sets. Only step 6 is superlinear: in a cell of n nodes, of which k are
neither linked to the pivot nor pruned, it compares k * n signatures.

Edge cases: text that is null or has no words matches nothing. Every row gets a result based on its own text, even if
its id is duplicated. Rows with a null id can be linked, but a null id is never chosen as the component id. Empty input
produces an empty result.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.arrays import offsets_to_segment_ids, find_run_offsets
from tallyhall.llm.cells import find_edges_within_cells
from tallyhall.llm.components import connected_components
from tallyhall.llm.frames import (
    DOCUMENT,
    document_key,
    select_id_and_text,
    prepare_lookup_table,
    map_batches,
    map_texts,
    unique_column_name,
)
from tallyhall.llm.signatures import (
    SimilarityConfig,
    minhash,
    packed,
    pigeonhole_keys,
    compute_shingle_sets,
    signature_matrix,
    unpack_shingle_sets,
)
from tallyhall.scratch import materialize

BLOCK_SHINGLES = 500_000


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (smallest connected id) and kept (doc_id == component_id) per row.

    ``block_shingles`` sets the block size for step 6 and does not affect the result.
    """
    rows = _assign_representatives(docs, config, block_shingles)
    doc_id = F.col("document.doc_id")
    component_id = F.col("keeper.doc_id")
    is_kept = F.coalesce(doc_id == component_id, F.lit(False))
    return rows.select(
        doc_id, "n_shingles", component_id.alias("component_id"), is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, also dropping exact duplicates of it."""
    rows = _assign_representatives(docs, config, BLOCK_SHINGLES)
    status_counts = rows.groupBy(
        "document", (F.col("document") == F.col("keeper")).alias("stays")
    ).count()
    affected = materialize(status_counts.filter("NOT stays OR count > 1"))
    key_col = unique_column_name(docs, "document")
    keyed = docs.withColumn(key_col, document_key())
    unaffected = keyed.join(
        prepare_lookup_table(affected.select("document").toDF(key_col)),
        key_col,
        "left_anti",
    ).drop(key_col)
    duplicate_keys = affected.filter("stays").select("document").toDF(key_col)
    if duplicate_keys.isEmpty():
        return unaffected
    return unaffected.union(
        keyed.join(prepare_lookup_table(duplicate_keys), key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _assign_representatives(
    docs: DataFrame, config: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return each row's ``document`` key, n_shingles, and the key of its group's representative (``keeper``)."""
    texts = select_id_and_text(docs).select(document_key().alias("document"), "text")
    schema = f"{DOCUMENT}, n_shingles long, fingerprint binary, signature binary"
    sketches = materialize(
        map_texts(texts, lambda batch: _compute_signatures(batch, config), schema)
    )
    by_fingerprint = sketches.filter("n_shingles > 0").groupBy(
        "fingerprint", "n_shingles", "signature"
    )
    distinct_sets = by_fingerprint.agg(_min_document_key().alias("document"))
    nodes = materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )

    candidates = materialize(
        _assign_cells(nodes, config).join(nodes.drop("fingerprint"), "node")
    )
    shingle_sets = materialize(_build_shingle_sets(texts, candidates, config))
    groups = materialize(_link_to_pivots(candidates, shingle_sets, config))
    components = connected_components(
        find_edges_within_cells(groups, shingle_sets, config, block_shingles)
    ).toDF("group", "root")
    roots = groups.join(components, "group", "left").select(
        "node", F.coalesce("root", "group").alias("root")
    )

    root = F.coalesce("root", "node").alias("root")
    node_roots = materialize(
        nodes.join(roots, "node", "left").select("fingerprint", "document", root)
    )
    representatives = materialize(
        node_roots.groupBy("root").agg(_min_document_key().alias("keeper"))
    )
    rows = sketches.join(
        node_roots.drop("document").join(prepare_lookup_table(representatives), "root"),
        "fingerprint",
        "left",
    )
    return rows.select(
        "document", "n_shingles", F.coalesce("keeper", "document").alias("keeper")
    )


def _min_document_key() -> Column:
    return F.min(F.struct(F.col("document.doc_id").isNull(), "document"))["document"]


def _compute_signatures(batch: pa.RecordBatch, config: SimilarityConfig) -> list:
    shingles, offsets = compute_shingle_sets(batch["text"], config.shingle_words)
    fingerprints = [
        xxhash.xxh3_128_digest(packed_set) for packed_set in packed(shingles, offsets)
    ]
    signatures = [row.tobytes() for row in minhash(shingles, offsets, config.symbols)]
    return [batch["document"], np.diff(offsets), fingerprints, signatures]


def _assign_cells(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (node, pivots, best_pivot) for each node that shares a bucket with another node."""

    def explode_bucket_keys(batch: pa.RecordBatch) -> list:
        bucket_keys = pigeonhole_keys(signature_matrix(batch["signature"]), config)
        return [
            bucket_keys.ravel(),
            np.repeat(batch["node"].to_numpy(), bucket_keys.shape[1]),
        ]

    def drop_singleton_buckets(batch: pa.RecordBatch) -> list:
        # Most buckets contain a single node. Keep the first and last rows, since their buckets may span batches.
        offsets = find_run_offsets(batch["key"].to_numpy())
        bucket_sizes = np.diff(offsets)[offsets_to_segment_ids(offsets)]
        keep_mask = bucket_sizes > 1
        keep_mask[[0, -1]] = True
        return [*batch.filter(keep_mask).columns, bucket_sizes[keep_mask]]

    bucketed = map_batches(
        nodes.select("node", "signature"), explode_bucket_keys, "key long, node long"
    )
    sorted_by_key = bucketed.repartitionByRange("key", "node").sortWithinPartitions(
        "key"
    )
    members = map_batches(
        sorted_by_key, drop_singleton_buckets, "key long, node long, mates long"
    )
    by_node = members.groupBy("node").agg(
        F.collect_list("key").alias("keys"), F.sum("mates").alias("centrality")
    )
    members = materialize(by_node).select(
        "node", "centrality", F.explode("keys").alias("key")
    )
    most_central = F.max(F.struct("centrality", "node")).alias("pivot")
    buckets = members.groupBy("key").agg(most_central, F.count("*").alias("size"))
    pivots_by_node = (
        members.drop("centrality")
        .join(prepare_lookup_table(materialize(buckets.filter("size > 1"))), "key")
        .groupBy("node")
    )
    return pivots_by_node.agg(
        F.collect_set("pivot.node").alias("pivots"),
        F.max("pivot")["node"].alias("best_pivot"),
    )


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (node, signature, shingles) for candidates only, since shingle sets take more storage than the texts."""

    def shingle_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["node"],
            batch["signature"],
            packed(*compute_shingle_sets(batch["text"], config.shingle_words)),
        ]

    candidate_texts = texts.join(
        prepare_lookup_table(candidates.select("document", "node", "signature")),
        "document",
    )
    deduplicated = candidate_texts.select("node", "signature", "text").dropDuplicates(
        ["node"]
    )
    return map_texts(
        deduplicated, shingle_batch, "node long, signature binary, shingles binary"
    )


def _link_to_pivots(
    candidates: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (node, n_shingles, pivots, best_pivot, group), where group is best_pivot if they match, else node."""
    passthrough_cols = ["node", "n_shingles", "pivots", "best_pivot"]

    def assign_groups(batch: pa.RecordBatch) -> list:
        pairs = list(
            zip(
                unpack_shingle_sets(batch["shingles"]),
                unpack_shingle_sets(batch["pivot_shingles"]),
            )
        )
        intersection_sizes = np.array(
            [
                len(np.intersect1d(node_set, pivot_set, assume_unique=True))
                for node_set, pivot_set in pairs
            ]
        )
        is_match = config.links(
            intersection_sizes,
            np.array([len(node_set) + len(pivot_set) for node_set, pivot_set in pairs]),
        )
        group = np.where(
            is_match, batch["best_pivot"].to_numpy(), batch["node"].to_numpy()
        )
        return [*batch.select(passthrough_cols).columns, group]

    members = candidates.select(passthrough_cols)
    shingles = shingle_sets.select("node", "shingles")
    non_pivots = members.filter("node != best_pivot").join(shingles, "node")
    pairs = non_pivots.join(shingles.toDF("best_pivot", "pivot_shingles"), "best_pivot")
    assigned = map_batches(
        pairs,
        assign_groups,
        "node long, n_shingles long, pivots array<long>, best_pivot long, group long",
    )
    return assigned.union(
        members.filter("node = best_pivot").withColumn("group", F.col("node"))
    )
