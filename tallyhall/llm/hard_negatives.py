"""Mine triplets for contrastive training: anchors, their nearest positives, and negatives that score just below those.

Vectors are quantized, so scores are exact integers. Rows are hash-partitioned by id into shards of bounded size, which
are materialized once in a columnar layout using the narrowest integer type that fits. Anchors are grouped into blocks
and paired with every shard, so a frequent label or vector causes no skew. A first vertical scan finds each anchor's
positives. Their scores define the windows in which a second scan finds the negatives for all of an anchor's positives
at once.

Edge cases: rows with a null id, label or vector, or with a null or non-finite component, are dropped. Vectors may
differ in length or be empty: missing components are 0. Very long vectors result in fewer rows per shard. Rows are
deduplicated by id, keeping the smallest (label, vector). Ties are broken by the smaller id. A positive that scores
below 0 has no window and so no negatives. Other columns are never read. If either table is empty, so is the result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.llm.vertical_scan import ColumnShard
from tallyhall.scratch import materialize

# Upper bound on scores, so that multiplying a score by 100 does not overflow 64 bits.
SCORE_LIMIT = 1 << 56
SHARD_SCHEMA = (
    "shard long, ids binary, labels binary, columns binary, value_type string"
)
HIT_SCHEMA = pa.schema(
    dict.fromkeys(
        ("anchor_id", "positive_id", "positive_score", "vec_id", "score"), pa.int64()
    )
)


@dataclass(frozen=True)
class MiningConfig:
    """Configuration for hard negative mining.

    Each component x is quantized to ``floor(scale * x)``. An anchor is paired with the top ``positives`` other rows
    with the same label. Each positive is paired with the top ``negatives`` rows with a different label that score from
    ``min_percent`` to ``max_percent`` of its score: lower-scoring rows give little training signal, and higher-scoring
    ones are often mislabelled. A shard or anchor block holds about ``task_values`` components; this setting does not
    affect the result.
    """

    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: int = 256
    task_values: int = 1 << 22

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives, self.scale) < 1
            or not 0 <= self.min_percent < self.max_percent <= 100
        ):
            raise ValueError(
                "counts and scale must be positive, and the percentages must rise within 0 to 100"
            )


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return triplets with anchor_id, positive_id, rank (1-based), negative_id, positive_score and negative_score.

    Both inputs have the columns (vec_id, embedding, label). An anchor is never its own positive.

    Raises:
        ValueError: If components are so large that scores would overflow 64 bits at the configured ``scale``.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    unique_anchors = materialize(_deduplicate_by_id(_filter_valid_vectors(anchors)))
    search = _TiledSearch(valid_vectors, unique_anchors, config)
    unbounded_window = F.struct(
        *(F.lit(0).alias(name) for name in ("positive_id", "positive_score")),
        F.lit(-SCORE_LIMIT).alias("low"),
        F.lit(SCORE_LIMIT).alias("high"),
    )
    positives = search.scan(
        unique_anchors.withColumn("windows", F.array(unbounded_window)),
        np.equal,
        config.positives,
    )
    windows = (
        positives.filter("score >= 0")
        .groupBy("anchor_id")
        .agg(F.collect_list(_negative_score_window(config)))
    )
    anchors_with_windows = unique_anchors.join(
        materialize(windows.toDF("vec_id", "windows")), "vec_id"
    )
    return search.scan(anchors_with_windows, np.not_equal, config.negatives).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


class _TiledSearch:
    """Top-k search over tiles, where each tile pairs a materialized shard of vectors with a block of anchors."""

    def __init__(self, rows: DataFrame, anchors: DataFrame, config: MiningConfig):
        embeddings = rows.select("embedding", F.lit(True).alias("is_row")).union(
            anchors.select("embedding", F.lit(False))
        )
        magnitude = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
        stats = embeddings.agg(
            F.count_if("is_row"),
            F.count("*"),
            F.max(F.size("embedding")),
            F.max(magnitude),
        ).first()
        row_count, total_count, dim, max_magnitude = (value or 0 for value in stats)
        self.width, self.scale = dim, scale = max(dim, 1), config.scale
        if max_magnitude * scale + 1 >= (SCORE_LIMIT / dim) ** 0.5:
            raise ValueError(
                f"components up to {max_magnitude} overflow the scores at scale {scale}"
            )
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        self.shard_count = row_count * dim // config.task_values + 1
        self.block_count = max(
            (total_count - row_count) * dim // config.task_values + 1,
            -(-parallelism // self.shard_count),
        )

        def serialize_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("vec_id")
            quantized = _quantise(shard, dim, scale)
            columns = quantized.T.astype(
                np.min_scalar_type(-np.abs(quantized).max() - 1)
            )
            ids, labels = (
                shard[name].to_numpy().tobytes() for name in ("vec_id", "label")
            )
            serialized = {
                "ids": ids,
                "labels": labels,
                "columns": columns.tobytes(),
                "value_type": columns.dtype.name,
            }
            return pa.Table.from_pylist(
                [{"shard": shard["shard"][0].as_py(), **serialized}]
            )

        sharded_rows = _deduplicate_by_id(rows).withColumn(
            "shard", _hash_partition_id(self.shard_count)
        )
        self.shards = materialize(
            sharded_rows.groupBy("shard").applyInArrow(serialize_shard, SHARD_SCHEMA)
        )

    def scan(self, anchors: DataFrame, label_predicate: Callable, k: int) -> DataFrame:
        """Return the top ``k`` rows matching ``label_predicate`` per anchor and window, as ``HIT_SCHEMA`` plus rank."""
        dim, scale = self.width, self.scale

        def scan_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
            hits = [np.empty((0, len(HIT_SCHEMA)), np.int64)]
            for serialized_shard in shard.to_pylist():
                hits.extend(
                    _search_shard(
                        serialized_shard,
                        block,
                        _quantise(block, dim, scale),
                        label_predicate,
                        k,
                    )
                )
            return pa.table(list(np.concatenate(hits).T), HIT_SCHEMA)

        shards = self.shards.withColumn(
            "block", _explode_partition_ids(self.block_count)
        )
        blocks = anchors.withColumn("block", _hash_partition_id(self.block_count))
        blocks = blocks.withColumn("shard", _explode_partition_ids(self.shard_count))
        # Tiles are small but compute-heavy, so set the partition count explicitly instead of relying on data size.
        num_partitions = min(2 * self.shard_count * self.block_count, 100_000)
        tile_keys = ("shard", "block")
        left, right = (
            df.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
            for df in (shards, blocks)
        )
        hits = left.cogroup(right).applyInArrow(
            scan_tile, ", ".join(f"{name} long" for name in HIT_SCHEMA.names)
        )
        rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
            F.desc("score"), "vec_id"
        )
        return hits.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )


def _search_shard(
    serialized_shard: dict,
    block: pa.Table,
    queries: np.ndarray,
    label_predicate: Callable,
    k: int,
) -> Iterator[np.ndarray]:
    """Search one shard for one block of anchors, yielding arrays of ``HIT_SCHEMA`` rows."""
    ids, labels = (
        np.frombuffer(serialized_shard[name], np.int64) for name in ("ids", "labels")
    )
    shard = ColumnShard(
        np.frombuffer(
            serialized_shard["columns"], serialized_shard["value_type"]
        ).reshape(-1, len(ids))
    )
    for anchor, query in zip(
        block.select(["vec_id", "label", "windows"]).to_pylist(), queries
    ):
        candidate_mask = label_predicate(labels, anchor["label"]) & (
            ids != anchor["vec_id"]
        )
        score_bounds = [(window["low"], window["high"]) for window in anchor["windows"]]
        for window, (row_indices, scores) in zip(
            anchor["windows"], shard.best_within(query, candidate_mask, score_bounds, k)
        ):
            pair_columns = np.tile(
                [anchor["vec_id"], window["positive_id"], window["positive_score"]],
                (len(row_indices), 1),
            )
            yield np.column_stack((pair_columns, ids[row_indices], scores))


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, and array_contains returns null when there is no match and an element is null.
    is_finite = (
        F.coalesce(F.array_max(embedding), F.lit(0.0)) < float("inf")
    ) & ~F.array_contains(embedding, float("-inf"))
    return (
        rows.select(F.col("vec_id").cast("long"), "label", "embedding")
        .dropna()
        .filter(is_finite)
    )


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """Keep one row per id and replace its label, of any type, with a 64-bit hash."""
    deduplicated = rows.groupBy("vec_id").agg(
        F.min(F.struct("label", "embedding")).alias("row")
    )
    return deduplicated.select(
        "vec_id",
        F.xxhash64(F.col("row.label").cast("string")).alias("label"),
        "row.embedding",
    )


def _negative_score_window(config: MiningConfig) -> Column:
    """Return the allowed score range for a positive's negatives. The lower bound is rounded up and the upper down."""
    return F.struct(
        F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
        F.expr(f"(score * {config.min_percent} + 99) DIV 100").alias("low"),
        F.expr(f"score * {config.max_percent} DIV 100").alias("high"),
    )


def _quantise(rows: pa.Table, dim: int, scale: int) -> np.ndarray:
    vectors = rows["embedding"].combine_chunks()
    matrix = np.zeros((rows.num_rows, dim), np.int64)
    value_mask = np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]
    matrix[value_mask] = np.floor(
        vectors.flatten().to_numpy().astype(np.float64) * scale
    )
    return matrix


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_partitions - 1)))
