"""Approximate nearest neighbours by inner product, with multi-index hashing.

Vectors are partitioned by direction into shards of bounded size, so a hot vector or bucket cannot cause task skew. Each
query searches its own shard first, then only the shards that could contain a better neighbour. For clustered vectors
most shards are pruned and the shuffle grows linearly with the row count. For uniform vectors every shard is searched.

Each task indexes its shard's hash codes, probes the index for each query in a block of bounded size, and reranks the
candidates within the Hamming radius using the original floats. The radius is chosen per query: the k-th best score
among the closest codes bounds the angle of any better row, and the radius covers that angle at the target recall.

Edge cases: candidates and queries are ignored if their id is null, or their vector is null, zero or has a null or
non-finite component. Vectors of any dimension are supported and are only compared within that dimension. A query never
matches its own id. Rows that share an id are deduplicated, keeping the best score. Ties are broken by the smaller id.
Other columns are never read. If either input is empty, the result is empty.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.llm.arrays import normalize_rows
from tallyhall.llm.frames import prepare_lookup_table
from tallyhall.llm.hamming_index import (
    ANGLE_STEPS,
    TABLES,
    MultiIndex,
    encode,
    learn_projection,
    compute_search_radii,
)
from tallyhall.llm.vector_cells import Cells, choose_centroids, to_embedding_matrix
from tallyhall.scratch import materialize

# Number of rows with the closest codes to score, per requested neighbour, when choosing the search radius.
SEEDS_PER_NEIGHBOUR = 8
FOUND = "query_id long, vec_id long, score double"
TILE = ("shard", "block")
# Takes a shard's (ids, vectors) and a query block's (ids, vectors), and yields the top ids and scores for each query.
ShardSearch = Callable[
    [np.ndarray, np.ndarray, np.ndarray, np.ndarray],
    Iterator[tuple[np.ndarray, np.ndarray]],
]


@dataclass(frozen=True)
class IndexConfig:
    """Target recall for the k-th neighbour, sample size for fitting the rotation and cells, and partition sizes."""

    recall: float = 0.95
    sample_rows: int = 5_000
    cells: int = 512
    shard_rows: int = 16_384
    block_rows: int = 4_096


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as (query_id, rank, vec_id, score).

    Both inputs have columns (vec_id, embedding). Ranks start at 1 and scores are exact.
    """
    radius_by_angle = compute_search_radii(settings.recall)

    def fit(sample: np.ndarray) -> ShardSearch:
        projection = learn_projection(sample)

        def search(
            ids: np.ndarray, shard: np.ndarray, query_ids: np.ndarray, block: np.ndarray
        ) -> Iterator[tuple]:
            shard_index = _Shard(ids, shard, projection, radius_by_angle)
            for query_id, query, code in zip(
                query_ids, block, encode(block, projection)
            ):
                yield shard_index.nearest(query_id, query, code, k)

        return search

    return _search_by_dimension(vectors, queries, k, settings, fit)


def exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Brute-force equivalent of ``nearest_neighbours``, used as the ground truth for measuring recall."""

    def search(
        ids: np.ndarray, shard: np.ndarray, query_ids: np.ndarray, block: np.ndarray
    ) -> Iterator[tuple]:
        for query_id, query in zip(query_ids, block):
            not_self = ids != query_id
            yield _top_k(ids[not_self], _inner_products(shard, query)[not_self], k)

    return _search_by_dimension(vectors, queries, k, settings, lambda _: search)


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours present in ``approximate``, or 1 if ``exact`` is empty."""
    hits = exact.join(
        approximate.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(F.coalesce(F.avg(F.coalesce("hit", F.lit(0))), F.lit(1.0))).first()[
        0
    ]


class _Shard:
    """In-memory index over one task's vectors, keyed by their hash codes."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        projection: np.ndarray,
        radius_by_angle: np.ndarray,
    ):
        self.ids = ids
        self.vectors = vectors
        self.radius_at = radius_by_angle
        self.index = MultiIndex(encode(vectors, projection))
        self.norms = np.linalg.norm(vectors, axis=1)
        self.shortest, self.longest = self.norms.min(), self.norms.max()
        self.directions = normalize_rows(vectors).astype(np.float32)
        self.rounding = (vectors.shape[1] + 2) * np.finfo(np.float32).eps
        _, inverse, id_counts = np.unique(ids, return_inverse=True, return_counts=True)
        self.has_own_id = id_counts[inverse] == 1

    def nearest(
        self, query_id: int, query: np.ndarray, code: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores within the search radius.

        Rows with an exact code substring match give the initial radius, and further probing tightens it.
        """
        direction = (query / np.linalg.norm(query)).astype(np.float32)
        rows, distances = self.index.probe(code, TABLES - 1)
        seeds = _nearest_with_ties(rows, distances, SEEDS_PER_NEIGHBOUR * k)
        min_score = self._floor(seeds, direction, k)
        if (radius := self._radius(min_score)) >= TABLES:
            rows, distances = self.index.probe(code, radius)
            seeds = _nearest_with_ties(rows, distances, SEEDS_PER_NEIGHBOUR * k)
            min_score = self._floor(seeds, direction, k)
        rows = np.append(seeds, rows.compress(distances <= self._radius(min_score)))
        rows = rows.compress(
            self._rough_scores(rows, direction, self.rounding) >= min_score
        )
        rows = rows.compress(self.ids.take(rows) != query_id)
        return _top_k(
            self.ids.take(rows),
            _inner_products(self.vectors.take(rows, axis=0), query),
            k,
        )

    def _floor(self, seeds: np.ndarray, direction: np.ndarray, k: int) -> float:
        """Return a lower bound on the ``k``-th best score in ``seeds`` that holds even without the query's own id."""
        scores = self._rough_scores(
            seeds.compress(self.has_own_id.take(seeds)), direction, -self.rounding
        )
        return np.partition(scores, -k - 1)[-k - 1] if len(scores) > k else -np.inf

    def _radius(self, min_score: float) -> int:
        """Return the Hamming radius for the largest angle at which a row could still reach ``min_score``."""
        max_angle = math.acos(
            min(max(min(min_score / self.shortest, min_score / self.longest), -1), 1)
        )
        return int(self.radius_at[math.ceil(max_angle / math.pi * ANGLE_STEPS)])

    def _rough_scores(
        self, rows: np.ndarray, direction: np.ndarray, margin: float
    ) -> np.ndarray:
        """Return single-precision scores for a unit-norm query, offset by ``margin`` to allow for rounding error."""
        return (
            self.directions.take(rows, axis=0) @ direction + margin
        ) * self.norms.take(rows)


def _search_by_dimension(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: IndexConfig,
    fit: Callable[[np.ndarray], ShardSearch],
) -> DataFrame:
    """For each queried dimension, ``fit`` a search on a sample and run it. Return the top ``k`` results per query."""

    def filter_valid(rows: DataFrame) -> DataFrame:
        values = F.col("embedding").cast("array<double>")
        # Spark orders NaN above infinity, and array_contains is null for an array with a null in it.
        max_abs = F.greatest(F.array_max(values), -F.array_min(values))
        is_valid = (
            (max_abs > 0)
            & (max_abs < float("inf"))
            & ~F.array_contains(values, float("inf"))
        )
        return rows.select(F.col("vec_id").cast("long"), "embedding").filter(
            F.col("vec_id").isNotNull() & is_valid
        )

    valid_vectors = filter_valid(vectors)
    valid_queries = filter_valid(queries)
    dim_col = F.size("embedding").alias("width")
    results = [vectors.sparkSession.createDataFrame([], FOUND).limit(0)]
    for dim, count in (
        valid_vectors.groupBy(dim_col)
        .count()
        .join(valid_queries.select(dim_col).distinct(), "width")
        .collect()
    ):
        sides = valid_vectors.filter(dim_col == dim), valid_queries.filter(
            dim_col == dim
        )
        sample = to_embedding_matrix(
            sides[0]
            .orderBy(F.xxhash64("vec_id", "embedding"))
            .limit(settings.sample_rows)
            .toArrow()
        )
        if count <= settings.shard_rows:
            single_shard_sides = (
                side.distinct().withColumn("shard", F.lit(0)) for side in sides
            )
            results.append(_search_in_tiles(*single_shard_sides, settings, fit(sample)))
        else:
            cells = Cells.of(
                sides[0], choose_centroids(sample, settings.cells), settings.shard_rows
            )
            results.append(
                _search_with_shard_pruning(*sides, cells, k, settings, fit(sample))
            )
    deduplicated = (
        reduce(DataFrame.union, results)
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _search_with_shard_pruning(
    rows: DataFrame,
    queries: DataFrame,
    cells: Cells,
    k: int,
    settings: IndexConfig,
    search: ShardSearch,
) -> DataFrame:
    """Search each query's own shard, then only the other shards that could beat its ``k``-th best score."""
    sharded_rows, sharded_queries = (
        materialize(cells.at_home(side.distinct())) for side in (rows, queries)
    )
    own_shard_results = materialize(
        _search_in_tiles(sharded_rows, sharded_queries, settings, search)
    )
    min_scores = own_shard_results.groupBy("query_id").agg(
        F.when(F.count_distinct("vec_id") >= k, F.min("score"))
    )
    cross_shard_queries = cells.abroad(
        sharded_queries.drop("shard").join(
            min_scores.toDF("vec_id", "floor"), "vec_id", "left"
        )
    )
    return own_shard_results.union(
        _search_in_tiles(
            sharded_rows, materialize(cross_shard_queries), settings, search
        )
    )


def _tile_sides(rows: DataFrame, visits: DataFrame, block_rows: int) -> list[DataFrame]:
    """Add ``block`` to both sides: hash each shard's queries (``visits``) into blocks and copy its rows to each."""
    block_counts = materialize(
        visits.groupBy("shard").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    )
    # Tiles are small but compute-heavy, so set the partition count explicitly instead of relying on their byte size.
    num_partitions = min(
        2 * (block_counts.agg(F.sum("blocks")).first()[0] or 1), 100_000
    )
    block_counts = prepare_lookup_table(block_counts)
    tiled_sides = (
        rows.join(block_counts, "shard")
        .withColumn("block", F.expr("explode(sequence(0, blocks - 1))"))
        .drop("blocks"),
        visits.join(block_counts, "shard")
        .withColumn("block", F.expr("pmod(xxhash64(vec_id), blocks)"))
        .drop("blocks"),
    )
    # Both sides may derive from the same table. Re-alias the columns, or Spark confuses and incorrectly prunes them.
    return [
        side.toDF(*side.columns).repartition(num_partitions, *TILE)
        for side in tiled_sides
    ]


def _search_in_tiles(
    rows: DataFrame, visits: DataFrame, settings: IndexConfig, search: ShardSearch
) -> DataFrame:
    """Run ``search`` on each ``shard`` for the queries routed to it in ``visits``."""

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_ids, results = block["vec_id"].to_numpy(), []
        if shard.num_rows and block.num_rows:
            results = list(
                search(
                    shard["vec_id"].to_numpy(),
                    to_embedding_matrix(shard),
                    query_ids,
                    to_embedding_matrix(block),
                )
            )
        return pa.table(
            {
                "query_id": np.repeat(
                    query_ids[: len(results)], [len(ids) for ids, _ in results]
                ),
                "vec_id": np.concatenate([query_ids[:0], *(ids for ids, _ in results)]),
                "score": np.concatenate(
                    [np.zeros(0), *(scores for _, scores in results)]
                ),
            }
        )

    left, right = (
        side.groupBy(*TILE) for side in _tile_sides(rows, visits, settings.block_rows)
    )
    return left.cogroup(right).applyInArrow(search_tile, FOUND)


def _nearest_with_ties(
    rows: np.ndarray, distances: np.ndarray, count: int
) -> np.ndarray:
    """Return the ``count`` nearest rows plus any ties, so the selection does not depend on input order."""
    if len(rows) <= count:
        return rows
    return rows.compress(
        distances <= int(np.partition(distances.astype(np.int32), count - 1)[count - 1])
    )


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products. Unlike matmul, einsum rounds every row the same way, so equal vectors tie exactly."""
    return np.einsum("ij,j->i", vectors, query)


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` distinct ids and their scores in descending score order."""
    num_candidates = k
    while True:
        candidates = np.flatnonzero(
            scores
            >= (
                np.partition(scores, -num_candidates)[-num_candidates]
                if num_candidates < len(ids)
                else -np.inf
            )
        )
        order = candidates[np.lexsort((ids[candidates], -scores[candidates]))]
        order = order[np.sort(np.unique(ids[order], return_index=True)[1])][:k]
        if len(order) == k or num_candidates >= len(ids):
            return ids[order], scores[order]
        num_candidates *= 2
