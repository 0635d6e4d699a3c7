"""Partition vectors into shards by direction, so that queries only probe shards that may hold a better neighbour.

Each vector is assigned to the cell of its nearest centroid. Cells are concatenated and split into equal-sized shards,
so small cells share a shard and large ones span several by id hash. A cell's maximum angle and its minimum and maximum
norm bound every score in it. The bounds are computed over all rows, so pruning a cell never loses a neighbour.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhall.llm.arrays import (
    lengths_to_offsets,
    mix64,
    concat_ranges,
    normalize_rows,
)
from tallyhall.llm.frames import map_batches

# Added to each cell's maximum angle to absorb floating-point rounding error.
ANGLE_MARGIN = 1e-6


@dataclass(frozen=True)
class Cells:
    """Per-cell centroid, row offsets in the shard layout, maximum angle, and minimum and maximum vector norm."""

    centres: np.ndarray
    bounds: np.ndarray
    angles: np.ndarray
    lengths: np.ndarray
    shard_rows: int

    @classmethod
    def of(cls, df: DataFrame, centroids: np.ndarray, shard_rows: int) -> "Cells":
        """Assign every row of ``df`` to its nearest centroid and compute per-cell statistics."""

        def assign_cells(batch: pa.RecordBatch) -> list:
            vectors = to_embedding_matrix(batch)
            angles = _angles(vectors, centroids)
            return [
                angles.argmin(axis=1),
                angles.min(axis=1),
                np.linalg.norm(vectors, axis=1),
            ]

        assignments = map_batches(
            df.select("embedding"),
            assign_cells,
            "cell long, angle double, length double",
        )
        cell_stats = assignments.groupBy("cell").agg(
            F.count("*"), F.max("angle"), F.min("length"), F.max("length")
        )
        cell_ids, counts, angles, *norms = (
            column.to_numpy() for column in cell_stats.toArrow().sort_by("cell").columns
        )
        return cls(
            centroids[cell_ids],
            lengths_to_offsets(counts),
            angles + ANGLE_MARGIN,
            np.array(norms),
            shard_rows,
        )

    def at_home(self, df: DataFrame) -> DataFrame:
        """Add a ``shard`` column with the primary shard of each (vec_id, embedding) row."""
        return map_batches(
            df,
            lambda batch: [*batch.columns, self._homes(batch)],
            _schema_with_shard(df),
        )

    def abroad(self, queries: DataFrame) -> DataFrame:
        """Return (vec_id, embedding, shard) for each non-primary shard where a query could score at least ``floor``."""

        def find_candidate_shards(batch: pa.RecordBatch) -> list:
            vectors = to_embedding_matrix(batch)
            min_scores = batch["floor"].fill_null(-np.inf).to_numpy()
            max_cosines = np.cos(
                np.maximum(_angles(vectors, self.centres) - self.angles, 0)
            )
            upper_bounds = np.maximum(*(max_cosines * norm for norm in self.lengths))
            is_candidate = (
                upper_bounds * np.linalg.norm(vectors, axis=1, keepdims=True)
                >= min_scores[:, None]
            )
            first_shard = self.bounds[:-1] // self.shard_rows
            last_shard = (self.bounds[1:] - 1) // self.shard_rows
            shards = [
                np.setdiff1d(
                    concat_ranges(
                        first_shard[cell_mask],
                        (last_shard - first_shard + 1)[cell_mask],
                    ),
                    primary_shard,
                )
                for cell_mask, primary_shard in zip(is_candidate, self._homes(batch))
            ]
            return [batch["vec_id"], batch["embedding"], shards]

        routed_queries = map_batches(
            queries,
            find_candidate_shards,
            _schema_with_shard(queries.drop("floor"), "array<long>"),
        )
        return routed_queries.withColumn("shard", F.explode("shard"))

    def _homes(self, batch: pa.RecordBatch) -> np.ndarray:
        cell_ids = _angles(to_embedding_matrix(batch), self.centres).argmin(axis=1)
        id_hashes = mix64(batch["vec_id"].to_numpy().view(np.uint64)).view(np.int64)
        return (
            self.bounds[cell_ids] + id_hashes % np.diff(self.bounds)[cell_ids]
        ) // self.shard_rows


def choose_centroids(sample: np.ndarray, num_centroids: int) -> np.ndarray:
    """Return unit centroids that cover the sample, with similar ones adjacent so that their cells share shards.

    Seeds are chosen by farthest-first traversal, then each is moved to the mean of its assigned vectors.
    """
    unit_vectors = normalize_rows(sample)
    assignments = np.zeros(len(sample), np.int64)
    cosines = unit_vectors @ unit_vectors[0]
    for cell in range(1, num_centroids):
        seed_cosines = unit_vectors @ unit_vectors[cosines.argmin()]
        assignments[seed_cosines > cosines], cosines = cell, np.maximum(
            cosines, seed_cosines
        )
    sums = np.zeros((num_centroids, sample.shape[1]))
    np.add.at(sums, assignments, unit_vectors)
    centroids = normalize_rows(sums[np.unique(assignments)])
    order = [0]
    similarity = centroids @ centroids.T
    while len(order) < len(centroids):
        similarity[:, order[-1]] = -np.inf
        order.append(similarity[order[-1]].argmax())
    return centroids[order]


def to_embedding_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``embedding`` column to a float64 matrix. All vectors must have the same dimension."""
    return (
        pc.list_flatten(batch["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(batch.num_rows, -1)
    )


def _angles(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(normalize_rows(vectors) @ centroids.T, -1, 1))


def _schema_with_shard(df: DataFrame, data_type: str = "long") -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(f"shard {data_type}")])
