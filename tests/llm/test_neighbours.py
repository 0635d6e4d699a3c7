import numpy as np
import pytest

from tallyhall.llm import hamming_index, neighbours, queries
from tallyhall.llm.hamming_index import BITS, TABLES, MultiIndex, learn_rotation
from tallyhall.llm.neighbours import (
    IndexConfig,
    exact_neighbours,
    measure_recall,
    nearest_neighbours,
)
from tests.llm.corpora import to_sorted_tuples

SCHEMA = "vec_id long, embedding array<double>"


def test_probe_retrieves_every_code_within_radius_once():
    rng = np.random.default_rng(0)
    codes = np.packbits(rng.random((3001, BITS)) < rng.random((3001, 1)), axis=1)
    codes[1] = ~codes[0]
    true_distances = np.bitwise_count(codes ^ codes[0]).sum(axis=1)
    index = MultiIndex(codes)
    for radius in range(BITS + 1):
        retrieved, distances = index.probe(codes[0], radius)
        assert set(np.flatnonzero(true_distances <= radius)) <= set(retrieved)
        assert distances.tolist() == true_distances[retrieved].tolist()
        assert radius > 4 or len(retrieved) < 300
    assert retrieved.tolist() == list(range(3001))


def test_probe_finds_codes_with_bit_flips_spread_evenly_across_tables():
    for radius in range(BITS + 1):
        flipped = (np.arange(BITS) < radius).reshape(8, TABLES).T
        codes = np.packbits([flipped.ravel(), flipped[::-1].ravel()], axis=1)
        assert MultiIndex(codes).probe(np.zeros(TABLES, np.uint8), radius)[
            1
        ].tolist() == [radius, radius]


def test_learned_rotation_quantises_better_than_random_rotation():
    rng = np.random.default_rng(0)
    sample = rng.standard_normal((20, 64))[
        rng.integers(0, 20, 1000)
    ] + 0.3 * rng.standard_normal((1000, 64))
    learned_rotation = learn_rotation(sample)
    random_rotation = np.linalg.qr(rng.standard_normal((64, 64)))[0]
    assert np.allclose(learned_rotation.T @ learned_rotation, np.eye(64))
    assert (
        np.abs(sample @ learned_rotation).mean()
        > 1.1 * np.abs(sample @ random_rotation).mean()
    )


def test_learns_rotation_for_low_dimensional_vectors(monkeypatch):
    rng = np.random.default_rng(0)
    sample = rng.standard_normal((5, 8))[
        rng.integers(0, 5, 500)
    ] + 0.2 * rng.standard_normal((500, 8))
    learned_rotation = learn_rotation(sample)
    monkeypatch.setattr(hamming_index, "ROTATION_ROUNDS", 0)
    assert (
        np.abs(sample @ learned_rotation).mean()
        > 1.05 * np.abs(sample @ learn_rotation(sample)).mean()
    )


def test_search_only_matches_vectors_of_same_dimension(spark):
    embeddings_df = spark.createDataFrame(
        [(1, [1.0]), (2, [2.0]), (3, [3.0]), (4, [1.0, 2.0]), (5, [3.0, 4.0])], SCHEMA
    )
    result_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id IN (1, 4)"), 1
    )
    assert to_sorted_tuples(result_df) == [(1, 1, 3, 3.0), (4, 1, 5, 11.0)]


@pytest.mark.parametrize(
    "width, clusters, offset",
    [(8, 0, 0), (64, 0, 0), (64, 2, 0), (64, 0, 1), (256, 0, 0), (256, 1, 0)],
)
def test_recall_on_vectors_with_varying_norms(spark, width, clusters, offset):
    rng = np.random.default_rng(width)
    vectors = (
        rng.standard_normal((1500, width))
        + clusters * rng.standard_normal((30, width))[np.arange(1500) % 30]
    )
    vectors = (vectors + offset) * rng.uniform(0.9, 1.1, (1500, 1))
    embeddings_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    result_df = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id % 23 = 0"),
        10,
        IndexConfig(shard_rows=800, block_rows=40),
    )
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    rows = result_df.collect()
    assert len(rows) == 66 * 10
    assert [row.score for row in rows] == pytest.approx(
        [scores[row.query_id, row.vec_id] for row in rows]
    )
    assert (
        np.mean([row.vec_id in np.argsort(-scores[row.query_id])[:10] for row in rows])
        >= 0.9
    )


@pytest.mark.parametrize("search", [nearest_neighbours, exact_neighbours])
def test_handles_ties_duplicates_and_invalid_rows(spark, search):
    rows = [
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (3, [0.5, 0.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [9.0, 9.0, 9.0],
    ]
    embeddings_df = spark.createDataFrame(
        [*rows, rows[0], (None, [7.0, 7.0]), *enumerate(invalid_vectors, 10)], SCHEMA
    )
    result_df = search(
        embeddings_df, embeddings_df.filter("vec_id = 0 OR vec_id >= 10"), 5
    )
    assert to_sorted_tuples(result_df) == [
        (0, 1, 3, 2.0),
        (0, 2, 5, 2.0),
        (0, 3, 4, -1.0),
    ]


def test_handles_duplicate_vectors_and_skewed_norms_in_any_row_order(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((1200, 64)) * rng.lognormal(0, 1, (1200, 1))
    vectors[::3] = vectors[0]
    embeddings_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    query_df = embeddings_df.filter("vec_id % 20 = 0")
    result_df = nearest_neighbours(embeddings_df, query_df, 20)
    assert result_df.count() == 60 * 20
    assert (
        measure_recall(result_df, exact_neighbours(embeddings_df, query_df, 20)) >= 0.95
    )
    assert to_sorted_tuples(
        nearest_neighbours(embeddings_df.orderBy(-embeddings_df.vec_id), query_df, 20)
    ) == to_sorted_tuples(result_df)


def test_shuffle_size_scales_linearly_on_clustered_vectors(spark, monkeypatch):
    original_tile_sides = neighbours._tile_sides
    captured_dfs = []
    shuffle_row_counts = []
    monkeypatch.setattr(
        neighbours,
        "_tile_sides",
        lambda *args: captured_dfs.extend(side_dfs := original_tile_sides(*args))
        or side_dfs,
    )
    for num_rows in (2000, 4000):
        rng = np.random.default_rng(num_rows)
        vectors = rng.standard_normal((num_rows // 50, 64)).repeat(
            50, axis=0
        ) + 0.4 * rng.standard_normal((num_rows, 64))
        embeddings_df = spark.createDataFrame(
            list(enumerate(vectors.tolist())), SCHEMA
        ).coalesce(2)
        config = IndexConfig(shard_rows=500, block_rows=100)
        rows = nearest_neighbours(
            embeddings_df, embeddings_df.filter("vec_id % 7 = 0"), 10, config
        ).collect()
        assert (
            np.mean(
                [
                    row.vec_id in np.argsort(vectors @ vectors[row.query_id])[-11:]
                    for row in rows
                ]
            )
            >= 0.95
        )
        assert len(rows) == 10 * len(range(0, num_rows, 7))
        shuffle_row_counts.append(
            sum(captured_dfs.pop().count() for _ in range(len(captured_dfs)))
        )
    assert shuffle_row_counts[1] <= 2.2 * shuffle_row_counts[0] <= 2.2 * 2.5 * 2000


def test_query_recall(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    embeddings_df = queries.read_table(spark, data_dir, "embeddings")
    exact_df = exact_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), 20
    )
    assert measure_recall(queries.nearest_vectors(spark, data_dir), exact_df) >= 0.95
