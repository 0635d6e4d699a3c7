import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhall.llm import queries, queries_sql
from tallyhall.llm.hard_negatives import SCORE_LIMIT, MiningConfig, mine_hard_negatives
from tallyhall.llm.vertical_scan import ColumnShard
from tests.llm.corpora import to_sorted_tuples
from tests.support import assert_matches_sql

SCHEMA = "vec_id long, embedding array<double>, label string"


def reference_triplets(rows, anchor_ids, config):
    quantized = {
        vec_id: ([math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for anchor in quantized.keys() & anchor_ids:
        anchor_vector, anchor_label = quantized[anchor]
        scores = {
            vec_id: sum(x * y for x, y in zip(anchor_vector, vector))
            for vec_id, (vector, _) in quantized.items()
        }
        ranked = sorted(
            quantized.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for positive in [
            vec_id for vec_id in ranked if quantized[vec_id][1] == anchor_label
        ][: config.positives]:
            low, high = (
                config.min_percent * scores[positive],
                config.max_percent * scores[positive],
            )
            hard_negatives = [
                vec_id
                for vec_id in ranked
                if quantized[vec_id][1] != anchor_label
                and low <= 100 * scores[vec_id] <= high
            ]
            for rank, negative in enumerate(hard_negatives[: config.negatives], 1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


@given(st.integers(0, 10**6), st.integers(1, 40), st.integers(1, 6))
def test_vertical_scan_matches_exhaustive_scoring(seed, num_dims, k):
    rng = np.random.default_rng(seed)
    columns = rng.integers(-2, 3, (num_dims, 200), np.int8)
    candidate_mask = rng.random(200) < rng.random()
    query = rng.integers(-1, 2, num_dims) * rng.choice([1, 1, 9], num_dims)
    score_ranges = [
        *map(tuple, np.sort(rng.integers(-60, 60, (2, 2)))),
        (-SCORE_LIMIT, SCORE_LIMIT),
    ][seed % 3 :][:2]
    exact_scores = query @ columns
    for (low, high), (rows, scores) in zip(
        score_ranges,
        ColumnShard(columns).best_within(query, candidate_mask, score_ranges, k),
    ):
        rows_in_range = [
            row
            for row in np.argsort(-exact_scores, kind="stable")
            if candidate_mask[row] and low <= exact_scores[row] <= high
        ]
        assert (rows.tolist(), scores.tolist()) == (
            rows_in_range[:k],
            exact_scores[rows_in_range[:k]].tolist(),
        )


def test_scan_reads_largest_magnitude_dimensions_first_and_prunes_candidates(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    scales = rng.permutation(0.85 ** np.arange(64))[:, None]
    shard = ColumnShard(
        (rng.standard_normal((64, 5000)) * scales * 30_000).astype(np.int32)
    )
    calls = []
    original_partial_scores = shard.partial_scores
    query = shard.columns[:, 0].astype(np.int64)
    monkeypatch.setattr(
        shard,
        "partial_scores",
        lambda *args: calls.append(args) or original_partial_scores(*args),
    )
    shard.best_within(
        query, np.ones(5000, bool), [(query @ query // 4, query @ query // 2)], 10
    )
    magnitudes = np.abs(
        query[np.concatenate([dimensions for dimensions, _, _ in calls])]
    )
    assert (np.diff(magnitudes) <= 0).all()
    assert len(calls[0][2]) == 5000 and len(calls[3][2]) < 50


@pytest.mark.parametrize("task_values", [500, 1 << 22])
def test_triplets_match_brute_force_with_ties_and_edge_cases(spark, task_values):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (240, 12)) / 3
    vectors[::3] = vectors[0]
    rows = [
        (vec_id, vector, "aabc"[vec_id % 4])
        for vec_id, vector in enumerate(vectors.tolist())
    ]
    edge_case_vectors = [
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf],
        [],
        [0.0] * 12,
        [500.0, -2.0],
        [0.5] * 20,
    ]
    rows += [
        (vec_id, vector, "b") for vec_id, vector in enumerate(edge_case_vectors, 300)
    ]
    rows += [
        (None, [1.0], "a"),
        (310, [1.0], None),
        (311, [1.0], "alone"),
        (312, [1.0], "far"),
        (313, [-1.0], "far"),
    ]
    vectors_df = spark.createDataFrame(rows + rows[:30], SCHEMA)
    anchor_ids = {*range(0, 240, 17), *range(300, 314)}
    config = MiningConfig(positives=3, negatives=4, scale=3, task_values=task_values)
    triplets_df = mine_hard_negatives(
        vectors_df, vectors_df.filter(vectors_df.vec_id.isin(anchor_ids)), config
    )
    assert to_sorted_tuples(triplets_df) == to_sorted_tuples(
        reference_triplets(rows, anchor_ids, config)
    )


def test_handles_high_dimensional_vectors(spark):
    rows = [
        (1, [1.0] * 50_000, "a"),
        (2, [1.0] * 50_000, "a"),
        (3, [0.0] * 30_000 + [1.0] * 20_000, "b"),
    ]
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    assert to_sorted_tuples(mine_hard_negatives(vectors_df, vectors_df.limit(1))) == [
        (1, 2, 1, 3, 50_000 * 256**2, 20_000 * 256**2)
    ]


def test_raises_when_scores_would_overflow(spark):
    vectors_df = spark.createDataFrame([(1, [1e30], "a")], SCHEMA)
    with pytest.raises(ValueError, match="overflow"):
        mine_hard_negatives(vectors_df, vectors_df)


def test_query_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    assert_matches_sql(
        queries.training_triplets(spark, data_dir),
        data_dir,
        queries_sql.TRAINING_TRIPLETS_SQL,
    )
