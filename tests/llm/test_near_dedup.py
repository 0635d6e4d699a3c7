import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhall.llm import cells, frames, queries
from tallyhall.llm.components import connected_components
from tallyhall.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tallyhall.llm.signatures import (
    SimilarityConfig,
    minhash,
    pigeonhole_keys,
    compute_shingle_sets,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    replace_random_words,
    use_small_batches,
    generate_text,
    to_sorted_tuples,
    split_words,
)

FOUR_WORD_SIMILARITY = SimilarityConfig(shingle_words=4)


def get_shingles(text, shingle_size):
    words = split_words(text)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_near_dedup(rows, shingle_size):
    shingle_sets = [get_shingles(text, shingle_size) for _, text in rows]

    def is_near_duplicate(a, b):
        overlap = (
            len(a & b) if 10 * min(len(a), len(b)) >= 8 * max(len(a), len(b)) else 0
        )
        return overlap and 100 * overlap >= 80 * (len(a) + len(b) - overlap)

    indices = range(len(rows))
    components = find_connected_components(
        indices,
        (
            pair
            for pair in combinations(indices, 2)
            if is_near_duplicate(shingle_sets[pair[0]], shingle_sets[pair[1]])
        ),
    )
    for i, (doc_id, _) in enumerate(rows):
        canonical_id = min({rows[j][0] for j in components[i]} - {None}, default=None)
        yield doc_id, len(
            shingle_sets[i]
        ), canonical_id, doc_id is not None and doc_id == canonical_id


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(chunks=5, chunk_symbols=8, chunk_errors=2)],
)
def test_signatures_within_hamming_radius_always_share_a_key(similarity):
    rng = np.random.default_rng(0)
    original = rng.integers(0, 256, similarity.symbols, dtype=np.uint8)
    round_robin_positions = np.argsort(
        np.arange(similarity.symbols) % similarity.chunk_symbols, kind="stable"
    )

    def shares_key(error_positions):
        mutated = original.copy()
        mutated[error_positions] ^= 1
        return np.equal(
            *pigeonhole_keys(np.stack((original, mutated)), similarity)
        ).any()

    assert all(
        shares_key(rng.permutation(similarity.symbols)[: similarity.radius])
        for _ in range(500)
    )
    assert shares_key(round_robin_positions[: similarity.radius])
    assert not shares_key(round_robin_positions[: similarity.radius + 1])


def test_signature_distance_is_binomial_in_jaccard_distance():
    texts = [
        " ".join(f"w{pair_id}x{i}" for i in range(offset, offset + 90))
        for pair_id in range(2000)
        for offset in (0, 10)
    ]
    signatures = minhash(*compute_shingle_sets(pa.array(texts), 1), 96)
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(96 * 0.2, abs=0.4)
    assert distances.var() == pytest.approx(96 * 0.2 * 0.8, rel=0.15)
    assert SimilarityConfig().miss_chance < 1e-7


def test_matches_brute_force_on_clusters_chains_and_edge_cases(spark):
    base_text = generate_text(1, 150)
    chain_words = generate_text(2, 400).split()
    distinct_words = [f"w{i}" for i in range(53)]
    texts = [replace_random_words(base_text, seed % 8, seed) for seed in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        " ".join(distinct_words),
        " ".join(distinct_words[:43]),
        " ".join(distinct_words[11:]),
    ]
    texts += [
        f"{generate_text(3, 40)} {generate_text(seed, 8)}" for seed in range(100, 140)
    ]
    texts += [
        "One two",
        "one\tTWO ",
        "two one",
        "one two three",
        "É",
        "é",
        None,
        None,
        "",
        " \n",
    ]
    texts += [
        generate_text(4, 30_000),
        replace_random_words(generate_text(4, 30_000), 100, 1),
        "a a a a",
        "a a a a a a",
    ]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts, -3),
        (None, base_text),
        (None, "alone with no id"),
        (7, generate_text(9, 20)),
        (0, texts[3]),
    ]
    with use_small_batches(spark, batch_rows=50):
        groups_df = find_near_duplicates(
            spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
            FOUR_WORD_SIMILARITY,
            block_shingles=20_000,
        )
        assert to_sorted_tuples(groups_df) == to_sorted_tuples(
            reference_near_dedup(rows, 4)
        )


def test_skips_pairwise_comparison_for_texts_sharing_only_a_passage(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("a cell was compared pair by pair")

    monkeypatch.setattr(cells, "_span_tile", fail_if_called)
    rows = [
        (
            doc_id,
            f"{generate_text(0, 120)} {replace_random_words(generate_text(doc_id, 40), 20, doc_id)}",
        )
        for doc_id in range(2000)
    ]
    assert (
        find_near_duplicates(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
        .filter("kept")
        .count()
        == 2000
    )


def test_query_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = to_sorted_tuples(
        queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    assert to_sorted_tuples(
        queries.near_duplicate_groups(spark, data_dir)
    ) == to_sorted_tuples(reference_near_dedup(rows, 4))


def test_keeps_one_row_per_group_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    first_text = generate_text(1, 200)
    second_text = generate_text(2, 200)
    rows = [
        (2, first_text),
        (1, replace_random_words(first_text, 1, 0)),
        (None, first_text),
        (3, second_text),
        (3, second_text),
    ]
    rows += [(4, ""), (5, ""), (None, "x")]
    deduplicated_df = drop_near_duplicates(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    )
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        [rows[1], (3, second_text), (4, ""), (5, ""), (None, "x")]
    )


@pytest.mark.parametrize("task_links", [0, 1000])
def test_connected_components_on_path_star_and_random_graphs(spark, task_links):
    rng = random.Random(0)
    path = rng.sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((150, leaf) for leaf in range(100, 200)), (7, 7)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)]
    expected_components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long"), task_links
    )
    assert to_sorted_tuples(components_df) == to_sorted_tuples(
        (node, min(component))
        for node, component in expected_components.items()
        if node != min(component)
    )
