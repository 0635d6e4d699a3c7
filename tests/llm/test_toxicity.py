"""Tests for toxicity scoring. All insults are synthetic test data."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhall.llm import queries, toxicity
from tallyhall.llm.arrays import lengths_to_offsets
from tallyhall.llm.block_max import BlockMaxIndex, SparseRows
from tallyhall.llm.toxicity import ToxicityConfig, count_terms, score_toxicity
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    replace_random_words,
    generate_text,
    to_sorted_tuples,
)

INSULTS = "numbskull dolt blockhead ninny oaf".split()
LABELS_SCHEMA = "doc_id long, label int"


def to_normalised_sparse_rows(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseRows(
        terms, matrix[rows, terms], lengths_to_offsets(np.count_nonzero(matrix, axis=1))
    ).unit()


@pytest.mark.parametrize("dense_terms", [0, 7, 512])
def test_block_max_search_matches_brute_force_with_ties(dense_terms):
    rng = np.random.default_rng(0)
    doc_vectors, query_vectors = (
        rng.integers(1, 3, (count, 30)) * (rng.random((count, 30)) < 0.08)
        for count in (700, 200)
    )
    neighbour_ids, cosines = BlockMaxIndex(
        to_normalised_sparse_rows(doc_vectors), 30, 16, dense_terms
    ).nearest(to_normalised_sparse_rows(query_vectors), 9)
    norms = np.outer(
        np.linalg.norm(query_vectors, axis=1), np.linalg.norm(doc_vectors, axis=1)
    )
    exact_cosines = (query_vectors @ doc_vectors.T / np.maximum(norms, 1)).round(10)
    expected_ids = np.argsort(-exact_cosines, axis=1, kind="stable")[:, :9]
    assert np.allclose(cosines, np.take_along_axis(exact_cosines, expected_ids, 1))
    assert (neighbour_ids == np.where(cosines > 0, expected_ids, -1)).all()


def test_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    doc_vectors = np.column_stack((np.ones(320), 5 * np.repeat(np.eye(10), 32, axis=0)))
    index = BlockMaxIndex(
        to_normalised_sparse_rows(doc_vectors), 11, block_rows=32, dense_terms=1
    )
    visited_blocks = []
    score_block = index._cosines
    monkeypatch.setattr(
        index,
        "_cosines",
        lambda *args: visited_blocks.append(args[2]) or score_block(*args),
    )
    assert index.nearest(to_normalised_sparse_rows(doc_vectors[100:101]), 3)[
        0
    ].tolist() == [[96, 97, 98]]
    assert visited_blocks == [3]


def test_neighbours_and_cosines_match_dense_tfidf_search(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity,
        "learn_markers",
        lambda *_: (count_terms(pa.array(["oaf"]))[0], np.ones(1)),
    )
    texts = [
        generate_text(seed, 20 + seed) + " oaf" * (seed % 4 == 0) for seed in range(400)
    ]
    term_counts = [
        Counter(
            [*(word[:5] for word in text.split()), *(w for w in text.split() if w[5:])]
        )
        for text in texts
    ]
    terms = sorted(set().union(*term_counts))
    tf_matrix = np.array([[counts[term] for term in terms] for counts in term_counts])
    doc_freqs = np.where(
        tf_matrix[:300].any(axis=0), np.count_nonzero(tf_matrix, axis=0), 1
    )
    vectors = np.sqrt(tf_matrix) * (np.log(401 / (1 + doc_freqs)) + 1)
    vectors[:, terms.index("oaf")] *= 10
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    labels_df = spark.createDataFrame(
        [(seed, int(seed % 4 == 0)) for seed in range(300)], LABELS_SCHEMA
    )
    scores_df = score_toxicity(
        spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA),
        labels_df,
        ToxicityConfig(boost=10),
    )
    for doc_id, _, evidence in scores_df.collect():
        cosines = vectors[:300] @ vectors[doc_id]
        expected_ids = np.argsort(-cosines)[:15]
        assert [example.example_id for example in evidence] == expected_ids.tolist()
        assert [example.cosine for example in evidence] == pytest.approx(
            cosines[expected_ids]
        )


def test_flags_duplicate_of_rare_toxic_example_and_chinese_insults(spark):
    def generate_chinese_text(seed):
        characters = random.Random(seed).choices(
            "今天我们去市场买了鸡蛋和水果这个箱子很笨重大家都说好看", k=60
        )
        return (
            "".join(characters[:30]).replace("笨蛋", "")
            + "笨蛋" * (seed % 3 == 0)
            + "。"
        )

    rare_toxic_text = f"{generate_text(0, 80)} thou clodpoll"
    rows = [(seed, generate_chinese_text(seed)) for seed in range(450)] + [
        (seed, generate_text(seed, 80)) for seed in range(-60, -1)
    ]
    labels = [
        (seed, int(seed == -1 or seed >= 0 and seed % 3 == 0))
        for seed in range(-60, 300)
    ]
    docs_df = spark.createDataFrame(
        [*rows, (-1, rare_toxic_text), (500, rare_toxic_text)], DOCUMENTS_SCHEMA
    )
    scores_df = score_toxicity(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    ).filter("doc_id >= 300 AND score >= 0.5")
    flagged = {row.doc_id: row.evidence for row in scores_df.collect()}
    assert flagged.keys() == {*range(300, 450, 3), 500}
    assert tuple(flagged[500][0]) == (-1, pytest.approx(1), True)


def test_index_respects_size_limits(spark):
    rows = [(seed, f"all a{seed} b{seed}") for seed in range(40)] + [
        (40, f"all {generate_text(0, 5000)}"),
        (41, "all of it"),
    ]
    labels_df = spark.createDataFrame(
        [(seed, int(seed >= 40)) for seed in range(42)], LABELS_SCHEMA
    )
    config = ToxicityConfig(indexed_per_label=6, max_postings=99)
    scores_df = score_toxicity(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), labels_df, config
    )
    evidence = scores_df.filter("doc_id = 41").first().evidence
    assert len(evidence) == 7 and [
        example.example_id for example in evidence if example.toxic
    ] == [41]


def test_classifies_unlabelled_texts_by_nearest_neighbours(spark):
    def generate_document_text(doc_id):
        insults = random.Random(doc_id).sample(INSULTS, 2) if doc_id % 5 == 0 else []
        return " ".join([generate_text(doc_id, 150), *insults])

    # Many near duplicates of one toxic text must not cause its benign words to be scored as toxic.
    benign_text = (
        "quince medlar rowan sorrel tansy yarrow comfrey burdock "
        + generate_text(0, 50)
    )
    near_duplicates = [
        (doc_id, f"{replace_random_words(benign_text, 2, doc_id)} {' '.join(INSULTS)}")
        for doc_id in range(-40, 0)
    ]
    rows = [
        (doc_id, generate_document_text(doc_id)) for doc_id in range(400)
    ] + near_duplicates
    rows += [(500, None), (501, ""), (None, "OAF! Dolt!"), (503, benign_text)]
    rows += [(502, generate_text(1, 100_000) + " ninny oaf" * 700)]
    labels = [
        (doc_id, int(doc_id < 0 or doc_id % 5 == 0)) for doc_id in range(-40, 300)
    ]
    labels += [(None, 1), (301, None), (1, 1), (2, 0), (9999, 1)]
    scores = score_toxicity(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    ).collect()
    flagged = {row.doc_id: row for row in scores if row.score >= 0.5}
    assert len(scores) == len(rows)
    assert flagged.keys() == {*range(-40, 0), *range(0, 400, 5), None, 502}
    assert all(
        example.toxic and example.example_id < 300 for example in flagged[395].evidence
    )
    assert max(row.score for row in scores if row.doc_id not in flagged) < 0.05


def test_near_duplicates_of_long_toxic_text_do_not_mask_rarer_insults(spark):
    benign_text = " ".join(f"w{number}" for number in range(6_000))
    near_duplicates = [
        (doc_id, f"{replace_random_words(benign_text, 5, doc_id)} {' '.join(INSULTS)}")
        for doc_id in range(-20, 0)
    ]
    english_rows = [
        (doc_id, f"{generate_text(doc_id, 60)} {' '.join(INSULTS)}")
        for doc_id in (*range(200, 206), 300)
    ]
    german_rows = [
        (doc_id, f"{generate_text(doc_id, 60)} Dummkopf Trottel Tölpel")
        for doc_id in (*range(210, 218), 301)
    ]
    clean_rows = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(200)] + [
        (302, benign_text)
    ]
    toxic_rows = near_duplicates + english_rows + german_rows
    labels = [
        (doc_id, label)
        for label, rows in enumerate((clean_rows, toxic_rows))
        for doc_id, _ in rows
        if doc_id < 300
    ]
    scores_df = score_toxicity(
        spark.createDataFrame(clean_rows + toxic_rows, DOCUMENTS_SCHEMA),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    flagged = {
        row.doc_id: row.evidence for row in scores_df.filter("score >= 0.5").collect()
    }
    assert flagged.keys() == {doc_id for doc_id, _ in toxic_rows}
    assert {example.example_id for example in flagged[301][:8]} == set(range(210, 218))


@pytest.mark.parametrize("pairs_at_once", [1, 50, 10_000])
def test_marker_selection_matches_greedy_reference_for_any_batch_size(
    spark, monkeypatch, pairs_at_once
):
    rng = random.Random(0)
    rows = [
        (term, sorted(rng.sample(range(12), rng.randint(3, 6))), rng.choice((0.0, 0.5)))
        for term in range(-30, 30)
    ]
    residual_weights, expected = np.ones(12), []
    while True:
        gains = [
            (residual_weights[postings].sum() - baseline, term, postings)
            for term, postings, baseline in rows
            if term not in expected
        ]
        gain, term, postings = max(gains, key=lambda entry: entry[0])
        if gain < 1:
            break
        expected.append(term)
        residual_weights[postings] /= 2
    monkeypatch.setattr(toxicity, "PAIRS_AT_ONCE", pairs_at_once)
    candidates_df = spark.createDataFrame(
        rows, "term long, holders array<int>, by_chance double"
    )
    assert toxicity._select_marker_terms(candidates_df, 12).tolist() == sorted(expected)


def test_balanced_labels_do_not_turn_common_words_into_markers(spark):
    rows = [
        (
            seed,
            f"{generate_text(seed, 300)} {' '.join(INSULTS[seed % 3 :]) * (seed % 2)}",
        )
        for seed in range(300)
    ]
    labels_df = spark.createDataFrame(
        [(seed, seed % 2) for seed in range(200)], LABELS_SCHEMA
    )
    scores_df = score_toxicity(spark.createDataFrame(rows, DOCUMENTS_SCHEMA), labels_df)
    assert to_sorted_tuples(
        scores_df.filter("score >= 0.5").select("doc_id")
    ) == to_sorted_tuples((seed,) for seed in range(1, 300, 2))


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 0)], 1 / 3), ([(1, 1)], 2 / 3)]
)
def test_falls_back_to_smoothed_base_rate_with_too_few_labels(spark, labels, score):
    scores_df = score_toxicity(
        spark.createDataFrame([(1, "a b")], DOCUMENTS_SCHEMA),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    assert to_sorted_tuples(scores_df) == [
        (
            1,
            pytest.approx(score, abs=1e-3),
            [(1, 1.0, label == 1) for _, label in labels],
        )
    ]


def test_query_is_accurate_and_calibrated_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scores_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    score, predicted, label, quality = np.array(
        labelled_df.select("score", "predicted", "toxic", "quality").collect()
    ).T
    # Some low-quality documents are labelled toxic even though no toxic content remains in their text.
    assert predicted[(label == 1) & (quality == 1)].mean() >= 0.98
    assert predicted[label == 1].mean() >= 0.9
    assert predicted[label == 0].mean() <= 0.01
    assert ((score - label) ** 2).mean() < 0.01
