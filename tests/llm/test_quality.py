from itertools import product

import numpy as np
import pytest

from tallyhall.llm import crf, queries
from tallyhall.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_text, to_sorted_tuples

LABELS_SCHEMA = "doc_id long, label int"


def enumerate_label_paths(emissions, transitions):
    paths = np.array(list(product((0, 1), repeat=len(emissions))))
    weights = np.exp(
        paths @ emissions + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    )
    return paths, weights / weights.sum()


def generate_good_text(seed, lines=5):
    return "\n".join(
        f"{generate_text(seed * 100 + line, 10 + 7 * (line % 5)).capitalize()}."
        for line in range(lines)
    )


def generate_bad_text(seed):
    """Return deliberately corrupted prose."""
    return (
        generate_good_text(seed).replace(" ", " | ")
        if seed % 2
        else generate_good_text(seed).upper().replace(" ", "!! ")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_good_text(seed) if seed % 3 else generate_bad_text(seed))
        for seed in range(200)
    ]
    labels = [(seed, int(seed % 3 > 0)) for seed in range(200)] + [
        (None, 0),
        (1, None),
        (2, 0),
        (4, 7),
    ]
    docs_df = spark.createDataFrame(rows + rows[:9], DOCUMENTS_SCHEMA)
    return fit_quality_model(
        docs_df,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        max_documents=150,
        max_lines=600,
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 3, 12, 17])
    emissions = 3 * rng.standard_normal(17)
    transitions = rng.standard_normal((2, 2))
    chains = (
        enumerate_label_paths(chain_emissions, transitions)
        for chain_emissions in np.split(emissions, offsets[1:-1])
    )
    expected = np.concatenate(
        [probabilities @ paths for paths, probabilities in chains]
    )
    assert np.allclose(crf.compute_marginals(emissions, transitions, offsets), expected)


def test_marginals_stay_finite_on_long_chain_with_extreme_emissions():
    emissions = np.repeat([1e9, -1e9], 100_000)
    marginals = crf.compute_marginals(
        emissions, np.array([[9.0, -9.0], [-9.0, 9.0]]), np.array([0, len(emissions)])
    )
    assert np.allclose(marginals, emissions > 0)


def test_fit_maximises_brute_force_penalised_likelihood():
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 30).repeat(2)
    features = rng.standard_normal((60, 2)) + labels[:, None]

    def loss(parameters):
        total = parameters @ parameters / 2
        for chain in np.split(np.arange(60), 12):
            paths, probabilities = enumerate_label_paths(
                features[chain] @ parameters[:2], parameters[2:].reshape(2, 2)
            )
            total -= np.log(probabilities[(paths == labels[chain]).all(axis=1)][0])
        return total

    weights, transitions = crf.fit(features, labels, np.arange(0, 61, 5), penalty=1.0)
    fitted_params = np.append(weights, transitions)
    assert all(
        loss(fitted_params) < loss(fitted_params + step)
        for step in 0.1 * np.vstack((np.eye(6), -np.eye(6)))
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    text = f"{generate_good_text(901, lines=10)}\n{generate_bad_text(903)}"
    (row,) = score_quality(
        spark.createDataFrame([(1, text)], DOCUMENTS_SCHEMA), model
    ).collect()
    assert [score > 0.5 for score in row.line_scores] == [True] * 10 + [False] * 5
    assert row.score == pytest.approx(
        np.average(
            row.line_scores, weights=[len(line) + 1 for line in text.split("\n")]
        )
    )


def test_edge_case_rows_are_scored_by_text_only(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, generate_good_text(7)),
        (3, generate_good_text(7)),
        (4, generate_bad_text(8)),
        (5, generate_good_text(9, 5_000)),
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(1)
    scores = dict(score_quality(docs_df, model).select("doc_id", "score").collect())
    assert 0 <= scores[1] == scores[2] <= 1
    assert scores[None] == scores[3] > 0.9 > 0.1 > scores[4]
    assert to_sorted_tuples(drop_low_quality(docs_df, model)) == to_sorted_tuples(
        row for row in rows if scores[row[0]] >= 0.5
    )


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_warns_and_scores_one_half_when_a_class_is_missing(spark, labels):
    docs_df = spark.createDataFrame([(1, generate_good_text(1))], DOCUMENTS_SCHEMA)
    with pytest.warns(UserWarning, match="both good and bad"):
        assert (
            score_quality(
                docs_df,
                fit_quality_model(
                    docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
                ),
            )
            .first()
            .score
            == 0.5
        )


def test_large_document_and_duplicate_rows_do_not_dominate_training_sample(spark):
    texts = {
        seed: generate_good_text(seed) if seed % 3 else generate_bad_text(seed)
        for seed in range(200)
    }
    labels_df = spark.createDataFrame(
        [(seed, int(seed % 3 > 0)) for seed in range(150)], LABELS_SCHEMA
    )
    first_sampled_id = (
        labels_df.filter("label = 1")
        .selectExpr("min_by(doc_id, xxhash64(doc_id))")
        .first()[0]
    )
    texts[first_sampled_id] = generate_good_text(first_sampled_id, lines=1_990)
    rows = [*texts.items(), *[(1, texts[1]), (3, texts[3])] * 500]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    filtered_df = drop_low_quality(
        docs_df, fit_quality_model(docs_df, labels_df, max_lines=2_000)
    )
    assert to_sorted_tuples(filtered_df.select("doc_id")) == to_sorted_tuples(
        (seed,) for seed, _ in rows if seed % 3
    )


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scores_df = queries.quality_scores(spark, data_dir).filter("held_out")
    labelled_df = scores_df.join(
        queries.read_labels(spark, data_dir, "quality"), "doc_id"
    ).select("predicted", "label")
    predicted, label = np.array(labelled_df.collect()).T
    assert predicted[label == 1].mean() >= 0.99
    assert predicted[label == 0].mean() <= 0.05
