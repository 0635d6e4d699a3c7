"""Tests that validate fitted models against brute-force reference implementations or held-out outcomes."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyhall import Workspace, schemas
from tallyhall.models import forecasts, ratings, skill, styles
from tallyhall.plans import publishing
from tallyhall.queries import models, standings_sql
from tallyhall.schemas import STORED_SCORES
from tallyhall.sources.workspace import read_input
from tests.support import (
    calendar,
    create_df,
    collect_sorted_rows,
    run_sql,
    settings,
    arrow_to_tuples,
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample_dir(request, data_root):
    return f"{data_root}/{request.param}"


def read_daily_scores(data_dir):
    scores = pd.read_parquet(f"{data_dir}/stored_scores.parquet")
    return scores.assign(
        newest=scores.groupby("league_id").puzzle.transform("max")
    ).dropna()


@pytest.mark.parametrize("stretches", [2, 256])
def test_skills_match_dense_least_squares(
    spark, messy, messy_dir, tmp_path, monkeypatch, stretches
):
    monkeypatch.setattr(skill, "STRETCHES", stretches)
    score_by_token = {
        token: min(index + 1, 7) for index, token in enumerate("123456Xx")
    }
    known_puzzles = {puzzle for puzzle, _ in messy["puzzles"]}
    rows = [
        ((league, player), puzzle, score_by_token[token.strip()])
        for league, player, puzzle, token, _ in messy["live_scores"]
        if puzzle in known_puzzles and token.strip() in score_by_token
    ]
    player_keys = sorted({row[0] for row in rows})
    puzzle_ids = sorted({row[1] for row in rows})
    design = np.array(
        [[effect in row[:2] for effect in player_keys + puzzle_ids] for row in rows],
        dtype=float,
    )
    scores = np.array([row[2] for row in rows])
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]),
        design.T @ (scores - scores.mean()),
    )

    workspace = Workspace(spark, messy_dir, str(tmp_path))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        players = collect_sorted_rows(publishing.publish_skills(workspace))
    puzzles = collect_sorted_rows(workspace.table(schemas.PUZZLE_DIFFICULTIES).read())
    assert [row[:2] for row in players] + [
        row[0] for row in puzzles
    ] == player_keys + puzzle_ids
    assert [row[4] - scores.mean() for row in players] + [
        row[2] for row in puzzles
    ] == pytest.approx(effects, abs=1e-9)


def test_fit_skills_handles_five_thousand_puzzles(spark):
    rows = [(1, "Ann", puzzle, "35"[puzzle % 2], None) for puzzle in range(5000)]
    fit = skill.fit_skills(
        create_df(spark, schemas.LIVE_SCORES, rows),
        create_df(spark, schemas.PUZZLES, calendar(0, 4999)),
    )
    assert collect_sorted_rows(fit.players) == [
        (1, "Ann", 5000, 4.0, pytest.approx(4.0))
    ]
    assert [row[2] for row in collect_sorted_rows(fit.puzzles)] == pytest.approx(
        [-1 / 6, 1 / 6] * 2500
    )


def test_ratings_match_reference_elo_implementation(spark, messy_dir, any_size):
    ranks_by_week = defaultdict(dict)
    for league, player, week, _, _, rank in arrow_to_tuples(
        run_sql(messy_dir, standings_sql.WEEKLY_RANKING)
    ):
        ranks_by_week[league, week][player] = rank
    current_ratings = defaultdict(lambda: 1500.0)
    expected = {}
    for (league, week), ranks in sorted(ranks_by_week.items()):
        prior_ratings, num_players = {
            player: current_ratings[league, player] for player in ranks
        }, len(ranks)
        for player, rank in ranks.items():
            if num_players > 1:
                opponent_mean = np.mean(
                    [rating for name, rating in prior_ratings.items() if name != player]
                )
                win_probability = 1 / (
                    1 + 10 ** ((opponent_mean - prior_ratings[player]) / 400)
                )
                current_ratings[league, player] += 32 * (
                    (num_players - rank) / (num_players - 1) - win_probability
                )
            expected[league, player, week, rank] = current_ratings[league, player]

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = collect_sorted_rows(
            ratings.compute_weekly_ratings(read_input(spark, messy_dir, STORED_SCORES))
        )
    assert [row[:4] for row in actual] == sorted(expected)
    assert {row[:4]: row[4] for row in actual} == pytest.approx(expected, abs=1e-9)


def test_penalty_predictions_beat_the_base_rate(spark, sample_dir):
    scores = read_daily_scores(sample_dir)
    base_rate = (scores[scores.puzzle < scores.newest - 7].score == 7).mean()
    held_out = scores[scores.puzzle.between(scores.newest - 7, scores.newest - 1)]
    rows = collect_sorted_rows(models.predict_next_penalty(spark, sample_dir))
    assert [row[:4] for row in rows] == sorted(
        zip(held_out.league_id, held_out.player, held_out.puzzle, held_out.score == 7)
    )
    outcome, probability = np.array([row[3:] for row in rows]).T
    assert ((probability >= 0) & (probability <= 1)).all()
    assert np.mean((probability - outcome) ** 2) <= 0.92 * np.mean(
        (base_rate - outcome) ** 2
    )


def test_weekly_forecasts_beat_the_overall_mean(spark, sample_dir):
    scores = read_daily_scores(sample_dir)
    scores["target"] = scores.newest - (scores.newest - 1) % 7 - 7
    baseline = 7 * scores[scores.puzzle < scores.target].score.mean()
    target_scores = scores[scores.puzzle.between(scores.target, scores.target + 6)]
    full_weeks = (
        target_scores.groupby(["league_id", "player", "target"])
        .score.agg(["sum", "count"])
        .query("count == 7")
    )
    rows = collect_sorted_rows(models.forecast_weekly_score(spark, sample_dir))
    assert [row[:4] for row in rows] == sorted(
        (*key, total) for key, total in full_weeks["sum"].items()
    )
    actual, forecast = np.array([row[3:] for row in rows]).T
    assert ((forecast >= 7) & (forecast <= 49)).all()
    assert np.mean(abs(forecast - actual)) <= 0.9 * np.mean(abs(baseline - actual))


def test_forecasts_have_no_target_leakage(spark):
    rng = np.random.default_rng(1)
    original_rows = [
        (1, f"P{n}", puzzle, int(rng.integers(1 + n % 5, 8)))
        for n in range(30)
        for puzzle in range(1, 37)
    ]
    # Both the target week and the holdout period start at puzzle 29.
    altered_rows = [(*row[:3], 7) if row[2] >= 29 else row for row in original_rows]
    weekly, daily = [], []
    for rows in (original_rows, altered_rows):
        scores = create_df(spark, STORED_SCORES, rows)
        weekly.append(
            dict(
                collect_sorted_rows(
                    forecasts.forecast_weeks(scores), "player", "forecast"
                )
            )
        )
        daily.append(
            dict(
                collect_sorted_rows(
                    forecasts.predict_penalties(scores).where("puzzle = 29"),
                    "player",
                    "probability",
                )
            )
        )
    assert len(weekly[0]) == len(daily[0]) == 30
    assert weekly[0] == pytest.approx(weekly[1]) and daily[0] == pytest.approx(daily[1])


@pytest.mark.parametrize(
    "days",
    [
        [(1, "Ann", puzzle, 3) for puzzle in range(1, 9)],
        [(1, "Ann", puzzle, 3) for puzzle in range(1, 30)],
        [(1, "Ann", puzzle, 7) for puzzle in range(1, 30)],
        [
            (1, f"P{score}", puzzle, score)
            for score in (2, 7)
            for puzzle in range(1, 16)
        ],
    ],
    ids=[
        "no history",
        "never penalised",
        "always penalised",
        "only first weeks to learn from",
    ],
)
def test_models_handle_degenerate_training_data(spark, days):
    scores = create_df(spark, STORED_SCORES, days)
    probabilities = collect_sorted_rows(
        forecasts.predict_penalties(scores), "probability"
    )
    totals = collect_sorted_rows(forecasts.forecast_weeks(scores), "forecast")
    assert probabilities and all(
        0 <= probability <= 1 for (probability,) in probabilities
    )
    assert totals and all(7 <= total <= 49 for (total,) in totals)
    assert all(
        0 <= style <= 3
        for (style,) in collect_sorted_rows(styles.cluster_styles(scores), "style")
    )


def test_style_clusters_explain_at_least_half_of_the_variance(
    spark, sample_dir, tmp_path
):
    scores = read_daily_scores(sample_dir)
    profiles = (
        scores.groupby(["league_id", "player"])
        .score.value_counts(normalize=True)
        .unstack(fill_value=0)
    )
    workspace = Workspace(spark, sample_dir, str(tmp_path))
    players = (
        publishing.publish_styles(workspace)
        .toPandas()
        .set_index(["league_id", "player"])
    )
    labels = players["style"].loc[profiles.index]
    assert len(players) == len(profiles) and set(labels) == {0, 1, 2, 3}
    assert len(profiles.assign(style=labels).drop_duplicates()) == len(
        profiles.drop_duplicates()
    )
    assert players.groupby("style").average.mean().is_monotonic_increasing
    within_cluster_sse = (
        ((profiles - profiles.groupby(labels).transform("mean")) ** 2).sum().sum()
    )
    assert within_cluster_sse <= 0.5 * ((profiles - profiles.mean()) ** 2).sum().sum()

    stored_profiles = collect_sorted_rows(
        workspace.table(schemas.STYLE_PROFILES).read()
    )
    assert {label: size for label, size, _ in stored_profiles} == Counter(labels)
    assert np.allclose(
        [profile for *_, profile in stored_profiles], profiles.groupby(labels).mean()
    )


@pytest.mark.parametrize(
    "fit",
    [
        models.predict_next_penalty,
        models.forecast_weekly_score,
        models.cluster_player_styles,
    ],
)
def test_models_fit_after_session_has_used_an_observation(spark, data_root, fit):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert fit(spark, f"{data_root}/sf0.001").collect()
