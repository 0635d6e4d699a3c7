"""Detect players with implausibly good results. A flag calls for review by an organiser; it is not proof of cheating.

Four signals are computed, each in standard deviations above the expectation for honest play:

* ``skill_z``: scores far below other players' on the same puzzles, beyond normal variation in skill;
* ``luck_z``: too many first-guess wins;
* ``tile_z``: too many claimed scores that are better than the tile grid posted with them;
* ``copy_z``: much better scores after another league member has posted a solution than before.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.functions.results import is_solved
from tallyhall.operators.chat import (
    get_first_submissions,
    extract_submissions_with_tiles,
)
from tallyhall.operators.validation import filter_known_puzzles
from tallyhall.operators.windows import with_totals
from tallyhall.rules import FAILED_TOKEN, DEFAULT_RULES, UNKNOWN_PLAYER, Rules
from tallyhall.schemas import PLAYER
from tallyhall.scratch import materialize

REASONS = {
    "skill_z": "scores_too_low",
    "luck_z": "too_many_first_guesses",
    "tile_z": "claims_beat_tiles",
    "copy_z": "better_after_mates",
}


def compute_suspicion_scores(
    lines: DataFrame, puzzles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the result counts and the four z-scores for each named player."""
    players = materialize(
        _aggregate_player_evidence(_get_first_results(lines, puzzles, rules))
    )
    results = F.col("results")
    num_after = F.col("after_mates")
    num_before = F.col("results") - F.col("after_mates")
    baseline_df = players.agg(
        F.try_divide(F.sum("scatter"), F.sum(results - 1)).alias("daily_variance"),
        F.avg(F.pow("edge", 2)).alias("edge_variance"),
        F.avg(1 / results).alias("mean_inverse_results"),
        F.try_divide(F.sum("first_guesses"), F.sum(results)).alias("first_guess_rate"),
        F.try_divide(F.sum("overclaims"), F.sum("with_tiles")).alias("overclaim_rate"),
    )
    baseline = baseline_df.fillna(0.0).first()
    # The variance of ``edge`` combines skill and sampling noise. Subtract the noise to isolate the skill variance.
    skill_variance = max(
        baseline.edge_variance
        - baseline.daily_variance * baseline.mean_inverse_results,
        0.0,
    )
    copy_variance = baseline.daily_variance * (
        F.try_divide(F.lit(1), num_after) + F.try_divide(F.lit(1), num_before)
    )
    z_scores = {
        "skill_z": F.try_divide(
            "edge", F.sqrt(skill_variance + baseline.daily_variance / results)
        ),
        "luck_z": _poisson_deviance_residual(
            F.col("first_guesses"), results, baseline.first_guess_rate
        ),
        "tile_z": _poisson_deviance_residual(
            F.col("overclaims"), F.col("with_tiles"), baseline.overclaim_rate
        ),
        "copy_z": F.try_divide("gain_after_mates", F.sqrt(copy_variance)),
    }
    return players.select(
        *PLAYER,
        "results",
        "average",
        "first_guesses",
        "overclaims",
        *(
            F.round(F.coalesce(z_score, F.lit(0.0)), 3).alias(name)
            for name, z_score in z_scores.items()
        ),
    )


def flag_players(
    suspicion_scores: DataFrame, threshold: float = 3.5, min_results: int = 5
) -> DataFrame:
    """Filter ``compute_suspicion_scores`` output to players whose highest z-score reaches ``threshold``.

    Adds that z-score as ``suspicion`` and the triggered signals as ``reasons``.
    """
    reasons = F.concat_ws(
        ",",
        *(
            F.when(F.col(signal) >= threshold, reason)
            for signal, reason in REASONS.items()
        ),
    )
    return (
        suspicion_scores.withColumns(
            {"suspicion": F.greatest(*REASONS), "reasons": reasons}
        )
        .filter(F.col("suspicion") >= threshold)
        .filter(F.col("results") >= min_results)
    )


def _get_first_results(lines: DataFrame, puzzles: DataFrame, rules: Rules) -> DataFrame:
    submissions = filter_known_puzzles(
        extract_submissions_with_tiles(lines, rules), puzzles
    ).filter(F.col("player") != UNKNOWN_PLAYER)
    return materialize(get_first_submissions(submissions, rules))


def _aggregate_player_evidence(results: DataFrame) -> DataFrame:
    """Aggregate the per-player inputs to the z-scores. A result's ``edge`` is the puzzle's mean minus its score."""
    score = F.col("score")
    edge = F.col("edge")
    position = F.struct("export_id", "line_no")
    puzzle_means = results.groupBy("puzzle").agg(F.avg(score).alias("puzzle_mean"))
    first_solution = (F.min, F.when(is_solved(score), position))
    is_after_solution = F.coalesce(position > F.col("first_solution"), F.lit(False))
    is_overclaim = is_solved(score) & (
        (F.col("implied_token") == FAILED_TOKEN) | (score < F.col("tile_rows"))
    )
    return (
        with_totals(
            results, ["league_id", "puzzle"], stored=True, first_solution=first_solution
        )
        # Safe to broadcast: one row per calendar day.
        .join(F.broadcast(puzzle_means), "puzzle")
        .withColumn("edge", F.col("puzzle_mean") - score)
        .groupBy(*PLAYER)
        .agg(
            F.count("*").alias("results"),
            F.avg(score).alias("average"),
            F.avg(edge).alias("edge"),
            (F.var_pop(edge) * F.count("*")).alias("scatter"),
            F.count_if(score == 1).alias("first_guesses"),
            F.count("implied_token").alias("with_tiles"),
            F.count_if(is_overclaim).alias("overclaims"),
            F.count_if(is_after_solution).alias("after_mates"),
            (
                F.avg(F.when(is_after_solution, edge))
                - F.avg(F.when(~is_after_solution, edge))
            ).alias("gain_after_mates"),
        )
    )


def _poisson_deviance_residual(observed: Column, trials: Column, rate: float) -> Column:
    """Return the Poisson deviance residual of a rare-event count, or null unless it exceeds its expectation.

    Unlike a plain z-score, this does not overstate the significance of a single rare event.
    """
    expected = trials * rate
    return F.when(
        observed > expected,
        F.sqrt(
            2 * F.abs(observed * F.log(observed / expected) - (observed - expected))
        ),
    )
