"""Player averages over submitted puzzles. Missed days are not penalised.

Input is the bot's table, ``league_id, player, puzzle, token``; tokens without a value are ignored.
"""

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.functions.results import is_solved, token_value
from tallyhall.operators.windows import number_rows
from tallyhall.rules import MAX_GUESSES, DEFAULT_RULES, Rules
from tallyhall.schemas import LEAGUE, PLAYER
from tallyhall.scratch import materialize


def score_tokens(live_scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add each token's value as ``score`` and drop rows whose token has no value."""
    return live_scores.withColumn("score", token_value(F.col("token"), rules)).filter(
        "score IS NOT NULL"
    )


def compute_player_totals(
    live_scores: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each player's number of ``results`` and ``total`` score."""
    by_player = score_tokens(live_scores, rules).groupBy(*PLAYER)
    return by_player.agg(F.count("*").alias("results"), F.sum("score").alias("total"))


def compute_player_averages(
    live_scores: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each player's number of ``results`` and ``average`` score."""
    return _with_average(compute_player_totals(live_scores, rules)).drop("total")


def rank_by_average(player_totals: DataFrame, *, stored: bool = False) -> DataFrame:
    """Add ``average`` and a unique league ``place`` to ``compute_player_totals`` output, breaking ties by name."""
    return number_rows(
        _with_average(player_totals),
        LEAGUE,
        ["average", "player"],
        "place",
        stored=stored,
    )


def build_average_leaderboard(
    live_scores: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each player's ``results``, ``average`` and ``place``."""
    return rank_by_average(compute_player_totals(live_scores, rules)).drop("total")


def _with_average(player_totals: DataFrame) -> DataFrame:
    return player_totals.withColumn("average", F.col("total") / F.col("results"))


def compute_guess_distribution(
    live_scores: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each player's counts of solves in one to six guesses, their failure count and their ``solve_rate``."""
    score = F.col("score")
    return (
        score_tokens(live_scores, rules)
        .groupBy(*PLAYER)
        .agg(
            *(
                F.count_if(score == guesses).alias(f"solved_in_{guesses}")
                for guesses in range(1, MAX_GUESSES + 1)
            ),
            F.count_if(~is_solved(score)).alias("failed"),
            F.avg(is_solved(score).cast("int")).alias("solve_rate"),
        )
    )


def get_top_players(
    averages: DataFrame, leagues: DataFrame, count: int = 100, min_results: int = 7
) -> DataFrame:
    """Return the top ``count`` players by average across all leagues, requiring at least ``min_results`` results."""
    sort_cols = ["average", F.desc("results"), "league_id", "player"]
    top_players = (
        averages.filter(F.col("results") >= min_results)
        .orderBy(*sort_cols)
        .limit(count)
    )
    league_names = leagues.join(
        F.broadcast(top_players.select("league_id")), "league_id", "semi"
    )
    return (
        top_players.withColumn(
            "place", F.row_number().over(Window.orderBy(*sort_cols)).cast("long")
        )
        .join(F.broadcast(league_names), "league_id", "left")
        .select("place", "league_id", "league_name", "player", "results", "average")
    )


def add_player_percentiles(averages: DataFrame, num_quantiles: int = 250) -> DataFrame:
    """Add ``better_than``, the approximate fraction of players across all leagues with a higher average.

    Players are bucketed by approximate quantiles instead of ranked exactly. The error is below ``1 / num_quantiles``.
    """
    averages = materialize(averages.select(*PLAYER, "average"))
    quantiles = averages.approxQuantile(
        "average",
        [(i + 0.5) / num_quantiles for i in range(num_quantiles)],
        0.1 / num_quantiles,
    )
    # Averages are never negative, so the edge at 0 only ensures that Bucketizer has enough splits for empty input.
    edges = [-np.inf, *sorted({0.0, *quantiles})]
    share_above = 1 - np.searchsorted(quantiles, edges, side="right") / num_quantiles
    bucketed = Bucketizer(
        splits=[*edges, np.inf], inputCol="average", outputCol="bucket"
    ).transform(averages)
    better_than = F.get(F.lit(share_above), F.col("bucket").cast("int"))
    return bucketed.select(*PLAYER, "average", better_than.alias("better_than"))
