"""Elo-style ratings, updated weekly from a player's rank and the mean rating of their opponents.

Each week depends on the whole league's ratings from the previous week. Normal-sized leagues are therefore rated within
tasks, in batches with numpy. A league too large for a single task is rated with one Spark step per week instead.
"""

from functools import reduce
from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.operators.standings import rank_weeks, weekly_scores
from tallyhall.operators.windows import apply_per_league, rebatch_by_group
from tallyhall.rules import DEFAULT_RULES, Rules
from tallyhall.schemas import LEAGUE, PLAYER, PLAYER_WEEK
from tallyhall.scratch import materialize
from tallyhall.sizing import MAX_BROADCAST_ROWS

INITIAL_RATING = 1500.0
K_FACTOR = 32
# Rating difference that corresponds to odds of ten to one.
ELO_SCALE = 400

_SCHEMA = "league_id BIGINT, player STRING, week_start BIGINT, week_rank DOUBLE, rating DOUBLE"

Numbers = TypeVar("Numbers", np.ndarray, Column)


def compute_weekly_ratings(
    scores: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each player's ``week_rank`` and updated ``rating`` for every week in which they have a row."""
    return apply_per_league(
        weekly_scores(scores, rules),
        _rate_in_partitions,
        _rate_week_by_week,
        stored=False,
    )


def _select_week_ranks(weekly: DataFrame) -> DataFrame:
    return rank_weeks(weekly).select(*PLAYER_WEEK, "week_rank")


def _update_rating(
    old_rating: Numbers, week_rank: Numbers, num_players: Numbers, rating_sum: Numbers
) -> Numbers:
    """Return the rating after one week. ``num_players`` must be at least 2; ``rating_sum`` totals their old ratings."""
    opponent_mean = (rating_sum - old_rating) / (num_players - 1)
    expected_score = 1 / (1 + 10 ** ((opponent_mean - old_rating) / ELO_SCALE))
    return old_rating + K_FACTOR * (
        (num_players - week_rank) / (num_players - 1) - expected_score
    )


def _rate_in_partitions(weekly: DataFrame) -> DataFrame:
    by_league = (
        _select_week_ranks(weekly)
        .repartition("league_id")
        .sortWithinPartitions(*PLAYER)
    )
    return by_league.mapInPandas(
        lambda batches: map(_rate_leagues, rebatch_by_group(batches, LEAGUE)), _SCHEMA
    )


def _rate_leagues(rows: pd.DataFrame) -> pd.DataFrame:
    """Compute ratings for a batch of complete leagues. ``rows`` must be sorted by league and player."""
    is_new_league, is_new_name = (
        np.r_[False, rows[key].to_numpy()[1:] != rows[key].to_numpy()[:-1]]
        for key in PLAYER
    )
    league_idx = is_new_league.cumsum()
    player_idx = (is_new_league | is_new_name).cumsum()
    week_rank = rows["week_rank"].to_numpy()
    current_ratings = np.full(player_idx.max() + 1, INITIAL_RATING)
    ratings = np.empty(len(rows))
    for _, row_idx in sorted(rows.groupby("week_start").indices.items()):
        old_ratings = current_ratings[player_idx[row_idx]]
        leagues = league_idx[row_idx]
        num_players = np.bincount(leagues)[leagues]
        rating_sum = np.bincount(leagues, old_ratings)[leagues]
        new_ratings = _update_rating(
            old_ratings, week_rank[row_idx], np.maximum(num_players, 2), rating_sum
        )
        ratings[row_idx] = current_ratings[player_idx[row_idx]] = np.where(
            num_players > 1, new_ratings, old_ratings
        )
    return rows.assign(rating=ratings)


def _rate_week_by_week(weekly: DataFrame) -> DataFrame:
    """Compute ratings with one join and one write per week.

    Each iteration reads only that week's partition, and the write truncates the lineage.
    """
    ranked = materialize(_select_week_ranks(weekly), folder_per="week_start").select(
        *PLAYER_WEEK, "week_rank"
    )
    weeks, num_leagues = ranked.agg(
        F.sort_array(F.collect_set("week_start")), F.approx_count_distinct("league_id")
    ).first()
    old_rating = F.col("rating")
    week_rank = F.col("week_rank")
    num_players = F.col("players")
    is_active = week_rank.isNotNull()
    active_rating = F.when(is_active, old_rating)
    new_rating = F.when(
        is_active & (num_players > 1),
        _update_rating(old_rating, week_rank, num_players, F.col("rating_sum")),
    ).otherwise(old_rating)
    current_ratings = ranked.withColumn("rating", F.lit(INITIAL_RATING)).limit(0)
    weekly_ratings = [current_ratings]
    for week in weeks:
        week_df = ranked.where(F.col("week_start") == week)
        all_players = current_ratings.select(*PLAYER, old_rating).join(
            week_df, PLAYER, "full"
        )
        previous_ratings = materialize(all_players.fillna(INITIAL_RATING, "rating"))
        totals = previous_ratings.groupBy(*LEAGUE).agg(
            F.count(week_rank), F.sum(active_rating)
        )
        totals = totals.toDF(*LEAGUE, "players", "rating_sum")
        joined_df = previous_ratings.join(
            F.broadcast(totals) if num_leagues <= MAX_BROADCAST_ROWS else totals, LEAGUE
        )
        current_ratings = joined_df.select(*ranked.columns, new_rating.alias("rating"))
        weekly_ratings.append(current_ratings.where(is_active))
    return reduce(DataFrame.unionByName, weekly_ratings)
