"""Queries for player averages and records, and for participation across all leagues."""

from pyspark.sql import DataFrame, SparkSession

from tallyhall.operators import averages, participation, records
from tallyhall.schemas import LEAGUES, LIVE_SCORES, STORED_SCORES
from tallyhall.sources.workspace import read_input


def average_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each league's players by their average score over the puzzles they submitted."""
    return averages.build_average_leaderboard(read_input(spark, data_dir, LIVE_SCORES))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's solves by number of guesses (one to six), along with their failures."""
    return averages.compute_guess_distribution(read_input(spark, data_dir, LIVE_SCORES))


def global_top_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 players by average score across all leagues."""
    averages_df = averages.compute_player_averages(
        read_input(spark, data_dir, LIVE_SCORES)
    )
    return averages.get_top_players(averages_df, read_input(spark, data_dir, LEAGUES))


def approx_player_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's percentile rank: the fraction of all players with a worse average score."""
    return averages.add_player_percentiles(
        averages.compute_player_averages(read_input(spark, data_dir, LIVE_SCORES))
    )


def weekly_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's outright and shared wins over completed weeks."""
    return records.count_weekly_titles(read_input(spark, data_dir, STORED_SCORES))


def standings_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's week-over-week change in rank."""
    return records.compute_standings_movers(read_input(spark, data_dir, STORED_SCORES))


def solve_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's longest and current streak of solved puzzles."""
    return records.compute_solve_streaks(read_input(spark, data_dir, STORED_SCORES))


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's seven-day rolling average score for every day."""
    return records.compute_rolling_form(read_input(spark, data_dir, STORED_SCORES))


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's daily wins, draws and losses against the other players in their league."""
    return records.compute_head_to_head(read_input(spark, data_dir, STORED_SCORES))


def weekly_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly participation metrics, per league and across all leagues."""
    return participation.compute_weekly_participation(
        read_input(spark, data_dir, STORED_SCORES)
    )


def player_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention, grouping players by their first active week."""
    return participation.retention(read_input(spark, data_dir, STORED_SCORES))
