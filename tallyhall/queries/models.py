"""Queries that fit models to player data."""

from pyspark.sql import DataFrame, SparkSession

from tallyhall.models import forecasts, ratings, renames, suspicion
from tallyhall.operators import names
from tallyhall.plans import publishing
from tallyhall.schemas import CHAT_LINES, PUZZLES, STORED_SCORES
from tallyhall.sources.workspace import Workspace, read_input


def skill_adjusted_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's average score, adjusted for the difficulty of the puzzles they submitted."""
    return publishing.publish_skills(Workspace.one_off(spark, data_dir))


def weekly_player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's rating after every week, relative to the strength of their league."""
    return ratings.compute_weekly_ratings(read_input(spark, data_dir, STORED_SCORES))


def predict_next_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted penalty probabilities and actual outcomes for each league's last seven closed days."""
    return forecasts.predict_penalties(read_input(spark, data_dir, STORED_SCORES))


def forecast_weekly_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual totals for each league's last completed week."""
    return forecasts.forecast_weeks(read_input(spark, data_dir, STORED_SCORES))


def cluster_player_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into four playing styles by score distribution."""
    return publishing.publish_styles(Workspace.one_off(spark, data_dir))


def detect_renamed_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of names in a league that likely belong to the same player, with evidence and a confidence score."""
    lines_df, scores_df, puzzles_df = (
        read_input(spark, data_dir, spec)
        for spec in (CHAT_LINES, STORED_SCORES, PUZZLES)
    )
    return renames.detect_renames(lines_df, scores_df, puzzles_df)


def unite_renamed_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily scores with each renamed player's history merged under their current name."""
    return names.merge_player_histories(
        read_input(spark, data_dir, STORED_SCORES),
        detect_renamed_players(spark, data_dir),
    )


def flag_suspicious_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag players whose results are implausibly good, with the supporting signals."""
    suspicion_scores_df = suspicion.compute_suspicion_scores(
        read_input(spark, data_dir, CHAT_LINES), read_input(spark, data_dir, PUZZLES)
    )
    return suspicion.flag_players(suspicion_scores_df)
