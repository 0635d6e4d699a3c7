"""Queries over the live feed. Streaming queries process all available input and return the job's final table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhall.operators import feed_stats, lead_changes, messages
from tallyhall.schemas import LIVE_MESSAGES
from tallyhall.sources.workspace import Workspace, read_input
from tallyhall.streaming import bot, feed_jobs, league_jobs
from tallyhall.streaming.runner import Feed

DRAIN = Feed(drain=True)


def parse_live_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored messages that mention the game and parse their sender and result."""
    deduplicated_df = messages.filter_game_messages(
        read_input(spark, data_dir, LIVE_MESSAGES).drop("received_at")
    ).distinct()
    return messages.parse_messages(deduplicated_df).select(
        "seq", "league_id", "player", "body", "puzzle", "token"
    )


def live_lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every lead change on the leaderboard that the bot shows after each result."""
    return lead_changes.compute_lead_changes(read_input(spark, data_dir, LIVE_MESSAGES))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate message delivery latency to the bot for each day."""
    return feed_stats.compute_arrival_delays(read_input(spark, data_dir, LIVE_MESSAGES))


def live_score_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed and return the bot's score table."""
    return bot.start_score_capture(Workspace.one_off(spark, data_dir), DRAIN).finish()


def live_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed and return the bot's average-score leaderboards."""
    return (
        bot.start_leaderboard(Workspace.one_off(spark, data_dir), DRAIN)
        .finish()
        .drop("results")
    )


def legacy_live_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average-score leaderboards under the bot's legacy rules, which accept only plain puzzle numbers."""
    return (
        bot.start_legacy_leaderboard(Workspace.one_off(spark, data_dir), DRAIN)
        .finish()
        .drop("line")
    )


def stream_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the append-only log of all results in the feed."""
    return feed_jobs.start_submission_log(
        Workspace.one_off(spark, data_dir), DRAIN
    ).finish()


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages that mention the game, keeping the first arrival of each."""
    return feed_jobs.start_message_dedup(
        Workspace.one_off(spark, data_dir), DRAIN
    ).finish()


def stream_recent_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages that mention the game, using streaming state that expires after two weeks."""
    deduplicated_df = feed_jobs.start_recent_dedup(
        Workspace.one_off(spark, data_dir), DRAIN
    ).finish()
    return deduplicated_df.select("league_id", "raw_header", "body")


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, results and results with an unknown sender, per league and hour."""
    return feed_jobs.start_hourly_activity(
        Workspace.one_off(spark, data_dir), DRAIN
    ).finish()


def stream_result_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each league's results into bursts, so that one leaderboard can be posted per burst."""
    return feed_jobs.start_result_bursts(
        Workspace.one_off(spark, data_dir), DRAIN
    ).finish()


def stream_export_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the exports as a stream and return the daily scores, each with its source export."""
    return league_jobs.start_export_import(
        Workspace.one_off(spark, data_dir), DRAIN
    ).finish()


def stream_score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stream of manual corrections and return each player's all-time total."""
    return league_jobs.start_score_corrections(
        Workspace.one_off(spark, data_dir), DRAIN
    ).finish()


def stream_weekly_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly standings with missed-day penalties from the feed instead of from exports."""
    return league_jobs.start_weekly_standings(
        Workspace.one_off(spark, data_dir), DRAIN
    ).finish()


def stream_pending_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recently active players who have not yet posted a result for their league's latest puzzle."""
    return league_jobs.start_pending_players(
        Workspace.one_off(spark, data_dir), DRAIN
    ).finish()
