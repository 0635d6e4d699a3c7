"""Queries for chat reports and chart data. Text reports are returned as one row per line."""

from pyspark.sql import DataFrame, SparkSession

from tallyhall.operators import reports
from tallyhall.operators.windows import apply_per_league
from tallyhall.plans import publishing
from tallyhall.schemas import STORED_STANDINGS
from tallyhall.sources.workspace import Workspace, read_input


def publish_league_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute standings from the daily scores and render each league's four text reports."""
    return publishing.publish_reports(Workspace.one_off(spark, data_dir))


def progress_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for the cumulative score and cumulative rank progress charts."""
    return reports.build_progress_series(read_input(spark, data_dir, STORED_STANDINGS))


def progress_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the captions for the progress charts."""
    return apply_per_league(
        read_input(spark, data_dir, STORED_STANDINGS), reports.progress_summary
    )


def medal_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each league's average-score leaderboard, with medals for the top three."""
    return publishing.publish_medal_boards(Workspace.one_off(spark, data_dir))


def weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each league's latest week as a fixed-width table of score and rank."""
    return _render_report(spark, data_dir, "weekly")


def overall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each league's latest week as a fixed-width table of cumulative score and cumulative rank."""
    return _render_report(spark, data_dir, "overall")


def _render_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    standings_df = read_input(spark, data_dir, STORED_STANDINGS)
    return apply_per_league(
        standings_df, lambda df: reports.render_league_reports(df, [name])
    ).drop("report")
