"""Data quality checks for stored tables: coverage gaps, internal consistency and cross-table reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.functions.results import token_value
from tallyhall.operators.standings import player_week_window, rank_weeks
from tallyhall.operators.windows import cumulative_frame
from tallyhall.rules import DEFAULT_RULES, Rules
from tallyhall.schemas import PLAYER_DAY, PLAYER_WEEK


def find_coverage_gaps(scores: DataFrame) -> DataFrame:
    """Find puzzle ranges for which a league has no rows. ``left_pending`` counts null scores on the day before each gap."""
    days = scores.groupBy("league_id", "puzzle").agg(
        F.count_if(F.isnull("score")).alias("left_pending")
    )
    next_puzzle = F.lead("puzzle").over(
        Window.partitionBy("league_id").orderBy("puzzle")
    )
    return (
        days.withColumn("gap_end", next_puzzle - 1)
        .filter("gap_end > puzzle")
        .selectExpr(
            "league_id",
            "puzzle + 1 AS gap_start",
            "gap_end",
            "gap_end - puzzle AS gap_days",
            "left_pending",
        )
    )


def reconcile_scores(
    live_scores: DataFrame, scores: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile the bot's live scores with the daily score table, counting keys by match status for each league."""
    live = live_scores.select(
        *PLAYER_DAY,
        token_value(F.col("token"), rules).alias("value"),
        F.lit(True).alias("in_live"),
    )
    match_status = (
        F.when(F.isnull("in_stored"), "live_only")
        .when(F.isnull("in_live"), "stored_only")
        .when(F.isnull("score"), "pending")
        .when(F.col("value") == F.col("score"), "agreeing")
        .otherwise("differing")
    )
    statuses = ("agreeing", "differing", "pending", "live_only", "stored_only")
    return (
        live.join(scores.withColumn("in_stored", F.lit(True)), PLAYER_DAY, "full")
        .select("league_id", match_status.alias("verdict"))
        .groupBy("league_id")
        .agg(
            *(
                F.count_if(F.col("verdict") == status).alias(status)
                for status in statuses
            )
        )
    )


def audit_standings(standings: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return standings rows whose rank or running totals differ from those recomputed from the table's weekly values."""
    running_window = cumulative_frame(player_week_window())
    expected = rank_weeks(standings, "expected_week_rank").withColumns(
        {
            "expected_overall_score": F.sum("score")
            .over(running_window)
            .cast("double"),
            "expected_overall_rank": F.sum("week_rank").over(running_window),
        }
    )
    column_pairs = [
        (column, f"expected_{column}")
        for column in ("week_rank", "overall_score", "overall_rank")
    ]
    max_abs_error = F.greatest(
        *(F.abs(F.col(stored) - F.col(computed)) for stored, computed in column_pairs)
    )
    return expected.filter(max_abs_error > tolerance).select(
        *PLAYER_WEEK, *(column for pair in column_pairs for column in pair)
    )
