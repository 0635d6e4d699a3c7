"""Player statistics from daily scores: weekly titles, rank changes, streaks, rolling form and head-to-head results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.functions.results import is_solved
from tallyhall.operators.standings import player_week_window, weekly_scores
from tallyhall.operators.windows import count_rivals, cumulative_frame, with_totals
from tallyhall.rules import DAYS_PER_WEEK, DEFAULT_RULES, Rules
from tallyhall.schemas import LEAGUE, LEAGUE_WEEK, PLAYER, PLAYER_DAY, PLAYER_WEEK


def count_weekly_titles(scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count each player's weeks played, outright wins and shared wins, excluding the league's unfinished latest week."""
    weekly = with_totals(
        weekly_scores(scores, rules), LEAGUE, latest_week=(F.max, "week_start")
    )
    finished_weeks = weekly.filter("week_start < latest_week").select(
        *PLAYER_WEEK, "score"
    )
    is_winner = F.col("ahead") == 0
    is_tied = F.col("level") > 0
    return (
        count_rivals(finished_weeks, LEAGUE_WEEK, "score")
        .groupBy(*PLAYER)
        .agg(
            F.count("*").alias("weeks_played"),
            F.count_if(is_winner & ~is_tied).alias("wins"),
            F.count_if(is_winner & is_tied).alias("shared_wins"),
            F.max(F.when(is_winner, F.col("week_start"))).alias("last_win_week"),
        )
    )


def compute_standings_movers(
    scores: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each player's weekly ``place`` by running score and the places ``climbed`` in a week. Ties share a place."""
    week_window = player_week_window()
    running_totals = weekly_scores(scores, rules).select(
        *PLAYER_WEEK,
        F.sum("score").over(cumulative_frame(week_window)).alias("running"),
    )
    played_last_week = (
        F.lag("week_start").over(week_window) == F.col("week_start") - DAYS_PER_WEEK
    )
    return (
        count_rivals(running_totals, LEAGUE_WEEK, "running")
        .selectExpr(
            *PLAYER_WEEK, "double(running) AS overall_score", "ahead + 1 AS place"
        )
        .withColumn(
            "previous_place", F.when(played_last_week, F.lag("place").over(week_window))
        )
        .withColumn("climbed", F.col("previous_place") - F.col("place"))
    )


def compute_solve_streaks(scores: DataFrame) -> DataFrame:
    """Compute each player's longest and current streak of solved puzzles.

    A streak is current if it reaches the league's highest puzzle, or the previous one while the highest is unplayed.
    """
    puzzle = F.col("puzzle")
    solved_puzzle = F.when(is_solved(F.col("score")), puzzle)
    cumulative_solved = F.count(solved_puzzle).over(
        cumulative_frame(Window.partitionBy(*PLAYER).orderBy("puzzle"))
    )
    # Gaps and islands: puzzle minus count is constant within a streak. Unsolved days share a null run of length 0.
    streaks = (
        scores.withColumn("run", solved_puzzle - cumulative_solved)
        .groupBy(*PLAYER, "run")
        .agg(
            F.count(solved_puzzle).alias("length"),
            F.min(solved_puzzle).alias("start"),
            F.max(puzzle).alias("last_row"),
            F.max(F.when(F.isnotnull("score"), puzzle)).alias("last_scored"),
        )
    )
    player_streaks = streaks.groupBy(*PLAYER).agg(
        F.max("length").alias("longest_streak"),
        F.min_by("start", F.struct(-F.col("length"), "start")).alias("longest_start"),
        F.max_by("length", "last_scored").alias("final_streak"),
        F.max("last_scored").alias("last_scored"),
        F.max("last_row").alias("last_row"),
    )
    is_current = F.col("last_scored") >= F.col("open_puzzle") - 1
    return with_totals(player_streaks, LEAGUE, open_puzzle=(F.max, "last_row")).select(
        *PLAYER,
        "longest_streak",
        "longest_start",
        F.when(is_current, F.col("final_streak")).otherwise(0).alias("current_streak"),
    )


def compute_rolling_form(scores: DataFrame, days: int = DAYS_PER_WEEK) -> DataFrame:
    """Compute the player's rolling average score over the last ``days`` puzzle numbers for every daily row."""
    rolling_window = (
        Window.partitionBy(*PLAYER)
        .orderBy("puzzle")
        .rangeBetween(1 - days, Window.currentRow)
    )
    return scores.select(
        *PLAYER_DAY,
        F.count("score").over(rolling_window).alias("scored_days"),
        F.avg("score").over(rolling_window).alias("form"),
    )


def compute_head_to_head(scores: DataFrame) -> DataFrame:
    """Count each player's daily wins, draws and losses against the rest of the league, without a pairwise self-join."""
    rival_counts = count_rivals(
        scores.filter("score IS NOT NULL"),
        ["league_id", "puzzle"],
        "score",
        stored=True,
    )
    outcome_columns = {"wins": "behind", "draws": "level", "losses": "ahead"}
    return (
        rival_counts.unionByName(
            scores.filter("score IS NULL"), allowMissingColumns=True
        )
        .groupBy(*PLAYER)
        .agg(
            *(
                F.coalesce(F.sum(column), F.lit(0)).alias(outcome)
                for outcome, column in outcome_columns.items()
            )
        )
        .withColumn(
            "win_share", F.expr("try_divide(wins + draws / 2, wins + draws + losses)")
        )
    )
