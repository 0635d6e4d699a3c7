"""Cross-league metrics: puzzle difficulty, participation and retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.functions.periods import floor_div
from tallyhall.functions.results import is_solved
from tallyhall.operators.standings import assign_weeks
from tallyhall.rules import DAYS_PER_WEEK, DEFAULT_RULES, Rules
from tallyhall.schemas import LEAGUE_WEEK, PLAYER, PLAYER_WEEK

# Each HyperLogLog sketch has 2^14 registers, for a standard error of about 0.8 percent.
SKETCH_BITS = 14


def compute_puzzle_difficulty(first_scores: DataFrame, puzzles: DataFrame) -> DataFrame:
    """Rank the calendar's puzzles from hardest to easiest, given one ``score`` per player and puzzle.

    The exact median is cheap because Spark keeps one counter per distinct score. The final unpartitioned window
    processes only one row per calendar day.
    """
    puzzle_stats = first_scores.groupBy("puzzle").agg(
        F.count("*").alias("results"),
        F.avg("score").alias("average"),
        F.median("score").alias("median"),
        F.avg((~is_solved(F.col("score"))).cast("int")).alias("fail_rate"),
    )
    difficulty_window = Window.orderBy(F.desc("average"), "puzzle")
    return puzzles.join(puzzle_stats, "puzzle").withColumn(
        "place", F.row_number().over(difficulty_window).cast("long")
    )


def compute_weekly_participation(
    scores: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count players and outcomes per league and week, plus weekly totals over all leagues with a null ``league_id``."""
    score = F.col("score")
    player_stats = (
        assign_weeks(scores, rules)
        .groupBy(*PLAYER_WEEK)
        .agg(
            F.count_if(is_solved(score)).alias("solved"),
            F.count_if(score == rules.penalty).alias("penalties"),
            F.count_if(score.isNull()).alias("pending"),
        )
    )
    return (
        player_stats.groupingSets([LEAGUE_WEEK, ["week_start"]], *LEAGUE_WEEK)
        .agg(
            F.count("*").alias("players"),
            F.count_if(F.col("solved") > 0).alias("active_players"),
            *(
                F.sum(column).alias(column)
                for column in ("solved", "penalties", "pending")
            ),
        )
        .withColumn("solve_rate", F.expr("try_divide(solved, solved + penalties)"))
    )


def retention(scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute cohort retention: the share of players with a first solve in ``cohort_week`` who solved ``weeks_later``."""
    active_weeks = (
        assign_weeks(scores.filter(is_solved(F.col("score"))), rules)
        .groupBy(*PLAYER)
        .agg(F.collect_set("week_start").alias("weeks"))
        .select(
            F.array_min("weeks").alias("cohort_week"),
            F.explode("weeks").alias("week_start"),
        )
    )
    weeks_later = floor_div(F.col("week_start") - F.col("cohort_week"), DAYS_PER_WEEK)
    cohort_window = Window.partitionBy("cohort_week").orderBy("weeks_later")
    return (
        active_weeks.groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("active_players"))
        .withColumn("cohort_size", F.first("active_players").over(cohort_window))
        .withColumn("retention", F.col("active_players") / F.col("cohort_size"))
    )


def active_players(submissions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Estimate the distinct players per week and over a rolling four-week window.

    One HyperLogLog sketch is built per week, so the final unpartitioned window only merges a few sketches.
    """
    weekly_sketches = (
        assign_weeks(submissions, rules)
        .groupBy("week_start")
        .agg(
            F.count("*").alias("results"),
            F.hll_sketch_agg(F.xxhash64(*PLAYER), SKETCH_BITS).alias("sketch"),
        )
    )
    four_week_window = Window.orderBy("week_start").rangeBetween(
        -3 * DAYS_PER_WEEK, Window.currentRow
    )
    return weekly_sketches.select(
        "week_start",
        "results",
        F.hll_sketch_estimate("sketch").alias("week_players"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(four_week_window)).alias(
            "four_week_players"
        ),
    )
