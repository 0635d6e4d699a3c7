"""Compute weekly totals, ranks and running standings from daily scores (``league_id, player, puzzle, score``).

Lower is better throughout. Per-player windows are bounded by the number of calendar weeks; league-wide windows use
the helpers in ``windows``.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyhall.functions.periods import week_end, week_start
from tallyhall.operators.keyed import filter_by_keys
from tallyhall.operators.merging import apply_corrections
from tallyhall.operators.missed_days import compute_weekly_scores_with_penalties
from tallyhall.operators.windows import (
    Transform,
    count_rivals,
    get_last_rows,
    number_rows,
    apply_per_league,
    cumulative_frame,
    with_totals,
)
from tallyhall.rules import DEFAULT_RULES, Rules
from tallyhall.schemas import LEAGUE, LEAGUE_WEEK, PLAYER, PLAYER_WEEK, STORED_STANDINGS
from tallyhall.sizing import estimate_partitions

METRIC_COLUMNS = ["score", "week_rank", "overall_rank", "overall_score"]


def player_week_window() -> WindowSpec:
    """Return a window partitioned by player and ordered by week."""
    return Window.partitionBy(*PLAYER).orderBy("week_start")


def assign_weeks(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``week_start`` and ``week_end``, the Sunday and Saturday puzzle numbers of the week containing ``puzzle``.

    Raises:
        TypeError: If ``puzzle`` is not of an integer type.
    """
    puzzle_type = rows.schema["puzzle"].dataType
    if not isinstance(puzzle_type, IntegralType):
        raise TypeError(
            f"puzzle must be an integer column, not {puzzle_type.simpleString()}"
        )
    start = week_start(F.col("puzzle"), rules)
    return rows.withColumns({"week_start": start, "week_end": week_end(start)})


def compute_week_ranges(scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the weeks in which each league has rows, with the distinct puzzle count as ``puzzles_seen``."""
    weekday_bit = F.expr("shiftleft(1, int(puzzle - week_start))")
    return (
        assign_weeks(scores, rules)
        .groupBy(*LEAGUE_WEEK, "week_end")
        .agg(F.bit_count(F.bit_or(weekday_bit)).cast("long").alias("puzzles_seen"))
    )


def weekly_scores(scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sum each player's ``score`` per week. Pending days count as 0, and unfinished weeks are included."""
    return (
        assign_weeks(scores, rules)
        .groupBy(*PLAYER_WEEK)
        .agg(F.coalesce(F.sum("score"), F.lit(0)).alias("score"))
        .select(*PLAYER_WEEK, week_end(F.col("week_start")).alias("week_end"), "score")
    )


def rank_weeks(weekly: DataFrame, output_column: str = "week_rank") -> DataFrame:
    """Rank rows by ``score`` within each league and week. Ties get the average rank: 10, 10, 11 give 1.5, 1.5, 3."""
    average_rank = F.col("ahead") + 1 + F.col("level") / 2
    return count_rivals(weekly, LEAGUE_WEEK, "score").select(
        *weekly.columns, average_rank.alias(output_column)
    )


def add_running_totals(ranked: DataFrame) -> DataFrame:
    """Add ``overall_rank`` and ``overall_score``, the cumulative sums of each player's weekly ranks and scores."""
    running_window = cumulative_frame(player_week_window())
    return ranked.withColumns(
        {
            "overall_rank": F.sum("week_rank").over(running_window),
            "overall_score": F.sum("score").over(running_window).cast("double"),
        }
    )


def compute_standings(
    scores: DataFrame, rules: Rules = DEFAULT_RULES, num_partitions: int | None = None
) -> DataFrame:
    """Compute standings for all weeks, with one row per league, player and week in which the player has a daily row.

    If ``num_partitions`` is set, rows are repartitioned by player before the weekly and running sums.
    """

    def repartition_by_player(rows: DataFrame) -> DataFrame:
        return rows.repartition(num_partitions, *PLAYER) if num_partitions else rows

    return add_running_totals(
        repartition_by_player(
            rank_weeks(weekly_scores(repartition_by_player(scores), rules))
        )
    )


def compute_standings_at_scale(
    scores: DataFrame, rules: Rules = DEFAULT_RULES, then: Transform = lambda rows: rows
) -> DataFrame:
    """Run ``compute_standings`` on a stored table of any size and apply ``then``, which must treat leagues independently.

    The partition count scales with the input to keep task size bounded. Regular-sized leagues are partitioned by
    league, which needs only one shuffle.
    """

    def process_regular_leagues(rows: DataFrame) -> DataFrame:
        num_partitions = estimate_partitions(rows)
        return then(
            compute_standings(
                rows.repartition(num_partitions, *LEAGUE) if num_partitions else rows,
                rules,
            )
        )

    return apply_per_league(
        scores,
        process_regular_leagues,
        lambda rows: then(compute_standings(rows, rules, estimate_partitions(rows))),
    )


def add_weekly_place(standings: DataFrame, order_by: str = "overall_rank") -> DataFrame:
    """Add ``place``, the position by ``order_by`` within each league and week, breaking ties by player name."""
    return number_rows(standings, LEAGUE_WEEK, [order_by, "player"], "place")


def get_latest_per_player(standings: DataFrame) -> DataFrame:
    """Return each player's latest standings row, even if their league has later weeks."""
    latest_values = (
        F.max_by(column, "week_start").alias(column)
        for column in ("week_end", *METRIC_COLUMNS)
    )
    return standings.groupBy(*PLAYER).agg(
        F.max("week_start").alias("week_start"), *latest_values
    )


def all_time_places(standings: DataFrame) -> DataFrame:
    """Return each player's latest row with its totals as ``at_score`` and ``at_rank``, and their place by each total."""
    latest = get_latest_per_player(standings).selectExpr(
        *PLAYER_WEEK,
        "week_end",
        "score",
        "week_rank",
        "overall_score AS at_score",
        "overall_rank AS at_rank",
    )
    ranked_by_score = number_rows(latest, LEAGUE, ["at_score", "player"], "score_place")
    return number_rows(ranked_by_score, LEAGUE, ["at_rank", "player"], "rank_place")


def current_standings(
    standings: DataFrame, order_by: str = "overall_score"
) -> DataFrame:
    """Return the rows of each league's latest week, with their ``place`` by the ``order_by`` column."""
    latest = with_totals(
        get_latest_per_player(standings), LEAGUE, latest_week=(F.max, "week_start")
    )
    return add_weekly_place(
        latest.filter("week_start = latest_week").drop("latest_week"), order_by
    )


def player_totals(scores: DataFrame) -> DataFrame:
    """Return each player's all-time ``total_score``, or 0 if all their days are pending."""
    return scores.groupBy(*PLAYER).agg(
        F.coalesce(F.sum("score"), F.lit(0)).alias("total_score")
    )


def total_scores(scores: DataFrame) -> DataFrame:
    """Return all-time totals with each player's ``place`` in their league."""
    return number_rows(
        player_totals(scores), LEAGUE, ["total_score", "player"], "place"
    )


def get_recent_scores(scores: DataFrame, count: int = 10) -> DataFrame:
    """Return each league's last ``count`` daily rows by puzzle and player."""
    return get_last_rows(scores, LEAGUE, ["puzzle", "player"], count)


def get_recent_standings(standings: DataFrame, count: int = 8) -> DataFrame:
    """Return each league's last ``count`` standings rows by week, running score and player."""
    return get_last_rows(
        standings, LEAGUE, ["week_start", "overall_score", "player"], count
    )


def union_season_standings(**seasons: DataFrame) -> DataFrame:
    """Union several standings tables, labeling each row with its ``season`` name."""
    season_dfs = (
        rows.select(F.lit(name).alias("season"), *STORED_STANDINGS.columns)
        for name, rows in seasons.items()
    )
    return reduce(DataFrame.unionByName, season_dfs)


def compute_corrected_standings(
    scores: DataFrame, corrections: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the standings rows that valid ``corrections`` add or change, with ``old_score`` and ``old_week_rank``.

    One correction can affect other players in the league and all later weeks, so corrected leagues are recomputed in
    full. Other leagues are skipped.
    """
    affected_scores = filter_by_keys(scores, corrections.select("league_id"))
    old_standings = compute_standings(affected_scores, rules).select(
        *PLAYER_WEEK, F.struct(*METRIC_COLUMNS).alias("old")
    )
    new_standings = compute_standings(
        apply_corrections(affected_scores, corrections), rules
    )
    return (
        # Use a sort-merge join: both sides are the same size, so neither is worth broadcasting.
        new_standings.join(old_standings.hint("merge"), PLAYER_WEEK, "left")
        .filter(~F.struct(*METRIC_COLUMNS).eqNullSafe(F.col("old")))
        .selectExpr(
            *STORED_STANDINGS.columns,
            "old.score AS old_score",
            "old.week_rank AS old_week_rank",
        )
    )


def compute_incremental_standings(
    snapshot: DataFrame, results: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute standings incrementally, including missed-day penalties, given one score per played day.

    ``snapshot`` holds all standings rows of one finished week for some leagues. For those leagues, ``results`` holds
    only later days, and only later weeks are returned. Other leagues are computed from their first result.
    """
    # A placeholder day includes each snapshot player in the league's span. Its week then seeds the running totals.
    placeholders = snapshot.selectExpr(*PLAYER, "week_end AS puzzle", "score")
    ranked = rank_weeks(
        compute_weekly_scores_with_penalties(
            results.select(*placeholders.columns).union(placeholders), rules
        )
    )
    prior_totals = snapshot.selectExpr(
        *PLAYER_WEEK,
        "bigint(overall_score) AS score_so_far",
        "overall_rank AS rank_so_far",
    )
    seeded_metrics = {
        "score": F.coalesce("score_so_far", "score"),
        "week_rank": F.coalesce("rank_so_far", "week_rank"),
    }
    standings = add_running_totals(
        ranked.join(prior_totals, PLAYER_WEEK, "left").withColumns(seeded_metrics)
    )
    return standings.filter("rank_so_far IS NULL").select(*STORED_STANDINGS.columns)
