"""Incremental standings over a results table, recomputed from the earliest week that a change can affect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.functions.periods import week_start
from tallyhall.operators.keyed import upsert_rows
from tallyhall.operators.missed_days import compute_weekly_scores_with_penalties
from tallyhall.operators.standings import (
    add_running_totals,
    compute_incremental_standings,
    rank_weeks,
)
from tallyhall.rules import DAYS_PER_WEEK, Rules
from tallyhall.schemas import LEAGUE, PLAYER, PLAYER_DAY
from tallyhall.scratch import materialize
from tallyhall.sources.layout import SINCE
from tallyhall.sources.tables import Table

MIN_LONG = -(2**63)


def update_standings(
    standings: Table, results: Table, updates_df: DataFrame, rules: Rules
) -> None:
    """Idempotently update the standings to reflect ``results`` (one score per played day) plus ``updates_df``.

    A result can close a pending day in the previous week, so running totals resume from the week before that. A new
    player is penalized for every earlier day and changes the ranks in every week, so their league is fully recomputed.
    The same applies to a league that is too new, or was inactive too long, to have standings for those two weeks.
    """
    if not results.exists:
        return standings.replace(
            add_running_totals(
                rank_weeks(compute_weekly_scores_with_penalties(updates_df, rules))
            )
        )
    baseline_week = week_start(F.min("puzzle"), rules) - 2 * DAYS_PER_WEEK
    baseline_weeks_df = updates_df.groupBy(*LEAGUE).agg(baseline_week.alias(SINCE))
    first_open_week = F.col(SINCE) + DAYS_PER_WEEK
    lookback_df = materialize(
        standings.read(baseline_weeks_df)
        .join(baseline_weeks_df, LEAGUE)
        .filter(F.col("week_start") <= first_open_week)
    )

    existing_players_df = lookback_df.groupBy(*PLAYER).count().filter("count = 2")
    full_refresh_df = updates_df.join(existing_players_df, PLAYER, "anti").select(
        *LEAGUE, F.lit(MIN_LONG).alias(SINCE)
    )
    start_weeks_df = full_refresh_df.unionByName(
        baseline_weeks_df.withColumn(SINCE, first_open_week)
    )
    scope_df = materialize(
        start_weeks_df.groupBy(*LEAGUE).agg(F.min(SINCE).alias(SINCE))
    )
    carryover_df = lookback_df.withColumn(
        SINCE, F.col("week_start") + DAYS_PER_WEEK
    ).join(scope_df, [*LEAGUE, SINCE])
    merged_results_df = upsert_rows(results.read(scope_df), updates_df, PLAYER_DAY)
    standings.replace_matching(
        scope_df, compute_incremental_standings(carryover_df, merged_results_df, rules)
    )
