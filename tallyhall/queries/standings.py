"""Queries for weekly totals, ranks and standings."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.operators import standings, table_checks
from tallyhall.operators.validation import filter_valid, validate_corrections
from tallyhall.operators.windows import Transform, apply_per_league
from tallyhall.plans import compaction, publishing, tally, upkeep
from tallyhall.schemas import (
    PUZZLES,
    SCORE_CORRECTIONS,
    STORED_SCORES,
    STORED_STANDINGS,
)
from tallyhall.sources import scans
from tallyhall.sources.workspace import Workspace, get_input_table, read_input

# One example request for each filter type that ``scans.scan_standings`` supports.
STANDINGS_REQUESTS = {
    "within": {"lower": 1770, "upper": 1802, "puzzle": 1750},
    "from": {"lower": 1800},
    "until": {"upper": 1778},
    "puzzle": {"puzzle": 1790},
    "all": {},
}


def week_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks for which each league has scores."""
    return standings.compute_week_ranges(read_input(spark, data_dir, STORED_SCORES))


def write_weekly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each player's weekly totals, one overwritable partition per week, and read them back."""
    return publishing.write_weekly_scores(Workspace.one_off(spark, data_dir))


def weekly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly totals and ranks, assigning tied players their average rank."""
    scores = read_input(spark, data_dir, STORED_SCORES)
    return apply_per_league(
        scores, lambda df: standings.rank_weeks(standings.weekly_scores(df))
    )


def running_standings(
    spark: SparkSession, data_dir: str, order_by: str = "overall_rank"
) -> DataFrame:
    """Return the standings for every week, ranked within each week by the ``order_by`` column."""
    return _compute_standings(
        spark, data_dir, lambda df: standings.add_weekly_place(df, order_by)
    )


def current_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's standings for its latest week, ranked by cumulative score."""
    return _compute_standings(spark, data_dir, standings.current_standings)


def total_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's all-time total score and place."""
    return apply_per_league(
        read_input(spark, data_dir, STORED_SCORES), standings.total_scores
    )


def rebuild_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the standings table from the daily scores and return it."""
    return tally.rebuild_standings(Workspace.one_off(spark, data_dir))


def refresh_corrected_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings rows that the manual corrections would change."""
    corrections = validate_corrections(
        read_input(spark, data_dir, SCORE_CORRECTIONS),
        read_input(spark, data_dir, PUZZLES),
    )
    return standings.compute_corrected_standings(
        read_input(spark, data_dir, STORED_SCORES), filter_valid(corrections)
    )


def standings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the previous season's stored standings with the current season's computed standings."""
    previous_season = read_input(spark, data_dir, STORED_STANDINGS)
    return standings.union_season_standings(
        earlier=previous_season, current=_compute_standings(spark, data_dir)
    )


def scan_standings(
    spark: SparkSession, data_dir: str, requests: dict[str, dict] = STANDINGS_REQUESTS
) -> DataFrame:
    """Union the results of the named standings scans, labeled by request name."""
    standings_table = get_input_table(spark, data_dir, STORED_STANDINGS)
    scan_dfs = (
        scans.scan_standings(standings_table, **filters).select(
            F.lit(name).alias("request"), "*"
        )
        for name, filters in requests.items()
    )
    return reduce(DataFrame.unionByName, scan_dfs)


def latest_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's latest stored standings row, with their place by all-time score and by all-time rank."""
    return apply_per_league(
        read_input(spark, data_dir, STORED_STANDINGS), standings.all_time_places
    )


def recent_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's last eight stored standings rows."""
    return standings.get_recent_standings(read_input(spark, data_dir, STORED_STANDINGS))


def audit_stored_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored standings rows that are inconsistent with the table's own weekly scores and ranks."""
    return table_checks.audit_standings(read_input(spark, data_dir, STORED_STANDINGS))


def compact_league_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild standings, apply corrections, rebuild again, compact both tables and return per-week storage stats."""
    workspace = Workspace.one_off(spark, data_dir)
    for job in (
        tally.rebuild_standings,
        upkeep.apply_corrections,
        tally.rebuild_standings,
    ):
        job(workspace)
    return compaction.compact_league_tables(workspace)


def _compute_standings(
    spark: SparkSession, data_dir: str, then: Transform = lambda df: df
) -> DataFrame:
    return standings.compute_standings_at_scale(
        read_input(spark, data_dir, STORED_SCORES), then=then
    )
