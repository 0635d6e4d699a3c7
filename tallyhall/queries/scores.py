"""Queries that read, validate and maintain the daily score table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.operators import missed_days, names, standings, table_checks
from tallyhall.operators.validation import filter_valid, check_entries
from tallyhall.operators.windows import number_rows
from tallyhall.plans import upkeep
from tallyhall.schemas import LIVE_SCORES, PUZZLES, SCORE_ENTRIES, STORED_SCORES
from tallyhall.sources import scans
from tallyhall.sources.workspace import Workspace, get_input_table, read_input

# One example request for each filter type that ``scans.scan_scores`` supports.
SCORE_REQUESTS = {
    "range": {"minimum": 1850, "maximum": 1862, "puzzle": 1820},
    "from": {"minimum": 1865},
    "until": {"maximum": 1820},
    "exact": {"puzzle": 1860},
    "all": {},
}


def normalize_score_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return manual score entries with their numeric score or reject reason."""
    return upkeep.normalize_entries(Workspace.one_off(spark, data_dir)).drop("token")


def player_puzzle_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every player and puzzle combination in the puzzle range of each league's manual entries."""
    return missed_days.build_player_puzzle_grid(_read_valid_entries(spark, data_dir))


def fill_missed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's manual entries, with a penalty score filled in for every missed day."""
    return missed_days.fill_missed_days(_read_valid_entries(spark, data_dir))


def merge_score_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert manual entries for missing and pending days and return the updated score table."""
    return upkeep.merge_entries(Workspace.one_off(spark, data_dir))


def merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per league, the manual entries that a merge would insert, update or skip as existing."""
    return upkeep.audit_entry_merge(Workspace.one_off(spark, data_dir))


def apply_score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply manual corrections and return the updated score table."""
    return upkeep.apply_corrections(Workspace.one_off(spark, data_dir))


def migrate_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the bot's live scores into the score table and return it with each row's origin."""
    return upkeep.migrate_live_scores(Workspace.one_off(spark, data_dir))


def settle_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missed days across each league's full history and return the inserted or updated rows."""
    return upkeep.settle_history(Workspace.one_off(spark, data_dir))


def scan_scores(
    spark: SparkSession, data_dir: str, requests: dict[str, dict] = SCORE_REQUESTS
) -> DataFrame:
    """Union the results of the named score scans, numbered per league and request in puzzle and player order."""
    scores = get_input_table(spark, data_dir, STORED_SCORES)
    scan_dfs = (
        scans.scan_scores(scores, **filters, ordered=False).select(
            F.lit(name).alias("request"), "*"
        )
        for name, filters in requests.items()
    )
    combined_df = reduce(DataFrame.unionByName, scan_dfs)
    return number_rows(
        combined_df,
        ["league_id", "request"],
        ["puzzle", "player"],
        "row_no",
        stored=True,
    )


def recent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's last ten daily score rows, as a sanity check after an import."""
    return standings.get_recent_scores(read_input(spark, data_dir, STORED_SCORES))


def import_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per league, the ranges of days not covered by any import."""
    return table_checks.find_coverage_gaps(read_input(spark, data_dir, STORED_SCORES))


def reconcile_score_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per league, the matches and mismatches between the bot's live scores and the daily score table."""
    live_scores = read_input(spark, data_dir, LIVE_SCORES)
    return table_checks.reconcile_scores(
        live_scores, read_input(spark, data_dir, STORED_SCORES)
    )


def match_player_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each player name to its canonical spelling within the league."""
    return names.match_spellings(read_input(spark, data_dir, STORED_SCORES))


def _read_valid_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid(
        check_entries(
            read_input(spark, data_dir, SCORE_ENTRIES),
            read_input(spark, data_dir, PUZZLES),
        )
    )
