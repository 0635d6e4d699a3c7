"""Queries over the chat exports."""

from pyspark.sql import DataFrame, SparkSession

from tallyhall.operators import chat, chat_checks, links, missed_days, participation
from tallyhall.operators.validation import filter_known_puzzles
from tallyhall.plans import tally
from tallyhall.schemas import CHAT_LINES, PUZZLES, STORED_SCORES
from tallyhall.sources.workspace import Workspace, read_input


def tally_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the exports, recompute every league and return the standings table."""
    return tally.tally_exports(Workspace.one_off(spark, data_dir)).standings


def import_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the exports into missing or pending days and return the daily score table."""
    return tally.import_exports(Workspace.one_off(spark, data_dir)).scores


def first_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standings from the exports alone, without any stored data."""
    return tally.first_tally(Workspace.one_off(spark, data_dir)).standings


def attribute_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every export line with the sender of its message."""
    return chat.attribute_senders(read_input(spark, data_dir, CHAT_LINES))


def extract_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every posted result with its player, puzzle and token."""
    return chat.extract_submissions(read_input(spark, data_dir, CHAT_LINES))


def assemble_chat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group export lines into complete messages with a sender and timestamp."""
    return chat.assemble_messages(read_input(spark, data_dir, CHAT_LINES))


def consolidate_chat_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each league's chronological chat archive, deduplicating messages across overlapping exports."""
    return tally.archive_chats(Workspace.one_off(spark, data_dir))


def export_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-export parsing metrics and the number of missing days an import would fill."""
    return chat_checks.compute_export_quality(
        read_input(spark, data_dir, CHAT_LINES), read_input(spark, data_dir, PUZZLES)
    )


def rejected_result_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that resemble a result but fail validation, with the rejection reason."""
    return tally.quarantine_rejected_lines(Workspace.one_off(spark, data_dir))


def conflicting_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players who posted different results for the same puzzle."""
    return chat_checks.find_conflicting_submissions(
        extract_submissions(spark, data_dir)
    )


def tile_grid_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find results that do not match the tile grid pasted below them."""
    return chat_checks.find_tile_mismatches(read_input(spark, data_dir, CHAT_LINES))


def blocked_late_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find solved results blocked by a stored penalty, as candidates for manual correction."""
    return chat_checks.find_blocked_results(
        extract_submissions(spark, data_dir), read_input(spark, data_dir, STORED_SCORES)
    )


def penalty_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's penalties by cause: failures, and days missed before, between and after their results."""
    return missed_days.compute_penalty_breakdown(
        chat.get_first_submissions(_read_known_submissions(spark, data_dir))
    )


def puzzle_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank puzzles from hardest to easiest across all leagues."""
    first_submissions_df = chat.get_first_submissions(
        _read_known_submissions(spark, data_dir)
    )
    return participation.compute_puzzle_difficulty(
        first_submissions_df, read_input(spark, data_dir, PUZZLES)
    )


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and rolling four-week active player counts across all leagues."""
    return participation.active_players(_read_known_submissions(spark, data_dir))


def linked_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group leagues that share members, inferred from the same result being posted in several chats at once."""
    return links.find_linked_leagues(read_input(spark, data_dir, CHAT_LINES))


def _read_known_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_known_puzzles(
        extract_submissions(spark, data_dir), read_input(spark, data_dir, PUZZLES)
    )
