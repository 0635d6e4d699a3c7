"""The batch tally: import chat exports into the daily score table and compute standings from it.

Every write is atomic and idempotent, so a run interrupted at any point can be rerun safely.
``merge_counts`` is written before the scores it describes, with a fingerprint of the merged results in its metadata. A
rerun that finds the same results already merged leaves the counts unchanged.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall import schemas
from tallyhall.operators.chat import (
    assemble_messages,
    deduplicate_posts,
    extract_submissions,
    filter_relevant_lines,
)
from tallyhall.operators.chat_checks import rejected_lines
from tallyhall.operators.merging import filter_changed_rows, merge_counts
from tallyhall.operators.missed_days import (
    explode_score_cards,
    get_pending_days,
    build_score_cards,
)
from tallyhall.operators.standings import compute_standings_at_scale
from tallyhall.operators.validation import (
    filter_valid,
    validate_submissions,
    filter_rejected,
)
from tallyhall.plans.merge import prepare_merge, write_merge
from tallyhall.scratch import materialize, scratch_scope
from tallyhall.sizing import is_small
from tallyhall.sources.export_files import read_export_files
from tallyhall.sources.tables import Table, get_source_versions
from tallyhall.sources.workspace import Workspace


@dataclass(frozen=True)
class Import:
    """The tables read back after an import. ``counts`` holds the per-league merge outcome counts for these exports."""

    scores: DataFrame
    counts: DataFrame
    quarantined: DataFrame


@dataclass(frozen=True)
class Tally:
    """The result of an import and the standings computed from it."""

    imported: Import
    standings: DataFrame


def read_exports(workspace: Workspace, export_dir: str | None = None) -> DataFrame:
    """Read export lines from the text files in ``export_dir`` if given, or else from the ``chat_lines`` input table."""
    return (
        read_export_files(workspace.spark, export_dir)
        if export_dir
        else workspace.read(schemas.CHAT_LINES)
    )


def import_exports(workspace: Workspace, export_dir: str | None = None) -> Import:
    """Extract results from the exports, add penalties for missed days and merge both into the score table."""
    return _import_into(
        workspace.continued_table(schemas.STORED_SCORES), workspace, export_dir
    )


def rebuild_standings(workspace: Workspace) -> DataFrame:
    """Recompute all standings from the score table and upsert them. Rows from earlier seasons are preserved."""
    scores = workspace.continued_table(schemas.STORED_SCORES)
    return rebuild_standings_table(
        workspace.continued_table(schemas.STORED_STANDINGS), workspace, scores
    )


def rebuild_standings_table(
    standings: Table,
    workspace: Workspace,
    scores: Table,
    leagues: DataFrame | None = None,
) -> DataFrame:
    """Recompute the standings for ``leagues``, or for all leagues by default. Returns the full table.

    If the table exists, only changed rows are written, usually those of the latest weeks.
    """
    with scratch_scope(workspace.spark):
        recomputed = compute_standings_at_scale(scores.read(leagues), workspace.rules)
        changed = (
            recomputed.join(standings.read(leagues), recomputed.columns, "anti")
            if standings.exists
            else materialize(recomputed)
        )
        standings.upsert(changed, get_source_versions(scores), bulk=True)
    return standings.read()


def tally_exports(workspace: Workspace, export_dir: str | None = None) -> Tally:
    """Import the exports, then rebuild the standings."""
    import_result = import_exports(workspace, export_dir)
    return Tally(import_result, rebuild_standings(workspace))


def first_tally(workspace: Workspace, export_dir: str | None = None) -> Tally:
    """Tally only the exports, ignoring any score and standings tables among the inputs."""
    scores = workspace.table(schemas.STORED_SCORES)
    import_result = _import_into(scores, workspace, export_dir)
    return Tally(
        import_result,
        rebuild_standings_table(
            workspace.table(schemas.STORED_STANDINGS), workspace, scores
        ),
    )


def quarantine_rejected_lines(
    workspace: Workspace, export_dir: str | None = None
) -> DataFrame:
    """Quarantine lines that look like results but fail validation, so that organisers can correct them."""
    quarantine = workspace.table(schemas.QUARANTINED_LINES)
    lines = read_exports(workspace, export_dir)
    quarantine.upsert(
        rejected_lines(lines, workspace.read(schemas.PUZZLES), workspace.rules)
    )
    return quarantine.read()


def archive_chats(workspace: Workspace, export_dir: str | None = None) -> DataFrame:
    """Archive each league's messages chronologically, deduplicated across overlapping exports. Returns the archive.

    Messages without a timestamp cannot be ordered and are quarantined.
    """
    archive = workspace.table(schemas.CHAT_ARCHIVE)
    with scratch_scope(workspace.spark):
        messages = materialize(
            assemble_messages(read_exports(workspace, export_dir), workspace.rules)
        )
        undated = messages.filter("posted_at IS NULL").withColumn(
            "reject_reason", F.lit("no_posting_time")
        )
        workspace.table(schemas.QUARANTINED_MESSAGES).upsert(undated)
        archive.replace(deduplicate_posts(messages.filter("posted_at IS NOT NULL")))
    return archive.read()


def _import_into(scores: Table, workspace: Workspace, export_dir: str | None) -> Import:
    quarantine = workspace.table(schemas.QUARANTINED_RESULTS)
    counts = workspace.table(schemas.MERGE_COUNTS)
    with scratch_scope(workspace.spark):
        lines = read_exports(workspace, export_dir)
        if export_dir and not is_small(lines):
            # Materialize first: large input is counted to size its partitions, which would re-read every text file.
            lines = materialize(filter_relevant_lines(lines, workspace.rules))
        submissions = extract_submissions(lines, workspace.rules)
        validated = materialize(
            validate_submissions(submissions, workspace.read(schemas.PUZZLES))
        )
        quarantine.upsert(filter_rejected(validated))

        score_cards = materialize(
            build_score_cards(filter_valid(validated), workspace.rules)
        )
        outcomes = prepare_merge(
            scores, explode_score_cards(score_cards, workspace.rules), "export_id"
        )
        metadata = {"results": _fingerprint(filter_valid(validated))}
        if (
            not counts.has_notes(metadata)
            or not filter_changed_rows(outcomes).isEmpty()
        ):
            counts.replace(
                merge_counts(outcomes, get_pending_days(score_cards), "export_id"),
                metadata,
            )
        write_merge(workspace, scores, outcomes)
    return Import(scores.read(), counts.read(), quarantine.read())


def _fingerprint(rows: DataFrame) -> str:
    return str(rows.agg(F.bit_xor(F.xxhash64(*rows.columns))).first()[0])
