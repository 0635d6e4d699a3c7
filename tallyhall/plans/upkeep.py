"""Jobs that merge manual entries, corrections and the bot's scores into the daily score table.

Rows that fail validation are written to a quarantine table. All jobs are safe to rerun after an interruption.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall import schemas
from tallyhall.operators.merging import (
    last_writes,
    filter_changed_rows,
    merge_counts,
    compute_merge_outcomes,
)
from tallyhall.operators.missed_days import compute_missed_day_changes
from tallyhall.operators.validation import (
    filter_valid,
    validate_corrections,
    check_entries,
    validate_live_scores,
    filter_rejected,
)
from tallyhall.plans.merge import prepare_merge, write_merge
from tallyhall.plans.totals import PlayerTotals
from tallyhall.scratch import materialize, scratch_scope
from tallyhall.sizing import COMPRESSION_MARGIN, broadcast_if_small, is_small, spread
from tallyhall.sources.workspace import Workspace


def normalize_entries(workspace: Workspace) -> DataFrame:
    """Validate manual entries and quarantine invalid ones. Return all entries with ``score`` and ``reject_reason``."""
    validated_df = _load_validated_entries(workspace)
    workspace.table(schemas.QUARANTINED_ENTRIES).upsert(filter_rejected(validated_df))
    return validated_df


def merge_entries(workspace: Workspace) -> DataFrame:
    """Merge manual entries into missing or pending days and return the score table."""
    scores_table = workspace.continued_table(schemas.STORED_SCORES)
    with scratch_scope(workspace.spark):
        write_merge(
            workspace,
            scores_table,
            prepare_merge(
                scores_table, filter_valid(normalize_entries(workspace)), "seq"
            ),
        )
    return scores_table.read()


def audit_entry_merge(workspace: Workspace) -> DataFrame:
    """Dry-run ``merge_entries`` and return the inserted, updated and existing row counts per league."""
    entries_df = filter_valid(_load_validated_entries(workspace))
    stored_df = workspace.continued_table(schemas.STORED_SCORES).read(
        matching=entries_df.select(*schemas.PLAYER_DAY)
    )
    return merge_counts(
        materialize(compute_merge_outcomes(materialize(stored_df), entries_df, "seq")),
        entries_df,
        "seq",
    )


def apply_corrections(workspace: Workspace) -> DataFrame:
    """Upsert manual corrections into the score table (last write wins) and return the table."""
    validated_df = validate_corrections(
        workspace.read(schemas.SCORE_CORRECTIONS),
        workspace.read(schemas.PUZZLES),
        workspace.rules,
    )
    workspace.table(schemas.QUARANTINED_CORRECTIONS).upsert(
        filter_rejected(validated_df).distinct()
    )
    scores_table = workspace.continued_table(schemas.STORED_SCORES)
    with PlayerTotals(workspace, scores_table).following(filter_valid(validated_df)):
        scores_table.upsert(last_writes(filter_valid(validated_df)))
    return scores_table.read()


def migrate_live_scores(workspace: Workspace) -> DataFrame:
    """Merge the bot's live scores into missing or pending days.

    Return the merged table with an ``origin`` column: ``live`` for rows migrated by this run, otherwise ``stored``.
    """
    live_scores_df = workspace.continued_table(schemas.LIVE_SCORES).read()
    validated_df = validate_live_scores(
        live_scores_df, workspace.read(schemas.PUZZLES), workspace.rules
    )
    workspace.table(schemas.QUARANTINED_LIVE_SCORES).upsert(
        filter_rejected(validated_df)
    )
    scores_table = workspace.continued_table(schemas.STORED_SCORES)
    outcomes_df = prepare_merge(scores_table, filter_valid(validated_df), "saved_on")
    write_merge(workspace, scores_table, outcomes_df)
    migrated_df = filter_changed_rows(outcomes_df).select(
        *schemas.PLAYER_DAY, F.lit("live").alias("origin")
    )
    merged_df = scores_table.read()
    if not is_small(migrated_df, COMPRESSION_MARGIN):
        merged_df = spread(merged_df, *schemas.PLAYER_DAY)
    return merged_df.join(
        broadcast_if_small(migrated_df), schemas.PLAYER_DAY, "left"
    ).fillna("stored", "origin")


def settle_history(workspace: Workspace) -> DataFrame:
    """Backfill gaps and stale pending days left in the score table by separate imports. Return the changed rows."""
    scores_table = workspace.continued_table(schemas.STORED_SCORES)
    changes_df = materialize(
        compute_missed_day_changes(
            scores_table.read(), workspace.read(schemas.PUZZLES), workspace.rules
        )
    )
    with PlayerTotals(workspace, scores_table).following(changes_df):
        scores_table.upsert(changes_df)
    return changes_df


def _load_validated_entries(workspace: Workspace) -> DataFrame:
    entries_df = workspace.read(schemas.SCORE_ENTRIES)
    puzzles_df = workspace.read(schemas.PUZZLES)
    return materialize(check_entries(entries_df, puzzles_df, workspace.rules))
