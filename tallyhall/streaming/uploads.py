"""Streaming tally for multipart export uploads.

Importing a partial export would penalize players for the missing days, and stored penalties are never reversed. The
uploader therefore sends an end marker for each export, with its line count and the league's previous export. Parts and
markers may arrive out of order or be duplicated. An export changes no scores until it is complete and next in order.
Until then its lines are held, reduced to senders and results, and the ``uploads`` table records what it is waiting for.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall import schemas
from tallyhall.operators.chat import parse_lines, extract_parsed_submissions
from tallyhall.operators.keyed import build_position_bitmaps
from tallyhall.operators.merging import merge_scores
from tallyhall.operators.missed_days import explode_score_cards, build_score_cards
from tallyhall.operators.uploads import (
    IMPORTED,
    ExportSelection,
    select_exports,
    deduplicate_lines,
    compute_import_outcomes,
    import_log,
    filter_selected_lines,
    compute_upload_progress,
)
from tallyhall.operators.validation import (
    filter_valid,
    validate_submissions,
    filter_rejected,
)
from tallyhall.plans.tally import rebuild_standings_table
from tallyhall.plans.totals import PlayerTotals
from tallyhall.schemas import EXPORT, EXPORT_LINE, LEAGUE
from tallyhall.scratch import materialize
from tallyhall.sizing import COMPRESSION_MARGIN, get_input_bytes, is_small
from tallyhall.sources.commits import CommitMetadata
from tallyhall.sources.layout import MAX_PUSHED_VALUES, SINCE
from tallyhall.sources.side_by_side import write_concurrently
from tallyhall.sources.tables import get_source_versions
from tallyhall.sources.workspace import Workspace
from tallyhall.streaming.runner import MicroBatch, Feed, RunningJob, start_job

# Changes above this fraction of the score table are merged on write. Otherwise every reader would shuffle both.
BULK_THRESHOLD_RATIO = 0.25
# Only header and result lines affect an import.
HAS_SENDER_OR_PUZZLE = "sender IS NOT NULL OR puzzle IS NOT NULL"


def start_upload_tally(workspace: Workspace, feed: Feed = Feed()) -> RunningJob:
    """Import completed exports in order within each league, update the standings and log every import."""
    processor = _UploadProcessor(workspace)
    lines_df = parse_lines(feed.open(workspace, schemas.CHAT_LINES), workspace.rules)
    markers_df = replace(feed, folder=feed.marks).open(workspace, schemas.END_MARKS)
    stream_df = lines_df.unionByName(markers_df, allowMissingColumns=True)
    tables = [
        processor.held,
        processor.uploads,
        processor.quarantine,
        processor.scores,
        processor.standings,
        processor.log,
    ]
    return replace(
        start_job(stream_df, workspace, "upload_tally", feed, processor.take, tables),
        settle=processor.settle,
    )


class _UploadProcessor:
    """Applies each micro-batch to the upload job's tables."""

    def __init__(self, workspace: Workspace) -> None:
        self.workspace = workspace
        self.held = workspace.table(schemas.HELD_LINES)
        self.uploads = workspace.table(schemas.UPLOADS)
        self.quarantine = workspace.table(schemas.QUARANTINED_RESULTS)
        self.log = workspace.table(schemas.IMPORT_LOG)
        self.scores = workspace.continued_table(schemas.STORED_SCORES)
        self.standings = workspace.continued_table(schemas.STORED_STANDINGS)

    def take(self, batch: MicroBatch) -> None:
        """Update upload progress from a batch of lines and end markers, and import the exports that are ready."""
        batch_df = materialize(batch.rows, self.workspace.spark)
        new_lines_df = batch_df.filter("line_no IS NOT NULL").select(
            *self.held.spec.columns
        )
        markers_df = batch_df.filter("line_no IS NULL").select(
            *schemas.END_MARKS.columns
        )
        # A single pass over the new lines yields their leagues, their positions and the row counts to import or hold.
        bitmaps_df = materialize(
            build_position_bitmaps(
                new_lines_df, EXPORT, "line_no", counted=HAS_SENDER_OR_PUZZLE
            )
        )
        line_counts_df = bitmaps_df.select(
            *LEAGUE, F.bit_count("bits").alias("lines")
        ).union(markers_df.select(*LEAGUE, F.lit(0)))
        leagues_df = materialize(
            line_counts_df.groupBy(*LEAGUE).agg(F.sum("lines").alias("lines"))
        )
        league_count, new_line_count = leagues_df.agg(
            F.count("*"), F.coalesce(F.sum("lines"), F.lit(0))
        ).first()
        # With too many leagues for predicate pushdown, filtering by league would only add a shuffle of all lines.
        scope_df = (
            leagues_df.select(*LEAGUE) if league_count <= MAX_PUSHED_VALUES else None
        )
        held_df = self.held.read(scope_df)
        # Held lines were counted on arrival. Recount them only if there are new lines, which may duplicate them.
        recount_df = held_df if new_line_count else held_df.limit(0)
        progress_df = materialize(
            compute_upload_progress(
                self.uploads.read(scope_df),
                markers_df,
                recount_df,
                bitmaps_df,
                HAS_SENDER_OR_PUZZLE,
            )
        )

        was_pending = ~F.col("old_status").eqNullSafe(IMPORTED)
        is_imported = F.col("status") == IMPORTED
        ready, imported, pending = select_exports(
            progress_df, was_pending & is_imported, is_imported, ~is_imported
        )
        all_uploads_imported = scope_df is None and not pending.taken
        # The lines to hold are both new and part of a pending export, so either count is an upper bound.
        to_hold_df = deduplicate_lines(
            filter_selected_lines(new_lines_df, pending),
            min(new_line_count, pending.received),
        )
        # This order ensures that a replay after an interrupted import finds the same exports ready, with all lines.
        write_concurrently(
            self.workspace.spark,
            lambda: self._import(
                ready,
                filter_selected_lines(held_df.union(new_lines_df), ready),
                batch.stamp,
            ),
            lambda: self.uploads.upsert(progress_df.filter(was_pending)),
            lambda: self._hold(
                to_hold_df,
                filter_selected_lines(held_df, imported),
                all_uploads_imported,
            ),
        )

    def settle(self) -> None:
        """Rebuild all standings if they are stale relative to the score table."""
        if not self.standings.has_notes(get_source_versions(self.scores)):
            rebuild_standings_table(self.standings, self.workspace, self.scores)

    def _hold(
        self, to_hold_df: DataFrame, released_df: DataFrame, release_all: bool
    ) -> None:
        if release_all:
            # Overwrite the table to avoid reading the held lines and deleting them row by row.
            return self.held.replace(to_hold_df)
        released_df = released_df.select(*EXPORT_LINE, F.lit(True).alias("released"))
        self.held.upsert(
            to_hold_df.unionByName(released_df, allowMissingColumns=True),
            delete_if="released",
        )

    def _import(
        self,
        ready: ExportSelection,
        lines_df: DataFrame,
        batch_metadata: CommitMetadata,
    ) -> None:
        if not ready.taken:
            return
        standings_were_current = self.standings.has_notes(
            get_source_versions(self.scores)
        )
        scores_overwritten = not self.scores.has_notes(batch_metadata) and self._merge(
            ready, lines_df, batch_metadata
        )
        leagues_df = (
            ready.exports.select(*LEAGUE)
            if standings_were_current and not scores_overwritten
            else None
        )
        rebuild_standings_table(self.standings, self.workspace, self.scores, leagues_df)

    def _merge(
        self,
        ready: ExportSelection,
        lines_df: DataFrame,
        batch_metadata: CommitMetadata,
    ) -> bool:
        """Merge the exports into the score table and return whether the whole table was overwritten.

        The import log is written first because it cannot be recomputed once the scores have changed.
        """
        rules = self.workspace.rules
        puzzles_df = self.workspace.read(schemas.PUZZLES)
        submissions_df = extract_parsed_submissions(
            deduplicate_lines(lines_df.filter(HAS_SENDER_OR_PUZZLE), ready.row_count)
        )
        validated_df = materialize(validate_submissions(submissions_df, puzzles_df))
        self.quarantine.upsert(filter_rejected(validated_df))
        cards_df = materialize(build_score_cards(filter_valid(validated_df), rules))
        scope_df = materialize(
            cards_df.groupBy(*LEAGUE).agg(F.min("span_start").alias(SINCE))
        )
        stored_df = materialize(self.scores.read(scope_df))
        outcomes_df = materialize(
            compute_import_outcomes(stored_df, explode_score_cards(cards_df, rules))
        )
        self.log.upsert(
            import_log(
                ready.exports,
                outcomes_df,
                self.scores.read(ready.exports.select(*LEAGUE)),
            )
        )
        changes_df = outcomes_df.filter("stands")
        is_large = not is_small(outcomes_df, COMPRESSION_MARGIN)
        is_bulk = is_large and get_input_bytes(
            outcomes_df
        ) > BULK_THRESHOLD_RATIO * get_input_bytes(self.scores.read())
        should_overwrite = is_bulk or not self.scores.exists
        with PlayerTotals(self.workspace, self.scores).following(
            changes_df, exact=True, fills=True
        ):
            if should_overwrite:
                self.scores.replace(
                    merge_scores(self.scores.read(), changes_df, "export_id"),
                    batch_metadata,
                )
            else:
                self.scores.upsert(changes_df, batch_metadata)
        return should_overwrite
