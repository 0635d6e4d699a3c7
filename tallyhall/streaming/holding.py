"""Streaming jobs that only accept puzzles in the calendar, which may grow while a job is running or stopped.

Rows with an unknown puzzle are held indefinitely in a separate table. The calendar is read as a second stream, so a new
day triggers a micro-batch and releases its rows even if no other data arrives. Each batch commits a calendar snapshot
with its ID, so a replay that skips a write does not accept more rows than that write contained.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.operators.windows import Transform
from tallyhall.schemas import PLAYER_DAY, PUZZLES, TableSpec
from tallyhall.scratch import materialize
from tallyhall.sources.tables import Table
from tallyhall.sources.workspace import Workspace, get_input_path
from tallyhall.streaming.runner import MicroBatch, Feed, RunningJob, start_job


def start_calendar_job(
    stream_df: DataFrame,
    workspace: Workspace,
    feed: Feed,
    held_spec: TableSpec,
    deduplicate: Transform,
    batch_handler: Callable[[MicroBatch], None],
    tables: Sequence[Table],
) -> RunningJob:
    """Wrap ``start_job`` with a calendar check for a stream of ``league_id, player, puzzle, seq, score``.

    ``batch_handler`` receives the incoming and newly released rows, reduced by ``deduplicate`` to one per player-day.
    """
    spark = workspace.spark
    held = workspace.table(held_spec)
    calendar_key = f"{held_spec.name}_calendar"
    calendar_path = feed.calendar or get_input_path(workspace.input_dir, PUZZLES)

    def get_known_puzzles(batch: MicroBatch) -> list[int]:
        """Return the batch's puzzle numbers. Safe to collect: the calendar has one row per day, not per league."""
        for table in tables:
            if table.has_notes(batch.stamp):
                return table.notes[calendar_key]
        return sorted(
            {
                row.puzzle
                for row in spark.read.schema("puzzle BIGINT")
                .parquet(calendar_path)
                .dropna()
                .collect()
            }
        )

    def process_batch(batch: MicroBatch) -> None:
        puzzles = get_known_puzzles(batch)
        is_known = F.expr(
            f"puzzle IN ({', '.join(map(str, puzzles))})" if puzzles else "false"
        )
        new_puzzles = (
            sorted(set(puzzles).difference(held.notes.get(calendar_key, ())))
            if held.exists
            else []
        )
        new_puzzles_df = (
            spark.createDataFrame(pa.table({"puzzle": new_puzzles}))
            if new_puzzles
            else None
        )
        deduped_df = materialize(
            deduplicate(
                batch.rows.unionByName(held.read(new_puzzles_df))
                if new_puzzles
                else batch.rows
            ),
            spark,
        )
        batch_handler(
            MicroBatch(
                deduped_df.filter(is_known), {**batch.stamp, calendar_key: puzzles}
            )
        )
        # Write held rows last, so that a replay before that commit releases the same rows.
        pending_df = filter_winning_rows(
            held, deduped_df.filter(~is_known), deduplicate
        )
        if new_puzzles:
            held.replace_matching(new_puzzles_df, pending_df, {calendar_key: puzzles})
        else:
            held.upsert(pending_df, {calendar_key: puzzles})

    calendar_trigger_df = (
        Feed(calendar_path)
        .open(workspace, PUZZLES)
        .select("puzzle")
        .filter(F.lit(False))
    )
    combined_df = stream_df.select(*held_spec.columns).unionByName(
        calendar_trigger_df, allowMissingColumns=True
    )
    return start_job(
        combined_df, workspace, held_spec.name, feed, process_batch, [held, *tables]
    )


def filter_winning_rows(
    table: Table, incoming_df: DataFrame, deduplicate: Transform
) -> DataFrame:
    """Return the incoming rows, one per player-day, that are new or take precedence over the stored row."""
    if not table.exists:
        return incoming_df
    stored_df = table.read(incoming_df.select(*PLAYER_DAY))
    return deduplicate(
        stored_df.unionByName(incoming_df.select(*stored_df.columns))
    ).join(stored_df, [*PLAYER_DAY, "seq"], "anti")
