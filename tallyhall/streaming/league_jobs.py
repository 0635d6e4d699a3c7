"""Streaming jobs that update scores, standings and reminders from exports, corrections and live results."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall import schemas
from tallyhall.functions.results import token_to_score
from tallyhall.operators.chat import extract_submissions
from tallyhall.operators.feed_stats import pending_players, recent_players
from tallyhall.operators.merging import get_earliest_scores, first_writes, last_writes
from tallyhall.operators.messages import extract_message_results
from tallyhall.operators.missed_days import explode_score_cards, build_score_cards
from tallyhall.operators.validation import (
    filter_valid,
    validate_submissions,
    validate_export_completeness,
    filter_rejected,
    filter_well_formed_corrections,
)
from tallyhall.plans.totals import PlayerTotals
from tallyhall.schemas import LEAGUE, PLAYER
from tallyhall.scratch import materialize
from tallyhall.sources.export_files import with_export_location, assign_line_numbers
from tallyhall.sources.layout import SINCE
from tallyhall.sources.workspace import Workspace
from tallyhall.streaming.holding import filter_winning_rows, start_calendar_job
from tallyhall.streaming.live_standings import update_standings
from tallyhall.streaming.runner import MicroBatch, Feed, RunningJob, start_job


def start_export_import(workspace: Workspace, feed: Feed = Feed()) -> RunningJob:
    """Merge chat exports into ``imported_scores`` as they are uploaded.

    Each score stores its ``export_id``, so an older export takes precedence over a newer one even if it arrives late.
    An export must arrive complete in one micro-batch. Results that arrive without the export's first line are
    quarantined. For multipart exports, see ``uploads``.

    Raises:
        ValueError: If a non-text feed sets ``files_per_batch``, which could split an export across batches.
    """
    scores = workspace.table(schemas.IMPORTED_SCORES)
    quarantine = workspace.table(schemas.QUARANTINED_RESULTS)
    is_text = feed.format == "text"
    if feed.files_per_batch and not is_text:
        raise ValueError(
            "files_per_batch could split an export that lies in several files"
        )

    def process_batch(batch: MicroBatch) -> None:
        lines_df = assign_line_numbers(batch.rows) if is_text else batch.rows
        validated_df = validate_submissions(
            extract_submissions(lines_df, workspace.rules),
            workspace.read(schemas.PUZZLES),
        )
        validated_df = materialize(
            validate_export_completeness(validated_df, lines_df), workspace.spark
        )
        quarantine.upsert(filter_rejected(validated_df))
        cards_df = materialize(
            build_score_cards(filter_valid(validated_df), workspace.rules)
        )
        stored_df = scores.read(
            cards_df.groupBy(*LEAGUE).agg(F.min("span_start").alias(SINCE))
        )
        incoming_df = explode_score_cards(cards_df, workspace.rules).withColumn(
            "in_batch", F.lit(True)
        )
        candidates_df = incoming_df.unionByName(stored_df, allowMissingColumns=True)
        merged_df = get_earliest_scores(
            candidates_df, "export_id", F.max("in_batch").alias("in_batch")
        )
        scores.upsert(
            merged_df.filter("in_batch").withColumnRenamed("won_at", "export_id")
        )

    if is_text:
        stream_df = with_export_location(
            feed.reader(workspace.spark)
            .option("recursiveFileLookup", "true")
            .load(feed.folder)
        )
    else:
        stream_df = feed.open(workspace, schemas.CHAT_LINES)
    return start_job(
        stream_df, workspace, "export_import", feed, process_batch, [quarantine, scores]
    )


def start_score_corrections(workspace: Workspace, feed: Feed = Feed()) -> RunningJob:
    """Upsert corrections into the daily score table as they arrive, and maintain each player's all-time total.

    Batch jobs may write to the same table concurrently. Each correction is applied exactly once, so neither a duplicate
    nor a replay after a restart overwrites their changes.
    """
    totals = PlayerTotals(workspace, workspace.continued_table(schemas.STORED_SCORES))
    scores, applied_corrections = totals.sources

    def process_batch(batch: MicroBatch) -> None:
        updates_df = (
            materialize(
                filter_winning_rows(applied_corrections, batch.rows, last_writes)
            )
            if applied_corrections.exists
            else batch.rows
        )
        with totals.following(updates_df, start=True, exact=True):
            batch.upsert_once(scores, updates_df)
            applied_corrections.upsert(updates_df)

    stream_df = filter_well_formed_corrections(
        feed.open(workspace, schemas.SCORE_CORRECTIONS), workspace.rules
    )
    tables = [scores, applied_corrections, totals.table]
    job = start_calendar_job(
        stream_df,
        workspace,
        feed,
        schemas.HELD_CORRECTIONS,
        last_writes,
        process_batch,
        tables,
    )
    return replace(job, settle=totals.refresh)


def start_held_results(workspace: Workspace, feed: Feed = Feed()) -> RunningJob:
    """Store each player's first result per puzzle: ``held`` until the puzzle is in the calendar, then ``counted``."""
    counted = workspace.table(schemas.COUNTED_RESULTS)

    def process_batch(batch: MicroBatch) -> None:
        counted.upsert(filter_winning_rows(counted, batch.rows, first_writes))

    def read_with_status() -> DataFrame:
        held_df = (
            workspace.table(schemas.HELD_RESULTS)
            .read()
            .withColumn("status", F.lit("held"))
        )
        return (
            counted.read().withColumn("status", F.lit("counted")).unionByName(held_df)
        )

    stream_df = _read_scored_results(workspace, feed)
    held_spec = schemas.HELD_RESULTS
    return replace(
        start_calendar_job(
            stream_df,
            workspace,
            feed,
            held_spec,
            first_writes,
            process_batch,
            [counted],
        ),
        read=read_with_status,
    )


def start_weekly_standings(workspace: Workspace, feed: Feed = Feed()) -> RunningJob:
    """Maintain standings with missed-day penalties from the live feed, using each player's first result per puzzle.

    Only played days are stored. Penalties are recomputed in each micro-batch, so a late result reverses its penalty.
    """
    results = workspace.table(schemas.FIRST_RESULTS)
    standings = workspace.table(schemas.LIVE_STANDINGS)

    def process_batch(batch: MicroBatch) -> None:
        updates_df = (
            materialize(filter_winning_rows(results, batch.rows, first_writes))
            if results.exists
            else batch.rows
        )
        update_standings(standings, results, updates_df, workspace.rules)
        # Write results last, so that a replay before that commit detects the same updates.
        results.upsert(updates_df)

    stream_df = _read_scored_results(workspace, feed)
    held_spec = schemas.HELD_FOR_STANDINGS
    return start_calendar_job(
        stream_df,
        workspace,
        feed,
        held_spec,
        first_writes,
        process_batch,
        [results, standings],
    )


def start_pending_players(workspace: Workspace, feed: Feed = Feed()) -> RunningJob:
    """Maintain the list of recently active players who have not yet posted their league's latest puzzle.

    Inactive players are evicted. If they return, only their new result is needed.
    """
    recent = workspace.table(schemas.RECENT_PLAYERS)
    pending = workspace.table(schemas.PENDING_PLAYERS)

    def process_batch(batch: MicroBatch) -> None:
        leagues_df = batch.rows.select(*LEAGUE)
        stored_df = recent.read(leagues_df).selectExpr(*PLAYER, "last_puzzle AS puzzle")
        recent.replace_matching(
            leagues_df,
            recent_players(stored_df.union(batch.rows.select(*stored_df.columns))),
        )
        pending.replace_matching(
            leagues_df,
            pending_players(recent.read(leagues_df if pending.exists else None)),
        )

    stream_df = _read_scored_results(workspace, feed)
    held_spec = schemas.HELD_FOR_REMINDERS
    return start_calendar_job(
        stream_df,
        workspace,
        feed,
        held_spec,
        first_writes,
        process_batch,
        [recent, pending],
    )


def _read_scored_results(workspace: Workspace, feed: Feed) -> DataFrame:
    results_df = extract_message_results(
        feed.open(workspace, schemas.LIVE_MESSAGES), workspace.rules
    )
    return results_df.withColumn(
        "score", token_to_score(F.col("token"), workspace.rules)
    )
