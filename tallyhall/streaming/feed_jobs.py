"""Streaming jobs that log and monitor the live message feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall import schemas
from tallyhall.functions.periods import period_start
from tallyhall.operators.feed_stats import (
    BURST_GAP,
    hourly_activity,
    result_bursts,
    result_slots,
)
from tallyhall.operators.messages import (
    deduplicate_messages,
    filter_game_messages,
    extract_message_results,
    deduplicate_within_watermark,
)
from tallyhall.schemas import LEAGUE, TableSpec
from tallyhall.scratch import materialize
from tallyhall.sources.layout import SINCE
from tallyhall.sources.tables import Table
from tallyhall.sources.workspace import Workspace
from tallyhall.streaming.runner import (
    MicroBatch,
    Feed,
    RunningJob,
    start_job,
    start_query,
)

MESSAGE_RETENTION = timedelta(days=14)


def start_submission_log(workspace: Workspace, feed: Feed = Feed()) -> RunningJob:
    """Append every result to a plain Parquet log, including duplicates."""
    results_df = extract_message_results(
        feed.open(workspace, schemas.LIVE_MESSAGES), workspace.rules
    )
    return _start_file_sink(results_df, workspace, schemas.SUBMISSION_LOG, feed)


def start_message_dedup(workspace: Workspace, feed: Feed = Feed()) -> RunningJob:
    """Deduplicate messages that mention the game, keeping the first occurrence however late a duplicate arrives."""
    unique_messages = workspace.table(schemas.UNIQUE_MESSAGES)
    stream_df = deduplicate_messages(
        filter_game_messages(
            feed.open(workspace, schemas.LIVE_MESSAGES), workspace.rules
        )
    )
    return start_job(
        stream_df,
        workspace,
        "message_dedup",
        feed,
        lambda batch: unique_messages.upsert(batch.rows),
        [unique_messages],
    )


def start_recent_dedup(
    workspace: Workspace, feed: Feed = Feed(), memory: timedelta = MESSAGE_RETENTION
) -> RunningJob:
    """Log messages that mention the game, deduplicating within a watermark to bound state size.

    As a trade-off, a duplicate that arrives more than ``memory`` later may be logged again, and a row more than
    ``memory`` behind the latest ``received_at`` may be dropped. Spark reports drops as ``numRowsDroppedByWatermark``.
    The first copy delivered is kept, regardless of its ``seq``.
    """
    messages_df = filter_game_messages(
        feed.open(workspace, schemas.LIVE_MESSAGES), workspace.rules
    )
    return _start_file_sink(
        deduplicate_within_watermark(messages_df, memory),
        workspace,
        schemas.RECENT_MESSAGES,
        feed,
    )


def start_hourly_activity(workspace: Workspace, feed: Feed = Feed()) -> RunningJob:
    """Maintain message and result counts per league and hour. Late rows update their event-time hour."""
    activity = workspace.table(schemas.HOURLY_ACTIVITY)
    stream_df = hourly_activity(
        feed.open(workspace, schemas.LIVE_MESSAGES), workspace.rules
    )
    return start_job(
        stream_df,
        workspace,
        "hourly_activity",
        feed,
        lambda batch: activity.upsert(batch.rows),
        [activity],
    )


def start_result_bursts(workspace: Workspace, feed: Feed = Feed()) -> RunningJob:
    """Sessionize each league's results into bursts. A late result can merge two bursts.

    Spark's session windows are avoided because they would process each league in a single task, and either drop late
    rows or re-emit every burst in every micro-batch.
    """
    slots = workspace.table(schemas.RESULT_SLOTS)
    bursts = workspace.table(schemas.RESULT_BURSTS)

    def process_batch(batch: MicroBatch) -> None:
        if bursts.exists:
            changed_df = materialize(batch.rows, workspace.spark)
            slots.upsert(changed_df)
            _recompute_bursts(bursts, slots, changed_df.select(*LEAGUE, "slot"))
        else:
            slots.upsert(batch.rows)
            bursts.replace(result_bursts(slots.read()))

    stream_df = result_slots(
        feed.open(workspace, schemas.LIVE_MESSAGES), workspace.rules
    )
    return start_job(
        stream_df, workspace, "result_bursts", feed, process_batch, [slots, bursts]
    )


def _recompute_bursts(bursts: Table, slots: Table, changed_df: DataFrame) -> None:
    """Recompute each league's bursts, starting from the first one that its earliest changed slot can affect."""
    scope_df = materialize(
        changed_df.groupBy(*LEAGUE).agg((F.min("slot") - BURST_GAP).alias(SINCE))
    )
    affected_df = bursts.read(scope_df).select(
        *LEAGUE, period_start(F.col("first_at"), BURST_GAP).alias("slot")
    )
    start_slots_df = materialize(
        affected_df.unionByName(changed_df)
        .groupBy(*LEAGUE)
        .agg(F.min("slot").alias(SINCE))
    )
    bursts.replace_matching(scope_df, result_bursts(slots.read(start_slots_df)))


def _start_file_sink(
    stream_df: DataFrame, workspace: Workspace, spec: TableSpec, feed: Feed
) -> RunningJob:
    """Write the stream to Parquet using Spark's file sink, which commits each micro-batch exactly once."""
    path = workspace.output_path(spec)
    writer = (
        stream_df.select(*spec.columns)
        .writeStream.format("parquet")
        .option("path", path)
    )
    query = start_query(writer, workspace, spec.name, feed)
    return RunningJob(
        query, lambda: workspace.spark.read.schema(spec.schema).parquet(path)
    )
