"""Live bot jobs: deduplicate messages, keep each player's latest result, and publish average-score leaderboards."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall import schemas
from tallyhall.operators.averages import (
    rank_by_average,
    compute_player_totals,
    score_tokens,
)
from tallyhall.operators.keyed import upsert_rows
from tallyhall.operators.messages import extract_results_with_digest
from tallyhall.operators.reports import (
    render_board_lines,
    paginate_boards,
    with_board_line,
)
from tallyhall.rules import Rules
from tallyhall.schemas import LEAGUE, MESSAGE, PLAYER, PLAYER_DAY, TableSpec
from tallyhall.scratch import materialize
from tallyhall.sizing import coalesce_if_tiny
from tallyhall.sources.commits import NO_NOTES, CommitMetadata
from tallyhall.sources.side_by_side import write_concurrently
from tallyhall.sources.tables import Table, create_empty_df
from tallyhall.sources.workspace import Workspace
from tallyhall.streaming.runner import MicroBatch, Feed, RunningJob, start_job


def start_score_capture(workspace: Workspace, feed: Feed = Feed()) -> RunningJob:
    """Upsert results from new messages into ``live_scores``, keeping the latest per player and puzzle."""
    return _start_bot_job(
        workspace,
        feed,
        schemas.SEEN_BY_CAPTURE,
        workspace.continued_table(schemas.LIVE_SCORES),
    )


def start_leaderboard(workspace: Workspace, feed: Feed = Feed()) -> RunningJob:
    """Capture scores and, per micro-batch, publish leaderboard rows and text for each league with a new result."""
    scores = workspace.continued_table(schemas.LIVE_SCORES)
    texts = workspace.table(schemas.LIVE_BOARD_TEXTS)
    boards = _IncrementalLeaderboards(
        scores, workspace.table(schemas.LIVE_BOARDS), texts, workspace.rules
    )
    return _start_bot_job(workspace, feed, schemas.SEEN_BY_LEADERBOARD, scores, boards)


def start_legacy_leaderboard(workspace: Workspace, feed: Feed = Feed()) -> RunningJob:
    """Run the bot with legacy rules: start empty, accept only ungrouped numbers and compare untrimmed bodies."""
    workspace = replace(
        workspace, rules=replace(workspace.rules, grouped_numbers=False)
    )
    scores = workspace.table(schemas.LEGACY_SCORES)
    boards = _IncrementalLeaderboards(
        scores, workspace.table(schemas.LEGACY_BOARDS), None, workspace.rules
    )
    return _start_bot_job(
        workspace, feed, schemas.SEEN_BY_LEGACY, scores, boards, trim_bodies=False
    )


@dataclass(frozen=True)
class _IncrementalLeaderboards:
    """Leaderboards that store each player's running count and sum, so micro-batches need not scan score history.

    Each batch adds its new scores and subtracts the ones they replace. The batch ID is committed with the totals, which
    makes replays idempotent. If another job writes to the score table, the totals are fully recomputed.
    """

    scores: Table
    rows: Table
    texts: Table | None
    rules: Rules

    @property
    def are_current(self) -> bool:
        """Whether the latest commit to the score table was made by ``record``."""
        return self.scores.has_notes({self.rows.spec.name: self.scores.version})

    def record(self, updates_df: DataFrame, batch_metadata: CommitMetadata) -> None:
        """Publish the leaderboards affected by the new scores, then upsert the scores."""
        write_concurrently(
            self.scores.spark,
            lambda: self._publish(updates_df, {"batch": dict(batch_metadata)}),
            lambda: self.scores.upsert(
                updates_df, {self.rows.spec.name: self.scores.version + 1}
            ),
        )

    def settle(self) -> None:
        """Rebuild all leaderboards if they are stale."""
        if not self.are_current:
            self.record(create_empty_df(self.scores.spark, self.scores.spec), NO_NOTES)

    def _publish(self, updates_df: DataFrame, metadata: CommitMetadata) -> None:
        if not self.are_current:
            ranked_df = self._placed(
                compute_player_totals(
                    upsert_rows(self.scores.read(), updates_df, PLAYER_DAY), self.rules
                )
            )
            self._write(Table.replace, ranked_df, ranked_df, metadata)
        elif not self.rows.has_notes(metadata):
            ranked_df = self._placed(self._sums_after(updates_df))
            self._write(
                Table.upsert,
                ranked_df,
                ranked_df.filter("terms > 1 OR NOT (place <=> old_place)"),
                metadata,
            )

    def _write(
        self,
        write_fn: Callable[..., None],
        ranked_df: DataFrame,
        changed_df: DataFrame,
        metadata: CommitMetadata,
    ) -> None:
        text_writes = (
            [
                lambda: write_fn(
                    self.texts,
                    paginate_boards(render_board_lines(ranked_df, self.rules)),
                )
            ]
            if self.texts
            else []
        )
        write_concurrently(
            self.rows.spark,
            *text_writes,
            lambda: write_fn(self.rows, changed_df, metadata)
        )

    def _sums_after(self, updates_df: DataFrame) -> DataFrame:
        """Return updated totals for all players in the affected leagues. Rows with ``terms > 1`` may have changed."""
        replaced_df = self.scores.read(updates_df.select(*PLAYER_DAY)).withColumn(
            "results", F.lit(-1)
        )
        scored_df = score_tokens(
            replaced_df.unionByName(updates_df.withColumn("results", F.lit(1))),
            self.rules,
        )
        deltas_df = scored_df.selectExpr(
            *PLAYER, "results", "results * score AS total", "NULL AS place"
        )
        combined_df = (
            self.rows.read(updates_df.select(*LEAGUE))
            .select(*deltas_df.columns)
            .union(deltas_df)
        )
        sum_exprs = (F.sum(column).alias(column) for column in ("results", "total"))
        return combined_df.groupBy(*PLAYER).agg(
            *sum_exprs, F.max("place").alias("old_place"), F.count("*").alias("terms")
        )

    @staticmethod
    def _placed(totals_df: DataFrame) -> DataFrame:
        return with_board_line(
            rank_by_average(coalesce_if_tiny(materialize(totals_df)), stored=True)
        )


def _start_bot_job(
    workspace: Workspace,
    feed: Feed,
    seen_spec: TableSpec,
    scores: Table,
    boards: _IncrementalLeaderboards | None = None,
    trim_bodies: bool = True,
) -> RunningJob:
    """Start a bot job that tracks seen messages in the ``seen_spec`` table rather than in streaming state.

    A late duplicate can lower a message's ``seq``, making a different message the latest. Resolving this requires all
    earlier messages for the same player and puzzle. Streaming state would collect them under one key in a single task,
    whereas table rows can be partially aggregated within their partitions.
    """
    seen = workspace.table(seen_spec)

    def process_batch(batch: MicroBatch) -> None:
        incoming_df = (
            coalesce_if_tiny(materialize(batch.rows, workspace.spark))
            if seen.exists
            else batch.rows
        )
        messages_df = coalesce_if_tiny(
            materialize(
                _deduplicate_messages(
                    seen.read(incoming_df.select(*PLAYER_DAY)), incoming_df
                )
            )
        )
        updates_df = _get_changed_latest_messages(messages_df)
        write_scores = (
            partial(boards.record, updates_df, batch.stamp)
            if boards
            else partial(batch.upsert_once, scores, updates_df)
        )
        # Mark messages as seen last, so that a replay before that commit detects the same new messages.
        write_concurrently(
            workspace.spark,
            write_scores,
            lambda: seen.upsert(messages_df.filter("is_news")),
        )

    stream_df = extract_results_with_digest(
        feed.open(workspace, schemas.LIVE_MESSAGES),
        workspace.rules,
        trim_bodies=trim_bodies,
    )
    board_tables = (
        [table for table in (boards.texts, boards.rows) if table] if boards else []
    )
    job = start_job(
        stream_df,
        workspace,
        seen_spec.name,
        feed,
        process_batch,
        [seen, scores, *board_tables],
    )
    return (
        replace(
            job, read=lambda: boards.rows.read().drop("total"), settle=boards.settle
        )
        if boards
        else job
    )


def _deduplicate_messages(seen_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Deduplicate messages, keeping the lowest ``seq``. ``is_news`` flags new messages and lowered ``seq`` values."""
    return (
        seen_df.withColumn("seen_seq", F.col("seq"))
        .unionByName(incoming_df, allowMissingColumns=True)
        .groupBy(*MESSAGE, "token")
        .agg(
            F.min("seq").alias("seq"),
            F.min_by("saved_on", "seq").alias("saved_on"),
            (~F.min("seq").eqNullSafe(F.min("seen_seq"))).alias("is_news"),
        )
    )


def _get_changed_latest_messages(messages_df: DataFrame) -> DataFrame:
    """Return the latest message for each player and puzzle that has a new or updated message."""
    return (
        messages_df.groupBy(*PLAYER_DAY)
        .agg(
            F.max_by(F.struct("token", "saved_on"), "seq").alias("latest"),
            F.bool_or("is_news").alias("has_news"),
        )
        .filter("has_news")
        .select(*PLAYER_DAY, "latest.*")
    )
