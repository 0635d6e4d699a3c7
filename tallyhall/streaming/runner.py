"""Shared infrastructure for streaming jobs: source configuration, query startup and restart recovery.

After a restart, Spark replays the last micro-batch with the same rows and batch ID. Most writes are idempotent. Those
that are not, because they increment a sum or could overwrite another job's later changes, commit the batch ID with
their rows and are skipped on replay.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tallyhall.schemas import TableSpec
from tallyhall.scratch import scratch_scope
from tallyhall.session import default_settings
from tallyhall.sizing import PARTITIONS_SETTING, get_fixed_partitions
from tallyhall.sources import folders
from tallyhall.sources.commits import CommitMetadata, retry_on_conflict
from tallyhall.sources.tables import Table
from tallyhall.sources.workspace import Workspace, get_input_path

# There is no watermark by default, so state never expires and must be stored on disk, not on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
# Polling jobs commit often, so they use changelog checkpointing. Jobs in drain mode write full state snapshots, which
# avoids replaying the changelog on the next start.
POLLING_SETTINGS = STATE_SETTINGS | {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
}
# By default Spark silently skips files over a week older than the newest, and parses malformed JSON as nulls.
READ_OPTIONS = {"maxFileAge": "36500d", "mode": "FAILFAST"}


@dataclass(frozen=True)
class Feed:
    """Source, trigger and rate limit settings for a streaming job.

    Attributes:
        folder: Directory to watch for new files. Defaults to streaming the workspace's input table.
        format: ``parquet`` or ``json``; chat exports also support ``text``.
        drain: Process all available data and stop, instead of polling.
        poll_seconds: Trigger interval when polling.
        files_per_batch: Maximum number of files per micro-batch.
        calendar: Directory to watch for calendar days, for jobs that need them. Defaults to the input table.
        marks: Directory to watch for upload end markers, in the feed's format. Defaults to the input table.
    """

    folder: str | None = None
    format: str = "parquet"
    drain: bool = False
    poll_seconds: int = 5
    files_per_batch: int | None = None
    calendar: str | None = None
    marks: str | None = None

    def __post_init__(self) -> None:
        if self.folder is None and self.format != "parquet":
            raise ValueError(f"a {self.format} feed needs a folder")

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Build a stream reader with the configured format and rate limit."""
        reader = spark.readStream.format(self.format).options(**READ_OPTIONS)
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )

    def open(self, workspace: Workspace, spec: TableSpec) -> DataFrame:
        """Open the source as a streaming DataFrame with the schema declared by ``spec``."""
        path = self.folder or get_input_path(workspace.input_dir, spec)
        if folders.is_file(workspace.spark, path):
            # The file source requires a directory or a glob, so express a single file as a glob.
            parent, separator, filename = path.rpartition("/")
            path = f"{parent}{separator}{{{filename}}}"
        return self.reader(workspace.spark).schema(spec.schema).load(path)


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch. ``stamp`` holds its query ID and batch ID as table commit metadata."""

    rows: DataFrame
    stamp: CommitMetadata

    def upsert_once(self, table: Table, df: DataFrame) -> None:
        """Upsert ``df`` unless this batch has already committed to the table."""
        if not table.has_notes(self.stamp):
            table.upsert(df, self.stamp)


@dataclass(frozen=True)
class RunningJob:
    """Handle to a started job. Use ``query`` to monitor or stop it and ``read`` to load its main output table.

    ``settle`` writes output that is required even if no batch has run, such as the totals of the initial scores.
    """

    query: StreamingQuery
    read: Callable[[], DataFrame]
    tables: Sequence[Table] = ()
    settle: Callable[[], None] | None = None

    def finish(self) -> DataFrame:
        """Wait until the source is drained or the query is stopped, then return the main output table."""
        self.query.awaitTermination()
        for table in self.tables:
            table.catch_up()
            table.create()
        if self.settle:
            _run_with_retry(self.tables, self.settle)
        return self.read()


def start_query(
    writer: DataStreamWriter, workspace: Workspace, name: str, feed: Feed
) -> StreamingQuery:
    """Start a query that checkpoints to the output directory, so it can resume after a restart."""
    trigger = (
        {"availableNow": True}
        if feed.drain
        else {"processingTime": f"{feed.poll_seconds} seconds"}
    )
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", f"{workspace.output_dir}/checkpoints/{name}"
    )
    settings = STATE_SETTINGS if feed.drain else POLLING_SETTINGS
    with default_settings(
        workspace.spark,
        settings | {PARTITIONS_SETTING: str(get_fixed_partitions(workspace.spark))},
    ):
        return writer.start()


def start_job(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    feed: Feed,
    batch_handler: Callable[[MicroBatch], None],
    tables: Sequence[Table],
) -> RunningJob:
    """Start a job in which ``batch_handler`` writes each micro-batch to ``tables``. The last table is the main output.

    Every action on a batch recomputes it, including stateful operators, so ``batch_handler`` should write it once and
    work from that copy. On a write conflict with another job, the batch is retried against the latest table versions.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so pair them with the query ID, which changes with the checkpoint.
        query_id = workspace.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        _run_with_retry(
            tables,
            lambda: batch_handler(MicroBatch(batch_df, {name: [query_id, batch_id]})),
        )

    query = start_query(
        stream_df.writeStream.outputMode("update").foreachBatch(run_batch),
        workspace,
        name,
        feed,
    )
    return RunningJob(query, tables[-1].read, tables)


def _run_with_retry(tables: Sequence[Table], operation: Callable[[], None]) -> None:
    def run_attempt() -> None:
        for table in tables:
            table.catch_up()
        with scratch_scope(tables[0].spark):
            operation()

    retry_on_conflict(run_attempt)
