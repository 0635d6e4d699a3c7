"""Parquet tables with safe upserts and optimistic concurrency: if two jobs write a table at once, one gets an error."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhall.operators.keyed import upsert_rows
from tallyhall.schemas import PLAYER, TableSpec
from tallyhall.sizing import estimate_partitions
from tallyhall.sources import folders, layout
from tallyhall.sources.buckets import BucketWriter, read_buckets
from tallyhall.sources.commits import (
    NO_NOTES,
    Commit,
    CommitMetadata,
    get_current_commits,
    is_committed,
    read_commit_metadata,
    write_commit,
)

FOLD_EVERY = 8


def create_empty_df(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Return an empty DataFrame with the table's full schema, built so that the optimizer knows it is empty."""
    null_exprs = (
        f"CAST(NULL AS {sql_type}) AS {column}"
        for column, sql_type in spec.types.items()
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


class Table:
    """A merge-on-read table with one row per key, stored as a snapshot followed by delta folders of changed rows.

    An upsert writes only its own rows, so its cost does not grow with the table. Every 8th, 64th, 512th (and so on)
    upsert also compacts that many versions into one folder, which keeps the number of folders to read logarithmic.
    Before its first write, the table reads as ``initial``. An instance sees other jobs' commits only on creation or
    after ``catch_up``, and its writes fail if it is stale. Every write can set commit metadata (``notes``), which
    carries over to later commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        initial: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self._initial = initial
        self._commits = get_current_commits(spark, path)
        self._notes: CommitMetadata | None = None

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return bool(self._commits)

    @property
    def version(self) -> int:
        """The latest committed version, starting at 0, or -1 if the table does not exist."""
        return self._commits[-1].last if self.exists else -1

    @property
    def notes(self) -> CommitMetadata:
        """The commit metadata, with the latest value written for each key."""
        if self._notes is None:
            self._notes = (
                read_commit_metadata(self.spark, self._commits[-1])
                if self.exists
                else NO_NOTES
            )
        return self._notes

    @property
    def buckets(self) -> int | None:
        """The number of buckets in the snapshot, if it is bucketed by player."""
        return self.notes.get("buckets")

    def has_notes(self, notes: CommitMetadata) -> bool:
        """Return whether every entry in ``notes`` matches the current commit metadata."""
        return all(self.notes.get(key) == value for key, value in notes.items())

    def catch_up(self) -> None:
        """Refresh the table state to pick up commits from other jobs."""
        if is_committed(self.spark, self.path, self.version + 1):
            self._commits, self._notes = (
                get_current_commits(self.spark, self.path),
                None,
            )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by ``matching`` as described in ``layout.prune_scan``."""
        if matching is None:
            return self._read_folders(F.lit(True))
        if not self.exists and self._initial is None:
            return create_empty_df(self.spark, self.spec)
        pruned_df = layout.prune_scan(
            self._scan(self._commits) if self.exists else self._initial,
            matching,
            self.spec,
        )
        return (
            self._live(self._newest(pruned_df))
            if self._commits[1:]
            else pruned_df.select(*self.spec.columns)
        )

    def read_periods(self, lowest: int | None, highest: int | None) -> DataFrame:
        """Read only the period partitions that overlap the bounds. The result may include rows outside the bounds."""
        return self._read_folders(
            layout.period_range_filter(lowest, highest, self.spec)
        )

    @contextmanager
    def looked_up(
        self, rows: DataFrame, lowest: int | None, highest: int | None
    ) -> Iterator[DataFrame]:
        """Left join ``rows`` to this bucketed table by key, adding the matching row as a ``stored`` struct.

        ``rows`` must lie within the bounds. They are repartitioned to match the buckets, so the snapshot is not
        shuffled. The result must be materialized inside the ``with`` block.
        """
        key_cols = self.spec.key
        partition_filter = layout.period_range_filter(lowest, highest, self.spec)
        row_struct = F.struct(*self.spec.columns)
        stored_row = F.col("in_snapshot")
        joined_df = rows.repartition(self.buckets, *PLAYER)
        with read_buckets(
            self.spark, self._commits[0].path, self.spec, self.buckets
        ) as snapshot_df:
            joined_df = joined_df.join(
                snapshot_df.filter(partition_filter).select(
                    *key_cols, row_struct.alias("in_snapshot")
                ),
                key_cols,
                "left",
            )
            if self._commits[1:]:
                changes_df = self._newest(
                    self._scan(self._commits[1:]).filter(partition_filter)
                )
                joined_df = joined_df.join(
                    changes_df.select(
                        *key_cols, "_deleted", row_struct.alias("changed")
                    ),
                    key_cols,
                    "left",
                )
                stored_row = F.when(F.isnull("_deleted"), stored_row).when(
                    ~F.col("_deleted"), F.col("changed")
                )
            yield joined_df.select(*rows.columns, stored_row.alias("stored"))

    def create(self) -> None:
        """Write the initial rows if the table does not exist."""
        if not self.exists:
            self.replace(self.read())

    def replace(self, rows: DataFrame, notes: CommitMetadata = NO_NOTES) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._commit(rows.select(*self.spec.columns), [], notes)

    def compact(self, buckets: int | None = None) -> None:
        """Compact all changes into a new snapshot, stored as a single plain Parquet folder.

        For a table keyed by player and day, ``buckets`` sets the bucket count of this and all later snapshots. Pass 0
        to disable bucketing.
        """
        notes = NO_NOTES if buckets is None else {"buckets": buckets}
        if self._commits[1:] or not self.has_notes(notes):
            self.replace(self.read(), notes)

    def upsert(
        self,
        rows: DataFrame,
        notes: CommitMetadata = NO_NOTES,
        *,
        delete_if: str = "false",
        bulk: bool = False,
    ) -> None:
        """Insert or update ``rows``, which must have unique keys. Rows that satisfy ``delete_if`` are deleted instead.

        Set ``bulk`` if ``rows`` may be as large as the initial data. Both are then counted to bound the size of the
        merge tasks.
        """
        changes_df = rows.selectExpr(
            *self.spec.columns, f"({delete_if}) IS TRUE AS _deleted"
        )
        if self.exists:
            return self._write_changes(changes_df, notes)
        if self._initial is not None:
            initial_df = self.read().withColumn("_deleted", F.lit(False))
            num_partitions = (
                estimate_partitions(initial_df.unionByName(changes_df))
                if bulk
                else None
            )
            changes_df = upsert_rows(
                initial_df, changes_df, self.spec.key, num_partitions
            )
        self.replace(self._live(changes_df), notes)

    def replace_matching(
        self, matching: DataFrame, rows: DataFrame, notes: CommitMetadata = NO_NOTES
    ) -> None:
        """Replace the rows returned by ``read(matching)`` with ``rows``, writing only the differences."""
        if not self.exists and self._initial is None:
            return self.replace(rows, notes)
        self.create()
        key_cols = self.spec.key
        value_struct = F.struct(
            *(column for column in self.spec.columns if column not in key_cols)
        )
        old_df = self.read(matching).select(*key_cols, value_struct.alias("old"))
        new_df = rows.select(*key_cols, value_struct.alias("new"))
        diff_df = old_df.join(new_df, key_cols, "full").filter("NOT (old <=> new)")
        self._write_changes(
            diff_df.select(*key_cols, "new.*", F.isnull("new").alias("_deleted")), notes
        )

    def _read_folders(self, partition_filter: Column) -> DataFrame:
        if not self.exists:
            initial_df = (
                create_empty_df(self.spark, self.spec)
                if self._initial is None
                else self._initial
            )
            return initial_df.select(*self.spec.columns)
        snapshot_df = self._scan(self._commits[:1]).filter(partition_filter)
        if not self._commits[1:]:
            return snapshot_df.select(*self.spec.columns)
        # Deduplicate only the deltas, since the snapshot is too large to shuffle for a few changes.
        changes_df = self._newest(
            self._scan(self._commits[1:]).filter(partition_filter)
        )
        return self._live(upsert_rows(snapshot_df, changes_df, self.spec.key))

    def _live(self, rows: DataFrame) -> DataFrame:
        return rows.filter("_deleted IS NOT TRUE").select(*self.spec.columns)

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        schema = f"{self.spec.schema}, _deleted BOOLEAN, _version BIGINT, {layout.PERIOD} INT"
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(commit.path for commit in commits)).drop("write")

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        dedup_window = Window.partitionBy(*self.spec.key).orderBy(F.desc("_version"))
        return (
            changes_df.withColumn("_age", F.row_number().over(dedup_window))
            .filter("_age = 1")
            .drop("_age")
        )

    def _write_changes(self, changes_df: DataFrame, notes: CommitMetadata) -> None:
        version = self.version + 1
        compaction_span = 1
        while (version - self._commits[0].last) % (compaction_span * FOLD_EVERY) == 0:
            compaction_span *= FOLD_EVERY
        first_version = version - compaction_span + 1
        retained_commits = [
            commit for commit in self._commits if commit.last < first_version
        ]
        changes_df = changes_df.select(
            *self.spec.columns,
            "_deleted",
            F.lit(version).cast("long").alias("_version"),
        )
        if compaction_span > 1:
            changes_df = self._newest(
                changes_df.unionByName(
                    self._scan(self._commits[len(retained_commits) :]).drop(
                        layout.PERIOD
                    )
                )
            )
        self._commit(changes_df, retained_commits, notes)

    def _commit(
        self, rows: DataFrame, retained_commits: list[Commit], notes: CommitMetadata
    ) -> None:
        first_version = retained_commits[-1].last + 1 if retained_commits else 0
        notes = {**self.notes, **notes}
        buckets = None if retained_commits else notes.get("buckets")
        writer = (
            BucketWriter(rows, self.spec, buckets)
            if buckets
            else layout.create_partitioned_writer(rows, self.spec)
        )
        commit = write_commit(
            self.spark, writer, self.path, first_version, self.version + 1, notes
        )
        self._commits, self._notes = [*retained_commits, commit], notes


def get_source_versions(*sources: Table) -> CommitMetadata:
    """Return the versions of ``sources`` as commit metadata for a derived table, which is stale once they differ."""
    return {source.spec.name: source.version for source in sources}


class WeeklyTable:
    """A table partitioned by ``week_start``. Each week is read from the latest commit that contains it."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec

    def replace_weeks(self, rows: DataFrame) -> None:
        """Atomically overwrite the week partitions present in ``rows``, leaving other weeks unchanged."""
        commits = get_current_commits(self.spark, self.path)
        version = commits[-1].last + 1 if commits else 0
        # Rebalancing produces few files per week while still splitting a skewed week across tasks.
        rebalanced_df = rows.select(*self.spec.columns).hint("rebalance", "week_start")
        write_commit(
            self.spark,
            rebalanced_df.write.partitionBy("week_start"),
            self.path,
            version,
            version,
        )

    def read(self) -> DataFrame:
        """Read the current rows of all weeks. Filtering on ``week_start`` prunes partitions."""
        dfs, seen_weeks = [create_empty_df(self.spark, self.spec)], set()
        for commit in reversed(get_current_commits(self.spark, self.path)):
            weeks = {
                name
                for name in folders.list_child_names(self.spark, commit.path)
                if name.startswith("week_start=")
            }
            if weeks - seen_weeks:
                reader = self.spark.read.schema(self.spec.schema).option(
                    "basePath", commit.path
                )
                dfs.append(
                    reader.parquet(
                        *(
                            f"{commit.path}/{week}"
                            for week in sorted(weeks - seen_weeks)
                        )
                    )
                )
                seen_weeks |= weeks
        return reduce(DataFrame.unionByName, dfs)
