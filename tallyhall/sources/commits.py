"""Commit protocol for immutable, versioned Parquet folders.

Plain Parquet has no transactions, and overwriting a table in place loses data if the job fails midway. Every write
therefore goes to a new folder, which becomes visible only once the ``_versions/<number>`` marker references it. The
marker is created by a rename, so only one of two concurrent writers can succeed. Where renames are not atomic, as on
some object stores, readers detect the duplicate commit. The marker also stores the commit metadata (``notes``), such
as a streaming batch id, so that it is committed together with the data.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrameWriter, SparkSession

from tallyhall.sources import folders
from tallyhall.sources.side_by_side import wait_for_turn

ATTEMPTS = 5
CommitMetadata = Mapping[str, Any]
NO_NOTES: CommitMetadata = MappingProxyType({})

_written_in_this_run: set[str] = set()


@dataclass(frozen=True)
class Commit:
    """A committed folder covering table versions ``first`` through ``last``."""

    first: int
    last: int
    path: str


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the table first. This write had no effect and can be retried."""


def retry_on_conflict(operation: Callable[[], None]) -> None:
    """Run ``operation``, retrying on write conflicts. It must be idempotent and reload its tables on each attempt."""
    for _ in range(ATTEMPTS - 1):
        with suppress(ConcurrentWriteError):
            return operation()
    operation()


def is_committed(spark: SparkSession, table_path: str, version: int) -> bool:
    """Return whether ``version`` of the table has been committed."""
    return folders.exists(spark, f"{table_path}/_versions/{version}")


def write_commit(
    spark: SparkSession,
    writer: DataFrameWriter,
    table_path: str,
    first: int,
    last: int,
    notes: CommitMetadata = NO_NOTES,
) -> Commit:
    """Write a new folder and commit it as version ``last``."""
    folder_name = f"write=v{first}-{last}-{uuid.uuid4().hex[:8]}"
    writer.parquet(f"{table_path}/{folder_name}")
    _written_in_this_run.add(f"{table_path}/{folder_name}")
    wait_for_turn()
    staging_path = f"{table_path}/_versions/_{uuid.uuid4().hex}"
    marker_path = f"{table_path}/_versions/{last}"
    folders.write_text(spark, f"{staging_path}/{folder_name}", json.dumps(dict(notes)))
    folders.rename(spark, staging_path, marker_path)
    if not folders.exists(spark, f"{marker_path}/{folder_name}"):
        raise ConcurrentWriteError(
            f"another job has written {table_path} since this one read it"
        )
    return Commit(first, last, f"{table_path}/{folder_name}")


def read_commit_metadata(spark: SparkSession, commit: Commit) -> CommitMetadata:
    """Read the metadata stored with a commit."""
    table_path, _, folder_name = commit.path.rpartition("/")
    return json.loads(
        folders.read_text(spark, f"{table_path}/_versions/{commit.last}/{folder_name}")
        or "{}"
    )


def get_current_commits(
    spark: SparkSession, table_path: str, version: int | None = None
) -> list[Commit]:
    """Return the commits that make up ``version`` (default: latest), oldest first, without listing the table folder."""
    if version is None:
        bound = 1
        while is_committed(spark, table_path, bound - 1):
            bound *= 2
        version = (
            bisect_left(
                range(bound - 1),
                True,
                key=lambda candidate: not is_committed(spark, table_path, candidate),
            )
            - 1
        )
    commits: list[Commit] = []
    while version >= 0:
        names = [
            name
            for name in folders.list_child_names(
                spark, f"{table_path}/_versions/{version}"
            )
            if name[0] != "_"
        ]
        if len(names) != 1:
            raise RuntimeError(
                f"version {version} of {table_path} names {len(names)} folders instead of one"
            )
        commits.append(_parse_commit(table_path, names[0]))
        version = commits[-1].first - 1
    return commits[::-1]


def find_superseded_folders(spark: SparkSession, table_path: str) -> list[str]:
    """Return the folders superseded by the latest snapshot, including those left by aborted writes."""
    names = (
        name
        for name in folders.list_child_names(spark, table_path)
        if name.startswith("write=")
    )
    commits = [_parse_commit(table_path, name) for name in names]
    current = get_current_commits(spark, table_path)
    return [
        commit.path
        for commit in commits
        if current and commit.last <= current[0].last and commit != current[0]
    ]


def remove_superseded(spark: SparkSession, table_path: str) -> list[str]:
    """Delete the superseded folders written by this run. Return those from other runs without deleting them."""
    paths = find_superseded_folders(spark, table_path)
    for path in _written_in_this_run.intersection(paths):
        folders.remove(spark, path)
    return [path for path in paths if path not in _written_in_this_run]


def _parse_commit(table_path: str, name: str) -> Commit:
    first, last, _ = name.removeprefix("write=v").split("-", 2)
    return Commit(int(first), int(last), f"{table_path}/{name}")
