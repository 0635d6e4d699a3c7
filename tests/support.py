"""Test helpers for building small tables and comparing results."""

import itertools
import os
from collections import Counter
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tallyhall import schemas
from tallyhall.sizing import GROUP_ROWS_SETTING, SMALL_INPUT_SETTING
from tallyhall.sources import commits, folders
from tallyhall.streaming.runner import Feed

FORCE_SPLIT_SETTINGS = {SMALL_INPUT_SETTING: "0", GROUP_ROWS_SETTING: "5"}
# With these settings Spark would pack only four files into each task, however small the files are.
HIGH_OPEN_COST_SETTINGS = {
    "spark.sql.files.openCostInBytes": "4m",
    "spark.sql.files.maxPartitionBytes": "16m",
}
ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def to_arrow_table(schema, rows):
    """Convert tuples to an Arrow table. ``schema`` is a DDL string or a ``TableSpec``."""
    fields = (field.split() for field in getattr(schema, "schema", schema).split(","))
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[sql_type]) for name, sql_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, schema, rows):
    return spark.createDataFrame(to_arrow_table(schema, rows))


def export(lines, league=1, export_id=1):
    """Build the ``CHAT_LINES`` rows for one export, numbering lines from 1."""
    return [(league, export_id, line_no, line) for line_no, line in enumerate(lines, 1)]


def calendar(first_puzzle, last_puzzle):
    return [
        (puzzle, date(2026, 7, 23) + timedelta(puzzle - 1860))
        for puzzle in range(first_puzzle, last_puzzle + 1)
    ]


def write_inputs(folder, **tables):
    """Write each named list of tuples as a Parquet input table and return the directory path."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(getattr(schemas, name.upper()), rows),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


class Inbox:
    """A streaming source directory that tests write input files to."""

    def __init__(self, folder):
        folder.mkdir()
        self.folder = folder
        self.feed = Feed(str(folder), drain=True, files_per_batch=1)
        self._numbers = itertools.count()
        self._latest_ns = 0

    def feed_of(self, spec):
        """Return the source config for ``spec``. Exports can span files, so their job reads all available files."""
        return (
            Feed(str(self.folder), drain=True)
            if spec is schemas.CHAT_LINES
            else self.feed
        )

    def deliver(self, rows, spec=schemas.LIVE_MESSAGES):
        temp_path = self.folder / ".draft"
        pq.write_table(to_arrow_table(spec, rows), temp_path)
        # The file source orders files by modification time in milliseconds, so rapid writes could otherwise tie.
        self._latest_ns = max(temp_path.stat().st_mtime_ns, self._latest_ns + 1_000_000)
        os.utime(temp_path, ns=(self._latest_ns, self._latest_ns))
        temp_path.rename(self.folder / f"{next(self._numbers)}.parquet")


def read_rows(folder, table_name):
    """Read an input table as a list of tuples."""
    return arrow_to_tuples(pq.read_table(f"{folder}/{table_name}.parquet"))


def run_sql(folder, sql):
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def arrow_to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame, or the given columns, as sorted tuples with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        arrow_to_tuples(table),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_matches_sql(df, folder, sql):
    """Assert that column names, types and rows match the DuckDB query result. Doubles are compared exactly."""
    actual = df.toArrow()
    expected = run_sql(folder, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual = Counter(arrow_to_tuples(actual))
    expected = Counter(arrow_to_tuples(expected))
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == ([], [])


def get_final_plan(df):
    """Execute the DataFrame and return its physical plan, without the initial plans that AQE replaced."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def scans_of(source):
    """Record the file scans planned by actions in the block whose paths or schema contain the string ``source``."""
    scans = []

    def track_scans(action):
        def wrapper(target, *args, **kwargs):
            df = target._df if isinstance(target, DataFrameWriter) else target
            leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
            for leaf in map(leaves.apply, range(leaves.size())):
                if leaf.nodeName() == "LogicalRelation":
                    scan = f"{leaf.relation().location().rootPaths().mkString()} {leaf.schema().catalogString()}"
                    scans.extend([scan] if source in scan else [])
            return action(target, *args, **kwargs)

        return wrapper

    patched_actions = {
        name: track_scans(getattr(DataFrame, name))
        for name in ("collect", "count", "isEmpty")
    }
    with mock.patch.multiple(DataFrame, **patched_actions):
        with mock.patch.object(
            DataFrameWriter, "parquet", track_scans(DataFrameWriter.parquet)
        ):
            yield scans


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_at_write(number):
    """Allow ``number`` table writes, then fail the next after its data files are written but before its commit marker."""
    write_counter = itertools.count()
    original_rename = folders.rename

    def commit_or_fail(spark, temp_path, marker_path):
        if next(write_counter) >= number:
            # A killed job loses its in-memory record of the directories it wrote.
            (name,) = folders.list_child_names(spark, temp_path)
            commits._written_in_this_run.remove(
                f"{marker_path.rpartition('/_versions/')[0]}/{name}"
            )
            raise Stopped
        original_rename(spark, temp_path, marker_path)

    with mock.patch.object(folders, "rename", commit_or_fail):
        yield
