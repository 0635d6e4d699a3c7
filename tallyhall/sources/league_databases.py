"""Read legacy league scores from SQLite files, one league per file.

A tally file has a ``scores(player, puzzle, score)`` table and optionally a ``leaderboard`` table. In a bot file,
``scores`` also has a ``date`` column, and ``score`` is the raw token as posted. The league id is parsed from the path,
e.g. ``league_id=7/scores.db``. Each file is read as binary and deserialized in memory by a task, so any file system
works and no file is locked or modified. The files are not splittable, and Spark rejects any larger than 2 GB.
"""

import sqlite3
from collections import defaultdict
from collections.abc import Iterator
from contextlib import closing
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhall.schemas import (
    LIVE_SCORES,
    QUARANTINED_DATABASES,
    STORED_SCORES,
    STORED_STANDINGS,
)
from tallyhall.sources.export_files import (
    extract_id_from_path,
    list_input_files,
    scan_folder_recursive,
)

TABLE_SPECS = {
    "scores": STORED_SCORES,
    "standings": STORED_STANDINGS,
    "live_scores": LIVE_SCORES,
}
COLUMN_TYPES = {"table_name": "STRING", "modified": "BIGINT", "position": "BIGINT"} | {
    column: sql_type
    for spec in (*TABLE_SPECS.values(), QUARANTINED_DATABASES)
    for column, sql_type in spec.types.items()
}
ROWS_AT_ONCE = 10_000


class _RejectedFileError(Exception):
    """Raised when a file cannot be loaded. The arguments are its ``reject_reason`` and ``detail``."""


def read_league_databases(
    spark: SparkSession, folder: str, puzzle_column: str = "puzzle"
) -> DataFrame:
    """Read all ``*.db`` files under ``folder``, tagging each row with its ``table_name`` from ``TABLE_SPECS``.

    Each row includes its file's ``path`` and ``modified`` time, and its ``position`` in the source table. An invalid
    file produces a final row whose ``reject_reason`` is ``no_league``, ``unreadable``, ``unknown_kind`` or
    ``bad_values``. Callers must then discard any earlier rows from that file.
    """
    schema = StructType.fromDDL(", ".join(map(" ".join, COLUMN_TYPES.items())))
    arrow_schema = to_arrow_schema(schema)

    def build_batch(
        chunks: list[tuple[int, dict, dict[str, pa.Array]]],
    ) -> pa.RecordBatch:
        row_counts, constants, arrays = zip(*chunks)
        chunk_indices = pa.array(np.repeat(np.arange(len(row_counts)), row_counts))

        def build_column(field: pa.Field) -> pa.Array:
            if field.name in arrays[0]:
                return pa.concat_arrays([chunk[field.name] for chunk in arrays])
            return pa.array(
                [chunk.get(field.name) for chunk in constants], field.type
            ).take(chunk_indices)

        return pa.record_batch(
            {field.name: build_column(field) for field in arrow_schema}
        )

    def iter_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, dict, dict[str, pa.Array]]]:
        for batch in batches:
            for file_info, content in zip(
                batch.drop_columns("content").to_pylist(), batch["content"]
            ):
                try:
                    if file_info["league_id"] is None:
                        raise _RejectedFileError(
                            "no_league", "the path holds no league_id=<number>"
                        )
                    for table_name, arrays in _read_file(
                        content.as_buffer(), puzzle_column, arrow_schema
                    ):
                        yield len(arrays["player"]), file_info | {
                            "table_name": table_name
                        }, arrays
                except _RejectedFileError as error:
                    yield 1, file_info | dict(
                        zip(("reject_reason", "detail"), error.args)
                    ), {}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Buffer rows across files, since most files are too small to justify a batch of their own.
        chunks_by_table = defaultdict(list)
        buffered_rows = 0
        for row_count, constants, arrays in iter_chunks(batches):
            chunks_by_table[constants.get("table_name")].append(
                (row_count, constants, arrays)
            )
            if (buffered_rows := buffered_rows + row_count) >= ROWS_AT_ONCE:
                yield from map(build_batch, chunks_by_table.values())
                chunks_by_table = defaultdict(list)
                buffered_rows = 0
        yield from map(build_batch, chunks_by_table.values())

    files_df = scan_folder_recursive(spark, folder, "binaryFile", pathGlobFilter="*.db")
    league_id = extract_id_from_path(F.col("path"), "league_id")
    modified = F.unix_micros("modificationTime")
    # Spark returns no row for an empty file, so find those from the file listing.
    empty_files_df = (
        list_input_files(files_df)
        .subtract(files_df.select("path"))
        .withColumn("reject_reason", F.lit("unreadable"))
    )
    contents_df = files_df.select(
        "path", league_id.alias("league_id"), modified.alias("modified"), "content"
    )
    return contents_df.mapInArrow(read_partition, schema).unionByName(
        empty_files_df, allowMissingColumns=True
    )


def _read_file(
    content: pa.Buffer, puzzle_column: str, arrow_schema: pa.Schema
) -> Iterator[tuple[str, dict[str, pa.Array]]]:
    """Yield a SQLite file's rows in chunks, each as a ``TABLE_SPECS`` table name and its Arrow columns."""
    try:
        with closing(sqlite3.connect(":memory:")) as connection:
            connection.deserialize(content)
            for table_name, query in _build_select_queries(
                connection, puzzle_column
            ).items():
                spec, cursor, position = (
                    TABLE_SPECS[table_name],
                    connection.execute(query),
                    0,
                )
                while rows := cursor.fetchmany(ROWS_AT_ONCE):
                    named_columns = zip(spec.columns[1:], zip(*rows))
                    arrays = {
                        name: _to_arrow_array(values, arrow_schema.field(name).type)
                        for name, values in named_columns
                    }
                    if any(arrays[name].null_count for name in spec.key[1:]):
                        raise _RejectedFileError(
                            "bad_values",
                            f"a row for {table_name} lacks its {' or '.join(spec.key[1:])}",
                        )
                    positions = np.arange(position, position := position + len(rows))
                    yield table_name, arrays | {"position": pa.array(positions)}
    except sqlite3.Error as error:
        raise _RejectedFileError("unreadable", str(error)) from error
    except pa.ArrowException as error:
        raise _RejectedFileError("bad_values", str(error)) from error


def _to_arrow_array(values: tuple, target_type: pa.DataType) -> pa.Array:
    """Convert values to an Arrow array. The type is inferred first because only a cast rejects lossy conversions."""
    array = pa.array(values)
    return array if array.type == target_type else array.cast(target_type)


def _build_select_queries(
    connection: sqlite3.Connection, puzzle_column: str
) -> dict[str, str]:
    """Build a query for each ``TABLE_SPECS`` table that the file populates, selecting its columns after ``league_id``."""

    @cache
    def get_column_names(table: str) -> set[str]:
        return {
            name.lower()
            for (name,) in connection.execute(
                "SELECT name FROM pragma_table_info(?)", [table]
            )
        }

    def build_select(table: str, *columns: str) -> str:
        if missing := [
            column
            for column in columns
            if column.lower() not in get_column_names(table)
        ]:
            raise _RejectedFileError(
                "unknown_kind", f"no table {table} with {', '.join(missing)}"
            )
        quoted = ('"' + column.replace('"', '""') + '"' for column in columns)
        return f"SELECT {', '.join(quoted)} FROM {table}"

    if "date" in get_column_names("scores"):
        return {
            "live_scores": build_select(
                "scores", "player", puzzle_column, "score", "date"
            )
        }
    queries = {"scores": build_select("scores", "player", puzzle_column, "score")}
    if get_column_names("leaderboard"):
        metric_cols = ("score", "rank", "overall_rank", "overall_score")
        queries["standings"] = build_select(
            "leaderboard", "player", "week_start", "week_end", *metric_cols
        )
    return queries
