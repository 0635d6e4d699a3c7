"""Tests for reading and parsing chat exports. All chat lines are synthetic."""

import gzip
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from tallyhall import Rules
from tallyhall.operators import chat, chat_checks
from tallyhall.schemas import CHAT_LINES, PUZZLES
from tallyhall.scratch import materialize
from tallyhall.sources import export_files
from tallyhall.sources.export_files import (
    read_export_file,
    read_export_files,
    read_named_files,
)
from tests.support import (
    HIGH_OPEN_COST_SETTINGS,
    FORCE_SPLIT_SETTINGS,
    calendar,
    export,
    get_final_plan,
    create_df,
    collect_sorted_rows,
    settings,
)

WIN = "🟩🟩🟩🟩🟩"
MISS = "⬛🟨⬛⬛🟩"


def test_results_are_attributed_to_preceding_header(spark, any_size):
    first_export = [
        "Riddle 1,860 4/6",
        "1/25/26, 1:32 AM - Mary-Jane: Riddle 1,681 5/6*",
        *["filler"] * 20,
        "riddle 500 x/6",
        "01/26/26, 13:32 - Ben joined by invitation",
        "Riddle 501 2/6",
        "1/27/26, 1:32 AM - Cy: Welcome!",
        "1/27/2026, 1:33 AM - Di: Riddle 502 3/6",
    ]
    lines_df = create_df(
        spark,
        CHAT_LINES,
        export(first_export) + export(["Riddle 503 1/6"], export_id=2),
    )
    assert collect_sorted_rows(chat.extract_submissions(lines_df)) == [
        (1, 1, 1, "Unknown", 1860, "4"),
        (1, 1, 2, "Mary-Jane", 1681, "5"),
        (1, 1, 23, "Mary-Jane", 500, "X"),
        (1, 1, 25, "Unknown", 501, "2"),
        (1, 1, 27, "Cy", 502, "3"),
        (1, 2, 1, "Unknown", 503, "1"),
    ]


def test_custom_header_pattern(spark):
    lines_df = create_df(
        spark, CHAT_LINES, export(["[27.1.2026] - Di: look", "Riddle 502 3/6"])
    )
    assert collect_sorted_rows(
        chat.extract_submissions(lines_df, Rules(header_pattern=r"^\[[0-9.]+\]")),
        "player",
    ) == [("Di",)]


def test_messages_are_assembled_in_line_order(spark, any_size):
    continuation_lines = [str(number) for number in range(30)]
    rows = export(
        [
            "a-b: cut off",
            "",
            "7/24/26, 9:05 PM - Ann: see: this",
            *continuation_lines,
            "",
            "7/24/26, Ben left",
        ]
    )
    assert collect_sorted_rows(
        chat.assemble_messages(create_df(spark, CHAT_LINES, rows[::-1]))
    ) == [
        (1, 1, 1, "Unknown", None, "a-b: cut off", 2),
        (
            1,
            1,
            3,
            "Ann",
            datetime(2026, 7, 24, 21, 5),
            "\n".join(["see: this", *continuation_lines]),
            32,
        ),
        (1, 1, 35, "Unknown", None, "7/24/26, Ben left", 1),
    ]


def test_tile_rows_stop_at_next_header_or_result(spark, any_size):
    lines = [
        WIN,
        "1/1/26, 9:00 - Ann: Riddle 1 2/6",
        MISS,
        "so close 3/6",
        MISS,
        f" {WIN} ",
    ]
    lines += [
        "Riddle 2 1/6",
        WIN,
        "Riddle 3 1/6",
        MISS,
        "Riddle 4 3/6",
        "1/1/26, 9:01 - Ben: nice",
        WIN,
    ]
    assert collect_sorted_rows(
        chat_checks.find_tile_mismatches(create_df(spark, CHAT_LINES, export(lines)))
    ) == [
        (1, 1, 2, "Ann", 1, "2", 3, "3"),
        (1, 1, 9, "Ann", 3, "1", 1, "X"),
    ]


def test_rejected_lines_include_reason(spark):
    lines = [
        "Riddle 1860 3/6",
        "Riddle 1860 7/6",
        "Riddle , 3/6",
        "Riddle 18600 3/6",
        "3/6 of a riddle",
    ]
    lines_df = create_df(spark, CHAT_LINES, export(lines))
    puzzles_df = create_df(spark, PUZZLES, calendar(1860, 1860))
    assert collect_sorted_rows(
        chat_checks.rejected_lines(lines_df, puzzles_df), "line_no", "reason"
    ) == [
        (2, "malformed"),
        (3, "bad_number"),
        (4, "unknown_puzzle"),
    ]


def test_only_line_feeds_and_carriage_returns_terminate_lines(spark, tmp_path):
    special_chars_line = " d\N{LINE SEPARATOR}e\x85f\v\f\0🦊 "
    nested_dir = tmp_path / "league_id=-4" / "export_id=12"
    nested_dir.mkdir(parents=True)
    (nested_dir / "my chat.txt").write_bytes(
        f"\N{BYTE ORDER MARK}a\r\n\nb\rb\n{special_chars_line}\nlast".encode()
    )
    (tmp_path / "league_id=5-export_id=1.txt").write_bytes(b"\n")
    (tmp_path / "league_id=5-export_id=2.txt").write_bytes(b"")
    (tmp_path / "league_id=5-export_id=3.txt").write_bytes(b"z\r\n\r\n")
    expected = (
        export(["a", "", "b", "b", special_chars_line, "last"], -4, 12)
        + export([""], 5, 1)
        + export(["z", ""], 5, 3)
    )
    assert collect_sorted_rows(read_export_files(spark, str(tmp_path))) == expected


@pytest.mark.parametrize("split_bytes", ["5", "1m"])
def test_reads_gzip_and_invalid_utf8_files_at_any_split_size(
    spark, tmp_path, split_bytes
):
    (tmp_path / "league_id=1-export_id=1.txt.gz").write_bytes(
        gzip.compress(b"one\ntwo\nthree\n")
    )
    # Deliberately contains an invalid UTF-8 byte.
    (tmp_path / "league_id=1-export_id=2.txt").write_bytes(b"fine\nbad \xff\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        actual = collect_sorted_rows(read_export_files(spark, str(tmp_path)))
    assert actual == export(["one", "two", "three"]) + export(
        ["fine", "bad \ufffd"], 1, 2
    )


def test_line_numbers_are_continuous_across_splits(spark, tmp_path):
    lines = [f"line {number} " + "🟩" * (number % 7) for number in range(30_000)]
    lines[9000] = "longer than a split " * 5000
    exports = {1: lines, 2: lines[::-1], 3: lines[:10]}
    for export_id, export_lines in exports.items():
        (tmp_path / f"league_id=1-export_id={export_id}.txt").write_bytes(
            "\r\n".join([*export_lines, ""]).encode()
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "30k",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        actual = collect_sorted_rows(read_export_files(spark, str(tmp_path)))
    assert actual == [
        row
        for export_id, export_lines in exports.items()
        for row in export(export_lines, 1, export_id)
    ]


def test_path_without_export_id_raises(spark, tmp_path):
    (tmp_path / "league_id=1.txt").write_text("hello\n")
    with pytest.raises(SparkRuntimeException, match="no export_id"):
        read_export_files(spark, str(tmp_path))


def test_duplicate_files_for_one_export_raise(spark, tmp_path):
    for name in ("league_id=1-export_id=2.txt", "league_id=1-export_id=2 (copy).txt"):
        (tmp_path / name).write_text("hello\n")
    with pytest.raises(ValueError, match="export 2 of league 1"):
        read_export_files(spark, str(tmp_path))


def test_lines_are_not_materialized_or_shuffled_and_small_files_skip_line_count(
    spark, tmp_path
):
    (tmp_path / "league_id=1-export_id=1.txt").write_text("line\n" * 50)
    (tmp_path / "league_id=1-export_id=2.txt").write_text("line\n" * 500)
    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": "1k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, small_split_settings):
        lines_df = read_export_files(spark, str(tmp_path))
        assert collect_sorted_rows(lines_df) == export(["line"] * 50) + export(
            ["line"] * 500, 1, 2
        )
        plan = lines_df._jdf.queryExecution().executedPlan().toString()
    lines_plan, counts_plan = plan.split("== Initial Plan ==")[-1].split(
        "BroadcastExchange"
    )
    assert (
        "parquet" not in plan
        and "Exchange" not in lines_plan
        and "value#" not in counts_plan
    )
    assert "file_size > 1024" in counts_plan


@pytest.mark.parametrize("name", ["Chat with {Zoë} [1]* 100%.txt", "_chat.txt"])
def test_read_export_file_accepts_any_file_name_and_uses_given_ids(
    spark, tmp_path, name
):
    (tmp_path / name).write_text("one\ntwo\n")
    (tmp_path / "Chat with Zoë 1 100%.txt").write_text("another chat\n")
    assert collect_sorted_rows(
        read_export_file(spark, str(tmp_path / name), 4, 9)
    ) == export(["one", "two"], 4, 9)
    with pytest.raises(FileNotFoundError):
        read_export_file(spark, str(tmp_path), 4, 9)


def test_small_exports_share_partitions_alongside_large_split_export(spark, tmp_path):
    exports = {number: [str(number)] for number in range(200)} | {
        200: [f"{n:1000}" for n in range(9000)]
    }
    for export_id, export_lines in exports.items():
        (tmp_path / f"league_id=1-export_id={export_id}.txt").write_text(
            "\n".join([*export_lines, ""])
        )
    with settings(spark, HIGH_OPEN_COST_SETTINGS):
        lines_df = read_export_files(spark, str(tmp_path))
        assert 1 < lines_df.selectExpr("spark_partition_id()").distinct().count() <= 5
        assert collect_sorted_rows(lines_df) == [
            row
            for export_id, export_lines in exports.items()
            for row in export(export_lines, 1, export_id)
        ]


def test_small_uncompressed_files_bypass_text_source_with_same_result(spark, tmp_path):
    bom = "\N{BYTE ORDER MARK}".encode()
    # Deliberately includes invalid UTF-8 bytes.
    contents = [
        bom,
        bom + b"\n",
        bom * 2 + b"a\n" + bom,
        b"\r\r\n\n\r",
        b"\xf0\x9f\n\xe2\r\xff\xe2\x82",
        b" ",
        b"",
    ]
    for export_id, content in enumerate(contents):
        (tmp_path / f"league_id=1-export_id={export_id}.txt").write_bytes(content)
    uncompressed_df = read_export_files(spark, str(tmp_path))
    for lines_df in (uncompressed_df, read_named_files(spark, str(tmp_path))[1]):
        plan = get_final_plan(lines_df)
        assert not any(
            node in plan for node in ("FileScan text", "MapInArrow", "Exchange")
        )
    for export_id, content in enumerate(contents):
        (tmp_path / f"league_id=2-export_id={export_id}.txt.gz").write_bytes(
            gzip.compress(content)
        )
    compressed_df = read_export_files(spark, str(tmp_path)).filter("league_id = 2")
    assert collect_sorted_rows(
        uncompressed_df.drop("league_id")
    ) == collect_sorted_rows(compressed_df.drop("league_id"))
    assert uncompressed_df.count() == 11


@pytest.mark.parametrize("most_named", [1, 2])
def test_large_and_compressed_files_are_read_once_regardless_of_file_count(
    spark, tmp_path, monkeypatch, most_named
):
    monkeypatch.setattr(export_files, "MAX_NAMED_FILES", most_named)
    large_export = [f"line {number}" for number in range(400)]
    (nested_dir := tmp_path / "league_id=1" / "export_id=1").mkdir(parents=True)
    (nested_dir / "Chat {a+b} [1]* 100%.txt").write_text("\n".join(large_export))
    (tmp_path / "league_id=1-export_id=2.txt.gz").write_bytes(
        gzip.compress(b"packed\n")
    )
    (tmp_path / "league_id=1-export_id=3.TXT").write_text("plain\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        actual = collect_sorted_rows(read_export_files(spark, str(tmp_path)))
    assert actual == export(large_export) + export(["packed"], 1, 2) + export(
        ["plain"], 1, 3
    )


def test_deduplicate_posts_uses_one_shuffle_and_matches_skewed_league_path(spark):
    early = "7/24/26, 9:05 - Ann: hi"
    late = "7/24/26, 9:06 - Ben: hi"
    rows = export([late, early, early]) + export([early] * 3, 1, 2) + export([early], 2)
    messages_df = materialize(
        chat.assemble_messages(create_df(spark, CHAT_LINES, rows))
    )
    posts_df = chat.deduplicate_posts(messages_df)
    columns = ("league_id", "message_no", "export_id", "line_no", "copies")
    expected = [
        (1, 1, 1, 2, 2),
        (1, 2, 1, 3, 2),
        (1, 3, 2, 3, 1),
        (1, 4, 1, 1, 1),
        (2, 1, 1, 1, 1),
    ]
    assert collect_sorted_rows(posts_df, *columns) == expected
    assert get_final_plan(posts_df).count("Exchange") == 1
    with settings(spark, FORCE_SPLIT_SETTINGS):
        assert collect_sorted_rows(
            chat.deduplicate_posts(messages_df)
        ) == collect_sorted_rows(posts_df)
