"""Tests for the streaming tally of exports uploaded in chunks. All chat lines are synthetic."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tallyhall import Workspace, schemas
from tallyhall.operators.uploads import compute_upload_progress
from tallyhall.plans.totals import PlayerTotals
from tallyhall.queries import exports_sql
from tallyhall.sizing import TASK_ROWS_SETTING
from tallyhall.streaming.uploads import start_upload_tally
from tests.support import (
    Inbox,
    assert_matches_sql,
    calendar,
    export,
    create_df,
    collect_sorted_rows,
    scans_of,
    settings,
    stopping_at_write,
    write_inputs,
)

FIRST_EXPORT = export(
    [
        "7/23/26, 9:00 - Ann: Riddle 1860 3/6",
        "7/24/26, 9:00 - Ann: Riddle 1861 4/6",
        "7/24/26, 9:01 - Ben: from yesterday",
        "Riddle 1860 2/6",
    ]
)
SECOND_EXPORT = export(
    ["7/24/26, 9:00 - Ann: Riddle 1861 1/6", "7/24/26, 21:00 - Ben: Riddle 1861 5/6"],
    export_id=2,
)


class Uploader:
    """Writes chat lines and end markers to the stream sources and runs the job until they are processed."""

    def __init__(self, spark, input_dir, folder):
        self.workspace = Workspace(spark, input_dir, str(folder / "out"))
        self.lines = Inbox(folder / "lines")
        self.marks = Inbox(folder / "marks")

    def send(self, lines=(), marks=()):
        for inbox, rows, spec in (
            (self.lines, lines, schemas.CHAT_LINES),
            (self.marks, marks, schemas.END_MARKS),
        ):
            if rows:
                inbox.deliver(rows, spec)
        feed = replace(
            self.lines.feed_of(schemas.CHAT_LINES), marks=str(self.marks.folder)
        )
        return start_upload_tally(self.workspace, feed).finish()

    def table(self, spec):
        return self.workspace.table(spec).read()


def end_marks(lines):
    line_counts = Counter(row[:2] for row in lines)
    return [
        (
            league,
            export_id,
            count,
            max(
                (
                    n
                    for other_league, n in line_counts
                    if other_league == league and n < export_id
                ),
                default=None,
            ),
        )
        for (league, export_id), count in line_counts.items()
    ]


def test_incomplete_export_writes_no_scores_and_blocks_next_export(spark, tmp_path):
    uploader = Uploader(
        spark, write_inputs(tmp_path / "in", puzzles=calendar(1850, 1870)), tmp_path
    )
    assert uploader.send(
        FIRST_EXPORT[:3] + FIRST_EXPORT[:1] + SECOND_EXPORT,
        end_marks(FIRST_EXPORT + SECOND_EXPORT),
    ).isEmpty()
    assert uploader.table(schemas.STORED_SCORES).isEmpty()
    assert collect_sorted_rows(uploader.table(schemas.UPLOADS)) == [
        (1, 1, 4, None, 3, "incomplete"),
        (1, 2, 2, 1, 2, "waiting"),
    ]

    expected_log = [(1, 1, 4, 4, 0, 0, 9), (1, 2, 2, 0, 1, 1, 14)]
    assert collect_sorted_rows(uploader.send(FIRST_EXPORT[3:])) == expected_log
    assert [
        row[3] for row in collect_sorted_rows(uploader.table(schemas.STORED_SCORES))
    ] == [3, 4, 2, 5]
    assert collect_sorted_rows(
        uploader.table(schemas.STORED_STANDINGS), "score", "week_rank"
    ) == [(7, 1.5), (7, 1.5)]

    version = uploader.workspace.table(schemas.STORED_SCORES).version
    assert (
        collect_sorted_rows(
            uploader.send(
                FIRST_EXPORT + SECOND_EXPORT, end_marks(FIRST_EXPORT + SECOND_EXPORT)
            )
        )
        == expected_log
    )
    assert uploader.workspace.table(schemas.STORED_SCORES).version == version
    assert uploader.table(schemas.HELD_LINES).isEmpty()


def test_export_waits_only_for_predecessor_in_its_end_marker(spark):
    uploads_df = create_df(spark, schemas.UPLOADS, [(1, 1, 9, None, 9, "imported")])
    previous_ids = {2: 1, 3: 2, 5: 4, 6: 5, 8: None, 9: 8}
    marks_df = create_df(
        spark,
        schemas.END_MARKS,
        [
            (1, export_id, 1, previous_id)
            for export_id, previous_id in previous_ids.items()
        ],
    )
    lines_df = create_df(
        spark,
        schemas.CHAT_LINES,
        [(1, export_id, 1, "") for export_id in (1, 2, 3, 5, 6, 7, 8)],
    )
    statuses = dict(
        collect_sorted_rows(
            compute_upload_progress(uploads_df, marks_df, lines_df),
            "export_id",
            "status",
        )
    )
    expected = {"imported": (1, 2, 3, 8), "waiting": (5, 6), "incomplete": (7, 9)}
    assert statuses == {
        export_id: status
        for status, export_ids in expected.items()
        for export_id in export_ids
    }


def test_out_of_order_chunks_with_failure_at_each_write_match_batch_tally(
    spark, messy, messy_dir, tmp_path
):
    uploader = Uploader(spark, messy_dir, tmp_path)
    rng = random.Random(3)
    lines = messy["chat_lines"]
    marks = end_marks(lines)
    assert not uploader.send(
        [row for row in lines if row[1] < 3 or rng.random() < 0.5], marks[:9]
    ).isEmpty()
    # Fail before writing the scores, then the standings, uploads and lines. Retries skip the merge once it has committed.
    for attempt, write_index in enumerate((2, 3, 1, 2)):
        with stopping_at_write(write_index), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            uploader.send(
                *([rng.sample(lines, len(lines)), marks[:12]] if attempt == 0 else [])
            )
    assert_matches_sql(uploader.send(marks=marks), messy_dir, exports_sql.IMPORT_LOG)
    assert_matches_sql(
        uploader.table(schemas.STORED_SCORES), messy_dir, exports_sql.IMPORT_EXPORTS
    )
    assert_matches_sql(
        uploader.table(schemas.STORED_STANDINGS), messy_dir, exports_sql.TALLY_EXPORTS
    )
    assert_matches_sql(
        uploader.table(schemas.QUARANTINED_RESULTS),
        messy_dir,
        exports_sql.QUARANTINED_RESULTS,
    )
    assert uploader.table(schemas.HELD_LINES).isEmpty()


def test_large_uploads_produce_same_import_log(
    spark, messy, messy_dir, tmp_path, split_groups
):
    log_df = Uploader(spark, messy_dir, tmp_path).send(
        messy["chat_lines"], end_marks(messy["chat_lines"])
    )
    assert_matches_sql(log_df, messy_dir, exports_sql.IMPORT_LOG)


def test_upload_progress_counts_duplicate_lines_once(spark):
    marks_df = create_df(spark, schemas.END_MARKS, end_marks(FIRST_EXPORT))
    lines_df = create_df(spark, schemas.CHAT_LINES, FIRST_EXPORT[:2] * 3)
    progress_df = compute_upload_progress(
        create_df(spark, schemas.UPLOADS, []), marks_df, lines_df
    )
    assert collect_sorted_rows(progress_df, "received", "status") == [(2, "incomplete")]


def test_batches_over_pushdown_and_broadcast_limits_leave_other_leagues_pending(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyhall.streaming.uploads.MAX_PUSHED_VALUES", 0)
    monkeypatch.setattr("tallyhall.operators.uploads.MAX_BROADCAST_EXPORTS", 0)
    uploader = Uploader(
        spark, write_inputs(tmp_path / "in", puzzles=calendar(1850, 1870)), tmp_path
    )
    assert uploader.send(FIRST_EXPORT[:3] * 2 + export(["hello"], league=2)).isEmpty()
    assert collect_sorted_rows(
        uploader.send(FIRST_EXPORT[1:], end_marks(FIRST_EXPORT))
    ) == [(1, 1, 4, 4, 0, 0, 9)]
    assert collect_sorted_rows(
        uploader.table(schemas.UPLOADS), "received", "status"
    ) == [(1, "incomplete"), (4, "imported")]
    assert collect_sorted_rows(uploader.table(schemas.HELD_LINES)) == [
        (2, 1, 1, None, None, None)
    ]


def test_buffered_lines_are_scanned_only_for_counting_and_import(
    spark, tmp_path, monkeypatch, split_groups
):
    monkeypatch.setattr("tallyhall.streaming.uploads.MAX_PUSHED_VALUES", 0)
    uploader = Uploader(
        spark, write_inputs(tmp_path / "in", puzzles=calendar(1850, 1870)), tmp_path
    )
    buffer_path = uploader.workspace.output_path(schemas.HELD_LINES)
    uploader.send(FIRST_EXPORT[:3])
    with scans_of(buffer_path) as scans:
        uploader.send(marks=end_marks(FIRST_EXPORT))
    assert not scans
    assert collect_sorted_rows(uploader.table(schemas.UPLOADS)) == [
        (1, 1, 4, None, 3, "incomplete")
    ]

    uploader.workspace.table(schemas.HELD_LINES).compact()
    with scans_of(buffer_path) as scans, settings(spark, {TASK_ROWS_SETTING: "1"}):
        log_df = uploader.send(FIRST_EXPORT[2:] * 5)
    # One scan for the count. The import plan references the table twice, and Spark reuses the shuffle exchange for both.
    assert len(scans) == 3
    assert collect_sorted_rows(log_df) == [(1, 1, 4, 4, 0, 0, 9)]
    assert uploader.table(schemas.HELD_LINES).isEmpty()


def test_null_fields_and_duplicate_lines_do_not_affect_import(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in",
        puzzles=calendar(1850, 1870),
        stored_scores=[(1, "Ben", 1860, None)],
    )
    uploader = Uploader(spark, input_dir, tmp_path)
    lines = [*FIRST_EXPORT, (1, 1, 5, None)]
    (scores_table := uploader.workspace.continued_table(schemas.STORED_SCORES)).create()
    PlayerTotals(uploader.workspace, scores_table).refresh()
    null_key_lines = [
        (1, 1, None, "7/23/26, 9:00 - Cy: Riddle 1860 1/6"),
        (1, None, 1, "hello"),
    ]
    assert uploader.send(lines * 2 + null_key_lines).isEmpty()
    assert collect_sorted_rows(uploader.send(marks=end_marks(lines) * 2)) == [
        (1, 1, 5, 3, 1, 0, 9)
    ]
    assert collect_sorted_rows(
        uploader.table(schemas.UPLOADS), "received", "status"
    ) == [(1, "incomplete"), (5, "imported")]
    assert collect_sorted_rows(uploader.table(schemas.PLAYER_TOTALS)) == [
        (1, "Ann", 7, 0),
        (1, "Ben", 2, 0),
    ]


def test_new_lines_are_scanned_only_for_counting_and_buffering(
    spark, tmp_path, split_groups
):
    uploader = Uploader(
        spark, write_inputs(tmp_path / "in", puzzles=calendar(1850, 1870)), tmp_path
    )
    lines = [
        *FIRST_EXPORT,
        (1, 1, 5, None),
        (1, None, 1, "hello"),
        (None, 1, 1, "hello"),
    ]
    with scans_of("line_count:bigint,previous_export_id:bigint>") as scans:
        assert uploader.send(lines * 2).isEmpty()
    # Two scans of the materialized batch for its lines, and two for its end markers.
    assert len(scans) == 4
    buffered_df = uploader.table(schemas.HELD_LINES).filter(
        "league_id = 1 AND export_id = 1"
    )
    assert collect_sorted_rows(buffered_df, "line_no") == [
        (line_no,) for line_no in range(1, 6)
    ]
    assert uploader.table(schemas.HELD_LINES).count() == len(lines)
