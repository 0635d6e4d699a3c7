"""Tests that rows per task stay bounded as the input grows. All names and chat lines are synthetic."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhall import Workspace, schemas
from tallyhall.operators import windows
from tallyhall.operators.chat import attribute_senders, extract_submissions
from tallyhall.operators.keyed import upsert_rows
from tallyhall.operators.merging import compute_merge_outcomes
from tallyhall.operators.missed_days import explode_score_cards, build_score_cards
from tallyhall.operators.standings import compute_standings_at_scale
from tallyhall.operators.validation import check_entries
from tallyhall.plans import tally, upkeep
from tallyhall.scratch import materialize
from tallyhall.sizing import GROUP_ROWS_SETTING, SMALL_INPUT_SETTING, TASK_ROWS_SETTING
from tests.support import (
    calendar,
    create_df,
    collect_sorted_rows,
    settings,
    write_inputs,
)

TASK_ROWS = 50


@pytest.fixture
def workspace(spark, tmp_path):
    """Yield a workspace with one pending (null) score and enough final scores for two tasks per core.

    The pending score's result is present in three sources: live scores, score entries and chat lines.
    """
    player_count = 2 * TASK_ROWS * max(spark.sparkContext.defaultParallelism, 4)
    input_dir = write_inputs(
        tmp_path / "in",
        puzzles=calendar(1860, 1860),
        stored_scores=[
            (1, "Ann", 1860, None),
            *((1, f"Player {i}", 1860, 4) for i in range(player_count)),
        ],
        live_scores=[(1, "Ann", 1860, "3", date(2026, 7, 23))],
        score_entries=[(1, 1, "Ann", 1860, "3")],
        chat_lines=[(1, 1, 1, "7/23/26, 9:00 - Ann: Riddle 1860 3/6")],
    )
    with settings(spark, {SMALL_INPUT_SETTING: "0", TASK_ROWS_SETTING: str(TASK_ROWS)}):
        yield Workspace(spark, input_dir, str(tmp_path / "out"))


def get_max_task_rows(workspace, spec):
    rows_per_task = Counter()
    for path in Path(workspace.output_path(spec)).rglob("part-*.parquet"):
        rows_per_task[path.name.split("-")[1]] += pq.read_metadata(path).num_rows
    return max(rows_per_task.values())


def test_merge_outcomes_are_computed_in_bounded_tasks(workspace):
    stored_df = workspace.read(schemas.STORED_SCORES)
    outcomes_df = compute_merge_outcomes(
        stored_df, stored_df.filter("score IS NULL").selectExpr("*", "1 AS seq"), "seq"
    )
    assert (
        max(
            Counter(
                collect_sorted_rows(outcomes_df.selectExpr("spark_partition_id()"))
            ).values()
        )
        < 2 * TASK_ROWS
    )


def test_live_scores_are_migrated_in_bounded_tasks(workspace):
    assert collect_sorted_rows(
        upkeep.migrate_live_scores(workspace).filter("origin = 'live'")
    ) == [(1, "Ann", 1860, 3, "live")]
    assert get_max_task_rows(workspace, schemas.STORED_SCORES) < 2 * TASK_ROWS


def test_entries_are_merged_in_bounded_tasks(workspace):
    assert collect_sorted_rows(
        upkeep.merge_entries(workspace).filter("NOT score <=> 4")
    ) == [(1, "Ann", 1860, 3)]
    assert get_max_task_rows(workspace, schemas.STORED_SCORES) < 2 * TASK_ROWS


def test_exports_are_imported_in_bounded_tasks(workspace):
    import_result = tally.import_exports(workspace)
    assert collect_sorted_rows(import_result.scores.filter("NOT score <=> 4")) == [
        (1, "Ann", 1860, 3)
    ]
    assert collect_sorted_rows(import_result.counts) == [(1, 0, 1, 0)]
    assert get_max_task_rows(workspace, schemas.STORED_SCORES) < 2 * TASK_ROWS


def test_tally_ranks_scores_written_by_multiple_tasks(workspace):
    standings_df = tally.tally_exports(workspace).standings
    player_count = workspace.read(schemas.STORED_SCORES).count()
    assert collect_sorted_rows(standings_df, "score", "week_rank") == [(3, 1.0)] + [
        (4, 1 + player_count / 2)
    ] * (player_count - 1)
    assert get_max_task_rows(workspace, schemas.STORED_SCORES) < 2 * TASK_ROWS


def get_max_partition_rows(df):
    return max(
        Counter(collect_sorted_rows(df.selectExpr("spark_partition_id()"))).values()
    )


def test_entries_are_deduplicated_in_bounded_tasks(spark, workspace):
    row_count = workspace.read(schemas.STORED_SCORES).count()
    entries = [(seq, 1, f"Player {seq}", 1860, None) for seq in range(row_count)]
    duplicated_df = create_df(
        spark, schemas.SCORE_ENTRIES, entries * 2 + entries[:1] * 200
    )
    with settings(spark, {GROUP_ROWS_SETTING: "10"}):
        validated_df = check_entries(duplicated_df, workspace.read(schemas.PUZZLES))
    assert collect_sorted_rows(validated_df, *duplicated_df.columns) == entries
    assert get_max_partition_rows(validated_df) < 2 * TASK_ROWS


@pytest.mark.parametrize("operator", [extract_submissions, attribute_senders])
def test_senders_are_forward_filled_in_bounded_tasks(spark, workspace, operator):
    row_count = workspace.read(schemas.STORED_SCORES).count()
    lines = [
        (1, export_id, 1, "7/23/26, 9:00 - Ann: Riddle 1860 3/6")
        for export_id in range(row_count)
    ]
    result_df = operator(create_df(spark, schemas.CHAT_LINES, lines))
    assert ["Ann" in row for row in collect_sorted_rows(result_df)] == [
        True
    ] * row_count
    assert get_max_partition_rows(result_df) < 2 * TASK_ROWS


def test_score_cards_are_built_in_bounded_tasks(spark, workspace, monkeypatch):
    row_count = workspace.read(schemas.STORED_SCORES).count()
    max_partition_sizes = []
    submissions = [(1, 1, i, f"Player {i}", 1860, "4") for i in range(row_count)]
    submissions += [
        (1, 1, row_count + i, "Ann", 1860, "X" if i else "3") for i in range(200)
    ]
    schema = "league_id BIGINT, export_id BIGINT, line_no BIGINT, player STRING, puzzle BIGINT, token STRING"
    monkeypatch.setattr(
        windows,
        "materialize",
        lambda df: max_partition_sizes.append(get_max_partition_rows(df))
        or materialize(df),
    )
    with settings(spark, {GROUP_ROWS_SETTING: "10"}):
        daily_scores_df = explode_score_cards(
            build_score_cards(create_df(spark, schema, submissions))
        )
    assert Counter(collect_sorted_rows(daily_scores_df, "score")) == {
        (3,): 1,
        (4,): row_count,
    }
    assert max(max_partition_sizes) < 2 * TASK_ROWS


def test_large_folder_import_matches_table_import(workspace, tmp_path):
    (export_dir := tmp_path / "exports").mkdir()
    (export_dir / "league_id=1-export_id=1.txt").write_text(
        "7/23/26, 9:00 - Ann: morning\n\nRiddle 1860 3/6\n"
    )
    import_result = tally.import_exports(workspace, str(export_dir))
    assert collect_sorted_rows(import_result.scores.filter("NOT score <=> 4")) == [
        (1, "Ann", 1860, 3)
    ]


def test_standings_are_computed_and_stored_in_bounded_tasks(spark, workspace):
    skewed_rows = collect_sorted_rows(workspace.read(schemas.STORED_SCORES))
    unskewed_rows = [
        (league, "Ben", 1860, 5) for league in range(2, len(skewed_rows) + 2)
    ]
    prior_week_row = (2, "Ben", 1849, 1855, 9, 1.0, 1.0, 9.0)
    stale_row = (2, "Ben", 1856, 1862, 1, 1.0, 2.0, 10.0)
    write_inputs(
        workspace.input_dir,
        stored_scores=skewed_rows + unskewed_rows,
        stored_standings=[prior_week_row, stale_row],
    )
    with settings(spark, {GROUP_ROWS_SETTING: "10"}):
        standings_df = tally.rebuild_standings(workspace)
        assert (
            get_max_partition_rows(
                compute_standings_at_scale(workspace.read(schemas.STORED_SCORES))
            )
            < 2 * TASK_ROWS
        )
    assert collect_sorted_rows(standings_df.filter("league_id = 2")) == [
        prior_week_row,
        (2, "Ben", 1856, 1862, 5, 1.0, 1.0, 5.0),
    ]
    rank_counts = Counter(collect_sorted_rows(standings_df, "overall_rank"))
    assert rank_counts == {
        (1.0,): len(unskewed_rows) + 2,
        (1 + len(skewed_rows) / 2,): len(skewed_rows) - 1,
    }
    assert get_max_task_rows(workspace, schemas.STORED_STANDINGS) < 2 * TASK_ROWS


def test_partitioned_upsert_matches_default_for_null_and_duplicate_keys(spark):
    stored_df = create_df(
        spark, "id INT, value INT", [(None, 0), (1, 0), (1, 0), (2, 0), (2, 0)]
    )
    incoming_df = create_df(
        spark, "id INT, value INT", [(None, 1), (2, 1), (3, 1), (3, 1)]
    )
    assert collect_sorted_rows(
        upsert_rows(stored_df, incoming_df, ["id"], 3)
    ) == collect_sorted_rows(upsert_rows(stored_df, incoming_df, ["id"]))
