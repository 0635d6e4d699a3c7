"""Tests that jobs avoid redundant table scans and still give correct results. All names and chat lines are synthetic."""

from datetime import datetime, timezone

import pytest

from tallyhall import Workspace, schemas
from tallyhall.plans import tally
from tallyhall.plans.merge import prepare_merge, write_merge
from tallyhall.plans.totals import PlayerTotals
from tallyhall.streaming import league_jobs
from tests.support import (
    Inbox,
    calendar,
    export,
    create_df,
    collect_sorted_rows,
    scans_of,
    write_inputs,
)

NOON = datetime(2026, 7, 24, 12, tzinfo=timezone.utc)


@pytest.fixture
def workspace(spark, tmp_path):
    """Return a workspace with stored scores and current totals. The input has a duplicate pending row and a null player."""
    score_rows = [
        (1, "Ann", 1859, 4),
        (1, "Ann", 1860, 7),
        *[(1, "Ben", 1860, None)] * 2,
        (1, None, 1859, 2),
    ]
    chat_lines = export(
        ["7/23/26, 9:00 - Ann: Riddle 1860 3/6", "7/23/26, 9:00 - Ben: Riddle 1860 5/6"]
    )
    input_dir = write_inputs(
        tmp_path / "in",
        puzzles=calendar(1850, 1870),
        stored_scores=score_rows,
        chat_lines=chat_lines,
    )
    workspace = Workspace(spark, input_dir, str(tmp_path / "out"))
    (scores_table := workspace.continued_table(schemas.STORED_SCORES)).create()
    PlayerTotals(workspace, scores_table).refresh()
    return workspace


def read_player_totals(workspace):
    return collect_sorted_rows(workspace.table(schemas.PLAYER_TOTALS).read())


def test_import_scans_scores_once(workspace, any_size):
    with scans_of(workspace.output_path(schemas.STORED_SCORES)) as scans:
        tally.import_exports(workspace)
    assert len(scans) == 1
    assert read_player_totals(workspace) == [
        (1, None, 2, 0),
        (1, "Ann", 11, 0),
        (1, "Ben", 5, 0),
    ]


def test_corrections_batch_scans_scores_once(workspace, tmp_path):
    inbox = Inbox(tmp_path / "inbox")
    inbox.deliver(
        [(1, 1, "Ann", 1860, None, NOON), (2, 1, "Cy", 1860, 6, NOON)],
        schemas.SCORE_CORRECTIONS,
    )
    with scans_of(workspace.output_path(schemas.STORED_SCORES)) as scans:
        league_jobs.start_score_corrections(workspace, inbox.feed).finish()
    assert len(scans) == 1
    assert read_player_totals(workspace) == [
        (1, None, 2, 0),
        (1, "Ann", 4, 1),
        (1, "Ben", 0, 0),
        (1, "Cy", 6, 1),
    ]


def test_totals_stay_correct_after_writes_with_null_keys_or_duplicates(
    workspace, tmp_path
):
    scores_table = workspace.table(schemas.STORED_SCORES)
    inbox = Inbox(tmp_path / "inbox")
    rows = [
        (1, 1, "Ben", 1860, 5),
        (1, 1, "Ben", 1860, 5),
        (2, None, "Ben", 1860, 1),
        (3, 1, None, 1860, 1),
    ]
    incoming = create_df(
        workspace.spark, f"seq BIGINT, {scores_table.spec.schema}", rows
    )
    write_merge(workspace, scores_table, prepare_merge(scores_table, incoming, "seq"))
    for seq in (1, 2):
        corrections = [
            (seq, 1, "Ann", 1860, seq, NOON),
            (seq + 2, None, "Ann", 1860, 6, NOON),
        ]
        inbox.deliver(corrections * 2, schemas.SCORE_CORRECTIONS)
    league_jobs.start_score_corrections(workspace, inbox.feed).finish()
    assert read_player_totals(workspace) == [
        (1, None, 2, 0),
        (1, "Ann", 6, 1),
        (1, "Ben", 5, 0),
    ]
