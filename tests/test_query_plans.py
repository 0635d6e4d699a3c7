"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from tallyhall.queries import exports, players, scores, standings
from tests.support import get_final_plan


@pytest.fixture
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_range_filters_are_pushed_down_to_parquet_scan(spark, folder):
    assert "GreaterThanOrEqual(puzzle,1865)" in get_final_plan(
        scores.scan_scores(spark, folder)
    )
    assert "LessThanOrEqual(week_end,1778)" in get_final_plan(
        standings.scan_standings(spark, folder)
    )


def test_unused_columns_are_pruned(spark, folder):
    assert "ReadSchema: struct<league_id:bigint,puzzle:bigint>" in get_final_plan(
        standings.week_ranges(spark, folder)
    )


@pytest.mark.parametrize(
    "query",
    [
        exports.attribute_senders,
        exports.extract_submissions,
        exports.assemble_chat_messages,
        exports.tile_grid_mismatches,
        exports.conflicting_submissions,
        exports.approx_active_players,
    ],
)
def test_large_exports_are_scanned_once(spark, folder, split_groups, query):
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^]]*line#", get_final_plan(query(spark, folder))
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        scores.player_puzzle_grid,
        scores.fill_missed_days,
        players.head_to_head_records,
        players.solve_streaks,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(spark, folder, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|SinglePartition",
        get_final_plan(query(spark, folder)),
    )
