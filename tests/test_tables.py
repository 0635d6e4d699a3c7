"""Tests for stored tables (compared with a dict model), failed writes and the scratch directory."""

import random
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallyhall import scratch
from tallyhall.schemas import STORED_SCORES, WEEKLY_SCORES, TableSpec
from tallyhall.sources import commits, folders, layout, tables
from tallyhall.sources.commits import (
    ConcurrentWriteError,
    get_current_commits,
    find_superseded_folders,
)
from tallyhall.sources.tables import Table, WeeklyTable
from tests.support import (
    Stopped,
    get_final_plan,
    create_df,
    collect_sorted_rows,
    stopping_at_write,
)


def scores(spark, rows):
    return create_df(spark, STORED_SCORES, rows)


def test_table_matches_dict_model_after_upserts_deletes_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_EVERY", 2)
    rng = random.Random(2)
    model = {(league, "Ann", 1): 1 for league in range(3)}
    initial_df = scores(spark, [(*key, score) for key, score in model.items()])
    for step in range(12):
        table = Table(spark, str(tmp_path), STORED_SCORES, initial_df)
        league = rng.randrange(3)
        updates = {
            (league, rng.choice(["Ann", "Ben"]), rng.randrange(3)): rng.choice(
                [None, 3]
            )
            for _ in range(step % 4)
        }
        updates_df = scores(spark, [(*key, score) for key, score in updates.items()])
        if step % 3:
            before_df = table.read()
            table.upsert(updates_df)
            assert collect_sorted_rows(before_df) == [
                (*key, model[key]) for key in sorted(model)
            ]
        else:
            table.replace_matching(
                create_df(spark, "league_id BIGINT", [(league,)]), updates_df
            )
            model = {key: score for key, score in model.items() if key[0] != league}
        model |= updates
        assert collect_sorted_rows(table.read()) == [
            (*key, model[key]) for key in sorted(model)
        ]
    current_commits = get_current_commits(spark, str(tmp_path))
    assert [(commit.first, commit.last) for commit in current_commits] == [
        (0, 0),
        (1, 8),
        (9, 12),
    ]

    table.compact()
    (snapshot,) = get_current_commits(spark, str(tmp_path))
    assert collect_sorted_rows(spark.read.parquet(snapshot.path).drop("period")) == [
        (*key, model[key]) for key in sorted(model)
    ]
    assert len(find_superseded_folders(spark, str(tmp_path))) == 13


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), STORED_SCORES)
    table.upsert(scores(spark, [(1, "Ann", 1, 3)]))
    for write in (table.upsert, table.replace):
        with pytest.raises(SparkRuntimeException):
            write(
                table.read().withColumn(
                    "score", F.raise_error("disk on fire").cast("long")
                )
            )
    reopened_table = Table(spark, str(tmp_path), STORED_SCORES)
    reopened_table.upsert(scores(spark, [(1, "Ben", 1, 4)]))
    assert collect_sorted_rows(Table(spark, str(tmp_path), STORED_SCORES).read()) == [
        (1, "Ann", 1, 3),
        (1, "Ben", 1, 4),
    ]


def test_commit_metadata_is_atomic_with_rows_and_persists_across_writes(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), STORED_SCORES)
    table.upsert(scores(spark, [(1, "Ann", 1, 3)]), {"stream": ["é", 0]})
    with stopping_at_write(0), pytest.raises(Stopped):
        table.upsert(scores(spark, [(1, "Ann", 1, 4)]), {"stream": ["é", 1]})
    Table(spark, str(tmp_path), STORED_SCORES).upsert(
        scores(spark, [(1, "Ben", 1, 5)]), {"import": 7}
    )
    Table(spark, str(tmp_path), STORED_SCORES).compact()
    table.catch_up()
    assert table.notes == {"stream": ["é", 0], "import": 7}
    assert collect_sorted_rows(table.read()) == [(1, "Ann", 1, 3), (1, "Ben", 1, 5)]


def test_upsert_applies_delete_condition_on_first_and_later_writes(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path),
        STORED_SCORES,
        scores(spark, [(1, "Ann", 1, 3), (1, "Ben", 1, 3)]),
    )
    table.upsert(
        scores(spark, [(1, "Ann", 1, 0), (1, "Cy", 1, None)]), delete_if="score = 0"
    )
    assert collect_sorted_rows(table.read(), "player") == [("Ben",), ("Cy",)]
    table.upsert(
        scores(spark, [(1, "Ann", 1, 2), (1, "Cy", 1, 0)]), delete_if="score = 0"
    )
    assert collect_sorted_rows(table.read(), "player") == [("Ann",), ("Ben",)]


def test_stale_writer_raises_concurrent_write_error(spark, tmp_path):
    writer_a, writer_b = (Table(spark, str(tmp_path), STORED_SCORES) for _ in range(2))
    writer_a.upsert(scores(spark, [(1, "Ann", 1, 3)]))
    with pytest.raises(ConcurrentWriteError):
        writer_b.upsert(scores(spark, [(1, "Ben", 1, 4)]))
    assert collect_sorted_rows(Table(spark, str(tmp_path), STORED_SCORES).read()) == [
        (1, "Ann", 1, 3)
    ]


def test_commit_race_accepts_one_writer_and_rejects_the_other(
    spark, tmp_path, monkeypatch
):
    writer_a, writer_b = (Table(spark, str(tmp_path), STORED_SCORES) for _ in range(2))
    original_rename = folders.rename

    def rename_after_concurrent_commit(*paths):
        monkeypatch.setattr(folders, "rename", original_rename)
        writer_b.upsert(scores(spark, [(1, "Ben", 1, 4)]))
        original_rename(*paths)

    monkeypatch.setattr(folders, "rename", rename_after_concurrent_commit)
    with pytest.raises(ConcurrentWriteError):
        writer_a.upsert(scores(spark, [(1, "Ann", 1, 3)]))
    assert collect_sorted_rows(Table(spark, str(tmp_path), STORED_SCORES).read()) == [
        (1, "Ben", 1, 4)
    ]
    writer_a.catch_up()
    writer_a.upsert(scores(spark, [(1, "Ann", 1, 3)]))
    assert collect_sorted_rows(writer_a.read()) == [(1, "Ann", 1, 3), (1, "Ben", 1, 4)]


def test_duplicate_commits_for_one_version_raise_on_open(spark, tmp_path):
    Table(spark, str(tmp_path), STORED_SCORES).create()
    (tmp_path / "_versions" / "0" / "write=v0-0-00000000-").touch()
    with pytest.raises(RuntimeError, match="2 folders"):
        Table(spark, str(tmp_path), STORED_SCORES)


def test_remove_superseded_only_deletes_folders_from_current_run(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path), STORED_SCORES)
    table.upsert(scores(spark, [(1, "Ann", 1, 3)]))
    (previous_run_commit,) = get_current_commits(spark, str(tmp_path))
    monkeypatch.setattr(commits, "_written_in_this_run", set())
    table.upsert(scores(spark, [(1, "Ann", 1, 4)]))
    table.compact()
    assert commits.remove_superseded(spark, str(tmp_path)) == [previous_run_commit.path]
    assert len(list(tmp_path.glob("write=*"))) == 2
    assert collect_sorted_rows(Table(spark, str(tmp_path), STORED_SCORES).read()) == [
        (1, "Ann", 1, 4)
    ]


def test_read_by_keys_prunes_partitions_and_pushes_down_league_filter(
    spark, tmp_path, split_groups
):
    table = Table(spark, str(tmp_path), STORED_SCORES)
    table.upsert(
        scores(
            spark,
            [(league, "Ann", puzzle, 3) for league in (1, 2) for puzzle in (1, 40, 80)],
        )
    )
    plan = get_final_plan(
        table.read(create_df(spark, "league_id BIGINT, puzzle BIGINT", [(2, 40)]))
    )
    assert re.search(r"PartitionFilters: \[[^]]*period#\d+ = 1\)", plan)
    assert "EqualTo(league_id,2)" in plan


def test_upsert_key_matching_is_null_safe(spark, tmp_path):
    spec = TableSpec(
        "notes", "league_id BIGINT, title STRING, size BIGINT", ["league_id", "title"]
    )
    table = Table(spark, str(tmp_path), spec)
    table.upsert(create_df(spark, spec, [(1, None, 1), (1, "", 2)]))
    table.upsert(create_df(spark, spec, [(1, None, 3)]))
    assert collect_sorted_rows(table.read()) == [(1, None, 3), (1, "", 2)]


@pytest.mark.parametrize("pushed_values", [1, 1000])
def test_read_by_keys_returns_matching_rows(
    spark, tmp_path, any_size, monkeypatch, pushed_values
):
    monkeypatch.setattr(layout, "MAX_PUSHED_VALUES", pushed_values)
    table = Table(spark, str(tmp_path), STORED_SCORES)
    table.upsert(
        scores(
            spark,
            [(league, "Ann", puzzle, 3) for league in (1, 2) for puzzle in (1, 2, 3)],
        )
    )
    table.upsert(scores(spark, [(1, "Ann", 1, 5), (1, "Ann", 3, 5)]))
    keys_df = create_df(
        spark, "league_id BIGINT, puzzle BIGINT", [(1, 1), (2, 2), (2, 2)]
    )
    assert collect_sorted_rows(table.read(keys_df)) == [
        (1, "Ann", 1, 5),
        (2, "Ann", 2, 3),
    ]
    assert table.read(keys_df.select("puzzle")).count() == 4


def test_replace_weeks_overwrites_only_matching_partitions(spark, tmp_path):
    table = WeeklyTable(spark, str(tmp_path), WEEKLY_SCORES)
    table.replace_weeks(
        create_df(spark, WEEKLY_SCORES, [(1, "Ann", -6, 0, 20), (1, "Ann", 8, 14, 21)])
    )
    table.replace_weeks(create_df(spark, WEEKLY_SCORES, [(1, "Ben", 8, 14, 22)]))
    assert collect_sorted_rows(table.read()) == [
        (1, "Ann", -6, 0, 20),
        (1, "Ben", 8, 14, 22),
    ]
    assert {path.name for path in tmp_path.glob("*/week_start=*")} == {
        "week_start=-6",
        "week_start=8",
    }


def test_scratch_scope_only_deletes_files_written_in_scope(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_files = scratch.materialize(outer_df).inputFiles()
    assert not any(folders.exists(spark, path) for path in scoped_files)
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]", "local[2]"])
def test_checkpoint_dir_is_required_outside_local_mode(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    if master == "local[2]":
        assert Path(scratch.get_scratch_dir(session)).is_dir()
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_scratch_dir(session)
