"""Tests that concurrent writes commit in submission order."""

from functools import partial
from threading import Barrier

import pytest

from tallyhall.schemas import STORED_SCORES
from tallyhall.scratch import materialize, scratch_scope
from tallyhall.sources import commits, folders
from tallyhall.sources.side_by_side import wait_for_turn, write_concurrently
from tallyhall.sources.tables import Table
from tests.support import Stopped, create_df, stopping_at_write

NAMES = ("first", "second", "third")


@pytest.fixture
def writes(spark, tmp_path):
    df = create_df(spark, STORED_SCORES, [(1, "Ann", 1860, 3)])
    return [
        partial(Table(spark, f"{tmp_path}/{name}", STORED_SCORES).upsert, df)
        for name in NAMES
    ]


def written(spark, base_dir):
    return tuple(
        name
        for name in NAMES
        if Table(spark, f"{base_dir}/{name}", STORED_SCORES).exists
    )


def test_steps_write_data_files_without_waiting_for_earlier_commits(
    spark, tmp_path, writes, monkeypatch
):
    files_written_barrier = Barrier(len(writes), timeout=120)
    monkeypatch.setattr(
        commits,
        "wait_for_turn",
        lambda: (files_written_barrier.wait(), wait_for_turn()),
    )
    write_concurrently(spark, *writes)
    assert written(spark, tmp_path) == NAMES


@pytest.mark.parametrize("stop", range(len(NAMES)))
def test_failure_commits_only_earlier_writes_even_in_nested_steps(
    spark, tmp_path, writes, stop
):
    with stopping_at_write(stop), pytest.raises(Stopped):
        write_concurrently(
            spark, writes[0], lambda: write_concurrently(spark, *writes[1:])
        )
    assert written(spark, tmp_path) == NAMES[:stop]


def test_first_error_is_raised_and_blocks_later_commits_across_a_noop_step(
    spark, tmp_path, writes
):
    with pytest.raises(ZeroDivisionError):
        write_concurrently(
            spark, writes[0], lambda: 1 / 0, lambda: None, writes[1], lambda: int("x")
        )
    assert written(spark, tmp_path) == NAMES[:1]


def test_steps_inherit_caller_local_properties_and_scratch_scope(spark):
    sc, captured = spark.sparkContext, []

    def step():
        captured.append(
            (sc.getLocalProperty("caller"), materialize(spark.range(1)).inputFiles()[0])
        )

    sc.setLocalProperty("caller", "a stream")
    with scratch_scope(spark):
        write_concurrently(spark, step, step)
    sc.setLocalProperty("caller", None)
    assert [(caller, folders.exists(spark, path)) for caller, path in captured] == [
        ("a stream", False)
    ] * 2
