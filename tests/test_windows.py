"""Tests that the skew-aware window functions match plain Python and distribute a skewed group across tasks."""

import random

import pytest
from pyspark.sql import functions as F

from tallyhall import sizing
from tallyhall.operators import windows
from tallyhall.operators.keyed import filter_by_keys, upsert_rows
from tallyhall.scratch import materialize
from tests.support import get_final_plan, create_df, collect_sorted_rows, settings

SCHEMA = "team BIGINT, position BIGINT, value BIGINT, note STRING"
RNG = random.Random(5)
ROWS = [
    (team, position, RNG.randint(0, 4), RNG.choice([None] * 12 + ["a", "b", ""]))
    for team, size in {-1: 1, 0: 2, 1: 5, 2: 6, 3: 300}.items()
    for position in RNG.sample(range(-20, 500), size)
]


def mates(row):
    return [other for other in ROWS if other[0] == row[0]]


def test_number_rows(spark, any_size):
    numbered_df = windows.number_rows(
        create_df(spark, SCHEMA, ROWS), ["team"], ["value", "position"], "place"
    )
    assert collect_sorted_rows(numbered_df) == sorted(
        (*row, sum((other[2], other[1]) <= (row[2], row[1]) for other in mates(row)))
        for row in ROWS
    )


def test_count_rivals(spark, any_size):
    def count_lower_equal_higher(row):
        values = [other[2] for other in mates(row) if other != row]
        return (
            sum(value < row[2] for value in values),
            values.count(row[2]),
            sum(value > row[2] for value in values),
        )

    counts_df = windows.count_rivals(create_df(spark, SCHEMA, ROWS), ["team"], "value")
    assert collect_sorted_rows(counts_df) == sorted(
        (*row, *count_lower_equal_higher(row)) for row in ROWS
    )


def test_with_totals(spark, any_size):
    totals_df = windows.with_totals(
        create_df(spark, SCHEMA, ROWS),
        ["team"],
        top=(F.max, "position"),
        all=(F.sum, "value"),
    )
    assert collect_sorted_rows(totals_df) == sorted(
        (
            *row,
            max(other[1] for other in mates(row)),
            sum(other[2] for other in mates(row)),
        )
        for row in ROWS
    )


def test_carry_forward_fills_across_empty_blocks_but_not_across_groups(spark, any_size):
    def get_last_non_null_note(row):
        notes = [
            (other[1], other[3])
            for other in mates(row)
            if other[1] <= row[1] and other[3] is not None
        ]
        return max(notes)[1] if notes else None

    filled_df = windows.carry_forward(
        create_df(spark, SCHEMA, ROWS), ["team"], "position", ["note"]
    )
    assert collect_sorted_rows(filled_df) == sorted(
        (*row[:3], get_last_non_null_note(row)) for row in ROWS
    )


def test_get_last_rows(spark):
    last_rows_df = windows.get_last_rows(
        create_df(spark, SCHEMA, ROWS), ["team"], ["position"], 3
    )
    descending_ranks = {
        row: sum(other[1] >= row[1] for other in mates(row)) for row in ROWS
    }
    assert collect_sorted_rows(last_rows_df) == sorted(
        (*row, rank) for row, rank in descending_ranks.items() if rank <= 3
    )
    assert "row_number(), 3, Partial" in get_final_plan(last_rows_df)


@pytest.mark.parametrize("teams", [[0, 3, 3, 9], [1], []])
def test_filter_by_keys(spark, any_size, teams):
    filtered_df = filter_by_keys(
        create_df(spark, SCHEMA, ROWS),
        create_df(spark, "team INT", [(team,) for team in teams]),
    )
    assert collect_sorted_rows(filtered_df) == sorted(
        row for row in ROWS if row[0] in teams
    )


def test_number_rows_is_correct_when_skewed_group_count_exceeds_limit(
    spark, split_groups, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_NAMED_GROUPS", 1)
    numbered_df = windows.number_rows(
        create_df(spark, SCHEMA, ROWS), ["team"], ["position"], "place"
    )
    assert collect_sorted_rows(numbered_df) == sorted(
        (*row, sum(other[1] <= row[1] for other in mates(row))) for row in ROWS
    )


@pytest.fixture
def lopsided(spark):
    """Yield a skewed DataFrame of 30,000 rows, half of which belong to team 0."""
    position = F.col("id")
    team = F.when(position < 15_000, 0).otherwise(position % 1000 + 1)
    conf_overrides = {
        sizing.SMALL_INPUT_SETTING: "0",
        sizing.GROUP_ROWS_SETTING: "500",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf_overrides):
        yield spark.range(30_000, numPartitions=8).select(
            team.alias("team"),
            position.alias("position"),
            (position % 7).alias("value"),
        )


@pytest.mark.parametrize(
    "step",
    [
        lambda df: windows.number_rows(df, ["team"], ["value", "position"], "place"),
        lambda df: windows.count_rivals(df, ["team"], "value"),
        lambda df: windows.with_totals(df, ["team"], top=(F.max, "value")),
        lambda df: windows.carry_forward(df, ["team"], "position", ["value"]),
    ],
    ids=["number_rows", "count_rivals", "with_totals", "carry_forward"],
)
@pytest.mark.parametrize("named_groups", [0, 1000])
def test_skewed_group_is_distributed_across_tasks(
    lopsided, monkeypatch, step, named_groups
):
    monkeypatch.setattr(sizing, "MAX_NAMED_GROUPS", named_groups)
    result_pdf = step(lopsided).withColumn("task", F.spark_partition_id()).toPandas()
    assert result_pdf[result_pdf.team == 0].task.value_counts().max() < 15_000 * 0.4


def test_apply_per_league_detects_skew_once_for_chained_transforms(
    lopsided, monkeypatch
):
    def apply_transforms(df):
        numbered_df = windows.number_rows(
            df, ["league_id", "value"], ["position"], "place"
        )
        return windows.with_totals(numbered_df, ["league_id"], last=(F.max, "place"))

    input_df = lopsided.withColumnRenamed("team", "league_id")
    detection_calls = []
    expected = collect_sorted_rows(apply_transforms(input_df))
    original_find = windows.find_crowded_groups
    monkeypatch.setattr(
        windows,
        "find_crowded_groups",
        lambda *args: detection_calls.append(args) or original_find(*args),
    )
    assert (
        collect_sorted_rows(windows.apply_per_league(input_df, apply_transforms))
        == expected
    )
    assert len(detection_calls) == 1


def test_carry_forward_reads_its_input_once(lopsided):
    assert "ReusedExchange" in get_final_plan(
        windows.carry_forward(lopsided, ["team"], "position", ["value"])
    )


def test_is_small_uses_pre_aggregation_size_and_treats_unknown_size_as_large(spark):
    assert sizing.is_small(spark.range(1000))
    assert not sizing.is_small(spark.range(10**9).groupBy().count())
    assert not sizing.is_small(
        spark.sparkContext.parallelize([(1,)]).toDF("value BIGINT")
    )


@pytest.mark.parametrize(
    ("row_limit", "join"), [(1000, "SortMergeJoin"), (10**6, "BroadcastHashJoin")]
)
def test_highly_compressed_keys_are_counted_before_broadcast(
    spark, monkeypatch, row_limit, join
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", row_limit)
    df = materialize(
        spark.range(20_000, numPartitions=1).selectExpr(
            "id div 200 AS team", "id % 200 AS day"
        )
    )
    with settings(spark, {sizing.SMALL_INPUT_SETTING: "5000"}):
        assert join in get_final_plan(upsert_rows(df, df, ["team", "day"]))
