"""Detect lead changes by replaying the average-score leaderboard after every result.

A replay is inherently sequential, but the data can be heavily skewed towards one league. Each league's results are
therefore split into blocks of bounded size, and Spark computes the leaderboard state at the start of each block:

* the running sum and count of every player who posts in the block;
* the same totals for the best idle player only, since no other idle player can lead during the block.

The blocks are then replayed independently.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.functions.periods import floor_div
from tallyhall.functions.results import token_to_score
from tallyhall.operators.messages import extract_results_with_digest
from tallyhall.operators.windows import (
    number_rows,
    cumulative_frame,
    rebatch_by_group,
    with_totals,
)
from tallyhall.rules import DEFAULT_RULES, Rules
from tallyhall.schemas import LEAGUE, PLAYER, PLAYER_DAY
from tallyhall.scratch import materialize
from tallyhall.sizing import get_max_group_rows

_CHANGE_SCHEMA = "league_id BIGINT, seq BIGINT, leader STRING, previous_leader STRING, average DOUBLE"
_BLOCK_KEY = ["league_id", "block"]
_STEP_COLUMNS = [*_BLOCK_KEY, "is_result", "seq", "player", "points", "games"]


def compute_lead_changes(
    messages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ``league_id, seq, leader, previous_leader, average`` for each result that changes a league's leader.

    Duplicate messages count once, at their lowest ``seq``. A later result for the same puzzle replaces the earlier one.
    """
    results = (
        extract_results_with_digest(messages, rules)
        .groupBy(
            *PLAYER_DAY, "digest", token_to_score(F.col("token"), rules).alias("score")
        )
        .agg(F.min("seq").alias("seq"))
        .drop("digest")
    )
    block = floor_div(F.col("position") - 1, get_max_group_rows(messages.sparkSession))
    steps = materialize(
        _compute_increments(
            number_rows(results, LEAGUE, ["seq"], "position").withColumn("block", block)
        )
    )
    replay_input = steps.withColumn("is_result", F.lit(True))
    if not steps.where("block > 0").isEmpty():
        start_totals = _compute_block_start_totals(steps).withColumns(
            {"is_result": F.lit(False), "seq": F.lit(0)}
        )
        replay_input = replay_input.unionByName(start_totals)
    return (
        replay_input.select(*_STEP_COLUMNS)
        .repartition(*_BLOCK_KEY)
        .sortWithinPartitions(*_BLOCK_KEY, "is_result", "seq")
        .mapInPandas(
            lambda batches: map(_replay_blocks, rebatch_by_group(batches, _BLOCK_KEY)),
            _CHANGE_SCHEMA,
        )
    )


def _compute_increments(results: DataFrame) -> DataFrame:
    """Compute each result's increment to its player's running sum (``points``) and count (``games``)."""
    day_block_key = [*PLAYER_DAY, "block"]
    previous_block_scores = (
        results.groupBy(*day_block_key)
        .agg(F.max_by("score", "seq").alias("closing"))
        .select(
            *day_block_key,
            F.lag("closing")
            .over(Window.partitionBy(*PLAYER_DAY).orderBy("block"))
            .alias("inherited"),
        )
        .where("inherited IS NOT NULL")
    )
    previous_score = F.coalesce("earlier", "inherited")
    return (
        results.withColumn(
            "earlier",
            F.lag("score").over(Window.partitionBy(*day_block_key).orderBy("seq")),
        )
        .join(previous_block_scores, day_block_key, "left")
        .select(
            *_BLOCK_KEY,
            "seq",
            "player",
            (F.col("score") - F.coalesce(previous_score, F.lit(0))).alias("points"),
            previous_score.isNull().cast("long").alias("games"),
        )
    )


def _compute_block_start_totals(steps: DataFrame) -> DataFrame:
    """Compute ``points`` and ``games`` at the start of each block, for its active players and the best idle player."""
    player_window = Window.partitionBy(*PLAYER).orderBy("block")
    block_end_totals = (
        steps.groupBy(*PLAYER, "block")
        .agg(F.sum("points").alias("points"), F.sum("games").alias("games"))
        .withColumns(
            {
                column: F.sum(column).over(cumulative_frame(player_window))
                for column in ("points", "games")
            }
        )
        .withColumn("next_block", F.lead("block").over(player_window))
    )
    block_end_totals = materialize(
        with_totals(block_end_totals, LEAGUE, last_block=(F.max, "block")).where(
            "block < last_block"
        )
    )
    returning_players = block_end_totals.where("next_block IS NOT NULL").withColumn(
        "block", F.col("next_block")
    )
    return returning_players.select(
        *_BLOCK_KEY, "player", "points", "games"
    ).unionByName(_find_best_idle_players(block_end_totals))


def _find_best_idle_players(block_end_totals: DataFrame) -> DataFrame:
    """For each block, find the best player who posted in an earlier block but not in this one.

    A player is idle over a range of blocks. As in a segment tree, the range is covered by a few aligned segments with
    power-of-two lengths. Each segment stores its best player, and each block queries the segments that contain it.
    """
    level = F.explode(F.sequence(F.lit(0), F.log2("last_block").cast("int") + 1)).alias(
        "level"
    )
    standing = F.struct(
        (F.col("points") / F.col("games")).alias("average"), "player", "points", "games"
    )
    segments = (
        block_end_totals.select("*", level)
        .withColumn("first", F.expr("shiftright(block, level) + 1"))
        .withColumn(
            "last",
            F.expr("shiftright(coalesce(next_block, last_block + 1), level) - 1"),
        )
        .where("first <= last")
        .select(
            "league_id",
            "level",
            F.explode(F.array("first", "last")).alias("stretch"),
            standing.alias("best"),
        )
        .groupBy("league_id", "level", "stretch")
        .agg(F.min("best").alias("best"))
    )
    return (
        block_end_totals.selectExpr("league_id", "block + 1 AS block", "last_block")
        .distinct()
        .select(*_BLOCK_KEY, level)
        .withColumn("stretch", F.expr("shiftright(block, level)"))
        .join(segments, ["league_id", "level", "stretch"])
        .groupBy(*_BLOCK_KEY)
        .agg(F.min("best").alias("best"))
        .select(*_BLOCK_KEY, "best.player", "best.points", "best.games")
    )


def _replay_blocks(steps: pd.DataFrame) -> pd.DataFrame:
    """Return the lead changes in a batch of complete, sorted blocks.

    A player's average is valid from one of their steps until their next. The leader after a step has the best average
    valid at that step, so the replay reduces to a minimum over intervals and needs no loop over rows.
    """
    block_ids = steps.groupby(_BLOCK_KEY, sort=False).ngroup().to_numpy()
    # Rank the names with Arrow, because pandas would truncate them at a NUL character.
    name_ranks = pc.rank(pa.array(steps["player"]), tiebreaker="dense").to_numpy()
    by_player = steps.assign(position=np.arange(len(steps))).groupby(
        [block_ids, name_ranks], sort=False
    )
    average = (by_player["points"].cumsum() / by_player["games"].cumsum()).to_numpy()
    valid_until = np.fmin(
        by_player["position"].shift(-1).to_numpy(),
        np.searchsorted(block_ids, block_ids, "right"),
    ).astype(int)
    sorted_indices = np.lexsort((name_ranks, average))
    leader_indices = sorted_indices[
        _find_first_covering_interval(sorted_indices, valid_until[sorted_indices])
    ]
    leader = steps["player"].to_numpy()[leader_indices]
    previous_leader = np.where(
        np.diff(block_ids, prepend=-1) == 0, np.roll(leader, 1), None
    )
    replayed = steps[["league_id", "seq"]].assign(
        leader=leader, previous_leader=previous_leader, average=average[leader_indices]
    )
    return replayed[steps["is_result"].to_numpy() & (leader != previous_leader)]


def _find_first_covering_interval(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each position, return the index of the first interval that covers it.

    This is a sparse table in reverse: each interval is covered by two segments of the same power-of-two length, and
    each segment propagates its minimum index to its two halves.
    """
    levels = np.log2(ends - starts).astype(int)
    min_indices = np.full(len(starts), len(starts))
    for level in range(levels.max(), -1, -1):
        length = 1 << level
        level_indices = np.flatnonzero(levels == level)
        min_indices[length:] = np.minimum(min_indices[length:], min_indices[:-length])
        np.minimum.at(min_indices, starts[level_indices], level_indices)
        np.minimum.at(min_indices, ends[level_indices] - length, level_indices)
    return min_indices
