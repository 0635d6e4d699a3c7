"""Test connected components and leaderboard replay against brute-force references. All messages are synthetic."""

import random
from collections import defaultdict
from datetime import datetime, timezone
from fractions import Fraction

import pytest

from tallyhall.operators.lead_changes import compute_lead_changes
from tallyhall.operators.links import connected_components
from tallyhall.schemas import LIVE_MESSAGES
from tallyhall.sizing import GROUP_ROWS_SETTING
from tests.support import create_df, collect_sorted_rows, settings


def test_connected_components_on_long_chains_star_and_cycle(spark):
    rng = random.Random(8)
    chains = [list(range(300)), rng.sample(range(1000, 1300), 300), [-5, -9, -7, -5]]
    pairs = [pair for chain in chains for pair in zip(chain, chain[1:])] + [
        (2999, n) for n in range(2000, 2200)
    ]
    edges_df = create_df(
        spark, "node BIGINT, parent BIGINT", [(max(pair), min(pair)) for pair in pairs]
    )
    components = [*chains, [2999, *range(2000, 2200)]]
    expected = sorted(
        {
            (node, min(component))
            for component in components
            for node in component
            if node != min(component)
        }
    )
    assert collect_sorted_rows(connected_components(edges_df)) == expected


@pytest.mark.parametrize("block_size", [1, 7, 10_000])
def test_lead_changes_match_sequential_replay(spark, block_size):
    rng = random.Random(block_size)
    received_at = datetime(2026, 7, 24, tzinfo=timezone.utc)
    messages = []
    expected = []
    scores_by_league = defaultdict(lambda: defaultdict(dict))
    leaders = {}
    for seq in range(900):
        league, puzzle, score = (
            rng.choice([1, 1, 1, 2]),
            rng.randrange(3),
            rng.randint(2, 6),
        )
        # Skew the distribution so some players post constantly while others are inactive for many blocks.
        player = f"P{min(int(rng.expovariate(0.5)), 8)}"
        messages.append(
            (
                seq,
                league,
                received_at,
                f"[{seq}] {player}: ",
                f"Riddle {puzzle} {score}/6",
            )
        )
        scores_by_league[league][player][puzzle] = score
        average, leader = min(
            (Fraction(sum(scores.values()), len(scores)), name)
            for name, scores in scores_by_league[league].items()
        )
        if leader != leaders.get(league):
            expected.append((league, seq, leader, leaders.get(league), float(average)))
            leaders[league] = leader
    redelivered_messages = [(seq + 1000, *rest) for seq, *rest in messages[:200]]
    with settings(
        spark,
        {
            GROUP_ROWS_SETTING: str(block_size),
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        },
    ):
        assert collect_sorted_rows(
            compute_lead_changes(
                create_df(spark, LIVE_MESSAGES, redelivered_messages + messages)
            )
        ) == sorted(expected)
    assert len(expected) > 50
