"""Test approximate queries against their error bounds, and name matching against a pure Python reference."""

import math
import unicodedata
from collections import Counter

import pytest

from tallyhall.queries import (
    exports,
    exports_sql,
    live,
    live_sql,
    players,
    players_sql,
    scores,
)
from tests.support import read_rows, collect_sorted_rows, run_sql, arrow_to_tuples


@pytest.fixture(params=["sample", "messy"])
def folder(request, data_root, messy_dir):
    return f"{data_root}/sf0.1" if request.param == "sample" else messy_dir


def exact(folder, sql):
    return sorted(arrow_to_tuples(run_sql(folder, sql)))


def test_approx_active_players_within_tolerance(spark, folder):
    estimates = collect_sorted_rows(exports.approx_active_players(spark, folder))
    for estimate, expected in zip(
        estimates, exact(folder, exports_sql.EXACT_ACTIVE_PLAYERS), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=3)


def test_approx_arrival_delay_within_rank_error(spark, folder):
    estimates = collect_sorted_rows(live.approx_arrival_delay(spark, folder))
    for estimate, (day, delays) in zip(
        estimates, exact(folder, live_sql.SORTED_ARRIVAL_DELAYS), strict=True
    ):
        count = len(delays)
        assert estimate[:2] == (day, count)
        assert list(estimate[2:]) == sorted(estimate[2:])
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[2:]):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert delays[min_rank - 1] <= value <= delays[max_rank - 1]


def test_approx_player_percentile_is_monotonic_and_within_tolerance(spark, folder):
    estimates = collect_sorted_rows(players.approx_player_percentile(spark, folder))
    for estimate, expected in zip(
        estimates, exact(folder, players_sql.EXACT_PLAYER_PERCENTILE), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert 0 <= estimate[3] <= 1 and abs(estimate[3] - expected[3]) <= 0.01
    curve = sorted({row[2:] for row in estimates})
    assert all(
        previous[0] < current[0] and previous[1] >= current[1]
        for previous, current in zip(curve, curve[1:])
    )


def test_player_spellings_match_python_reference(spark, folder):
    row_counts = Counter(row[:2] for row in read_rows(folder, "stored_scores"))
    groups = {}
    for league, name in sorted(
        row_counts, key=lambda player: (-row_counts[player], player)
    ):
        groups.setdefault(
            (league, *unicodedata.normalize("NFKC", name).lower().split()), []
        ).append(name)
    expected = sorted(
        (key[0], name, names[0], len(names))
        for key, names in groups.items()
        for name in names
    )
    assert collect_sorted_rows(scores.match_player_spellings(spark, folder)) == expected
