"""Tests for missed days, merges, standings and rendered reports, using hand-computed expected values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhall import Rules
from tallyhall.operators import merging, missed_days, reports, standings
from tallyhall.schemas import LEAGUES, LIVE_SCORES, STORED_SCORES, STORED_STANDINGS
from tallyhall.sources import scans
from tallyhall.sources.workspace import read_input
from tests.support import create_df, collect_sorted_rows

ENTRIES_SCHEMA = f"{STORED_SCORES.schema}, seq BIGINT"
# Covers a failed puzzle, a late joiner, a day with no submissions, a tie, a week boundary and a pending day.
TWO_WEEK_SCORES = [
    ("Ann", 1861, 3),
    ("Ann", 1862, 7),
    ("Ann", 1864, 2),
    ("Ben", 1861, 5),
    ("Ben", 1862, 5),
]
TWO_WEEK_SCORES += [("Cy", 1862, 4), ("Cy", 1864, 3)]
TWO_WEEK_STANDINGS = [
    (1, "Ann", 1856, 1862, 10, 1.5, 1.5, 10.0),
    (1, "Ann", 1863, 1869, 9, 2.0, 3.5, 19.0),
    (1, "Ben", 1856, 1862, 10, 1.5, 1.5, 10.0),
    (1, "Ben", 1863, 1869, 7, 1.0, 2.5, 17.0),
    (1, "Cy", 1856, 1862, 11, 3.0, 3.0, 11.0),
    (1, "Cy", 1863, 1869, 10, 3.0, 6.0, 21.0),
]


def entries(spark, rows):
    return create_df(
        spark, ENTRIES_SCHEMA, [(1, *row, seq) for seq, row in enumerate(rows)]
    )


@pytest.mark.parametrize(
    ("given", "expected"),
    [
        ([("Al", 1, 2), ("Al", 3, 2)], [("Al", 1, 2), ("Al", 2, 7), ("Al", 3, 2)]),
        (
            [("Al", 2, 2), ("Bo", 1, None)],
            [("Al", 1, 7), ("Al", 2, 2), ("Bo", 1, 7), ("Bo", 2, None)],
        ),
        (
            [("Al", 1, None), ("Al", 1, 4), ("Al", 1, 4)],
            [("Al", 1, None), ("Al", 1, 4), ("Al", 1, 4)],
        ),
    ],
    ids=["gap", "late joiner and pending day", "repeats survive"],
)
def test_fill_missed_days(spark, given, expected):
    assert (
        collect_sorted_rows(
            missed_days.fill_missed_days(entries(spark, given)),
            "player",
            "puzzle",
            "score",
        )
        == expected
    )


def test_fill_missed_days_handles_long_gaps(spark):
    filled = missed_days.fill_missed_days(
        entries(spark, [("Al", 1, 3), ("Al", 12_000, 3)])
    )
    assert collect_sorted_rows(filled.groupBy("score").count()) == [(3, 2), (7, 11_998)]


def test_standings_for_two_week_league(spark, any_size):
    filled = missed_days.fill_missed_days(
        entries(spark, TWO_WEEK_SCORES + [("Ann", 1861, 1)])
    )
    scores = merging.merge_scores(create_df(spark, STORED_SCORES, []), filled)
    assert (
        collect_sorted_rows(standings.compute_standings(scores)) == TWO_WEEK_STANDINGS
    )


def test_weekly_scores_with_penalties_match_filling_missed_days(spark):
    rules = Rules(penalty=10, anchor_weekday=2)
    submissions = entries(spark, TWO_WEEK_SCORES + [("Di", 1840, 1), ("Di", 1872, 6)])
    expected = standings.weekly_scores(
        missed_days.fill_missed_days(submissions, rules), rules
    )
    assert collect_sorted_rows(
        missed_days.compute_weekly_scores_with_penalties(submissions, rules)
    ) == collect_sorted_rows(expected)


def test_merge_and_correction_outcomes(spark):
    # Each case: stored scores, incoming scores, merged score, (inserted, updated, existing), corrected score.
    cases = [
        ([], [4], 4, (1, 0, 0), 4),
        ([], [None], None, (1, 0, 0), None),
        ([None], [4], 4, (0, 1, 0), 4),
        ([None], [None, None], None, (0, 2, 0), None),
        ([7], [4], 7, (0, 0, 1), 4),
        ([3], [None], 3, (0, 0, 1), None),
        ([], [None, 4, 2], 4, (1, 1, 1), 2),
        ([], [None, None, 5, None], 5, (1, 2, 1), None),
    ]
    indexed_cases = list(enumerate(cases))
    stored = create_df(
        spark,
        STORED_SCORES,
        [(n, "Al", 1, score) for n, case in indexed_cases for score in case[0]],
    )
    incoming = create_df(
        spark,
        ENTRIES_SCHEMA,
        [
            (n, "Al", 1, score, seq)
            for n, case in indexed_cases
            for seq, score in enumerate(case[1])
        ],
    )
    counts = merging.merge_counts(
        merging.compute_merge_outcomes(stored, incoming, "seq"), incoming, "seq"
    )
    merged = merging.merge_scores(stored, incoming)
    corrected = merging.apply_corrections(stored, incoming)
    assert collect_sorted_rows(merged, "league_id", "score") == [
        (n, case[2]) for n, case in indexed_cases
    ]
    assert collect_sorted_rows(counts) == [(n, *case[3]) for n, case in indexed_cases]
    assert collect_sorted_rows(corrected, "league_id", "score") == [
        (n, case[4]) for n, case in indexed_cases
    ]


@pytest.mark.parametrize(
    ("sql_type", "value"), [("STRING", "1865"), ("DOUBLE", 1865.0)]
)
def test_week_ranges_reject_non_integer_puzzle_column(spark, sql_type, value):
    with pytest.raises(TypeError, match="integer"):
        standings.compute_week_ranges(
            create_df(spark, f"league_id BIGINT, puzzle {sql_type}", [(1, value)])
        )


def test_rank_sums_are_consistent_and_final_cumulative_scores_match_totals(
    spark, messy_dir
):
    scores = read_input(spark, messy_dir, STORED_SCORES)
    standings_df = standings.compute_standings(scores)
    for _, _, num_players, rank_sum in collect_sorted_rows(
        standings_df.groupBy("league_id", "week_start").agg(
            F.count("*"), F.sum("week_rank")
        )
    ):
        assert rank_sum == num_players * (num_players + 1) / 2
    latest = standings.get_latest_per_player(standings_df)
    assert collect_sorted_rows(
        latest, "league_id", "player", "overall_score"
    ) == collect_sorted_rows(standings.player_totals(scores))


@pytest.mark.parametrize(
    ("order_by", "leader"), [("overall_rank", "Ann"), ("overall_score", "Ben")]
)
def test_weekly_place_sort_column_is_configurable(spark, order_by, leader):
    standings_df = create_df(
        spark,
        STORED_STANDINGS,
        [(1, "Ann", 1, 7, 9, 1.0, 2.0, 50.0), (1, "Ben", 1, 7, 9, 1.0, 3.0, 40.0)],
    )
    assert collect_sorted_rows(
        standings.add_weekly_place(standings_df, order_by), "place", "player"
    )[0] == (1, leader)


def test_scan_scores_is_sorted_and_bounds_override_exact_puzzle(spark):
    scores = create_df(spark, STORED_SCORES, [(1, *row) for row in TWO_WEEK_SCORES])

    def scan(**filters):
        return [
            (row.puzzle, row.player)
            for row in scans.scan_scores(scores, **filters).collect()
        ]

    assert scan() == sorted((puzzle, player) for player, puzzle, _ in TWO_WEEK_SCORES)
    assert (
        scan(puzzle=1861)
        == scan(maximum=1861, puzzle=1864)
        == [(1861, "Ann"), (1861, "Ben")]
    )
    assert scan(maximum=0, puzzle=1861) == []


def test_render_league_reports(spark):
    standings_df = create_df(
        spark,
        STORED_STANDINGS,
        TWO_WEEK_STANDINGS + [(1, "Gone", 1849, 1855, 30, 1.0, 1.0, 30.0)],
    )
    assert dict(
        collect_sorted_rows(
            reports.paginate(reports.render_league_reports(standings_df)),
            "report",
            "text",
        )
    ) == {
        "weekly": "Player     Week     Score   Rank\n"
        "Ben    1863 - 1869     7   1.0\n"
        "Ann    1863 - 1869     9   2.0\n"
        "Cy     1863 - 1869    10   3.0",
        "overall": "Player  AT Score  AT Rank\n"
        "Ben          17.0      2.5\n"
        "Ann          19.0      3.5\n"
        "Cy           21.0      6.0",
        "progress_score": "Riddle week 1863 - 1869\n"
        "Ben - Score: 7, AT_score: 17.0\n"
        "Ann - Score: 9, AT_score: 19.0\n"
        "Cy - Score: 10, AT_score: 21.0\n"
        "Gone - Score: 30, AT_score: 30.0",
        "progress_rank": "Riddle week 1863 - 1869\n"
        "Gone - Rank: 1.0, AT_rank: 1.0\n"
        "Ben - Rank: 1.0, AT_rank: 2.5\n"
        "Ann - Rank: 2.0, AT_rank: 3.5\n"
        "Cy - Rank: 3.0, AT_rank: 6.0",
    }


def test_padding_counts_code_points_and_never_truncates(spark):
    rows = [
        (1, "🦊", 1, 7, 9, 1.0, 1.0, 9.0),
        (1, "Bartholomew", 1, 7, 9, 1.0, 123456789.5, 12345678901.0),
    ]
    lines = reports.render_league_reports(
        create_df(spark, STORED_STANDINGS, rows), ["overall"]
    )
    assert collect_sorted_rows(lines, "line_no", "line")[1:] == [
        (2, "🦊             9.0      1.0"),
        (3, "Bartholomew 12345678901.0 123456789.5"),
    ]


def test_medal_board_rendering_and_pagination(spark):
    tokens = {"Di": "x", "Ben": "3", "Ann": "3", "Cy": "33333334", "Junk": "?"}
    rows = [
        (1, name, day, token, date(2026, 1, 1))
        for name in tokens
        for day, token in enumerate(tokens[name])
    ]
    lines = reports.render_medal_board(
        create_df(spark, LIVE_SCORES, rows),
        create_df(spark, LEAGUES, [(2, None, date(2026, 1, 1))]),
    )
    expected_board = "🏆 Riddle Leaderboard\n\n🥇 Ann: 3.00\n🥈 Ben: 3.00\n🥉 Cy: 3.12\n4. Di: 7.00\n"
    assert collect_sorted_rows(reports.paginate_boards(lines)) == [
        (1, 1, expected_board),
        (2, 1, "No scores yet."),
    ]
    pages = collect_sorted_rows(
        reports.paginate_boards(lines, lines_per_page=4).filter("league_id = 1")
    )
    assert [page_no for _, page_no, _ in pages] == [1, 2]
    assert "".join(text for _, _, text in pages) == expected_board
