"""Query tests on small tables with hand-computed expected rows. All chats and messages are synthetic.

Weeks start on puzzles 1, 8, 15 and so on.
"""

from datetime import date, datetime, timedelta, timezone

import pytest

from tallyhall.queries import exports, live, players, scores, standings
from tests.support import calendar, export, collect_sorted_rows, write_inputs

NOON = datetime(2026, 7, 24, 12, tzinfo=timezone.utc)
DAY = date(2026, 7, 24)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: collect_sorted_rows(
        query(spark, write_inputs(tmp_path, puzzles=calendar(1, 30), **tables))
    )


def posts(*submissions, league=1, export_id=1):
    lines = [
        f"7/24/26, 9:05 AM - {player}: Riddle {puzzle} {token}/6"
        for player, puzzle, token in submissions
    ]
    return export(lines, league, export_id)


def days(player, scores_by_puzzle, league=1):
    return [
        (league, player, puzzle, score) for puzzle, score in scores_by_puzzle.items()
    ]


def make_token_rows(player, tokens, league=1):
    return [
        (league, player, puzzle, token, DAY) for puzzle, token in enumerate(tokens, 1)
    ]


def message(seq, player, body, seconds=0):
    return (
        seq,
        1,
        NOON + timedelta(seconds=seconds),
        player and f"[12:00, 24/07/2026] {player}: ",
        body,
    )


def test_export_quality_report(run):
    lines = ["Riddle 99 1/6", "7/24/26, 9:05 AM - Ann: Riddle 3 2/6", "Riddle 3 4/6"]
    lines += ["7/24/26, 9:06 - Ben: Riddle 5 X/6"]
    assert run(
        exports.export_quality_report,
        chat_lines=export(lines) + export(["hello"], export_id=2),
    ) == [
        (1, 1, 4, 2, 4, 1, 1, 2, 3, 5, 4),
        (1, 2, 1, 0, 0, 0, 0, 0, None, None, 0),
    ]


def test_conflicting_submissions(run):
    first_export = posts(
        ("Ann", 99, 3),
        ("Ann", 99, "x"),
        ("Ben", 1, "x"),
        ("Ben", 1, "X"),
        ("ann", 99, 1),
    )
    actual = run(
        exports.conflicting_submissions,
        chat_lines=first_export + posts(("Ann", 99, 3), export_id=2),
    )
    assert actual == [(1, "Ann", 99, 3, "3", "3", 3, 7)]


def test_blocked_late_results(run):
    chat_lines = posts(
        ("Ann", 1, 4),
        ("Ann", 1, 2),
        ("Ann", 2, "X"),
        ("Ann", 2, 3),
        ("Ann", 3, 3),
        ("Ann", 4, 3),
    )
    stored_rows = days("Ann", {1: 7, 2: 7, 3: None, 4: 6})
    assert run(
        exports.blocked_late_results, chat_lines=chat_lines, stored_scores=stored_rows
    ) == [(1, "Ann", 1, 4, 1, 1)]


def test_penalty_breakdown(run):
    chat_lines = posts(
        ("Ann", 1, 3),
        ("Ann", 8, 3),
        ("Ben", 3, "X"),
        ("Ben", 3, 2),
        ("Ben", 5, 4),
        ("Ben", 99, 1),
    )
    actual = run(exports.penalty_breakdown, chat_lines=chat_lines)
    assert actual == [(1, "Ann", 2, 0, 0, 6, 0, 0), (1, "Ben", 1, 1, 2, 1, 2, 1)]


def test_puzzle_difficulty(run):
    chat_lines = posts(
        ("Ann", 1, 1), ("Ann", 1, 6), ("Ann", 2, 4), ("Ann", 3, 5), ("Ann", 99, 6)
    )
    chat_lines += posts(("Ann", 1, "X"), league=2)
    release_dates = dict(calendar(1, 3))
    assert run(exports.puzzle_difficulty, chat_lines=chat_lines) == [
        (1, release_dates[1], 2, 4.0, 4.0, 0.5, 2),
        (2, release_dates[2], 1, 4.0, 4.0, 0.0, 3),
        (3, release_dates[3], 1, 5.0, 5.0, 0.0, 1),
    ]


def test_consolidate_chat_exports(run):
    hello_line = "7/24/26, 9:05 AM - Ann: hello"
    earlier_line = "7/24/26, 09:00 - Ben: first"
    chat_lines = export(["undated", hello_line, hello_line]) + export(
        [earlier_line, hello_line, hello_line, hello_line], export_id=2
    )
    earlier_ts = datetime(2026, 7, 24, 9)
    hello_ts = earlier_ts + timedelta(minutes=5)
    assert run(exports.consolidate_chat_exports, chat_lines=chat_lines) == [
        (1, 1, 2, 2, "Ann", hello_ts, "hello", 2),
        (1, 1, 3, 3, "Ann", hello_ts, "hello", 2),
        (1, 2, 1, 1, "Ben", earlier_ts, "first", 1),
        (1, 2, 4, 4, "Ann", hello_ts, "hello", 1),
    ]


def test_player_puzzle_grid(run):
    entries = [
        (1, 1, "Ann", 2, "3"),
        (2, 1, "Ben", 4, None),
        (3, 1, " ", 9, "3"),
        (4, 1, "Cy", 99, "3"),
    ]
    assert run(
        scores.player_puzzle_grid, score_entries=[*entries, (5, 2, "Ann", 7, "x")]
    ) == [
        *[(1, "Ann", 2), (1, "Ann", 3), (1, "Ann", 4)],
        *[(1, "Ben", 2), (1, "Ben", 3), (1, "Ben", 4)],
        (2, "Ann", 7),
    ]


def test_import_coverage_gaps(run):
    stored_rows = (
        days("Ann", {1: 3, 2: None, 6: 4, 8: None})
        + days("Ben", {2: None})
        + days("Cy", {1: 3, 2: 3}, league=2)
    )
    assert run(scores.import_coverage_gaps, stored_scores=stored_rows) == [
        (1, 3, 5, 3, 2),
        (1, 7, 7, 1, 0),
    ]


def test_reconcile_score_tables(run):
    live_rows = make_token_rows("Ann", ["3", "x", "4", "?", "2", "2"])
    stored_rows = days("Ann", {1: 3, 2: 7, 3: 5, 4: 4, 5: None, 7: 1}) + days(
        "Ann", {1: None}, league=2
    )
    actual = run(
        scores.reconcile_score_tables, live_scores=live_rows, stored_scores=stored_rows
    )
    assert actual == [(1, 2, 2, 1, 1, 1), (2, 0, 0, 0, 0, 1)]


def test_audit_stored_standings(run):
    stored_rows = [
        (1, "Ann", 1, 7, 10, 1.5, 1.5, 10.0),
        (1, "Ben", 1, 7, 10, 2.0, 2.0, 10.0),
        (1, "Ann", 15, 21, 5, 1.0, 2.5, 16.0),
        (1, "Ben", 15, 21, 6, 2.0, 4.0, 16.005),
    ]
    assert run(standings.audit_stored_standings, stored_standings=stored_rows) == [
        (1, "Ann", 15, 1.0, 1.0, 16.0, 15.0, 2.5, 2.5),
        (1, "Ben", 1, 2.0, 1.5, 10.0, 10.0, 2.0, 2.0),
    ]


def test_refresh_corrected_standings(run):
    stored_rows = (
        days("Ann", {7: 3, 8: 2})
        + days("Ben", {7: 4})
        + days("Cy", {7: 6})
        + days("Di", {7: 1}, league=2)
    )
    updates = [(1, "Ben", 7, 1), (2, "Ben", 7, 3), (3, "Cy", 7, 9), (4, "Cy", 15, None)]
    corrections = [(seq, 1, *fields, NOON) for seq, *fields in updates]
    assert run(
        standings.refresh_corrected_standings,
        stored_scores=stored_rows,
        score_corrections=corrections,
    ) == [
        (1, "Ann", 1, 7, 3, 1.5, 1.5, 3.0, 3, 1.0),
        (1, "Ann", 8, 14, 2, 1.0, 2.5, 5.0, 2, 1.0),
        (1, "Ben", 1, 7, 3, 1.5, 1.5, 3.0, 4, 2.0),
        (1, "Cy", 15, 21, 0, 1.0, 4.0, 6.0, None, None),
    ]


def test_standings_history(run):
    prior_season_row = (1, "Ann", 1, 7, 9, 2.0, 30.0, 400.0)
    stored_rows = days("Ann", {7: 3, 8: None}) + days("Ben", {7: 3})
    assert run(
        standings.standings_history,
        stored_standings=[prior_season_row],
        stored_scores=stored_rows,
    ) == [
        ("current", 1, "Ann", 1, 7, 3, 1.5, 1.5, 3.0),
        ("current", 1, "Ann", 8, 14, 0, 1.0, 2.5, 3.0),
        ("current", 1, "Ben", 1, 7, 3, 1.5, 1.5, 3.0),
        ("earlier", *prior_season_row),
    ]


def test_score_distribution(run):
    live_rows = make_token_rows(
        "Ann", ["1", " 6\xa0", "6", "x", "7"]
    ) + make_token_rows("Ben", ["?"])
    assert run(players.score_distribution, live_scores=live_rows) == [
        (1, "Ann", 1, 0, 0, 0, 0, 2, 1, 0.75)
    ]


def test_global_top_players(run):
    live_rows = (
        make_token_rows("ann", "3" * 7)
        + make_token_rows("Zed", "3" * 7)
        + make_token_rows("Few", "111111?")
    )
    live_rows += make_token_rows("Al", "3" * 7, league=2) + make_token_rows(
        "Keen", "3" * 8, league=2
    )
    assert run(
        players.global_top_players, live_scores=live_rows, leagues=[(1, "Home", DAY)]
    ) == [
        (1, 2, None, "Keen", 8, 3.0),
        (2, 1, "Home", "Zed", 7, 3.0),
        (3, 1, "Home", "ann", 7, 3.0),
        (4, 2, None, "Al", 7, 3.0),
    ]


def test_weekly_titles(run):
    stored_rows = (
        days("Ann", {1: 2, 8: 4, 21: 6})
        + days("Ben", {1: 3, 8: 4, 21: 1})
        + days("Cy", {1: 7})
    )
    stored_rows += days("Solo", {7: None, 8: 1}, league=2)
    assert run(players.weekly_titles, stored_scores=stored_rows) == [
        (1, "Ann", 2, 1, 1, 8),
        (1, "Ben", 2, 0, 1, 8),
        (1, "Cy", 1, 0, 0, None),
        (2, "Solo", 1, 1, 0, 1),
    ]


def test_standings_movers(run):
    stored_rows = (
        days("Ann", {1: 2, 8: 4})
        + days("Ben", {1: 6, 8: None})
        + days("Cy", {1: 2, 15: 1})
    )
    assert run(players.standings_movers, stored_scores=stored_rows) == [
        (1, "Ann", 1, 2.0, 1, None, None),
        (1, "Ann", 8, 6.0, 1, 1, 0),
        (1, "Ben", 1, 6.0, 3, None, None),
        (1, "Ben", 8, 6.0, 1, 3, 2),
        (1, "Cy", 1, 2.0, 1, None, None),
        (1, "Cy", 15, 3.0, 1, None, None),
    ]


def test_solve_streaks(run):
    stored_rows = days("Ann", {1: 3, 2: 3, 3: 7, 4: 6, 5: 1, 6: None}) + days(
        "Ben", {3: 2, 4: 2, 5: 2, 6: 7}
    )
    stored_rows += days("Cy", {4: 2, 6: 2}) + days("Di", {5: 7})
    assert run(players.solve_streaks, stored_scores=stored_rows) == [
        (1, "Ann", 2, 1, 2),
        (1, "Ben", 3, 3, 0),
        (1, "Cy", 1, 4, 1),
        (1, "Di", 0, None, 0),
    ]


def test_rolling_form(run):
    assert run(
        players.rolling_form,
        stored_scores=days("Ann", {1: 2, 7: 7, 8: 4, 9: None, 20: None}),
    ) == [
        (1, "Ann", 1, 1, 2.0),
        (1, "Ann", 7, 2, 4.5),
        (1, "Ann", 8, 2, 5.5),
        (1, "Ann", 9, 2, 5.5),
        (1, "Ann", 20, 0, None),
    ]


def test_head_to_head_records(run):
    stored_rows = (
        days("Ann", {1: 2, 2: 7})
        + days("Ben", {1: 3, 2: 7})
        + days("Cy", {1: 3})
        + days("Di", {1: None, 3: 1})
    )
    assert run(players.head_to_head_records, stored_scores=stored_rows) == [
        (1, "Ann", 2, 1, 0, 2.5 / 3),
        (1, "Ben", 0, 2, 1, 1 / 3),
        (1, "Cy", 0, 1, 1, 0.25),
        (1, "Di", 0, 0, 0, None),
    ]


def test_weekly_participation(run):
    stored_rows = (
        days("Ann", {6: 3, 7: 7, 8: None})
        + days("Ben", {7: 7})
        + days("Ann", {7: 1}, league=2)
    )
    assert run(players.weekly_participation, stored_scores=stored_rows) == [
        (None, 1, 3, 2, 2, 2, 0, 0.5),
        (None, 8, 1, 0, 0, 0, 1, None),
        (1, 1, 2, 1, 1, 2, 0, 1 / 3),
        (1, 8, 1, 0, 0, 0, 1, None),
        (2, 1, 1, 1, 1, 0, 0, 1.0),
    ]


def test_player_retention(run):
    stored_rows = days("Ann", {7: 3, 8: 7, 15: 2}) + days("Ann", {1: 6}, league=2)
    stored_rows += days("Ben", {1: 7, 8: 1}) + days("Cy", {1: None})
    actual = run(players.player_retention, stored_scores=stored_rows)
    assert actual == [(1, 0, 2, 2, 1.0), (1, 2, 1, 2, 0.5), (8, 0, 1, 1, 1.0)]


def test_legacy_live_leaderboard(run):
    bodies = [
        "Riddle 1 2/6",
        "Riddle 1 4/6",
        "Riddle 1 2/6",
        "Riddle 1,000 1/6",
        f"Riddle {2**63} 1/6",
        None,
    ]
    messages = [message(seq, "ann", body) for seq, body in enumerate(bodies)]
    bodies = ["Riddle 1 1/6", "Riddle 1 5/6", "Riddle 1 1/6 ", "riddle 2 x/6"]
    messages += [message(seq, "Ben", body) for seq, body in enumerate(bodies, 10)]
    assert run(live.legacy_live_leaderboard, live_messages=messages) == [
        (1, "Ben", 2, 4.0, 1),
        (1, "ann", 1, 4.0, 2),
    ]


def test_stream_dedup_messages(run):
    messages = [
        message(5, None, " RIDDLE me "),
        message(2, None, "RIDDLE me", seconds=9),
        message(3, "", "RIDDLE me"),
    ]
    assert run(
        live.stream_dedup_messages,
        live_messages=[*messages, message(4, "Ann", "hi"), message(6, "Ann", None)],
    ) == [
        (2, 1, NOON + timedelta(seconds=9), None, "RIDDLE me"),
        (3, 1, NOON, "", "RIDDLE me"),
    ]


def test_stream_hourly_activity(run):
    messages = [message(1, "Ann", "Riddle 1 2/6")] * 2 + [
        message(2, "Ann", "Riddle 1 2/6")
    ]
    messages += [
        message(3, None, "Riddle 1 2/6", seconds=3599),
        message(4, None, None, seconds=3600),
    ]
    actual = run(live.stream_hourly_activity, live_messages=messages)
    assert actual == [(1, NOON, 3, 3, 1), (1, NOON + timedelta(hours=1), 1, 0, 0)]


def test_stream_score_corrections(run):
    updates = [(2, "Ann", 1, None), (1, "Ann", 1, 5), (3, "Ann", 1, 8), (4, "Cy", 2, 7)]
    updates += [(5, None, 1, 1), (6, "Ben", 99, 1)]
    corrections = [(seq, 1, *fields, NOON) for seq, *fields in updates] * 2
    stored_rows = days("Ann", {1: 3, 2: 4}) + days("Ben", {1: None})
    actual = run(
        live.stream_score_corrections,
        stored_scores=stored_rows,
        score_corrections=corrections,
    )
    assert actual == [(1, "Ann", 4, 1), (1, "Ben", 0, 0), (1, "Cy", 7, 1)]


def test_stream_weekly_standings(run):
    submissions = [
        ("Ann", 6, 3),
        ("Ann", 6, 1),
        ("Ben", 7, 3),
        ("Ben", 8, "X"),
        ("Cy", 99, 1),
    ]
    messages = [
        message(seq, player, f"Riddle {puzzle} {token}/6")
        for seq, (player, puzzle, token) in enumerate(submissions)
    ]
    assert run(live.stream_weekly_standings, live_messages=messages) == [
        (1, "Ann", 1, 7, 10, 1.5, 1.5, 10.0),
        (1, "Ann", 8, 14, 0, 1.0, 2.5, 10.0),
        (1, "Ben", 1, 7, 10, 1.5, 1.5, 10.0),
        (1, "Ben", 8, 14, 7, 2.0, 3.5, 17.0),
    ]
