"""Tests for ingesting named export files and league databases. All chats, names and corrupt files are synthetic."""

import gzip
import os
import random
import sqlite3
from contextlib import closing
from datetime import date

import pytest

from tallyhall import Workspace, schemas
from tallyhall.cli import main
from tallyhall.operators import routing
from tallyhall.operators.keyed import count_distinct_positions
from tallyhall.plans import intake, tally
from tallyhall.sources.export_files import read_named_files
from tallyhall.sources.league_databases import read_league_databases
from tests.support import (
    HIGH_OPEN_COST_SETTINGS,
    calendar,
    export,
    create_df,
    collect_sorted_rows,
    settings,
    write_inputs,
)

FOUNDING_DATE = date(2025, 1, 1)
DAILY_SCORES_DDL = "scores (player TEXT, day INTEGER, score INTEGER)"
LIVE_SCORES_DDL = "scores (player TEXT, day INTEGER, score TEXT, date TEXT)"
LEADERBOARD_DDL = """leaderboard (player TEXT, score INTEGER, week_start INTEGER, week_end INTEGER, rank INTEGER,
                         overall_rank INTEGER, overall_score REAL)"""


def posts(*players):
    return [f"7/23/26, 9:00 - {player}: Riddle 1860 3/6" for player in players]


def write_database(path, tables):
    path.parent.mkdir(parents=True, exist_ok=True)
    with closing(sqlite3.connect(path)) as connection, connection:
        for ddl, rows in tables.items():
            connection.execute(f"CREATE TABLE {ddl}")
            for row in rows:
                connection.execute(
                    f"INSERT INTO {ddl.split()[0]} VALUES ({', '.join('?' * len(row))})",
                    row,
                )


def test_exports_are_routed_or_quarantined_and_can_be_added_manually(spark, tmp_path):
    league_names = {1: "Café 🦊", 2: "Club", 3: "Club", 4: None, 5: "x" * 300}
    rosters = {2: ["Ann", "Ben", "Cy"], 3: ["Ann", "Ben", "Di"]}
    data_dir = write_inputs(
        tmp_path / "data",
        puzzles=calendar(1860, 1860),
        leagues=[
            (league, name, FOUNDING_DATE) for league, name in league_names.items()
        ],
        stored_scores=[
            (league, player, day, 4)
            for league in rosters
            for player in rosters[league]
            for day in (1, 2)
        ],
    )
    files = {
        "Chat with Caf_ _ (1).txt": (posts("Stranger"), (1, 1, 1, 1, 1, 0, None)),
        "Chat with Club (1).txt": (
            posts("Ann", "Di", "Di", "Ed"),
            (3, 1, 4, 3, 2, 2, None),
        ),
        "Chat with Club (2).txt": (
            posts("Ann", "Ben"),
            (None, 2, 2, 2, 2, 2, "unclear_league"),
        ),
        "Chat with Club (3).txt": (
            posts("Cy", "Ed"),
            (None, 3, 2, 2, 2, 1, "unclear_league"),
        ),
        "Chat with Unnamed (7).txt": ([], (4, 7, 0, 0, 1, 0, None)),
        f"Chat with {'x' * 200} (1).txt": (["hello"], (5, 1, 1, 0, 1, 0, None)),
        "Chat with club (1).txt": (posts("Cy"), (None, 1, 1, 1, 0, 0, "unknown_title")),
        "Zoë's notes + 100%.txt": (["", ""], (None, None, 2, 0, 0, 0, "bad_file_name")),
    }
    (upload_dir := tmp_path / "uploads").mkdir()
    for name, (lines, _) in files.items():
        (upload_dir / name).write_text("".join(f"{line}\n" for line in lines))
    workspace = Workspace(spark, data_dir, data_dir)
    routes = intake.route_exports(workspace, str(upload_dir))
    assert collect_sorted_rows(routes) == sorted(
        (name, *route) for name, (_, route) in files.items()
    )

    manual_file = "Chat with Club (2).txt"
    main(
        [
            "add-export",
            str(upload_dir / manual_file),
            *f"--league 2 --export 8 --input {data_dir} --output {data_dir}".split(),
        ]
    )
    quarantined = sorted(
        (name, route[-1])
        for name, (_, route) in files.items()
        if route[-1] and name != manual_file
    )
    assert (
        collect_sorted_rows(workspace.table(schemas.QUARANTINED_FILES).read())
        == quarantined
    )
    assert collect_sorted_rows(workspace.read(schemas.CHAT_LINES)) == [
        *export(posts("Stranger"), 1, 1),
        *export(posts("Ann", "Ben"), 2, 8),
        *export(posts("Ann", "Di", "Di", "Ed"), 3, 1),
        *export(["hello"], 5, 1),
    ]
    assert collect_sorted_rows(
        tally.import_exports(workspace).counts, "league_id", "inserted"
    ) == [(1, 1), (2, 2), (3, 3)]


@pytest.mark.parametrize("common_name_leagues", [0, 6, 1000])
def test_routing_matches_brute_force(spark, monkeypatch, common_name_leagues):
    monkeypatch.setattr(routing, "COMMON_NAME_LEAGUES", common_name_leagues)
    monkeypatch.setattr(routing, "TILE_SIDE", 15)
    rng = random.Random(0)
    players = [f"Player {number}" for number in range(40)]

    def sample_players():
        return set(
            rng.choices(
                players, [1 / rank for rank in range(1, 41)], k=rng.randrange(8)
            )
        )

    rosters = {league: sample_players() for league in range(80)}
    senders_by_file = {
        f"Chat with Club ({number}).txt": sample_players() for number in range(60)
    }
    expected = []
    for name, senders in senders_by_file.items():
        *_, (second_best, _), (best, league) = sorted(
            (len(senders & rosters[league]), league) for league in range(50)
        )
        expected.append(
            (
                name,
                league if second_best < best and 2 * best > len(senders) else None,
                best,
            )
        )
    lines = [
        (name, *line)
        for name, senders in senders_by_file.items()
        for line in enumerate(posts(*senders), 1)
    ]
    routes = routing.route_files(
        create_df(spark, "file_name STRING", [(name,) for name in senders_by_file]),
        create_df(spark, "file_name STRING, line_no BIGINT, line STRING", lines),
        create_df(
            spark,
            schemas.LEAGUES,
            [
                (league, "Club" if league < 50 else "Crew", FOUNDING_DATE)
                for league in rosters
            ],
        ),
        create_df(
            spark,
            schemas.STORED_SCORES,
            [(league, name, 1, 3) for league in rosters for name in rosters[league]],
        ),
    )
    assert collect_sorted_rows(
        routes, "file_name", "league_id", "known_players"
    ) == sorted(expected)


def test_line_count_uses_last_line_marker_except_for_compressed_files(
    spark, tmp_path, any_size
):
    (post,) = posts("Ann")
    texts = {
        "a.txt": f"{post}\nhello\n\n",
        "b.txt": f"hello\r\n{post}",
        "c.txt": "hello",
        "d.txt": "",
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    (tmp_path / "e.txt.gz").write_bytes(gzip.compress(texts["a.txt"].encode()))
    file_names, lines = read_named_files(spark, str(tmp_path), mark_last=True)
    assert collect_sorted_rows(lines.filter("is_last"), "file_name", "line_no") == [
        ("a.txt", 3),
        ("b.txt", 2),
        ("c.txt", 1),
    ]

    # Files with a last-line marker need no extra counting pass, so dropping irrelevant lines must not change the count.
    lines = lines.filter("is_last IS NOT FALSE OR line != 'hello'")
    leagues = create_df(spark, schemas.LEAGUES, [])
    scores = create_df(spark, schemas.STORED_SCORES, [])
    routes = routing.route_files(file_names, lines, leagues, scores)
    expected = [
        ("a.txt", 3, 1),
        ("b.txt", 2, 1),
        ("c.txt", 1, 0),
        ("d.txt", 0, 0),
        ("e.txt.gz", 3, 1),
    ]
    assert collect_sorted_rows(routes, "file_name", "line_count", "players") == expected


def test_line_count_without_marker_includes_nulls_and_duplicates(spark):
    (post,) = posts("Ann")
    lines = [
        ("a", 9, post),
        ("a", 9, post),
        ("a", 10, None),
        ("b", None, None),
        (None, 1, post),
    ]
    routes = routing.route_files(
        create_df(spark, "file_name STRING", [("a",), ("b",), ("c",)]),
        create_df(spark, "file_name STRING, line_no BIGINT, line STRING", lines),
        create_df(spark, schemas.LEAGUES, []),
        create_df(spark, schemas.STORED_SCORES, []),
    )
    assert collect_sorted_rows(routes, "file_name", "line_count", "players") == [
        ("a", 3, 1),
        ("b", 1, 0),
        ("c", 0, 0),
    ]


def test_database_import_is_lossless_and_reimport_keeps_later_updates(spark, tmp_path):
    source_dir = tmp_path / "old"
    unicode_name = " Zoe\N{COMBINING DIAERESIS}\0'🦊"
    standings = [
        ("Ann", 21, 1849, 1855, 1.5, 4, 60.0),
        ("007", 21, 1849, 1855, 2, 2.5, 61.0),
    ]
    files = {
        "bot/league_id=1/scores.db": {
            DAILY_SCORES_DDL: [("Ann", 1860, None), (unicode_name, 1859, 7)],
            LEADERBOARD_DDL: standings,
        },
        "backup/league_id=1/scores.db": {
            DAILY_SCORES_DDL: [("Ann", 1858, 2), (unicode_name, 1859, 1)]
        },
        "tally/league_id=1/scores.db": {
            LIVE_SCORES_DDL: [
                ("Ann", 2**63 - 1, "x", "2026-07-23"),
                ("Ann", 1, " 3", None),
            ]
        },
        "league_id=-2/scores.db": {DAILY_SCORES_DDL: []},
        "league_id=3/scores.db": {"recipes (name TEXT)": []},
        "league_id=4/scores.db": {
            DAILY_SCORES_DDL: [("Cy", 1860, 3)],
            LEADERBOARD_DDL: [("Cy", "many", 1849, 1855, 1, 1, 1)],
        },
        "league_id=5/scores.db": {DAILY_SCORES_DDL: [(None, 1860, 3)]},
        "league_id=6/scores.db": {DAILY_SCORES_DDL: [("Cy", 1860, 3.5)]},
        "league_id=7/scores.db": {
            DAILY_SCORES_DDL: [(f"Player {number}", 1860, 3) for number in range(2000)]
        },
        "league_id=8/scores.db": {},
        "nameless/scores.db": {DAILY_SCORES_DDL: [("Cy", 1860, 3)]},
    }
    for name, tables in files.items():
        write_database(source_dir / name, tables)
    os.truncate(source_dir / "league_id=7/scores.db", 20_000)
    os.utime(source_dir / "backup/league_id=1/scores.db", (10**9, 10**9))
    original_contents = {path: path.read_bytes() for path in source_dir.rglob("*.*")}

    input_dir = write_inputs(
        tmp_path / "in", puzzles=calendar(1860, 1860), chat_lines=export(posts("Ann"))
    )
    workspace = Workspace(spark, input_dir, str(tmp_path / "out"))
    main(
        f"import-databases {source_dir} --puzzle-column day --input {input_dir} --output {workspace.output_dir}".split()
    )

    def read_rows(spec):
        return collect_sorted_rows(workspace.table(spec).read())

    assert read_rows(schemas.STORED_SCORES) == [
        (1, unicode_name, 1859, 7),
        (1, "Ann", 1858, 2),
        (1, "Ann", 1860, None),
    ]
    assert read_rows(schemas.STORED_STANDINGS) == [
        (1, "007", 1849, 1855, 21, 2.0, 2.5, 61.0),
        (1, "Ann", 1849, 1855, 21, 1.5, 4.0, 60.0),
    ]
    assert read_rows(schemas.LIVE_SCORES) == [
        (1, "Ann", 1, " 3", None),
        (1, "Ann", 2**63 - 1, "x", date(2026, 7, 23)),
    ]
    assert {
        path.split("/")[-2]: reason
        for path, reason, _ in read_rows(schemas.QUARANTINED_DATABASES)
    } == {
        "league_id=3": "unknown_kind",
        **dict.fromkeys(["league_id=4", "league_id=5", "league_id=6"], "bad_values"),
        **dict.fromkeys(["league_id=7", "league_id=8"], "unreadable"),
        "nameless": "no_league",
    }

    tally.import_exports(workspace)
    reimported = intake.import_databases(workspace, str(source_dir), "day")
    assert collect_sorted_rows(reimported.filter("table_name = 'scores'"), "score") == [
        (2,),
        (3,),
        (7,),
    ]
    assert reimported.count() == 7
    assert {
        path: path.read_bytes() for path in source_dir.rglob("*.*")
    } == original_contents


def test_small_databases_are_read_in_one_partition_without_mixing_rows(spark, tmp_path):
    for league in range(100):
        write_database(
            tmp_path / f"league_id={league}/scores.db",
            {DAILY_SCORES_DDL: [("Ann", league, None), ("Ben", 1, league)]},
        )
    with settings(spark, HIGH_OPEN_COST_SETTINGS):
        df = read_league_databases(spark, str(tmp_path), "day")
        assert df.selectExpr("spark_partition_id()").distinct().count() == 1
        assert df.sparkSession is spark.active() is spark
        assert {
            key: spark.conf.get(key) for key in HIGH_OPEN_COST_SETTINGS
        } == HIGH_OPEN_COST_SETTINGS
    expected = [
        row for n in range(100) for row in [(n, "Ann", n, None, 0), (n, "Ben", 1, n, 1)]
    ]
    assert (
        collect_sorted_rows(df, *schemas.STORED_SCORES.columns, "position") == expected
    )


def test_count_distinct_positions_is_exact(spark):
    positions = [-(2**63), *range(-70, 200), 2**63 - 1]
    rows = [(1, position) for position in positions + positions[::2]] + [(2, 63)]
    counts = count_distinct_positions(
        create_df(spark, "league_id BIGINT, puzzle BIGINT", rows),
        ["league_id"],
        "puzzle",
    )
    assert collect_sorted_rows(counts) == [(1, 408, 272), (2, 1, 1)]


def test_small_files_are_read_in_one_partition_and_keep_their_names(spark, tmp_path):
    files = sorted(
        [f"Chat with Club ({number}).txt" for number in range(100)]
        + ["a + b.txt", "a%20b c.txt"]
    )
    for name in files:
        (tmp_path / name).write_text(f"hello\n{name}\n")
    with settings(spark, HIGH_OPEN_COST_SETTINGS):
        file_names, lines = read_named_files(spark, str(tmp_path))
        assert lines.selectExpr("spark_partition_id()").distinct().count() == 1
    assert collect_sorted_rows(file_names) == [(name,) for name in files]
    assert collect_sorted_rows(lines) == [
        (name, *line) for name in files for line in enumerate(["hello", name], 1)
    ]
