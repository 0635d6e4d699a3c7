"""End-to-end CLI tests for a new league with custom rules. The chat data is synthetic."""

import json

import pytest

from tallyhall.cli import main
from tests.support import calendar, collect_sorted_rows

CHAT = """\
7/24/26, 9:05 AM - Ann: Quiz 1,861 3/6
7/24/26, 9:06 AM - Ben: Quiz 1,861 X/6
7/25/26, 9:05 AM - Ann: Quiz 1,862 4/6
7/25/26, 9:06 AM - Ann: Quiz 99 4/6
"""


def test_end_to_end_from_export_file_to_reports_and_live_leaderboard(
    spark, tmp_path, capsys
):
    def run_cli(command):
        main(command.split())
        return capsys.readouterr().out

    for name in ("uploads", "feed"):
        (tmp_path / name).mkdir()
    (tmp_path / "uploads" / "league_id=1-export_id=1.txt").write_text(CHAT)
    message = {
        "seq": 1,
        "league_id": 1,
        "received_at": "2026-07-24T12:00:00Z",
        "body": "Quiz 1861 x/6",
    }
    (tmp_path / "feed" / "1.json").write_text(json.dumps(message))
    input_arg = f"--input {tmp_path}/in"
    output_arg = f"--output {tmp_path}/out"
    common_args = f"{input_arg} {output_arg} --game Quiz --penalty 10"

    run_cli(
        f"calendar {input_arg} --first-puzzle 1860 --first-day 2026-07-23 --last-day 2026-07-31"
    )
    tally_output = run_cli(f"tally {common_args} --exports {tmp_path}/uploads")
    assert "inserted: 4, updated: 0, existing: 0, in quarantine: 1" in tally_output
    reports_output = run_cli(f"publish-reports {common_args}")
    assert (
        "Quiz week 1856 - 1862" in reports_output
        and "Ben - Score: 10, AT_score: 10.0" in reports_output
    )
    assert "🥇 Unknown: 10.00" in run_cli(
        f"live-leaderboard {common_args} --feed {tmp_path}/feed --format json --drain"
    )
    assert "|live" in run_cli(f"migrate-live-scores {common_args}")
    assert len(run_cli(f"compact stored_scores {output_arg}").split()) == 2
    assert "|Unknown|1861  |10" in run_cli(f"show stored_scores {output_arg}")
    assert "|Ann    |7          |1" in run_cli(
        f"query total_scores --input {tmp_path}/out"
    )
    scores_output = run_cli(f"scores --input {tmp_path}/out --league 1 --puzzle 1862")
    assert "|Ben   |1862  |NULL" in scores_output and "1861" not in scores_output
    assert "|Ann   |1856" in run_cli(f"standings --input {tmp_path}/out --until 1862")
    with pytest.raises(SystemExit, match="no job has written"):
        run_cli(f"show result_bursts {output_arg}")


def test_query_saves_result_as_parquet(spark, data_root, tmp_path):
    main(
        [
            "query",
            "total_scores",
            "--input",
            f"{data_root}/sf0.001",
            "--save",
            f"{tmp_path}/totals",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/totals").columns == [
        "league_id",
        "player",
        "total_score",
        "place",
    ]


def test_extending_calendar_appends_only_new_days(spark, tmp_path):
    for last_day in ("2026-07-24", "2026-07-26"):
        main(
            f"calendar --input {tmp_path} --first-puzzle 1860 --first-day 2026-07-23 --last-day {last_day}".split()
        )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/puzzles.parquet")
    ) == calendar(1860, 1863)
