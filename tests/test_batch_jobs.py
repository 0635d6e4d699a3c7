"""End-to-end tests for batch jobs, including interruptions and reruns. All chat lines are synthetic."""

import itertools
import re

import pytest

from tallyhall import Workspace, schemas
from tallyhall.plans import compaction, merge, publishing, tally, upkeep
from tallyhall.queries import exports_sql, scores_sql, standings_sql
from tallyhall.sources.commits import find_superseded_folders
from tests.support import (
    Stopped,
    assert_matches_sql,
    calendar,
    export,
    get_final_plan,
    create_df,
    collect_sorted_rows,
    run_sql,
    settings,
    stopping_at_write,
    arrow_to_tuples,
    write_inputs,
)

FIRST_EXPORT = [
    "7/24/26, 9:05 AM - Ann: Riddle 1,861 3/6",
    "7/24/26, 9:06 AM - Ben: Riddle 1,861 5/6",
    "7/25/26, 9:05 AM - Ann: Riddle 1,862 X/6",
    "7/25/26, 9:07 AM - Ben: Riddle 18,620 2/6",
]
SECOND_EXPORT = [
    "7/25/26, 9:05 AM - Ann: Riddle 1,862 1/6",
    "7/25/26, 9:30 PM - Ben: Riddle 1,862 4/6",
    "7/27/26, 9:05 AM - Ann: Riddle 1,864 2/6",
]


def stored(workspace, spec):
    return collect_sorted_rows(workspace.table(spec).read())


@pytest.fixture
def workspace(spark, messy_dir, tmp_path):
    return Workspace(spark, messy_dir, str(tmp_path))


def test_incremental_import_from_table_then_export_files(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in", puzzles=calendar(1850, 1870), chat_lines=export(FIRST_EXPORT)
    )
    workspace = Workspace(spark, input_dir, str(tmp_path / "out"))
    first = tally.import_exports(workspace)
    assert collect_sorted_rows(first.counts) == [(1, 4, 0, 0)]
    assert (1, "Ben", 1862, None) in collect_sorted_rows(first.scores)

    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    (upload_dir / "league_id=1-export_id=2.txt").write_text("\n".join(SECOND_EXPORT))
    second = tally.tally_exports(workspace, str(upload_dir))
    assert collect_sorted_rows(second.imported.counts) == [(1, 4, 1, 1)]
    assert collect_sorted_rows(second.imported.quarantined) == [
        (1, 1, 4, "Ben", 18620, "2", "unknown_puzzle")
    ]
    assert [score for *_, score in collect_sorted_rows(second.imported.scores)] == [
        3,
        7,
        7,
        2,
        5,
        4,
        7,
        None,
    ]
    assert collect_sorted_rows(
        second.standings, "player", "week_start", "overall_score"
    ) == [
        ("Ann", 1856, 10.0),
        ("Ann", 1863, 19.0),
        ("Ben", 1856, 9.0),
        ("Ben", 1863, 16.0),
    ]


@pytest.mark.parametrize("write", range(4))
def test_tally_recovers_from_interruption_at_any_write(workspace, write):
    with stopping_at_write(write), pytest.raises(Stopped):
        tally.tally_exports(workspace)
    result = tally.tally_exports(workspace)
    assert_matches_sql(
        result.imported.scores, workspace.input_dir, exports_sql.IMPORT_EXPORTS
    )
    assert_matches_sql(
        result.imported.counts, workspace.input_dir, exports_sql.IMPORT_COUNTS
    )
    assert_matches_sql(result.standings, workspace.input_dir, exports_sql.TALLY_EXPORTS)
    assert_matches_sql(
        result.imported.quarantined,
        workspace.input_dir,
        exports_sql.QUARANTINED_RESULTS,
    )


def test_tally_rerun_on_unchanged_input_writes_no_rows_and_preserves_counts(workspace):
    first = tally.tally_exports(workspace)
    second = tally.tally_exports(workspace)
    assert collect_sorted_rows(second.standings) == collect_sorted_rows(first.standings)
    assert collect_sorted_rows(second.imported.counts) == collect_sorted_rows(
        first.imported.counts
    )
    for spec in (schemas.STORED_SCORES, schemas.STORED_STANDINGS):
        rerun_glob = f"{workspace.output_path(spec)}/write=v1-*"
        assert workspace.spark.read.schema(spec.schema).parquet(rerun_glob).isEmpty()


def test_compaction_leaves_one_copy_and_is_restartable_and_idempotent(workspace):
    for job in (
        tally.rebuild_standings,
        upkeep.apply_corrections,
        upkeep.apply_corrections,
        tally.rebuild_standings,
    ):
        job(workspace)
    with stopping_at_write(1), pytest.raises(Stopped):
        compaction.compact_league_tables(workspace)
    report = collect_sorted_rows(
        compaction.compact_league_tables(workspace).drop("kept_rows")
    )
    sql = f"SELECT * EXCLUDE (kept_rows) FROM ({standings_sql.COMPACT_LEAGUE_TABLES})"
    assert report == sorted(arrow_to_tuples(run_sql(workspace.input_dir, sql)))
    version = workspace.table(schemas.STORED_SCORES).version
    rerun_report_df = compaction.compact_league_tables(workspace)
    assert rerun_report_df.filter(
        "table_name = 'scores' AND kept_rows != current_rows"
    ).isEmpty()
    assert workspace.table(schemas.STORED_SCORES).version == version
    # The interrupted write simulates a write by another process, so its copy is listed but not deleted.
    assert rerun_report_df.filter(
        "table_name = 'standings' AND kept_rows != 2 * current_rows"
    ).isEmpty()
    assert (
        len(
            find_superseded_folders(
                workspace.spark, workspace.output_path(schemas.STORED_STANDINGS)
            )
        )
        == 1
    )


def test_bucketed_merge_matches_sql_without_shuffling_snapshot(
    spark, workspace, messy, monkeypatch
):
    scores_table = workspace.table(schemas.STORED_SCORES)
    rows = messy["stored_scores"]
    imported_rows = arrow_to_tuples(
        run_sql(workspace.input_dir, exports_sql.IMPORT_EXPORTS)
    )
    rows_to_delete = [
        (*key, 0)
        for key in {row[:3] for row in imported_rows} - {row[:3] for row in rows}
    ][:50]
    scores_table.upsert(
        create_df(
            spark,
            scores_table.spec,
            rows[200:] + [(*row[:3], 1) for row in rows[100:200]] + rows_to_delete,
        )
    )
    scores_table.compact(buckets=3)
    scores_table.upsert(
        create_df(spark, scores_table.spec, rows[:200] + rows_to_delete),
        delete_if="score = 0",
    )
    plans = []
    original_materialize = merge.materialize
    monkeypatch.setattr(
        merge,
        "materialize",
        lambda df: plans.append(get_final_plan(df)) or original_materialize(df),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = tally.import_exports(workspace)
    assert_matches_sql(result.scores, workspace.input_dir, exports_sql.IMPORT_EXPORTS)
    assert_matches_sql(result.counts, workspace.input_dir, exports_sql.IMPORT_COUNTS)
    plan_nodes = re.findall(
        r"- (?:\*\(\d+\) )?(\w+)", plans[-1].partition("Bucketed: true")[0]
    )
    assert (
        plan_nodes[-5:] == ["Sort", "Project", "Filter", "ColumnarToRow", "FileScan"]
        and "Bucketed: true" in plans[-1]
    )
    scores_table.catch_up()
    scores_table.compact()
    assert scores_table.buckets == 3 and spark.catalog.listTables() == []
    assert tally.import_exports(workspace).scores.count() == len(imported_rows)


def test_import_counts_match_sql_replay(workspace):
    assert_matches_sql(
        tally.import_exports(workspace).counts,
        workspace.input_dir,
        exports_sql.IMPORT_COUNTS,
    )


@pytest.mark.parametrize(
    ("job", "quarantine", "reasons", "sql"),
    [
        (
            upkeep.merge_entries,
            schemas.QUARANTINED_ENTRIES,
            {"no_player", "bad_token"},
            scores_sql.MERGE_SCORE_ENTRIES,
        ),
        (
            upkeep.apply_corrections,
            schemas.QUARANTINED_CORRECTIONS,
            {"no_player", "bad_score"},
            scores_sql.APPLY_SCORE_CORRECTIONS,
        ),
        (
            upkeep.migrate_live_scores,
            schemas.QUARANTINED_LIVE_SCORES,
            {"bad_token"},
            f"SELECT * EXCLUDE (origin) FROM ({scores_sql.MIGRATE_LIVE_SCORES})",
        ),
    ],
    ids=["entries", "corrections", "live scores"],
)
def test_maintenance_jobs_quarantine_invalid_rows_and_are_idempotent(
    workspace, job, quarantine, reasons, sql
):
    workspace.continued_table(schemas.STORED_SCORES).create()
    job(workspace)
    quarantined_rows = stored(workspace, quarantine)
    assert {row[-1] for row in quarantined_rows} == reasons | {"unknown_puzzle"}
    assert len(set(quarantined_rows)) == len(quarantined_rows)
    job(workspace)
    assert stored(workspace, quarantine) == quarantined_rows
    assert_matches_sql(
        workspace.table(schemas.STORED_SCORES).read(), workspace.input_dir, sql
    )


def test_settle_history_is_idempotent(workspace, messy):
    changes = collect_sorted_rows(upkeep.settle_history(workspace))
    expected = {row[:3]: row[3] for row in messy["stored_scores"] + changes}
    assert {
        row[:3]: row[3] for row in stored(workspace, schemas.STORED_SCORES)
    } == expected
    assert changes and upkeep.settle_history(workspace).isEmpty()


def test_overwrites_only_requested_week_after_corrections(workspace):
    before = collect_sorted_rows(publishing.write_weekly_scores(workspace))
    upkeep.apply_corrections(workspace)
    partially_updated = collect_sorted_rows(
        publishing.write_weekly_scores(workspace, [1856])
    )
    after = collect_sorted_rows(publishing.write_weekly_scores(workspace))
    assert partially_updated == sorted(
        [row for row in before if row[2] != 1856]
        + [row for row in after if row[2] == 1856]
    )
    assert before != partially_updated != after
    with pytest.raises(ValueError, match="1857"):
        publishing.write_weekly_scores(workspace, [1857])


def test_publish_reports_writes_standings_texts_and_chart_series(workspace):
    lines = collect_sorted_rows(publishing.publish_reports(workspace))
    texts = [
        (*key, 1, "\n".join(row[3] for row in group))
        for key, group in itertools.groupby(lines, lambda row: row[:2])
    ]
    assert stored(workspace, schemas.REPORT_TEXTS) == texts
    assert (
        len(stored(workspace, schemas.CHART_SERIES))
        == 2 * len(stored(workspace, schemas.PUBLISHED_STANDINGS))
        > 0
    )


def test_publish_medal_boards_writes_one_board_per_league(workspace):
    lines = collect_sorted_rows(publishing.publish_medal_boards(workspace))
    boards = {
        league: text for league, _, text in stored(workspace, schemas.BOARD_TEXTS)
    }
    assert boards[7] == "".join(f"{line}\n" for league, _, line in lines if league == 7)
    assert boards[42] == boards[99] == "No scores yet."


def test_empty_puzzle_calendar_quarantines_all_results(spark, messy, tmp_path):
    tables = {
        "puzzles": [],
        "chat_lines": export(FIRST_EXPORT),
        "live_scores": messy["live_scores"],
    }
    workspace = Workspace(
        spark, write_inputs(tmp_path / "in", **tables), str(tmp_path / "out")
    )
    result = tally.first_tally(workspace)
    assert result.imported.quarantined.count() == len(FIRST_EXPORT)
    assert (
        result.standings.isEmpty()
        and result.standings.columns == schemas.STORED_STANDINGS.columns
    )
    assert (
        workspace.table(schemas.STORED_SCORES).exists
        and workspace.table(schemas.STORED_STANDINGS).exists
    )
    assert publishing.publish_skills(workspace).isEmpty()
