"""Test that injected renames and cheaters are detected with few false positives. All chats and phone numbers are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tallyhall.models import renames, suspicion
from tallyhall.operators.names import resolve_rename_chains, merge_player_histories
from tallyhall.schemas import CHAT_LINES, PUZZLES, STORED_SCORES
from tallyhall.sources.workspace import read_input
from tests.support import calendar, export, create_df, collect_sorted_rows

RENAMES_SCHEMA = "league_id BIGINT, old_name STRING, new_name STRING"
HANDOVERS_SCHEMA = f"{RENAMES_SCHEMA}, first_new_puzzle BIGINT"


def make_post(name, puzzle, claimed_score=3, guesses=None, hour=8, star="", wrong="⬛"):
    header = f"7/1/26, {hour}:15 - {name}: Riddle {puzzle:,} {claimed_score}/6{star}"
    return [
        header,
        "",
        *[f"🟨{wrong * 4}"] * ((guesses or claimed_score) - 1),
        "🟩" * 5,
    ]


def posts(name, first_puzzle, last_puzzle, **post_kwargs):
    return [
        line
        for puzzle in range(first_puzzle, last_puzzle + 1)
        for line in make_post(name, puzzle, **post_kwargs)
    ]


def test_detects_injected_renames(spark, any_size):
    league1_lines = posts("Steady", 1801, 1840)
    league1_lines += posts("+999 0100-0001", 1801, 1810, hour=23, star="*") + posts(
        "Ann", 1811, 1840, hour=0, star="*"
    )
    league1_lines += posts("+999 0100-0002", 1801, 1810, wrong="⬜") + posts(
        "Ben", 1812, 1825, wrong="⬜"
    )
    league1_lines += posts("BEN 🎲", 1833, 1840, hour=20)
    # Negative cases: a player leaves just as one with different habits joins, and two similar players overlap for weeks.
    league2_lines = (
        posts("Steady", 1801, 1840)
        + posts("+999 0100-0003", 1801, 1820, hour=19)
        + posts("Cy", 1821, 1840)
    )
    league2_lines += posts("+999 0100-0004", 1801, 1830, hour=13) + posts(
        "Di", 1815, 1840, hour=13
    )
    league3_scores = [
        (3, "+999 0100-0005", puzzle, 4 if puzzle <= 1820 else 7)
        for puzzle in range(1801, 1841)
    ]
    league3_scores += [
        (3, "Eve", puzzle, 7 if puzzle <= 1820 else 4) for puzzle in range(1801, 1841)
    ]
    detected_df = renames.detect_renames(
        create_df(
            spark, CHAT_LINES, export(league1_lines, 1) + export(league2_lines, 2)
        ),
        create_df(spark, STORED_SCORES, league3_scores),
        create_df(spark, PUZZLES, calendar(1801, 1840)),
    )
    assert collect_sorted_rows(detected_df.drop("confidence")) == [
        (1, "+999 0100-0001", "Ann", 1810, 1811, "habits"),
        (1, "+999 0100-0002", "Ben", 1810, 1812, "habits"),
        (1, "Ben", "BEN 🎲", 1825, 1833, "name"),
        (3, "+999 0100-0005", "Eve", 1820, 1821, "timing"),
    ]


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        (
            posts("Ben", 1801, 1810) + posts("BEN", 1870, 1880),
            ("Ben", "BEN", 1810, 1870, "name"),
        ),
        (
            posts("+999 0100-0001", 1801, 1830, hour=23, star="*")
            + posts("Di", 1830, 1880, hour=23, star="*"),
            ("+999 0100-0001", "Di", 1830, 1830, "habits"),
        ),
        (
            posts("Ben", 1801, 1810)
            + make_post("Ben", 1813)
            + posts("BEN", 1811, 1880),
            ("Ben", "BEN", 1813, 1811, "name"),
        ),
    ],
    ids=["sixty days away", "one day of overlap", "late post under the old name"],
)
def test_detects_rename_across_gap_or_overlap(spark, lines, expected):
    lines_df = create_df(spark, CHAT_LINES, export(lines + posts("Steady", 1801, 1880)))
    detected_df = renames.detect_renames(
        lines_df,
        create_df(spark, STORED_SCORES, []),
        create_df(spark, PUZZLES, calendar(1801, 1880)),
    )
    assert collect_sorted_rows(detected_df.drop("league_id", "confidence")) == [
        expected
    ]


def test_rename_detection_precision_and_recall_on_sample_exports(spark, data_root):
    input_dir = f"{data_root}/sf0.01"
    line = F.col("line")
    name = F.regexp_extract(line, r"^0?(?:8/[23][0-9]|9/[0-9]+)/26, [^-]*- ([^:]+):", 1)
    # From 20 August on, hex-encode names that start with T so the new name has no similarity to the old one.
    renamed_line = F.when(
        name.startswith("T"), F.replace(line, name, F.concat(F.lit("x"), F.hex(name)))
    ).otherwise(line)
    detected_df = renames.detect_renames(
        read_input(spark, input_dir, CHAT_LINES).withColumn("line", renamed_line),
        create_df(spark, STORED_SCORES, []),
        read_input(spark, input_dir, PUZZLES),
    )
    name_near_cutover = F.regexp_extract(
        line, r"^0?8/(1[89]|2[01])/26, [^-]*- (T[^:]+): Riddle", 2
    ).alias("name")
    activity_df = read_input(spark, input_dir, CHAT_LINES).select(
        "league_id", name_near_cutover, line.rlike("^0?8/2").alias("late")
    )
    active_across_cutover_df = (
        activity_df.filter("name <> ''")
        .distinct()
        .groupBy("league_id", "name")
        .count()
        .filter("count = 2")
    )
    injected = set(collect_sorted_rows(active_across_cutover_df, "league_id", "name"))
    predictions = [
        row[:3] for row in collect_sorted_rows(detected_df) if row[2].startswith("x")
    ]
    true_positives = {
        (league, old)
        for league, old, new in predictions
        if new == f"x{old.encode().hex().upper()}"
    }
    assert len(injected) > 30
    assert len(true_positives) >= 0.9 * len(predictions)
    assert len(true_positives & injected) >= 0.7 * len(injected)


def test_merges_histories_along_rename_chains(spark):
    renames_df = create_df(
        spark,
        HANDOVERS_SCHEMA,
        [(1, old, new, 2) for old, new in zip("ABCDE", "BCDEF")],
    )
    rows = [
        (1, "A", 1, 3),
        (1, "A", 2, 7),
        (1, "C", 1, 7),
        (1, "C", 2, 4),
        (1, "F", 2, None),
        (2, "A", 1, 5),
    ]
    merged_df = merge_player_histories(
        create_df(spark, STORED_SCORES, rows), renames_df
    )
    assert collect_sorted_rows(merged_df) == [
        (1, "F", 1, 3),
        (1, "F", 2, 4),
        (2, "A", 1, 5),
    ]


def test_merge_prefers_active_name_unless_only_other_name_solved_puzzle(spark):
    old_scores = [None, 4, 5, 2, 7, 7]
    new_scores = [7, 7, 6, 7, 7, None]
    rows = [
        (1, name, *puzzle_score)
        for name, scores in (("Old", old_scores), ("New", new_scores))
        for puzzle_score in enumerate(scores, 1)
    ]
    merged_df = merge_player_histories(
        create_df(spark, STORED_SCORES, rows),
        create_df(spark, HANDOVERS_SCHEMA, [(1, "Old", "New", 3)]),
    )
    assert collect_sorted_rows(merged_df) == [
        (1, "New", *puzzle_score)
        for puzzle_score in enumerate([None, 4, 6, 2, 7, None], 1)
    ]


def test_rename_cycle_raises(spark):
    with pytest.raises(ValueError, match="circle"):
        resolve_rename_chains(
            create_df(spark, RENAMES_SCHEMA, [(1, "A", "B"), (1, "B", "A")])
        )


def test_flags_injected_cheaters(spark, any_size):
    rng, rows = random.Random(6), []
    cheater_by_league = {0: "Oracle", 1: "Fibber", 2: "Copycat"}
    for league in range(25):
        mean_guesses = {
            name: rng.gauss(4, 0.3)
            for name in ("Ann", "Ben", cheater_by_league.get(league, "Cy"))
        }
        lines = []
        for puzzle in range(1801, 1861):
            for post_order, name in enumerate(rng.sample(sorted(mean_guesses), 3)):
                guesses = (
                    1
                    if rng.random() < 0.01
                    else min(max(round(rng.gauss(mean_guesses[name], 1)), 2), 6)
                )
                if name == "Oracle":
                    guesses = rng.choice([1, 1, 2])
                if name == "Copycat":
                    guesses = 3 if post_order else 6
                is_underreported = (
                    name == "Fibber" and guesses > 3 and rng.random() < 0.4
                )
                lines += make_post(name, puzzle, guesses - is_underreported, guesses)
        rows += export(lines, league)
    suspicion_df = suspicion.compute_suspicion_scores(
        create_df(spark, CHAT_LINES, rows),
        create_df(spark, PUZZLES, calendar(1801, 1860)),
    )
    assert collect_sorted_rows(
        suspicion.flag_players(suspicion_df), "player", "reasons"
    ) == [
        ("Copycat", "better_after_mates"),
        ("Fibber", "claims_beat_tiles"),
        ("Oracle", "scores_too_low,too_many_first_guesses"),
    ]
