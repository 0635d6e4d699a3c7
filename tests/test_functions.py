"""Test column expressions against hand-computed cases and pure Python references. All text is synthetic."""

import random
from datetime import date, datetime, timezone

import pytest
import regex
from pyspark.sql import functions as F

from tallyhall import Rules
from tallyhall.functions import headers, periods, results, text
from tests.support import create_df, collect_sorted_rows

NBSP = "\N{NO-BREAK SPACE}"


def evaluate_expression(spark, values, expression, sql_type="STRING"):
    df = create_df(spark, f"position BIGINT, value {sql_type}", enumerate(values))
    return [
        result
        for _, result in collect_sorted_rows(df, "position", expression(F.col("value")))
    ]


def parse(column, rules=Rules()):
    match = results.extract_result(column, rules)
    return F.concat(
        results.parse_puzzle_number(match), F.lit(" "), results.parse_score_token(match)
    )


def assert_expression_results(spark, cases, expression, sql_type="STRING"):
    assert (
        dict(zip(cases, evaluate_expression(spark, cases, expression, sql_type)))
        == cases
    )


def test_parses_puzzle_number_and_score_token(spark):
    cases = {
        "Riddle 1,681 5/6*": "1681 5",
        "riddle 500 2/6": "500 2",
        "Riddle 321 x/6": "321 X",
        f"Riddle 1{NBSP}681  4/6": "1681 4",
        "Riddle\n12\n3/6": "12 3",
        "Riddle 1 2/6 and Riddle 3 4/6": "1 2",
        "Riddle 1 7/6 and Riddle 3 4/6": "3 4",
        "Riddle , 2/6 and Riddle 3 4/6": None,
        f"Riddle {'0' * 40}7 1/6": "7 1",
        f"Riddle {2**63 - 1} 1/6": f"{2**63 - 1} 1",
        f"Riddle {2**63} 1/6": None,
        "Riddle 18613/6": None,
        "Welcome!": None,
        None: None,
    }
    assert_expression_results(spark, cases, parse)


@pytest.mark.parametrize(
    ("grouped", "number"), [(True, r"[0-9,\p{White_Space}]+"), (False, "[0-9]+")]
)
def test_result_pattern_matches_reference_regex(spark, grouped, number):
    reference_pattern = regex.compile(
        rf"Riddle\p{{White_Space}}+({number})\p{{White_Space}}+([1-6X])/6"
    )
    rng = random.Random(3)
    fragments = [
        "Riddle",
        "Riddle ",
        " ",
        " ",
        NBSP,
        "\n",
        ",",
        "1",
        "80",
        "3/6",
        " X/6",
        "\x1f",
    ]
    texts = [
        "Riddle" + "".join(rng.choices(fragments, k=rng.randint(2, 12)))
        for _ in range(20_000)
    ]

    def parse_with_reference(candidate):
        match = reference_pattern.search(candidate)
        digits = match and regex.sub("[^0-9]", "", match[1])
        return f"{int(digits)} {match[2]}" if digits else None

    assert evaluate_expression(
        spark, texts, lambda value: parse(value, Rules(grouped_numbers=grouped))
    ) == [*map(parse_with_reference, texts)]


def test_long_whitespace_and_keyword_runs_parse_in_linear_time(spark):
    spaces = " " * 1_000_000
    assert evaluate_expression(spark, [f"Riddle{spaces}9/6 Riddle 5 1/6"], parse) == [
        "5 1"
    ]
    assert evaluate_expression(
        spark, ["riddle/" * 200_000], results.resembles_result
    ) == [False]
    assert evaluate_expression(
        spark, [f"1/1/26, -{spaces}a{spaces}b{spaces}"], headers.header_name
    ) == [""]


def test_game_name_is_regex_escaped(spark):
    rules = Rules(game="Q.E.D. (daily)")
    assert_expression_results(
        spark,
        {"q.e.d. (DAILY) 12 3/6": "12 3", "QxExDx daily 12 3/6": None},
        lambda value: parse(value, rules),
    )


def test_whitespace_matches_unicode_white_space_property(spark):
    characters = [chr(code_point) for code_point in range(0x3100)] + [
        "\N{ZERO WIDTH NO-BREAK SPACE}"
    ]
    expected = [
        bool(regex.match(r"\p{White_Space}", character)) for character in characters
    ]
    assert evaluate_expression(spark, characters, text.is_blank) == expected
    assert (
        evaluate_expression(
            spark, characters, lambda value: value.rlike(text.WHITESPACE_PATTERN)
        )
        == expected
    )


def test_converts_tokens_to_scores(spark):
    cases = {
        "1": 1,
        f"{NBSP}6\t": 6,
        "X": 7,
        " x": 7,
        "7": None,
        "03": None,
        "": None,
        "4/6": None,
        None: None,
    }
    assert_expression_results(spark, cases, results.token_value)
    assert_expression_results(
        spark, {"x": 10}, lambda token: results.token_value(token, Rules(penalty=10))
    )


def test_weeks_start_on_sunday(spark):
    assert_expression_results(
        spark,
        {1865: 1863, 1863: 1863, 1862: 1856, 1850: 1849, 1: 1, 0: -6, -7: -13},
        periods.week_start,
        "BIGINT",
    )
    monday_anchor_rules = Rules(anchor_puzzle=10, anchor_weekday=1)
    assert_expression_results(
        spark,
        {9: 9, 15: 9, 16: 16},
        lambda puzzle: periods.week_start(puzzle, monday_anchor_rules),
        "BIGINT",
    )


def test_converts_timestamps_to_utc_dates(spark):
    cases = {
        datetime(2026, 7, 23, 23, 59, 59, 999_999, timezone.utc): date(2026, 7, 23),
        datetime(1969, 12, 31, 12, tzinfo=timezone.utc): date(1969, 12, 31),
    }
    assert_expression_results(spark, cases, periods.utc_date, "TIMESTAMP")


def test_parses_header_timestamps(spark):
    cases = {
        "7/24/26, 9:05 PM - Ann: hi": datetime(2026, 7, 24, 21, 5),
        f"7/24/26, 12:05{NBSP}AM - Ann: hi": datetime(2026, 7, 24, 0, 5),
        "7/24/26, 12:05 PM - Ann: hi": datetime(2026, 7, 24, 12, 5),
        "02/29/24, 00:00 - Ann: hi": datetime(2024, 2, 29),
        "2/29/26, 9:05 - Ann: hi": None,
        "7/24/26, 13:05 PM - Ann: hi": None,
        "7/24/26, 9:60 - Ann: hi": None,
        "7/24/26, soon - Ann: hi": None,
    }
    assert_expression_results(spark, cases, headers.header_time)


def test_extracts_live_message_sender(spark):
    cases = {
        "[12:30, 13/07/2026] Alice:": "Alice",
        f"[12:30]{NBSP} Bo : hi: there": "Bo ",
        "[12:30] :": "",
        "[a] broken\n[b] Cy:": "Cy",
        "Alice:": "Unknown",
        "": "Unknown",
        None: "Unknown",
    }
    assert_expression_results(spark, cases, headers.live_sender)


def test_two_decimals_matches_python_formatting(spark):
    averages = sorted(
        {
            total / games
            for games in range(1, 201)
            for total in range(games, 7 * games + 1)
        }
    )
    assert evaluate_expression(spark, averages, text.two_decimals, "DOUBLE") == [
        f"{average:.2f}" for average in averages
    ]


@pytest.mark.parametrize("bad", [{"game": ""}, {"penalty": 6}, {"anchor_weekday": 7}])
def test_invalid_rules_raise(bad):
    with pytest.raises(ValueError):
        Rules(**bad)
