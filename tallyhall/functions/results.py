"""Extract results such as ``Riddle 1,861 3/6`` from text and convert their tokens to scores."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhall.functions.text import WHITESPACE_PATTERN, WHITESPACE_CHARS, trim
from tallyhall.rules import FAILED_TOKEN, MAX_GUESSES, DEFAULT_RULES, Rules


def build_result_pattern(rules: Rules = DEFAULT_RULES) -> str:
    r"""Build the regex that matches a result. Group 1 spans the puzzle number and the score token.

    Equivalent to a case-insensitive ``Riddle\s+([0-9,\s]+)\s+([1-6X])/6``, or to its ``[0-9]+`` variant for ungrouped
    numbers. That form backtracks in cubic time on long whitespace runs, so this pattern matches exactly one
    whitespace character on each side of the number and treats any others as part of the number.
    """
    number_pattern = (
        f"[0-9,{WHITESPACE_PATTERN}]+"
        if rules.grouped_numbers
        else f"{WHITESPACE_PATTERN}*+[0-9]++{WHITESPACE_PATTERN}*"
    )
    return f"(?i){re.escape(rules.game)}{WHITESPACE_PATTERN}({number_pattern}{WHITESPACE_PATTERN}[1-6X])/6"


def may_contain_result(text: Column) -> Column:
    """Apply a cheap prefilter with no false negatives, so most lines skip the regex."""
    return text.contains("/6")


def extract_result(text: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Extract the raw puzzle number and token of the first result, e.g. ``1,861 3``; empty or null if there is none."""
    return F.when(
        may_contain_result(text), F.regexp_extract(text, build_result_pattern(rules), 1)
    )


def parse_puzzle_number(match: Column) -> Column:
    """Parse the puzzle number from ``extract_result`` output; null if it has no digits or overflows a BIGINT."""
    digits = F.translate(F.left(match, F.length(match) - 1), f",{WHITESPACE_CHARS}", "")
    return F.when(match != "", digits.try_cast("long"))


def parse_score_token(match: Column) -> Column:
    """Return the uppercase score token from ``extract_result`` output."""
    return F.when(
        match != "",
        F.replace(F.substring(match, -1, 1), F.lit("x"), F.lit(FAILED_TOKEN)),
    )


def mentions_game(text: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether ``text`` contains the game name, ignoring ASCII case."""
    return text.rlike(f"(?i){re.escape(rules.game)}")


def resembles_result(text: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether ``text`` contains the game name and later something like ``3/6``, even if malformed."""
    return text.contains("/") & text.rlike(
        f"(?is)^(?>.*?{re.escape(rules.game)}).*?[0-9X]/[0-9]"
    )


def token_to_score(token: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Convert a token matched by the result pattern to a score."""
    return F.when(token == FAILED_TOKEN, F.lit(rules.penalty).cast("long")).otherwise(
        token.cast("long")
    )


def token_value(token: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Convert a user-entered or stored token, possibly padded or lowercase, to a score; null if it is invalid."""
    normalized = F.replace(trim(token), F.lit("x"), F.lit(FAILED_TOKEN))
    valid_tokens = [str(guesses) for guesses in range(1, MAX_GUESSES + 1)] + [
        FAILED_TOKEN
    ]
    return F.when(token.isin(valid_tokens), token_to_score(token, rules)).when(
        normalized.isin(valid_tokens), token_to_score(normalized, rules)
    )


def is_solved(score: Column) -> Column:
    """Return whether a daily score is a guess count rather than a penalty."""
    return score.between(1, MAX_GUESSES)
