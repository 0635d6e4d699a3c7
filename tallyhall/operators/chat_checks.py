"""Data quality checks for validating chat exports before an import."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.functions.headers import is_header
from tallyhall.functions.results import (
    may_contain_result,
    resembles_result,
    token_to_score,
)
from tallyhall.operators.chat import (
    get_first_submissions,
    estimate_line_partitions,
    extract_submissions_with_tiles,
    with_parsed_results,
    with_senders,
)
from tallyhall.operators.validation import mark_known_puzzles
from tallyhall.rules import FAILED_TOKEN, DEFAULT_RULES, UNKNOWN_PLAYER, Rules
from tallyhall.schemas import EXPORT, EXPORT_LINE, PLAYER_DAY
from tallyhall.sizing import broadcast_if_small


def compute_export_quality(
    lines: DataFrame, puzzles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute parsing metrics for each export and the number of missing days an import would have to fill."""
    line = F.col("line")
    is_known_puzzle = F.col("known_puzzle")
    is_header_line = is_header(line, rules)
    relevant = with_parsed_results(
        lines.filter(may_contain_result(line) | is_header_line), rules
    )
    attributed = with_senders(
        relevant,
        rules,
        estimate_line_partitions(lines),
        is_header=is_header_line,
        puzzle=F.col("puzzle"),
    )
    sender_stats = (
        mark_known_puzzles(attributed, puzzles)
        .groupBy(*EXPORT, "sender")
        .agg(
            F.count_if("is_header").alias("headers"),
            F.count("puzzle").alias("results"),
            F.count_if(is_known_puzzle).alias("known_results"),
            F.collect_set(F.when(is_known_puzzle, F.col("puzzle"))).alias("days"),
        )
    )
    export_stats = sender_stats.groupBy(*EXPORT).agg(
        F.sum("headers").alias("header_count"),
        F.sum("results").alias("result_count"),
        F.sum(F.when(F.col("sender") == UNKNOWN_PLAYER, F.col("results"))).alias(
            "unknown_senders"
        ),
        F.sum(F.col("results") - F.col("known_results")).alias("unknown_puzzles"),
        F.count_if(F.col("known_results") > 0).alias("players"),
        F.min(F.array_min("days")).alias("first_puzzle"),
        F.max(F.array_max("days")).alias("last_puzzle"),
        F.sum(F.size("days")).alias("played_days"),
    )
    expected_days = F.col("players") * (
        F.col("last_puzzle") - F.col("first_puzzle") + 1
    )
    count_columns = [
        "header_count",
        "result_count",
        "unknown_senders",
        "unknown_puzzles",
        "players",
        "missing_days",
    ]
    return (
        lines.groupBy(*EXPORT)
        .agg(F.count("*").alias("line_count"))
        .join(
            export_stats.withColumn(
                "missing_days", expected_days - F.col("played_days")
            ).drop("played_days"),
            EXPORT,
            "left",
        )
        .fillna(0, count_columns)
    )


def rejected_lines(
    lines: DataFrame, puzzles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return lines that resemble a result but are rejected as ``malformed``, ``bad_number`` or ``unknown_puzzle``."""
    line = F.col("line")
    parsed = with_parsed_results(
        lines.filter(line.contains("/") | is_header(line, rules)), rules
    )
    reason = (
        F.when(F.col("known_puzzle"), None)
        .when(F.isnotnull("puzzle"), "unknown_puzzle")
        .when(F.col("match") != "", "bad_number")
        .when(resembles_result(line, rules), "malformed")
    )
    classified = mark_known_puzzles(parsed, puzzles).withColumn("reason", reason)
    rejected_text = F.when(F.isnotnull("reason"), line)
    return (
        with_senders(
            classified,
            rules,
            estimate_line_partitions(lines),
            line=rejected_text,
            reason=F.col("reason"),
        )
        .filter("reason IS NOT NULL")
        .select(*EXPORT_LINE, F.col("sender").alias("player"), "line", "reason")
    )


def find_conflicting_submissions(
    submissions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find players who posted different tokens for one puzzle, where first-write-wins and last-write-wins can differ."""
    position = F.struct("export_id", "line_no")
    score = token_to_score(F.col("token"), rules)
    return (
        submissions.groupBy(*PLAYER_DAY)
        .agg(
            F.count("*").alias("posts"),
            F.min_by("token", position).alias("first_token"),
            F.max_by("token", position).alias("last_token"),
            F.min(score).alias("best_score"),
            F.max(score).alias("worst_score"),
        )
        .filter("best_score < worst_score")
    )


def find_tile_mismatches(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find results whose token differs from the one implied by their tile rows."""
    return extract_submissions_with_tiles(lines, rules).filter("token <> implied_token")


def find_blocked_results(
    submissions: DataFrame, scores: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find solved results that are blocked by a stored penalty, which a merge never overwrites."""
    penalties = broadcast_if_small(scores.filter(F.col("score") == rules.penalty))
    return (
        get_first_submissions(submissions, rules)
        .filter(F.col("token") != FAILED_TOKEN)
        .join(penalties, PLAYER_DAY, "semi")
        .select(
            *PLAYER_DAY, F.col("score").alias("posted_score"), "export_id", "line_no"
        )
    )
