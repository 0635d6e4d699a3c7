"""Validation of incoming rows. Validators add ``reject_reason`` (null for valid rows) instead of dropping invalid rows.

``puzzles`` is the puzzle calendar. It has one row per day regardless of the number of leagues, so it is broadcast. Jobs
that penalize missed days accept only puzzles in the calendar: one mistyped puzzle number would otherwise generate
millions of penalties for every player.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.functions.results import is_solved, token_value
from tallyhall.functions.text import is_blank
from tallyhall.operators.windows import apply_by_group_size
from tallyhall.rules import DEFAULT_RULES, Rules
from tallyhall.schemas import EXPORT
from tallyhall.sizing import repartition_by_key, estimate_partitions


def filter_known_puzzles(rows: DataFrame, puzzles: DataFrame) -> DataFrame:
    """Return the rows whose ``puzzle`` is in the calendar."""
    return rows.join(F.broadcast(puzzles.select("puzzle")), "puzzle", "semi").select(
        *rows.columns
    )


def mark_known_puzzles(rows: DataFrame, puzzles: DataFrame) -> DataFrame:
    """Add a ``known_puzzle`` flag indicating whether the row's ``puzzle`` is in the calendar."""
    calendar = puzzles.select("puzzle", F.lit(True).alias("known_puzzle"))
    joined = rows.join(F.broadcast(calendar), "puzzle", "left")
    return joined.select(
        *rows.columns, F.isnotnull("known_puzzle").alias("known_puzzle")
    )


def validate_submissions(submissions: DataFrame, puzzles: DataFrame) -> DataFrame:
    """Reject chat submissions as ``unknown_puzzle`` if their puzzle is not in the calendar."""
    return _with_reject_reason(
        submissions, puzzles, unknown_puzzle=~F.col("known_puzzle")
    )


def validate_export_completeness(validated: DataFrame, lines: DataFrame) -> DataFrame:
    """Additionally reject results as ``incomplete_export`` if ``lines`` lacks the first line of their export.

    The rest of an export cannot be validated on its own: its first senders and its span depend on the missing part.
    """
    export_starts = (
        lines.filter("line_no = 1")
        .select(*EXPORT, F.lit(True).alias("has_start"))
        .distinct()
    )
    reason = F.when(F.col("has_start"), F.col("reject_reason")).otherwise(
        "incomplete_export"
    )
    return (
        validated.join(export_starts, EXPORT, "left")
        .withColumn("reject_reason", reason)
        .drop("has_start")
    )


def check_entries(
    entries: DataFrame, puzzles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate and validate manual entries, and add ``score``.

    The reject reasons are ``no_player``, ``unknown_puzzle`` and ``bad_token``. A null token means "not played yet"
    and is valid. Null tokens and rejected entries both get a null score.
    """
    validated = _with_reject_reason(
        _deduplicate_rows(entries).withColumn(
            "score", token_value(F.col("token"), rules)
        ),
        puzzles,
        no_player=is_blank(F.col("player")),
        unknown_puzzle=~F.col("known_puzzle"),
        bad_token=F.isnotnull("token") & F.isnull("score"),
    )
    return validated.withColumn(
        "score", F.when(F.isnull("reject_reason"), F.col("score"))
    )


def validate_corrections(
    corrections: DataFrame, puzzles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reject invalid corrections as ``no_player``, ``unknown_puzzle`` or ``bad_score``.

    A null score is valid and resets the day to pending.
    """
    return _with_reject_reason(
        corrections,
        puzzles,
        no_player=is_blank(F.col("player")),
        unknown_puzzle=~F.col("known_puzzle"),
        bad_score=_is_invalid_score(rules),
    )


def filter_well_formed_corrections(
    corrections: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the corrections that pass ``validate_corrections`` once their puzzle is in the calendar."""
    return corrections.filter(
        ~is_blank(F.col("player")) & F.isnotnull("puzzle") & ~_is_invalid_score(rules)
    )


def validate_live_scores(
    live_scores: DataFrame, puzzles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``score`` to the bot's live scores and reject invalid rows as ``unknown_puzzle`` or ``bad_token``."""
    return _with_reject_reason(
        live_scores.withColumn("score", token_value(F.col("token"), rules)),
        puzzles,
        unknown_puzzle=~F.col("known_puzzle"),
        bad_token=F.isnull("score"),
    )


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter("reject_reason IS NULL").drop("reject_reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their ``reject_reason``."""
    return validated.filter("reject_reason IS NOT NULL")


def _deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate rows in partitions of bounded size. Only heavily duplicated rows are reduced before the shuffle."""
    if (num_partitions := estimate_partitions(rows)) is None:
        return rows.distinct()

    def repartition_and_deduplicate(df: DataFrame) -> DataFrame:
        return repartition_by_key(df, num_partitions, *rows.columns).distinct()

    return apply_by_group_size(
        rows,
        rows.columns,
        repartition_and_deduplicate,
        lambda df: df.distinct(),
        stored=True,
    )


def _is_invalid_score(rules: Rules) -> Column:
    score = F.col("score")
    return score.isNotNull() & ~is_solved(score) & (score != rules.penalty)


def _with_reject_reason(
    rows: DataFrame, puzzles: DataFrame, **reject_conditions: Column
) -> DataFrame:
    """Add ``reject_reason`` with the name of the first of ``reject_conditions`` that each row matches."""
    reason = F.coalesce(
        *(F.when(condition, name) for name, condition in reject_conditions.items())
    )
    return mark_known_puzzles(rows, puzzles).select(
        *rows.columns, reason.alias("reject_reason")
    )
