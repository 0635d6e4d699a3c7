"""Filtered scans of the scores and standings tables.

Filters are simple comparisons, so they are pushed down to Parquet. When given a stored ``Table`` rather than a
DataFrame, a scan also uses the bounds to prune period partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.rules import DAYS_PER_WEEK, DEFAULT_RULES, Rules
from tallyhall.sources.tables import Table

# Offset from a week's first puzzle to its last.
WEEK_END_OFFSET = DAYS_PER_WEEK - 1


def scan_scores(
    scores: Table | DataFrame,
    *,
    minimum: int | None = None,
    maximum: int | None = None,
    puzzle: int | None = None,
    ordered: bool = True,
) -> DataFrame:
    """Return daily scores within the inclusive bounds, or for a single ``puzzle`` if neither bound is set.

    With no filter, all scores are returned. Rows are sorted by league, puzzle and player unless ``ordered`` is false.
    """
    if minimum is None and maximum is None:
        minimum = maximum = puzzle
    df = _read_periods(scores, minimum, maximum)
    if minimum is not None:
        df = df.filter(F.col("puzzle") >= minimum)
    if maximum is not None:
        df = df.filter(F.col("puzzle") <= maximum)
    return df.orderBy("league_id", "puzzle", "player") if ordered else df


def scan_weeks(
    scores: Table | DataFrame, week_starts: Sequence[int], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the daily scores for the given weeks, each identified by its first puzzle."""
    for start in week_starts:
        if (start - rules.first_sunday) % DAYS_PER_WEEK:
            raise ValueError(f"no week starts at puzzle {start}")
    puzzles = [start + day for start in week_starts for day in range(DAYS_PER_WEEK)]
    return _read_periods(
        scores, min(puzzles, default=0), max(puzzles, default=0)
    ).filter(F.col("puzzle").isin(puzzles))


def scan_standings(
    standings: Table | DataFrame,
    *,
    lower: int | None = None,
    upper: int | None = None,
    puzzle: int | None = None,
) -> DataFrame:
    """Return standings for weeks fully within the bounds, or for the week containing ``puzzle`` if neither is set.

    Standings are partitioned by week start, so a bound on the week end is shifted back six days for partition pruning.
    """
    if lower is None and upper is None and puzzle is not None:
        df = _read_periods(standings, puzzle - WEEK_END_OFFSET, puzzle)
        return df.filter(
            (F.col("week_start") <= puzzle) & (F.col("week_end") >= puzzle)
        )
    df = _read_periods(
        standings, lower, None if upper is None else upper - WEEK_END_OFFSET
    )
    if lower is not None:
        df = df.filter(F.col("week_start") >= lower)
    return df if upper is None else df.filter(F.col("week_end") <= upper)


def _read_periods(
    source: Table | DataFrame, lowest: int | None, highest: int | None
) -> DataFrame:
    return source.read_periods(lowest, highest) if isinstance(source, Table) else source
