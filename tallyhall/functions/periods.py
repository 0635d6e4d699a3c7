"""Map puzzle numbers to weeks, and timestamps to UTC periods regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhall.rules import DAYS_PER_WEEK, DEFAULT_RULES, Rules


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def weekday(puzzle: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the puzzle's day of the week, where Sunday is 0."""
    return F.pmod(puzzle - rules.first_sunday, F.lit(DAYS_PER_WEEK))


def week_start(puzzle: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the Sunday puzzle number of the week containing ``puzzle``."""
    return (puzzle - weekday(puzzle, rules)).cast("long")


def week_end(start: Column) -> Column:
    """Return the Saturday puzzle number of the week beginning at ``start``."""
    return start + (DAYS_PER_WEEK - 1)


def microseconds(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds, the unit of ``unix_micros``."""
    return duration // timedelta(microseconds=1)


def period_start(instant: Column, duration: timedelta) -> Column:
    """Truncate ``instant`` to the start of its period, with periods aligned to the Unix epoch (midnight UTC)."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(microseconds(duration))))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of ``instant``."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(instant), microseconds(timedelta(days=1))).cast("int")
    )
