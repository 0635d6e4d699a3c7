"""String trimming, padding and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters with the Unicode White_Space property. Phones insert no-break spaces into names, times and numbers.
WHITESPACE_CHARS = "".join(
    chr(c)
    for c in (
        *range(9, 14),
        0x20,
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)
# The same characters as a regex. A plain \s would miss most of them.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def trim(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.trim(text, F.lit(WHITESPACE_CHARS))


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null, empty or only whitespace."""
    return text.isNull() | (trim(text) == "")


def normalize_whitespace(text: Column) -> Column:
    """Trim ``text`` and collapse each run of whitespace to a single space."""
    return F.trim(F.regexp_replace(text, f"{WHITESPACE_PATTERN}+", " "))


def pad_right(text: Column, width: int) -> Column:
    """Pad with spaces to ``width`` code points. Unlike ``rpad``, this never truncates."""
    return F.rpad(text, F.greatest(F.length(text), F.lit(width)), " ")


def format_one_decimal(number: Column) -> Column:
    """Format a rank or running total with one decimal place, e.g. ``12.0``, never using scientific notation."""
    return F.call_function("format_number", number, F.lit("0.0"))


def two_decimals(number: Column) -> Column:
    """Format an average with two decimal places, rounding its exact binary value half to even."""
    return F.call_function("format_number", number, F.lit("0.00"))
