"""Parse senders and timestamps from message headers.

Export headers have the format ``7/24/26, 9:05 AM - Name: text``; live headers use ``[09:05, 24/07/2026] Name: ``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhall.functions.text import WHITESPACE_PATTERN
from tallyhall.rules import DEFAULT_RULES, UNKNOWN_PLAYER, Rules

# Group 1 captures the sender between the first "-" and the next ":", excluding surrounding whitespace.
EXPORT_SENDER_PATTERN = rf"^[^-]*+-{WHITESPACE_PATTERN}*+([^:]*(?<!{WHITESPACE_PATTERN})|){WHITESPACE_PATTERN}*+:"
# Captures month, day, year, hour and minute. The lookahead rejects hours outside 1 to 12 when followed by AM or PM.
EXPORT_TIME_PATTERN = (
    r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}), "
    rf"(?!(?:00?|1[3-9]|[2-9][0-9]):..{WHITESPACE_PATTERN}[AP]M)"
    rf"([0-9]{{1,2}}):([0-9]{{2}})(?:{WHITESPACE_PATTERN}[AP]M)? - "
)
# The two cases that need a 12-hour offset when converting to 24-hour time.
PM_HOUR_PATTERN = rf"^[^,]*+, (?:0?[1-9]|1[01]):..{WHITESPACE_PATTERN}PM"
MIDNIGHT_HOUR_PATTERN = rf"^[^,]*+, 12:..{WHITESPACE_PATTERN}AM"
# In live headers, the sender is between "]" and the next ":", and dates are day-first.
LIVE_SENDER_PATTERN = rf"\]{WHITESPACE_PATTERN}*+([^:\n]*+):"
LIVE_TIME_PATTERN = r"^\[[0-9]{2}:[0-9]{2}, [0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\]"


def is_header(line: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether an export line starts a new message."""
    matches = line.rlike(rules.header_pattern)
    if rules.header_pattern != DEFAULT_RULES.header_pattern:
        return matches
    # Default headers start with a digit, so a cheap byte comparison skips the regex for most other lines.
    return (line >= "0") & (line < ":") & matches


def header_name(header: Column) -> Column:
    """Extract the trimmed sender between the first ``-`` and the next ``:``; empty for system messages with no sender."""
    return F.regexp_extract(header, EXPORT_SENDER_PATTERN, 1)


def fill_unknown_player(name: Column) -> Column:
    """Replace a null or empty ``name`` with ``UNKNOWN_PLAYER``."""
    return F.when(name != "", name).otherwise(UNKNOWN_PLAYER)


def extract_header_text(header: Column) -> Column:
    """Extract the message text from a header line. System messages with no sender are returned unchanged."""
    return F.regexp_replace(header, EXPORT_SENDER_PATTERN, "")


def header_time(header: Column) -> Column:
    """Parse the wall-clock timestamp of an export header; null if it is malformed or invalid."""
    timestamp_str = F.regexp_replace(
        F.regexp_substr(header, F.lit(EXPORT_TIME_PATTERN)),
        EXPORT_TIME_PATTERN,
        "20$3-$1-$2 $4:$5",
    )
    hour_offset = (
        F.when(header.rlike(PM_HOUR_PATTERN), 12)
        .when(header.rlike(MIDNIGHT_HOUR_PATTERN), -12)
        .otherwise(0)
    )
    return (
        timestamp_str.try_cast("timestamp_ntz")
        + F.expr("INTERVAL 1 HOUR") * hour_offset
    )


def live_sender(raw_header: Column) -> Column:
    """Extract the sender from a live header, untrimmed and possibly empty; ``UNKNOWN_PLAYER`` if there is no match."""
    return F.when(
        raw_header.rlike(LIVE_SENDER_PATTERN),
        F.regexp_extract(raw_header, LIVE_SENDER_PATTERN, 1),
    ).otherwise(UNKNOWN_PLAYER)


def parse_live_timestamp(raw_header: Column) -> Column:
    """Parse the timestamp of a live header as UTC; null for any other format or an invalid date."""

    def parse_int(start: int, length: int = 2) -> Column:
        return F.substring(raw_header, start, length).cast("int")

    hour = parse_int(2)
    minute = parse_int(5)
    day = parse_int(9)
    month = parse_int(12)
    year = parse_int(15, 4)
    return F.when(
        raw_header.rlike(LIVE_TIME_PATTERN),
        F.try_make_timestamp(year, month, day, hour, minute, F.lit(0), F.lit("UTC")),
    )
