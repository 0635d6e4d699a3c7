"""Parse and deduplicate live messages.

The input schema is ``seq, league_id, received_at, raw_header, body``. All transformations support streaming.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.functions.headers import live_sender
from tallyhall.functions.periods import microseconds, utc_date
from tallyhall.functions.results import (
    parse_puzzle_number,
    parse_score_token,
    mentions_game,
    extract_result,
)
from tallyhall.functions.text import trim
from tallyhall.rules import DEFAULT_RULES, Rules
from tallyhall.schemas import MESSAGE


def filter_game_messages(
    messages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep the messages that mention the game and trim their bodies."""
    body = F.col("body")
    return messages.filter(mentions_game(body, rules)).withColumn("body", trim(body))


def parse_messages(messages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``player`` from the header, and ``puzzle`` and ``token`` from the body's first result (null if none)."""
    match = F.col("match")
    return (
        # The explode blocks predicate pushdown, so downstream filters cannot inline and re-evaluate the regex.
        messages.withColumn(
            "match", F.explode(F.array(extract_result(F.col("body"), rules)))
        )
        .withColumn("player", live_sender(F.col("raw_header")))
        .withColumn("puzzle", parse_puzzle_number(match))
        .withColumn("token", F.when(F.isnotnull("puzzle"), parse_score_token(match)))
        .drop("match")
    )


def extract_message_results(
    messages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse messages and keep those that contain a result."""
    return parse_messages(messages, rules).filter("puzzle IS NOT NULL")


def once_per_seq(rows: DataFrame) -> DataFrame:
    """Deduplicate rows by ``seq``."""
    return rows.dropDuplicates(["seq"])


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by league, header and body, keeping the lowest ``seq`` and its ``received_at``."""
    return (
        messages.groupBy("league_id", "raw_header", "body")
        .agg(
            F.min("seq").alias("seq"),
            F.min_by("received_at", "seq").alias("received_at"),
        )
        .select("seq", "league_id", "received_at", "raw_header", "body")
    )


def deduplicate_within_watermark(
    stream: DataFrame, watermark_delay: timedelta
) -> DataFrame:
    """Drop duplicates that arrive within ``watermark_delay`` of the original message.

    The state store holds one digest per message until the watermark expires it.
    """
    return (
        stream.withWatermark(
            "received_at", f"{microseconds(watermark_delay)} microseconds"
        )
        .withColumn("digest", _message_digest(F.col("body")))
        .dropDuplicatesWithinWatermark(["league_id", "digest"])
        .drop("digest")
    )


def extract_results_with_digest(
    messages: DataFrame, rules: Rules = DEFAULT_RULES, *, trim_bodies: bool = True
) -> DataFrame:
    """Return results with a SHA-256 ``digest`` in place of header and body, to deduplicate without shuffling the text.

    With ``trim_bodies``, leading and trailing whitespace in the body does not affect the digest.
    """
    body = trim(F.col("body")) if trim_bodies else F.col("body")
    return (
        extract_message_results(messages, rules)
        .withColumns(
            {
                "digest": _message_digest(body),
                "saved_on": utc_date(F.col("received_at")),
            }
        )
        .select(*MESSAGE, "token", "seq", "saved_on")
    )


def _message_digest(body: Column) -> Column:
    # The length prefix marks where the header ends and distinguishes a null header from an empty one.
    header_length = F.coalesce(F.octet_length("raw_header"), F.lit(-1)).cast("string")
    return F.unhex(F.sha2(F.concat_ws(":", header_length, "raw_header", body), 256))
