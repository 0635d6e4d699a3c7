"""Live feed metrics: message volume, arrival delays, bursts and pending players."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.functions.headers import parse_live_timestamp
from tallyhall.functions.periods import microseconds, period_start, utc_date
from tallyhall.operators.messages import (
    extract_message_results,
    once_per_seq,
    parse_messages,
)
from tallyhall.operators.windows import cumulative_frame, with_totals
from tallyhall.rules import DAYS_PER_WEEK, DEFAULT_RULES, UNKNOWN_PLAYER, Rules
from tallyhall.schemas import LEAGUE, PLAYER

BURST_GAP = timedelta(minutes=30)
DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def hourly_activity(messages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count messages, results and results with an unknown sender per league and UTC hour. Supports streaming."""
    has_result = F.isnotnull("puzzle")
    return (
        parse_messages(messages, rules)
        .select(
            "seq",
            "league_id",
            period_start(F.col("received_at"), timedelta(hours=1)).alias("hour_start"),
            has_result.alias("has_result"),
            (has_result & (F.col("player") == UNKNOWN_PLAYER)).alias("unattributed"),
        )
        .transform(once_per_seq)
        .groupBy("league_id", "hour_start")
        .agg(
            F.count("*").alias("messages"),
            F.count_if("has_result").alias("results"),
            F.count_if("unattributed").alias("unknown_senders"),
        )
    )


def compute_arrival_delays(messages: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the delay from header timestamp to arrival, in seconds, per UTC day."""
    delay = (
        F.unix_micros("received_at")
        - F.unix_micros(parse_live_timestamp(F.col("raw_header")))
    ) / 1e6
    quantiles = F.percentile_approx(
        "delay", list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        messages.select(
            "seq",
            utc_date(F.col("received_at")).alias("received_on"),
            delay.alias("delay"),
        )
        .transform(once_per_seq)
        .filter("delay IS NOT NULL")
        .groupBy("received_on")
        .agg(
            F.count("*").alias("messages"),
            *(quantiles[i].alias(name) for i, name in enumerate(DELAY_QUANTILES))
        )
    )


def result_slots(
    messages: DataFrame, rules: Rules = DEFAULT_RULES, gap: timedelta = BURST_GAP
) -> DataFrame:
    """Aggregate each league's results into tumbling windows (slots) of length ``gap``. Supports streaming.

    A burst boundary cannot fall between two results in one slot, so ``result_bursts`` needs only these aggregates.
    The number of slots per league and day is bounded regardless of message volume.
    """
    return (
        extract_message_results(messages, rules)
        .select("seq", "league_id", "received_at")
        .transform(once_per_seq)
        .groupBy("league_id", period_start(F.col("received_at"), gap).alias("slot"))
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.count("*").alias("results"),
        )
    )


def result_bursts(slots: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Sessionize slots into bursts. A burst ends when the next result arrives more than ``gap`` later."""
    league_window = Window.partitionBy("league_id").orderBy("first_at")
    idle_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(league_window)
    )
    return (
        slots.withColumn("opens_burst", idle_micros > microseconds(gap))
        .withColumn(
            "burst", F.count_if("opens_burst").over(cumulative_frame(league_window))
        )
        .groupBy("league_id", "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("results").alias("results"),
        )
        .drop("burst")
    )


def recent_players(
    results: DataFrame, max_inactive_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Return players whose ``last_puzzle`` is within ``max_inactive_days`` of the league's latest, ``open_puzzle``."""
    last_puzzles = results.groupBy(*PLAYER).agg(F.max("puzzle").alias("last_puzzle"))
    return (
        with_totals(last_puzzles, LEAGUE, open_puzzle=(F.max, "last_puzzle"))
        .filter(F.col("open_puzzle") - F.col("last_puzzle") <= max_inactive_days)
        .select(*PLAYER, "open_puzzle", "last_puzzle")
    )


def pending_players(recent: DataFrame) -> DataFrame:
    """Filter the output of ``recent_players`` to players who have not yet posted the open puzzle."""
    return recent.filter("last_puzzle < open_puzzle")
