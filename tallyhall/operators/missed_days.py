"""Missed-day penalties: every player is scored on every puzzle in the span, and a day without a score is penalized.

The span runs from the lowest to the highest puzzle in a group, which is either a league's entries or one export. The
highest puzzle may still be played, so it stays pending (null). Puzzles must already be validated against the calendar,
which bounds the span and the per-player arrays built here. Days are generated per player, never by a cross join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.functions.periods import week_end, week_start
from tallyhall.functions.results import token_to_score
from tallyhall.operators.validation import filter_known_puzzles
from tallyhall.operators.windows import apply_by_group_size, with_totals
from tallyhall.rules import DAYS_PER_WEEK, FAILED_TOKEN, DEFAULT_RULES, Rules
from tallyhall.schemas import EXPORT, LEAGUE, PLAYER, PLAYER_DAY
from tallyhall.scratch import materialize
from tallyhall.sizing import get_fixed_partitions, spread


def compute_player_spans(
    rows: DataFrame, group_keys: Sequence[str], **player_aggs: Column
) -> DataFrame:
    """Return one row per group and player, with the ``player_aggs`` aggregates.

    ``first_played`` and ``last_played`` are the player's puzzle range; ``span_start`` and ``span_end`` are the
    group's. Each row usually explodes into many days, so the result is repartitioned to a fixed partition count;
    adaptive query execution would otherwise coalesce the small partitions.
    """
    return _with_spans(_aggregate_players(rows, group_keys, **player_aggs), group_keys)


def build_player_puzzle_grid(rows: DataFrame) -> DataFrame:
    """Return one row per player and puzzle in the league's span, including days that nobody played."""
    return compute_player_spans(rows, LEAGUE).select(
        *PLAYER, F.explode(_span_sequence()).alias("puzzle")
    )


def fill_missed_days(entries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add rows for missed days to each league's entries (``league_id, player, puzzle, score, seq``).

    All entries are kept, including duplicates for the same day. A day with no entry gets one row with a null ``seq``.
    """
    entries = materialize(entries.select(*PLAYER_DAY, "score", "seq"))
    missing_days = compute_player_spans(
        entries, LEAGUE, entered=F.collect_set("puzzle")
    ).select(
        *PLAYER,
        F.explode(F.array_except(_span_sequence(), "entered")).alias("puzzle"),
        "span_end",
    )
    existing_days = with_totals(
        entries, LEAGUE, stored=True, span_end=(F.max, "puzzle")
    )
    all_days = existing_days.unionByName(missing_days, allowMissingColumns=True)
    return all_days.select(
        *PLAYER_DAY, F.coalesce("score", _missed_day_score(rules)).alias("score"), "seq"
    )


def build_score_cards(
    submissions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per export and player, with the export's span and the first result of each ``played`` day.

    A large ``submissions`` input is scanned more than once, so materialize it first if it is expensive to compute.
    """
    card_keys = [*EXPORT, "player"]
    first_score = F.min_by(token_to_score(F.col("token"), rules), "line_no")

    def aggregate_cards(rows: DataFrame) -> DataFrame:
        first_scores = rows.groupBy(*card_keys, "puzzle").agg(
            first_score.alias("score")
        )
        return _aggregate_players(
            first_scores, EXPORT, played=F.collect_list(F.struct("puzzle", "score"))
        )

    # Only skewed players (those with very many results) are shuffled by day first, after a partial aggregation.
    cards = apply_by_group_size(
        submissions,
        card_keys,
        lambda rows: aggregate_cards(spread(rows, *card_keys)),
        aggregate_cards,
        stored=True,
    )
    return _with_spans(cards, EXPORT)


def explode_score_cards(cards: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Explode ``build_score_cards`` output into ``league_id, export_id, player, puzzle, score`` for each day in the span.

    Each export is filled independently, so gaps between exports are not filled.
    """
    # array_union keeps the played days first and in order, so scores can be looked up by position without a search.
    days = F.posexplode(F.array_union("played.puzzle", _span_sequence())).alias(
        "position", "puzzle"
    )
    score = F.coalesce(F.get("scores", "position"), _missed_day_score(rules))
    return cards.select(
        *EXPORT, "player", "span_end", F.col("played.score").alias("scores"), days
    ).select(*EXPORT, "player", "puzzle", score.alias("score"))


def get_pending_days(cards: DataFrame) -> DataFrame:
    """Return the null-score rows of ``explode_score_cards`` without exploding the cards."""
    pending_cards = cards.filter("last_played < span_end")
    return pending_cards.selectExpr(
        *EXPORT, "player", "span_end AS puzzle", "CAST(NULL AS BIGINT) AS score"
    )


def compute_missed_day_changes(
    scores: DataFrame, puzzles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that the missed-day rule inserts or updates across each league's full stored history.

    ``change_kind`` is ``added`` for a day with no row and ``closed`` for an expired pending day.
    """
    players = compute_player_spans(
        filter_known_puzzles(scores, puzzles),
        LEAGUE,
        settled=F.collect_list(F.when(F.isnotnull("score"), F.col("puzzle"))),
        pending=F.collect_list(F.when(F.isnull("score"), F.col("puzzle"))),
    )
    was_pending = F.array_contains("pending", F.col("puzzle"))
    changes = (
        players.withColumn(
            "puzzle", F.explode(F.array_except(_span_sequence(), "settled"))
        )
        .filter(~was_pending | (F.col("puzzle") < F.col("span_end")))
        .select(
            *PLAYER_DAY,
            _missed_day_score(rules).alias("score"),
            F.when(was_pending, "closed").otherwise("added").alias("change_kind"),
        )
    )
    return filter_known_puzzles(changes, puzzles)


def compute_weekly_scores_with_penalties(
    results: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute weekly totals including missed-day penalties, given one non-null score per played day.

    Missed days are counted rather than generated as rows: each week starts with one penalty per closed day, and each
    played day then replaces its penalty, if any, with the actual score.
    """
    start = F.col("week_start")
    span_end = F.col("span_end")
    week_starts = F.sequence(
        week_start(F.col("span_start"), rules),
        span_end,
        F.lit(DAYS_PER_WEEK).cast("long"),
    )
    closed_days = (
        F.least(week_end(start), span_end - 1)
        - F.greatest(start, F.col("span_start"))
        + 1
    )

    def add_played_day(acc: Column, day: Column) -> Column:
        penalty = F.when(day["puzzle"] < span_end, rules.penalty).otherwise(0)
        return F.when(
            day["puzzle"].between(start, week_end(start)), acc + day["score"] - penalty
        ).otherwise(acc)

    return (
        compute_player_spans(
            results, LEAGUE, played=F.collect_list(F.struct("puzzle", "score"))
        )
        .withColumn("week_start", F.explode(week_starts))
        .select(
            *PLAYER,
            "week_start",
            week_end(start).alias("week_end"),
            F.aggregate("played", closed_days * rules.penalty, add_played_day).alias(
                "score"
            ),
        )
    )


def compute_penalty_breakdown(first_results: DataFrame) -> DataFrame:
    """Count each player's solved, failed, pending and missed days in the span.

    ``first_results`` has one ``token`` per league, player and puzzle. Missed days are split into those before the
    player's first result, between their results, and after their last result.
    """
    is_failed = F.col("token") == FAILED_TOKEN
    first = F.col("first_played")
    last = F.col("last_played")
    pending = (last < F.col("span_end")).cast("long")
    return compute_player_spans(
        first_results,
        LEAGUE,
        solved=F.count_if(~is_failed),
        failed=F.count_if(is_failed),
    ).select(
        *PLAYER,
        "solved",
        "failed",
        (first - F.col("span_start")).alias("missed_before"),
        (last - first + 1 - F.col("solved") - F.col("failed")).alias("missed_between"),
        (F.col("span_end") - last - pending).alias("missed_after"),
        pending.alias("pending"),
    )


def _aggregate_players(
    rows: DataFrame, group_keys: Sequence[str], **player_aggs: Column
) -> DataFrame:
    return rows.groupBy(*group_keys, "player").agg(
        F.min("puzzle").alias("first_played"),
        F.max("puzzle").alias("last_played"),
        *(aggregate.alias(name) for name, aggregate in player_aggs.items()),
    )


def _with_spans(players: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    spans = with_totals(
        players,
        group_keys,
        span_start=(F.min, "first_played"),
        span_end=(F.max, "last_played"),
    )
    return spans.repartition(
        get_fixed_partitions(players.sparkSession), *group_keys, "player"
    )


def _span_sequence() -> Column:
    return F.sequence("span_start", "span_end")


def _missed_day_score(rules: Rules) -> Column:
    return F.when(
        F.col("puzzle") < F.col("span_end"), F.lit(rules.penalty).cast("long")
    )
