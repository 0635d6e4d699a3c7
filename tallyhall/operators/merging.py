"""Merge and correction logic for the daily score table.

A *merge* fills only missing or pending days: the first non-null score wins, and a stored score, even a penalty, is
never overwritten. A *correction* is last-write-wins, even when the new score is null. Both are implemented as
aggregations rather than row-by-row replays, so they tolerate any number of duplicates per key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.operators.keyed import upsert_rows
from tallyhall.operators.windows import apply_by_group_size, with_totals
from tallyhall.schemas import PLAYER, PLAYER_DAY
from tallyhall.sizing import spread


def get_earliest_scores(
    incoming: DataFrame, order_column: str, *extra_aggs: Column
) -> DataFrame:
    """Return the first non-null ``score`` per key by ``order_column``, its order value ``won_at``, and ``extra_aggs``.

    A row with a null ``order_column``, such as a filled day, is used only if no other row has a score.
    """
    score_order = F.when(F.isnotnull("score"), F.col(order_column))
    return incoming.groupBy(*PLAYER_DAY).agg(
        F.coalesce(F.min_by("score", score_order), F.min("score")).alias("score"),
        F.min(score_order).alias("won_at"),
        *extra_aggs,
    )


def compute_merge_outcomes(
    stored: DataFrame, incoming: DataFrame, order_column: str
) -> DataFrame:
    """Return the merged table with the merge outcome for each key.

    ``offers`` is the number of incoming rows for the key. ``was_new`` is true if the key had no stored row, and
    ``was_open`` is true if it had no stored score.
    """

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return get_earliest_scores(
            df,
            order_column,
            F.count_if(F.isnull("is_stored")).alias("offers"),
            F.max("is_stored").isNull().alias("was_new"),
            F.max("stored_score").alias("stored_score"),
        )

    stored_scores = stored.select(
        *PLAYER_DAY,
        F.col("score").alias("stored_score"),
        F.lit(True).alias("is_stored"),
    )
    combined = stored_scores.unionByName(
        incoming.select(*PLAYER_DAY, "score", order_column), allowMissingColumns=True
    )
    # Partitioning by player writes each player's days to one file, so later totals can be pre-aggregated map-side.
    # Only skewed players are shuffled by day, after a partial aggregation.
    aggregated = apply_by_group_size(
        combined,
        PLAYER,
        lambda df: aggregate_by_key(spread(df, *PLAYER)),
        aggregate_by_key,
        stored=True,
    )
    return aggregated.select(
        *PLAYER_DAY,
        F.coalesce("stored_score", "score").alias("score"),
        "won_at",
        "offers",
        "was_new",
        F.isnull("stored_score").alias("was_open"),
    )


def aggregate_incoming_scores(incoming: DataFrame, order_column: str) -> DataFrame:
    """Return the output of ``get_earliest_scores`` with each key's incoming row count as ``offers``."""
    return get_earliest_scores(incoming, order_column, F.count("*").alias("offers"))


def resolve_incoming_scores(incoming_with_stored: DataFrame) -> DataFrame:
    """Return the same outcomes as ``compute_merge_outcomes``, for the incoming keys only.

    The input is the output of ``aggregate_incoming_scores`` plus a ``stored`` struct column holding each key's stored
    row, or null if there is none.
    """
    return incoming_with_stored.select(
        *PLAYER_DAY,
        F.coalesce("stored.score", "score").alias("score"),
        "won_at",
        "offers",
        F.isnull("stored").alias("was_new"),
        F.isnull("stored.score").alias("was_open"),
    )


def merge_scores(
    stored: DataFrame, incoming: DataFrame, order_column: str = "seq"
) -> DataFrame:
    """Merge ``incoming`` into ``stored`` and return the full score table."""
    return compute_merge_outcomes(stored, incoming, order_column).select(
        *PLAYER_DAY, "score"
    )


def filter_changed_rows(outcomes: DataFrame) -> DataFrame:
    """Return the rows from ``compute_merge_outcomes`` that differ from the stored table."""
    return outcomes.filter("was_new OR (was_open AND score IS NOT NULL)").select(
        *PLAYER_DAY, "score"
    )


def merge_counts(
    outcomes: DataFrame, incoming: DataFrame, order_column: str
) -> DataFrame:
    """Count the incoming rows per league that would be ``inserted``, ``updated`` or ``existing`` if applied in order.

    No replay is needed. For a key with no stored score, the writes are the winning row and the null-score rows before
    it, or all rows if none wins. The first write is an insert if the key is new, and all other writes are updates. The
    remaining rows count as existing. Only the null-score rows of ``incoming`` are required.
    """
    was_open = F.col("was_open")
    has_winner = F.isnotnull("score")
    key_counts = outcomes.filter("offers > 0").select(
        "league_id",
        "offers",
        F.col("was_new").cast("long").alias("inserts"),
        F.when(~was_open, 0)
        .when(has_winner, 1)
        .otherwise(F.col("offers"))
        .alias("writes"),
    )
    multi_row_keys = outcomes.filter(
        was_open & has_winner & (F.col("offers") > 1)
    ).select(*PLAYER_DAY, "won_at")
    null_scores = incoming.filter("score IS NULL").select(*PLAYER_DAY, order_column)
    nulls_before_winner = (
        with_totals(
            null_scores.unionByName(multi_row_keys, allowMissingColumns=True),
            PLAYER_DAY,
            winner=(F.max, "won_at"),
        )
        .filter(F.col(order_column) < F.col("winner"))
        .select("league_id", F.lit(1).alias("writes"))
    )
    return (
        key_counts.unionByName(nulls_before_winner, allowMissingColumns=True)
        .groupBy("league_id")
        .agg(
            F.sum("inserts").alias("inserted"),
            (F.sum("writes") - F.sum("inserts")).alias("updated"),
            (F.sum("offers") - F.sum("writes")).alias("existing"),
        )
    )


def first_writes(results: DataFrame) -> DataFrame:
    """Return the ``score`` and ``seq`` of the row with the lowest ``seq`` for each key."""
    return results.groupBy(*PLAYER_DAY).agg(
        F.min_by("score", "seq").alias("score"), F.min("seq").alias("seq")
    )


def last_writes(corrections: DataFrame) -> DataFrame:
    """Return the ``score`` and ``seq`` of the row with the highest ``seq`` for each key."""
    return corrections.groupBy(*PLAYER_DAY).agg(
        F.max_by("score", "seq").alias("score"), F.max("seq").alias("seq")
    )


def apply_corrections(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert the latest correction for each key and return the full score table."""
    return upsert_rows(stored, last_writes(corrections), PLAYER_DAY)
