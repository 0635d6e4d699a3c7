"""Player identity resolution: match spelling variants and merge the histories of renamed players."""

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.functions.results import is_solved
from tallyhall.functions.text import normalize_whitespace
from tallyhall.operators.windows import with_totals
from tallyhall.schemas import PLAYER
from tallyhall.scratch import materialize


def _normalize_names(names: pd.Series) -> pd.Series:
    """Apply NFKC normalization and lowercase. Runs in Python, once per player, as Spark has no Unicode normalization."""
    return names.str.normalize("NFKC").str.lower()


def match_spellings(scores: DataFrame) -> DataFrame:
    """Map each name to ``main_name``, the most frequent of its ``spellings`` in the league, breaking ties by code point.

    Names are spelling variants if they differ only in case, whitespace or Unicode normalization form.
    """
    name_counts = scores.groupBy(*PLAYER).agg(F.count("*").alias("days"))
    return with_totals(
        name_counts.withColumn(
            "folded",
            normalize_whitespace(F.pandas_udf(_normalize_names, "string")("player")),
        ),
        ["league_id", "folded"],
        main=(F.min, F.struct(-F.col("days"), "player")),
        spellings=(F.count, "player"),
    ).select(*PLAYER, F.col("main.player").alias("main_name"), "spellings")


def resolve_rename_chains(renames: DataFrame) -> DataFrame:
    """Map each old name to its final name (``league_id, old_name, new_name``), halving the chains in each iteration.

    Raises:
        ValueError: If the renames contain a cycle.
    """
    renames = materialize(renames.select("league_id", "old_name", "new_name"))
    unresolved_count = math.inf
    while True:
        next_renames = renames.selectExpr(
            "league_id", "old_name AS new_name", "new_name AS later_name"
        )
        joined = renames.join(next_renames, ["league_id", "new_name"], "left")
        previous_count = unresolved_count
        unresolved_count = joined.where("later_name IS NOT NULL").count()
        if unresolved_count == 0:
            return renames
        if unresolved_count >= previous_count:
            raise ValueError("the renames run in a circle")
        renames = materialize(
            joined.withColumn("new_name", F.coalesce("later_name", "new_name")).drop(
                "later_name"
            )
        )


def merge_player_histories(scores: DataFrame, renames: DataFrame) -> DataFrame:
    """Return the daily scores with every player under their current name.

    A rename takes effect on its ``first_new_puzzle``. If several of a player's names have a row for the same day, the
    row of the name active on that day is kept, even if it is pending. This drops the penalties charged to inactive
    names. Only a solved puzzle takes precedence, such as one posted late under the old name.
    """
    current_names = resolve_rename_chains(renames).withColumnRenamed(
        "old_name", "player"
    )
    name_starts = renames.selectExpr(
        "league_id", "new_name AS player", "first_new_puzzle AS used_from"
    )
    name_ends = renames.selectExpr(
        "league_id", "old_name AS player", "first_new_puzzle AS idle_from"
    )
    name_attrs = current_names.unionByName(
        name_starts, allowMissingColumns=True
    ).unionByName(name_ends, allowMissingColumns=True)
    name_lookup = name_attrs.groupBy(*PLAYER).agg(
        *(
            F.max(column).alias(column)
            for column in ("new_name", "used_from", "idle_from")
        )
    )
    is_unsolved = ~is_solved(F.col("score")).eqNullSafe(True)
    is_inactive = F.expr("(puzzle < used_from OR puzzle >= idle_from) <=> true")
    return (
        scores.join(name_lookup, PLAYER, "left")
        .groupBy(
            "league_id", F.coalesce("new_name", "player").alias("player"), "puzzle"
        )
        .agg(F.min(F.struct(is_unsolved, is_inactive, "score"))["score"].alias("score"))
    )
