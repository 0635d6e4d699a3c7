"""Operations on tables that have one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.scratch import materialize
from tallyhall.sizing import (
    COMPRESSION_MARGIN,
    broadcast_if_small,
    find_crowded_groups,
    is_small,
)


def upsert_rows(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Upsert ``incoming`` into ``stored``, using null-safe equality on ``key``.

    ``incoming`` is read more than once, so materialize it first if it is expensive to compute. With ``partitions``,
    both sides go through a single shuffle and the result has that many partitions.
    """
    if partitions:
        new_rows = incoming.select(*stored.columns, F.lit(True).alias("_is_new"))
        combined = (
            stored.withColumn("_is_new", F.lit(False))
            .unionByName(new_rows)
            .repartition(partitions, *key)
        )
        flagged = combined.withColumn(
            "_has_new", F.max("_is_new").over(Window.partitionBy(*key))
        )
        return flagged.filter("_is_new OR NOT _has_new").select(*stored.columns)
    incoming_keys = incoming.select(
        *(F.col(column).alias(f"_new_{column}") for column in key)
    )
    join_condition = [
        F.col(column).eqNullSafe(F.col(f"_new_{column}")) for column in key
    ]
    return stored.join(
        broadcast_if_small(incoming_keys), join_condition, "anti"
    ).unionByName(incoming.select(*stored.columns))


def filter_by_keys(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``stored`` with ``keys`` on all columns of ``keys``.

    A small key set is broadcast. A large one uses a shuffle join, with skewed keys joined separately to avoid
    stragglers. The size of ``keys`` is estimated from its source files, so it should not come from an explode.
    """
    keys = keys.select(
        *(F.col(name).cast(stored.schema[name].dataType) for name in keys.columns)
    ).distinct()
    if is_small(keys, COMPRESSION_MARGIN):
        return stored.join(F.broadcast(keys), keys.columns, "semi")
    split_by_skew = find_crowded_groups(stored, keys.columns)
    if split_by_skew is None:
        return stored.join(broadcast_if_small(keys), keys.columns, "semi")
    (regular_rows, skewed_rows), skewed_keys = split_by_skew(stored), materialize(
        split_by_skew(keys)[1]
    )
    skewed_matches = skewed_rows.join(
        broadcast_if_small(skewed_keys), keys.columns, "semi"
    )
    return regular_rows.join(
        broadcast_if_small(keys), keys.columns, "semi"
    ).unionByName(skewed_matches)


def count_distinct_positions(
    df: DataFrame,
    group_columns: Sequence[str],
    position_column: str,
    extra_bitmaps: DataFrame | None = None,
    counted: str = "true",
) -> DataFrame:
    """Return each group's ``row_count`` and its exact number of distinct ``positions``.

    Positions must be non-null integers. They are shuffled as bitmaps, with 64 consecutive positions per row.
    ``extra_bitmaps`` supplies additional rows already in that format. Only rows matching the SQL predicate ``counted``
    contribute to ``row_count``.
    """
    bitmaps = build_position_bitmaps(
        df, group_columns, position_column, extra_bitmaps, counted
    ).withColumn("positions", F.bit_count("bits"))
    return bitmaps.groupBy(*group_columns).agg(
        *(F.sum(name).alias(name) for name in ("row_count", "positions"))
    )


def build_position_bitmaps(
    df: DataFrame,
    group_columns: Sequence[str],
    position_column: str,
    extra_bitmaps: DataFrame | None = None,
    counted: str = "true",
) -> DataFrame:
    """Build the bitmaps for ``count_distinct_positions``: ``bits`` and ``row_count`` per ``word`` of 64 positions."""
    word_expr = f"shiftright({position_column}, 6) AS word"
    bit_expr = f"shiftleft(1L, int({position_column} & 63)) AS bits"
    bitmaps = df.selectExpr(
        *group_columns, word_expr, bit_expr, f"bigint({counted}) AS row_count"
    )
    if extra_bitmaps is not None:
        bitmaps = bitmaps.unionByName(extra_bitmaps)
    return bitmaps.groupBy(*group_columns, "word").agg(
        F.bit_or("bits").alias("bits"), F.sum("row_count").alias("row_count")
    )
