"""Skew-tolerant window functions that stay parallel when one group holds a large share of the rows.

Spark processes each window partition in a single task, so ``partitionBy("league_id")`` would run a huge league on one
core. Every function here returns exactly the same result as the plain window, but uses that window only for groups
known to fit in one task and distributes skewed groups across many tasks. On large input, skew detection triggers Spark
jobs eagerly. Group columns must not be null.
"""

from collections.abc import Callable, Iterator, Sequence
from contextvars import ContextVar

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhall.functions.periods import floor_div
from tallyhall.schemas import LEAGUE
from tallyhall.scratch import materialize
from tallyhall.sizing import (
    broadcast_if_small,
    repartition_by_key,
    find_crowded_groups,
    get_max_group_rows,
    is_small,
)

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]
Transform = Callable[[DataFrame], DataFrame]

_leagues_are_skewed: ContextVar[bool | None] = ContextVar(
    "leagues_are_crowded", default=None
)


def cumulative_frame(ordered: WindowSpec) -> WindowSpec:
    """Return the window frame from the first row of the partition through the current row."""
    return ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(ordered: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows before the current row."""
    return ordered.rowsBetween(Window.unboundedPreceding, -1)


def apply_by_group_size(
    rows: DataFrame,
    group: Sequence[str],
    regular_fn: Transform,
    skewed_fn: Transform,
    *,
    stored: bool = False,
) -> DataFrame:
    """Apply ``regular_fn`` to the groups that fit in one task and ``skewed_fn`` to the few that do not.

    Large input is read several times, so it is materialized first, unless ``stored`` indicates that it already is.
    """
    if "league_id" in group and (is_skewed := _leagues_are_skewed.get()) is not None:
        return (
            skewed_fn(rows if stored else materialize(rows))
            if is_skewed
            else regular_fn(rows)
        )
    if not stored:
        if is_small(rows):
            return regular_fn(rows)
        rows = materialize(rows)
    split_by_skew = find_crowded_groups(rows, group)
    if split_by_skew is None:
        return regular_fn(rows)
    regular_rows, skewed_rows = split_by_skew(rows)
    return regular_fn(regular_rows).unionByName(skewed_fn(skewed_rows))


def apply_per_league(
    rows: DataFrame,
    transform: Transform,
    skewed_fn: Transform | None = None,
    *,
    stored: bool = True,
) -> DataFrame:
    """Apply a ``transform`` that processes leagues independently, detecting skew once instead of at every step.

    Non-skewed leagues then run through the whole transform in one plan, with no intermediate writes or sampling.
    """

    def with_skew_context(is_skewed: bool, fn: Transform) -> Transform:
        def apply(df: DataFrame) -> DataFrame:
            token = _leagues_are_skewed.set(is_skewed)
            try:
                return fn(df)
            finally:
                _leagues_are_skewed.reset(token)

        return apply

    return apply_by_group_size(
        rows,
        LEAGUE,
        with_skew_context(False, transform),
        with_skew_context(True, skewed_fn or transform),
        stored=stored,
    )


def number_rows(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    name: str,
    *,
    stored: bool = False,
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each group, ascending by ``order_by``.

    Skewed groups are range-partitioned into evenly sized sorted runs, each offset by the row count of earlier runs.
    """

    def number_by_window(df: DataFrame) -> DataFrame:
        return df.withColumn(
            name,
            F.row_number()
            .over(Window.partitionBy(*group).orderBy(*order_by))
            .cast("long"),
        )

    def number_by_sorted_runs(df: DataFrame) -> DataFrame:
        sorted_runs = (
            df.repartitionByRange(*group, *order_by)
            .sortWithinPartitions(*group, *order_by)
            .withColumns(
                {
                    "_run": F.spark_partition_id(),
                    "_serial": F.monotonically_increasing_id(),
                }
            )
        )
        return number_rows_across_runs(sorted_runs, group, "_run", "_serial", name)

    return apply_by_group_size(
        rows, group, number_by_window, number_by_sorted_runs, stored=stored
    )


def number_rows_across_runs(
    rows: DataFrame, group: Sequence[str], run_col: str, serial_col: str, name: str
) -> DataFrame:
    """Number the rows of groups already split into ordered runs, each with consecutive ``serial_col`` values.

    The rows are materialized first: run and serial values may be nondeterministic, and counting and numbering must
    see the same ones, even after an executor is lost. The offsets are also materialized so that their size is known
    before the join.
    """
    rows = materialize(rows)
    preceding_runs = preceding_frame(Window.partitionBy(*group).orderBy(run_col))
    preceding_count = F.coalesce(F.sum("_rows").over(preceding_runs), F.lit(0))
    offsets = materialize(
        rows.groupBy(*group, run_col)
        .agg(F.count("*").alias("_rows"), F.min(serial_col).alias("_first"))
        .select(
            *group, run_col, (preceding_count + 1 - F.col("_first")).alias("_shift")
        )
    )
    output_columns = [
        column for column in rows.columns if column not in (run_col, serial_col)
    ]
    with_offsets = rows.join(broadcast_if_small(offsets), [*group, run_col])
    return with_offsets.select(
        *output_columns, (F.col(serial_col) + F.col("_shift")).alias(name)
    )


def count_rivals(
    rows: DataFrame, group: Sequence[str], value: str, *, stored: bool = False
) -> DataFrame:
    """Add ``ahead``, ``level`` and ``behind``: counts of the group's other rows with lower, equal and higher ``value``.

    For a skewed group, the window runs over a histogram with one row per distinct score. ``value`` must not be null.
    """
    value_window = Window.partitionBy(*group).orderBy(value)

    def add_rank_counts(df: DataFrame, weight: Column) -> DataFrame:
        tied = F.sum(weight).over(
            value_window.rangeBetween(Window.currentRow, Window.currentRow)
        )
        cumulative = F.sum(weight).over(
            value_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        )
        total = F.sum(weight).over(
            value_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        return df.withColumns(
            {
                "ahead": cumulative - tied,
                "level": tied - 1,
                "behind": total - cumulative,
            }
        )

    def count_from_histogram(df: DataFrame) -> DataFrame:
        histogram = df.groupBy(*group, value).agg(F.count("*").alias("_rows"))
        rank_counts = materialize(
            add_rank_counts(histogram, F.col("_rows")).drop("_rows")
        )
        return df.join(broadcast_if_small(rank_counts), [*group, value])

    return apply_by_group_size(
        rows,
        group,
        lambda df: add_rank_counts(df, F.lit(1)),
        count_from_histogram,
        stored=stored,
    )


def with_totals(
    rows: DataFrame,
    group: Sequence[str],
    *,
    stored: bool = False,
    **aggregates: AggregateSpec,
) -> DataFrame:
    """Add group-level aggregates to every row, e.g. ``with_totals(rows, ["league_id"], latest=(F.max, "puzzle"))``."""

    def aggregate_by_window(df: DataFrame) -> DataFrame:
        group_window = Window.partitionBy(*group)
        return df.withColumns(
            {
                name: agg_fn(value).over(group_window)
                for name, (agg_fn, value) in aggregates.items()
            }
        )

    return apply_by_group_size(
        rows,
        group,
        aggregate_by_window,
        lambda df: broadcast_totals(df, group, **aggregates),
        stored=stored,
    )


def broadcast_totals(
    skewed_rows: DataFrame, group: Sequence[str], **aggregates: AggregateSpec
) -> DataFrame:
    """Compute ``with_totals`` for skewed groups. The rows are only shuffled if the groups are too many to broadcast."""
    group_totals = skewed_rows.groupBy(*group).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    return skewed_rows.join(broadcast_if_small(materialize(group_totals)), list(group))


def carry_forward(
    rows: DataFrame,
    group: Sequence[str],
    position: str,
    columns: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Forward-fill nulls in ``columns`` within each group, ordered by the dense integer column ``position``.

    Groups are split into blocks of positions. Each block is filled independently, and its leading nulls take the last
    value from the preceding blocks. Large input is repartitioned into ``num_partitions`` partitions, if given.
    """
    return carry_forward_in_blocks(rows, group, position, columns, num_partitions).drop(
        "_block"
    )


def carry_forward_in_blocks(
    rows: DataFrame,
    group: Sequence[str],
    position: str,
    columns: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Like ``carry_forward``, but keep ``_block`` so that grouping within a group's blocks needs no extra shuffle."""

    def last_non_null(column: str, frame: WindowSpec) -> Column:
        return F.last(column, ignorenulls=True).over(frame)

    with_block = rows.withColumn(
        "_block", floor_div(F.col(position), get_max_group_rows(rows.sparkSession))
    )
    if is_small(rows):
        group_frame = cumulative_frame(Window.partitionBy(*group).orderBy(position))
        return with_block.withColumns(
            {column: last_non_null(column, group_frame) for column in columns}
        )

    block_key = [*group, "_block"]
    # Both branches below use the same filter and order by all columns, so the optimizer prunes them identically
    # and Spark shares one scan, parse and shuffle between them.
    sort_columns = [
        position,
        *(column for column in rows.columns if column not in (*group, position)),
    ]
    blocks = repartition_by_key(
        with_block.where(" AND ".join(f"{column} IS NOT NULL" for column in block_key)),
        num_partitions,
        *block_key,
    )
    row_struct = F.struct(*sort_columns)
    preceding_blocks = preceding_frame(Window.partitionBy(*group).orderBy("_block"))
    carryover = (
        blocks.groupBy(*block_key)
        .agg(
            *(
                F.max(F.when(F.col(column).isNotNull(), row_struct))[column].alias(
                    column
                )
                for column in columns
            )
        )
        .select(
            *block_key,
            *(
                last_non_null(column, preceding_blocks).alias(f"_above_{column}")
                for column in columns
            ),
        )
        .dropna("all", subset=[f"_above_{column}" for column in columns])
    )
    block_frame = cumulative_frame(
        Window.partitionBy(*block_key).orderBy(*sort_columns)
    )
    return (
        blocks.withColumns(
            {column: last_non_null(column, block_frame) for column in columns}
        )
        .join(carryover, block_key, "left")
        .withColumns(
            {column: F.coalesce(column, f"_above_{column}") for column in columns}
        )
        .select(*with_block.columns)
    )


def get_last_rows(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[str], count: int
) -> DataFrame:
    """Return the last ``count`` rows of each group by ``order_by``, with ``from_end`` numbering them backwards from 1.

    Spark pushes limits of up to 1,000 down to each map task, so even a huge group shuffles only that many per task.
    """
    descending_window = Window.partitionBy(*group).orderBy(*map(F.desc, order_by))
    last_rows = rows.withColumn(
        "from_end", F.row_number().over(descending_window)
    ).where(F.col("from_end") <= count)
    return last_rows.withColumn("from_end", F.col("from_end").cast("long"))


def rebatch_by_group(
    batches: Iterator[pd.DataFrame], group: list[str]
) -> Iterator[pd.DataFrame]:
    """Rebatch a partition so that no group spans batches. Input must be sorted by group, with bounded group sizes."""
    pending_rows = None
    for batch in batches:
        rows = pd.concat([pending_rows, batch], ignore_index=True)
        in_last_group = (rows[group] == rows[group].iloc[-1]).all(axis=1)
        pending_rows = rows[in_last_group]
        if not in_last_group.all():
            yield rows[~in_last_group]
    if pending_rows is not None:
        yield pending_rows
