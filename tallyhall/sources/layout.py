"""Physical layout of maintained tables, designed so that a job reads only the days and leagues it needs.

Tables with a timeline column are partitioned into 32-day periods for partition pruning. Each file is sorted by league,
so league filters can skip Parquet pages.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tallyhall.functions.periods import utc_date
from tallyhall.operators.keyed import filter_by_keys
from tallyhall.schemas import TableSpec
from tallyhall.sizing import broadcast_if_small, is_small

PERIOD = "period"
SINCE = "since"
# Higher and negative puzzle numbers are clamped to the last and first period, so typos create few extra partitions.
LAST_SEPARATE_PUZZLE = 16_383
MAX_PUSHED_VALUES = 1000


def create_partitioned_writer(rows: DataFrame, spec: TableSpec) -> DataFrameWriter:
    """Return a writer that sorts by league and, if the table has a timeline column, partitions by period."""
    sort_cols = [
        column
        for column in spec.key
        if column in ("league_id", "player", spec.timeline)
    ] or spec.key
    if spec.timeline is None:
        return rows.sortWithinPartitions(sort_cols[0]).write
    with_period_df = rows.withColumn(
        PERIOD, _partition_period(F.col(spec.timeline), spec)
    )
    return with_period_df.sortWithinPartitions(PERIOD, *sort_cols).write.partitionBy(
        PERIOD
    )


def prune_scan(scan_df: DataFrame, matching: DataFrame, spec: TableSpec) -> DataFrame:
    """Filter a scan to rows that match a row of ``matching`` on all its columns, which must be key columns.

    Alternatively, ``matching`` may be ``league_id, since`` with one row per league, which selects each league's rows at
    or after ``since``.
    """
    if not is_small(scan_df):
        scan_df = scan_df.filter(
            _build_pushdown_filter(matching, spec, by_period=PERIOD in scan_df.columns)
        )
    if SINCE not in matching.columns:
        return filter_by_keys(scan_df, matching)
    return scan_df.join(broadcast_if_small(matching), "league_id").filter(
        F.col(spec.timeline) >= F.col(SINCE)
    )


def period_range_filter(
    lowest: int | None, highest: int | None, spec: TableSpec
) -> Column:
    """Return a partition filter covering all puzzles within the inclusive bounds. ``None`` means unbounded."""
    bounds = (
        0 if lowest is None else lowest,
        LAST_SEPARATE_PUZZLE if highest is None else highest,
    )
    return F.col(PERIOD).between(
        *(_partition_period(F.lit(bound), spec) for bound in bounds)
    )


def _partition_period(time_col: Column, spec: TableSpec) -> Column:
    if spec.types[spec.timeline] == "TIMESTAMP":
        return F.shiftright(F.unix_date(utc_date(time_col)), 5)
    return F.shiftright(
        F.least(F.greatest(time_col, F.lit(0)), F.lit(LAST_SEPARATE_PUZZLE)).cast(
            "int"
        ),
        5,
    )


def _build_pushdown_filter(
    matching: DataFrame, spec: TableSpec, by_period: bool
) -> Column:
    """Build a pushdown predicate that every matching row satisfies. League ids are omitted if there are too many."""
    time_col_name = next(
        (
            column
            for column in (SINCE, spec.timeline)
            if by_period and column in matching.columns
        ),
        None,
    )
    period_col = (
        _partition_period(F.col(time_col_name), spec) if time_col_name else F.lit(None)
    )
    league_col = F.col("league_id") if "league_id" in matching.columns else F.lit(None)
    pairs = (
        matching.select(period_col, league_col).distinct().take(MAX_PUSHED_VALUES + 1)
    )
    if len(pairs) > MAX_PUSHED_VALUES:
        pairs = matching.select(period_col, F.lit(None)).distinct().collect()
    leagues_by_period = defaultdict(list)
    for period, league_id in pairs:
        leagues_by_period[period].append(league_id)
    predicate = F.lit(False)
    for period, leagues in leagues_by_period.items():
        condition = (
            F.lit(True)
            if None in leagues
            else F.expr(f"league_id IN ({', '.join(map(str, leagues))})")
        )
        if period is not None:
            condition &= (
                F.col(PERIOD) >= period
                if time_col_name == SINCE
                else F.col(PERIOD) == period
            )
        predicate |= condition
    return predicate
