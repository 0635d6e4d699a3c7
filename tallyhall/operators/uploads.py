"""Determine which uploaded exports can be imported and the outcome of importing them sequentially.

League-level windows in this module run over a league's exports, never over its lines or scores.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.functions.periods import floor_div
from tallyhall.operators.keyed import count_distinct_positions, filter_by_keys
from tallyhall.operators.windows import (
    apply_by_group_size,
    cumulative_frame,
    with_totals,
)
from tallyhall.schemas import EXPORT, IMPORT_LOG, LEAGUE, PLAYER, PLAYER_DAY
from tallyhall.sizing import (
    repartition_by_key,
    get_max_group_rows,
    estimate_partitions_for_count,
    spread,
)

INCOMPLETE = "incomplete"
WAITING = "waiting"
IMPORTED = "imported"
OUTCOMES = ("inserted", "updated", "existing")
MIN_EXPORT_ID = -(2**63)
MAX_BROADCAST_EXPORTS = 100_000


@dataclass(frozen=True)
class ExportSelection:
    """The exports in ``progress`` that match the ``wanted`` predicate.

    ``taken`` and ``left`` count the selected and unselected exports. ``row_count`` and ``received`` are summed over
    the selected ones.
    """

    progress: DataFrame
    wanted: Column
    taken: int
    left: int
    row_count: int | None
    received: int

    @property
    def exports(self) -> DataFrame:
        """The selected rows of ``progress``."""
        return self.progress.filter(self.wanted)


def compute_upload_progress(
    existing: DataFrame,
    end_markers: DataFrame,
    lines: DataFrame,
    packed: DataFrame | None = None,
    count_if: str = "true",
) -> DataFrame:
    """Return the ``uploads`` rows as of importing every eligible export, with their ``old_status`` and ``row_count``.

    ``existing`` holds the previous rows of the same leagues, ``end_markers`` any new end markers, and ``lines`` all
    lines of the exports not yet imported, possibly with duplicates. An export is ``incomplete`` until its end marker
    and all its lines have arrived, then ``waiting`` until the previous export named by its marker is ``imported``.

    An export with no rows in ``lines`` keeps its existing count. ``packed`` and ``count_if`` are passed through to
    ``count_distinct_positions``.
    """
    counts = count_distinct_positions(
        lines, EXPORT, "line_no", packed, count_if
    ).withColumnRenamed("positions", "received")
    combined = existing.unionByName(end_markers, allowMissingColumns=True).unionByName(
        counts, allowMissingColumns=True
    )
    exports = combined.groupBy(*EXPORT).agg(
        *(
            F.max(column).alias(column)
            for column in ("line_count", "previous_export_id", "row_count")
        ),
        F.coalesce(F.max("received"), F.lit(0)).alias("received"),
        F.max("status").alias("old_status"),
    )
    league_window = Window.partitionBy(*LEAGUE).orderBy("export_id")
    previous_id = F.col("previous_export_id")
    is_complete = F.coalesce(F.col("received") >= F.col("line_count"), F.lit(False))
    # Null where an export inherits its predecessor's eligibility, so a forward fill resolves a whole chain at once.
    eligibility = (
        F.when(F.col("old_status") == IMPORTED, True)
        .when(~is_complete | previous_id.isNull(), is_complete)
        .when(~previous_id.eqNullSafe(F.lag("export_id").over(league_window)), False)
    )
    is_importable = F.last("may_go", ignorenulls=True).over(
        cumulative_frame(league_window)
    )
    status = (
        F.when(is_importable, IMPORTED).when(is_complete, WAITING).otherwise(INCOMPLETE)
    )
    return (
        exports.withColumn("may_go", eligibility)
        .withColumn("status", status)
        .drop("may_go")
    )


def select_exports(progress: DataFrame, *conditions: Column) -> list[ExportSelection]:
    """Return an ``ExportSelection`` per condition, computed in one pass over the already materialized ``progress``."""

    def build_stats(condition: Column) -> Column:
        row_count, received = (
            F.sum(F.when(condition, F.col(name))) for name in ("row_count", "received")
        )
        return F.struct(
            F.count_if(condition),
            F.count_if(~condition),
            row_count,
            F.coalesce(received, F.lit(0)),
        )

    stats_row = progress.agg(*map(build_stats, conditions)).first()
    return [
        ExportSelection(progress, condition, *stats)
        for condition, stats in zip(conditions, stats_row)
    ]


def filter_selected_lines(lines: DataFrame, selection: ExportSelection) -> DataFrame:
    """Return the lines of the selected exports. ``selection.progress`` must cover every export in ``lines``.

    Avoids shuffling the lines when either the selected or the unselected exports are few enough to broadcast.
    """
    if not selection.taken:
        return lines.limit(0)
    if not selection.left:
        return lines
    if min(selection.taken, selection.left) > MAX_BROADCAST_EXPORTS:
        return filter_by_keys(lines, selection.exports.select(*EXPORT))
    predicate, join_type = (
        (selection.wanted, "semi")
        if selection.taken <= selection.left
        else (~selection.wanted, "anti")
    )
    return lines.join(
        F.broadcast(selection.progress.filter(predicate).select(*EXPORT)),
        EXPORT,
        join_type,
    )


def deduplicate_lines(lines: DataFrame, row_count: int | None = None) -> DataFrame:
    """Remove duplicate lines, keeping adjacent lines in the same partition for much better compression.

    Large input is counted to choose the number of partitions, unless ``row_count`` is given.
    """
    spark = lines.sparkSession
    block_key = [*EXPORT, "_block"]
    blocks = lines.withColumn(
        "_block", floor_div(F.col("line_no"), get_max_group_rows(spark))
    )
    if row_count is None:
        return spread(blocks, *block_key).distinct().drop("_block")
    return (
        repartition_by_key(
            blocks, estimate_partitions_for_count(spark, row_count), *block_key
        )
        .distinct()
        .drop("_block")
    )


def compute_import_outcomes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add the outcome of each ``incoming`` daily score when several exports are merged in ``export_id`` order.

    ``outcome`` is one of ``OUTCOMES``, and ``stands`` flags the row that ends up in the table. The merges need not be
    replayed: both columns follow from the first export that contains the day and the first that has a score for it.
    """
    merge_order = F.coalesce("export_id", F.lit(MIN_EXPORT_ID))
    min_exprs = {
        "opened": merge_order,
        "settled": F.when(F.isnotnull("score"), merge_order),
    }

    def aggregate_by_window(df: DataFrame) -> DataFrame:
        # Partition by player so the rows compress well and later aggregations reduce them before any shuffle.
        day_window = Window.partitionBy(*PLAYER_DAY)
        return spread(df, *PLAYER).withColumns(
            {name: F.min(expr).over(day_window) for name, expr in min_exprs.items()}
        )

    def aggregate_skewed(df: DataFrame) -> DataFrame:
        return with_totals(
            df, PLAYER_DAY, **{name: (F.min, expr) for name, expr in min_exprs.items()}
        )

    rows = apply_by_group_size(
        incoming.unionByName(stored, allowMissingColumns=True),
        PLAYER,
        aggregate_by_window,
        aggregate_skewed,
        stored=True,
    )
    outcome = (
        F.when(merge_order == F.col("opened"), "inserted")
        .when(merge_order > F.col("settled"), "existing")
        .otherwise("updated")
    )
    is_final = merge_order == F.coalesce("settled", "opened")
    return rows.filter("export_id IS NOT NULL").select(
        *incoming.columns, outcome.alias("outcome"), is_final.alias("stands")
    )


def import_log(exports: DataFrame, outcomes: DataFrame, stored: DataFrame) -> DataFrame:
    """Build one log row per export from the ``compute_import_outcomes`` result and the leagues' existing scores."""
    combined = (
        outcomes.select(
            *EXPORT, "outcome", F.when(F.col("stands"), F.col("score")).alias("score")
        )
        .unionByName(stored.select(*LEAGUE, "score"), allowMissingColumns=True)
        .unionByName(exports.select(*EXPORT, "line_count"), allowMissingColumns=True)
    )
    export_stats = combined.groupBy(*EXPORT).agg(
        F.max("line_count").alias("line_count"),
        *(
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in OUTCOMES
        ),
        F.coalesce(F.sum("score"), F.lit(0)).alias("gained"),
    )
    running_total = F.sum("gained").over(
        cumulative_frame(
            Window.partitionBy(*LEAGUE).orderBy(F.asc_nulls_first("export_id"))
        )
    )
    return (
        export_stats.withColumn("score_sum", running_total)
        .filter("export_id IS NOT NULL")
        .select(*IMPORT_LOG.columns)
    )
