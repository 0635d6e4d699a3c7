"""The two steps shared by all imports: computing a merge and writing it to the score table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.operators.merging import (
    aggregate_incoming_scores,
    filter_changed_rows,
    compute_merge_outcomes,
    resolve_incoming_scores,
)
from tallyhall.plans.totals import PlayerTotals
from tallyhall.schemas import LEAGUE, PLAYER
from tallyhall.scratch import materialize
from tallyhall.sizing import estimate_partitions
from tallyhall.sources.layout import SINCE
from tallyhall.sources.tables import Table
from tallyhall.sources.workspace import Workspace


def prepare_merge(scores: Table, incoming: DataFrame, order_by: str) -> DataFrame:
    """Return the merge outcomes, as in ``compute_merge_outcomes``, without modifying the table.

    If the table exists, only the leagues in ``incoming`` are read, each from its earliest incoming day. Otherwise it is
    read in full, since its first write must include every row anyway. A bucketed snapshot is never shuffled.
    """
    if scores.buckets:
        aggregated = materialize(aggregate_incoming_scores(incoming, order_by))
        with scores.looked_up(
            aggregated, *aggregated.agg(F.min("puzzle"), F.max("puzzle")).first()
        ) as joined:
            return materialize(resolve_incoming_scores(joined))
    stored = (
        _read_merge_candidates(scores, incoming) if scores.exists else scores.read()
    )
    return materialize(compute_merge_outcomes(stored, incoming, order_by))


def write_merge(workspace: Workspace, scores: Table, outcomes: DataFrame) -> None:
    """Write the result of ``prepare_merge`` to the table. If the table exists, upsert only the changed rows."""
    changes = filter_changed_rows(outcomes)
    with PlayerTotals(workspace, scores).following(changes, exact=True, fills=True):
        if scores.exists:
            scores.upsert(_repartition_for_write(changes))
        else:
            scores.replace(_repartition_for_write(outcomes))


def _read_merge_candidates(scores: Table, incoming: DataFrame) -> DataFrame:
    """Read the stored rows that may match ``incoming``, materialized because a merge scans them several times."""
    start_puzzles = materialize(
        incoming.groupBy(*LEAGUE).agg(F.min("puzzle").alias(SINCE))
    )
    return materialize(scores.read(start_puzzles))


def _repartition_for_write(days: DataFrame) -> DataFrame:
    """Repartition large input, keeping each player's season in one partition.

    A write sorts each partition, and partitions coming straight from a scan could hold many millions of rows.
    """
    num_partitions = estimate_partitions(days)
    return (
        days.repartition(num_partitions, *PLAYER, F.shiftright("puzzle", 10))
        if num_partitions
        else days
    )
