"""Size heuristics for partitioning, broadcast joins and skew handling. They affect performance, never results."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.scratch import materialize
from tallyhall.session import is_local

SMALL_INPUT_SETTING = "spark.tallyhall.smallInputBytes"
GROUP_ROWS_SETTING = "spark.tallyhall.groupRows"
TASK_ROWS_SETTING = "spark.tallyhall.taskRows"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

DEFAULT_SMALL_INPUT_BYTES = 8 * 1024 * 1024
DEFAULT_GROUP_ROWS = 100_000
DEFAULT_TASK_ROWS = 500_000
# Daily scores compress to about one byte per row, so near the size threshold bytes are a poor proxy for row count.
COMPRESSION_MARGIN = 8
# Expected number of sampled rows for a group at the row limit, which estimates its size to within about 10%.
SAMPLED_ROWS_AT_LIMIT = 100
MAX_NAMED_GROUPS = 1_000
MAX_BROADCAST_ROWS = 500_000

Splitter = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def is_small(rows: DataFrame, margin: float = 1) -> bool:
    """Return whether the total input size of ``rows``, multiplied by ``margin``, is small enough for one task.

    Sizes come from Spark's file listing, so no job is triggered. A source of unknown size is treated as large.
    """
    threshold_bytes = int(
        rows.sparkSession.conf.get(SMALL_INPUT_SETTING, str(DEFAULT_SMALL_INPUT_BYTES))
    )
    return get_input_bytes(rows) * margin < threshold_bytes


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the source files of ``rows``."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``rows`` is clearly small, or a sort-merge join if it is small only when compressed.

    Rows are counted only when the input size is borderline. For larger inputs, Spark decides from runtime statistics.
    """
    if is_small(rows, COMPRESSION_MARGIN):
        return F.broadcast(rows)
    is_borderline = is_small(rows, 1 / COMPRESSION_MARGIN)
    return (
        rows.hint("merge")
        if is_borderline and rows.count() > MAX_BROADCAST_ROWS
        else rows
    )


def coalesce_if_tiny(stored: DataFrame) -> DataFrame:
    """Coalesce a very small stored table into one partition so it can be grouped without a shuffle."""
    return stored.coalesce(1) if is_small(stored, COMPRESSION_MARGIN**2) else stored


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a single task may process."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def get_fixed_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE does not resize, such as those for streaming state.

    Uses the session's setting. If it is unset in local mode, defaults to one partition per core instead of Spark's 200.
    """
    if is_local(spark) and spark.conf.get(PARTITIONS_SETTING, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(PARTITIONS_SETTING))


def estimate_partitions(rows: DataFrame) -> int | None:
    """Return the partition count needed to bound the rows per task, or None if one partition per core is enough.

    Large inputs trigger a count. Spark sizes tasks by compressed bytes, but scores expand about 100x once they are
    sorted or grouped.
    """
    if is_small(rows, COMPRESSION_MARGIN):
        return None
    spark = rows.sparkSession
    num_partitions = (
        rows.count() // int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
        + 1
    )
    return (
        num_partitions
        if num_partitions > spark.sparkContext.defaultParallelism
        else None
    )


def estimate_partitions_for_count(spark: SparkSession, count: int) -> int | None:
    """Like ``estimate_partitions``, but take a known row count to avoid an extra scan."""
    num_partitions = (
        count // int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))) + 1
    )
    return (
        num_partitions
        if num_partitions > spark.sparkContext.defaultParallelism
        else None
    )


def repartition_by_key(
    rows: DataFrame, num_partitions: int | None, *key: Column | str
) -> DataFrame:
    """Repartition by ``key`` into ``num_partitions``, or let Spark choose the count if it is None."""
    return (
        rows.repartition(num_partitions, *key)
        if num_partitions
        else rows.repartition(*key)
    )


def spread(rows: DataFrame, *key: Column | str) -> DataFrame:
    """Repartition by ``key``, scaling the partition count with the row count. Each group must fit in one task."""
    return repartition_by_key(rows, estimate_partitions(rows), *key)


def find_crowded_groups(rows: DataFrame, group: Sequence[str]) -> Splitter | None:
    """Return a function that splits a DataFrame into non-skewed and skewed groups, or None if there is no skew.

    A group is skewed if its size, estimated from a sample, exceeds ``get_max_group_rows``. Up to ``MAX_NAMED_GROUPS``
    skewed keys are inlined in an ``isin`` filter. Beyond that, they are materialized and joined.
    """
    if is_small(rows, COMPRESSION_MARGIN):
        return None
    max_rows = get_max_group_rows(rows.sparkSession)
    fraction = min(1.0, SAMPLED_ROWS_AT_LIMIT / max_rows)
    group_hash = F.xxhash64(*group)
    sample_counts = (
        rows.select(*group)
        .sample(fraction, seed=0)
        .groupBy(group_hash.alias("_crowded"))
        .count()
    )
    skewed_df = sample_counts.filter(F.col("count") > max_rows * fraction).select(
        "_crowded"
    )
    skewed_hashes = [row[0] for row in skewed_df.take(MAX_NAMED_GROUPS + 1)]
    if not skewed_hashes:
        return None
    if len(skewed_hashes) <= MAX_NAMED_GROUPS:
        return lambda df: (
            df.filter(~group_hash.isin(skewed_hashes)),
            df.filter(group_hash.isin(skewed_hashes)),
        )
    lookup_df = broadcast_if_small(materialize(skewed_df))
    join_condition = group_hash == F.col("_crowded")
    return lambda df: (
        df.join(lookup_df, join_condition, "anti"),
        df.join(lookup_df, join_condition, "semi"),
    )
