"""Generate the puzzle calendar for a league that does not have one yet."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_calendar(
    spark: SparkSession, first_puzzle: int, first_day: date, last_day: date
) -> DataFrame:
    """Return one ``puzzle, released_on`` row per day from ``first_day`` to ``last_day``, inclusive."""
    if last_day < first_day:
        raise ValueError("the last day lies before the first")
    offset = F.col("id")
    return spark.range((last_day - first_day).days + 1, numPartitions=1).select(
        (offset + first_puzzle).alias("puzzle"),
        F.date_add(F.lit(first_day), offset.cast("int")).alias("released_on"),
    )
