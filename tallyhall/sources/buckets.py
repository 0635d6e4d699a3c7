"""Table snapshots bucketed by player, so they can be joined without shuffling the snapshot.

The files remain plain Parquet for other readers. Spark tracks bucketing only in its catalog, so the directory is
registered as an external table for the duration of a write or join. Dropping that table does not delete the files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhall.schemas import PLAYER, TableSpec
from tallyhall.session import default_settings
from tallyhall.sources import folders, layout

# Allow bucketed joins when the bucket columns (player) are only a subset of the join keys (player and day).
BUCKET_JOIN_CONFIG = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class BucketWriter:
    """Drop-in replacement for a table's default writer that writes one file per bucket and period partition."""

    rows: DataFrame
    spec: TableSpec
    buckets: int

    def parquet(self, path: str) -> None:
        """Write the rows as bucketed Parquet to a new directory."""
        writer = layout.create_partitioned_writer(
            self.rows.repartition(self.buckets, *PLAYER), self.spec
        ).bucketBy(self.buckets, *PLAYER)
        with _temporary_catalog_table(spark := self.rows.sparkSession) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=folders.qualify_path(spark, path)
            )


@contextmanager
def read_buckets(
    spark: SparkSession, path: str, spec: TableSpec, buckets: int
) -> Iterator[DataFrame]:
    """Yield a ``BucketWriter``'s output, including the ``period`` column. Joins must execute inside the block."""
    with _temporary_catalog_table(spark) as table_name, default_settings(
        spark, BUCKET_JOIN_CONFIG
    ):
        spark.sql(
            f"""CREATE TABLE {table_name} ({spec.schema}, {layout.PERIOD} INT) USING parquet PARTITIONED BY ({layout.PERIOD})
                CLUSTERED BY ({", ".join(PLAYER)}) INTO {buckets} BUCKETS LOCATION {{path}}""",
            path=folders.qualify_path(spark, path),
        )
        spark.catalog.recoverPartitions(table_name)
        yield spark.table(table_name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"tallyhall_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
