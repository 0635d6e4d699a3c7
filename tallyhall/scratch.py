"""Materialize intermediate results in shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhall.session import is_local
from tallyhall.sources import folders

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scoped_paths: ContextVar[list[str] | None] = ContextVar(
    "written_in_scope", default=None
)


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors.

    Only a local session may fall back to a temporary directory, which is deleted at exit.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if scratch_dir:
        return scratch_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SCRATCH_DIR_CONFIG_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyhall-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/tallyhall/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame,
    spark: SparkSession | None = None,
    *,
    folder_per: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, using the ``spark`` session if given.

    This truncates the lineage like ``checkpoint()``, but Parquet allows column pruning downstream and gives the
    optimizer accurate size statistics. ``folder_per`` names a partition column, which enables partition pruning.
    """
    spark = spark or rows.sparkSession
    path = new_scoped_path(spark)
    rows.write.parquet(path, partitionBy=folder_per, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


class LoopCheckpoint:
    """Checkpoint for iterative jobs that retains only the latest iteration on disk."""

    def __init__(self) -> None:
        self._path: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and only then delete the previous checkpoint, since ``rows`` may depend on it."""
        spark = rows.sparkSession
        previous_path = self._path
        self._path = new_scoped_path(spark)
        rows.write.parquet(self._path)
        if previous_path:
            folders.remove(spark, previous_path)
        return spark.read.schema(rows.schema).parquet(self._path)


def new_scoped_path(spark: SparkSession) -> str:
    """Return a unique scratch path, registered for cleanup with the innermost ``scratch_scope``, if any."""
    path = new_scratch_path(spark, "step")
    cleanup_paths = _scoped_paths.get()
    if cleanup_paths is not None:
        cleanup_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scoped paths created inside the block, such as those written by ``materialize``."""
    cleanup_paths: list[str] = []
    token = _scoped_paths.set(cleanup_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in cleanup_paths:
            folders.remove(spark, path)
