"""DataFrame helpers shared by the operators. A documents table has at least ``doc_id`` and ``text`` columns."""

import operator
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhall.llm.arrays import find_run_offsets

# Text is processed in slices of about this size, which bounds worker memory and keeps the arrays in the CPU cache.
SLICE_BYTES = 1 << 19
# Per-row overhead added to the text size, so that a slice of empty texts is also bounded.
ROW_BYTES = 256
SLAB_VALUES = 1 << 12
MAX_BROADCAST_ROWS = 200_000
DOCUMENT = "document struct<doc_id: long, text_hash: long>"


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of about ``size`` bytes of ``text``. Individual texts are never split."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + ROW_BYTES
        )
        offsets = find_run_offsets(np.cumsum(row_sizes) // size)
        for start, end in zip(offsets, offsets[1:]):
            yield batch.slice(start, end - start)


def map_batches(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence],
    schema: str | StructType,
    split_fn: Callable = iter,
) -> DataFrame:
    """Apply ``compute`` to each non-empty Arrow batch. It must return the columns of ``schema`` as arrays or lists."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_fn(batches):
            if batch.num_rows:
                columns = zip(compute(batch), arrow_schema, strict=True)
                arrays = [
                    data if isinstance(data, pa.Array) else pa.array(data, field.type)
                    for data, field in columns
                ]
                yield pa.RecordBatch.from_arrays(arrays, arrow_schema.names)

    return rows.mapInArrow(process_partition, spark_schema)


def map_texts(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence],
    schema: str | StructType,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``map_batches`` to slices of about ``size`` bytes of ``text``."""
    return map_batches(
        rows, compute, schema, lambda batches: split_batches_by_text_size(batches, size)
    )


def with_text_metric(
    docs: DataFrame,
    name: str,
    kind: str,
    metric_fn: Callable[[pa.Array], np.ndarray],
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the column ``name``, of SQL type ``kind``, computed from each text. All other columns pass through."""
    schema = StructType([*docs.schema, *StructType.fromDDL(f"{name} {kind}")])
    return map_texts(
        docs, lambda batch: [*batch.columns, metric_fn(batch["text"])], schema, size
    )


def sum_over_texts(
    texts: DataFrame,
    shape: tuple[int, ...],
    update_fn: Callable[[np.ndarray, pa.Array], None],
    shuffle_dtype: type,
    size: int,
) -> np.ndarray:
    """Aggregate ``text`` into one array per task with ``update_fn``, then sum the arrays in chunks on the executors."""
    num_values = int(np.prod(shape))
    schema = "slab long, sums binary"
    num_slabs = -(-num_values // SLAB_VALUES)

    def serialize_slabs(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if serialized := [
            slab_sums.astype(shuffle_dtype).tobytes() for slab_sums in sums.values()
        ]:
            yield pa.record_batch({"slab": list(sums), "sums": serialized})

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((num_slabs, SLAB_VALUES))
        for batch in split_batches_by_text_size(batches, size):
            update_fn(total.ravel()[:num_values].reshape(shape), batch["text"])
        yield from serialize_slabs(
            {
                slab_id: slab_sums
                for slab_id, slab_sums in enumerate(total)
                if slab_sums.any()
            }
        )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for slab_id, payload in zip(batch["slab"].to_pylist(), batch["sums"]):
                totals.setdefault(slab_id, np.zeros(SLAB_VALUES))[:] += np.frombuffer(
                    payload.as_buffer(), shuffle_dtype
                )
        yield from serialize_slabs(totals)

    result = np.zeros((num_slabs, SLAB_VALUES))
    merged = (
        texts.select("text")
        .mapInArrow(accumulate, schema)
        .repartition("slab")
        .mapInArrow(merge, schema)
    )
    for slab_id, payload in merged.collect():
        result[slab_id] = np.frombuffer(payload, shuffle_dtype)
    return result.ravel()[:num_values].reshape(shape)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other columns are pruned at the scan and cannot cause name collisions."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def document_key() -> Column:
    """Return a key that distinguishes rows with null or duplicate ids. It is never null, so it works in equi-joins."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_columns = {column.lower() for column in rows.columns}
    while name in existing_columns:
        name += "_"
    return name


def prepare_lookup_table(stored: DataFrame) -> DataFrame:
    """Add a join hint to a narrow, materialized table that will be joined to a large, possibly skewed one.

    If its row count is small, it is broadcast and the large table is not shuffled. Otherwise a sort-merge join is used
    and Spark splits the skewed partitions. Spark skips that when joining directly to an aggregate, so materialize
    aggregates first.
    """
    return (
        F.broadcast(stored)
        if stored.count() <= MAX_BROADCAST_ROWS
        else stored.hint("merge")
    )


def broadcast_from_factory(
    spark: SparkSession, build: Callable[[], object]
) -> Broadcast:
    """Broadcast a value that each Python worker builds once. Only ``build``'s code and references are serialized."""
    return spark.sparkContext.broadcast(
        _CallOnUnpickle(
            operator.call, _CallOnUnpickle(pickle.loads, cloudpickle.dumps(build))
        )
    )


class _CallOnUnpickle:
    """A wrapper that unpickles to the result of ``function(argument)``."""

    def __init__(self, function: Callable, argument: object):
        self.call = function, (argument,)

    def __reduce__(self) -> tuple:
        return self.call


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample up to ``max_documents`` training rows (doc_id, label, draw, text), taking the lowest id hashes (``draw``).

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1, null ids and ids with conflicting labels are
    ignored. If several texts share an id, the first in sort order is used.
    """
    texts = select_id_and_text(docs)
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("label").cast("int")
    ).where(F.col("label").isin(0, 1))
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    matched_labels = label_ranges.where("label = highest").join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = (
        matched_labels.select("doc_id", "label", F.xxhash64("doc_id").alias("draw"))
        .orderBy("draw")
        .limit(max_documents)
    )
    sampled_docs = texts.join(F.broadcast(sampled_labels), "doc_id")
    return sampled_docs.groupBy("doc_id", "label", "draw").agg(
        F.min("text").alias("text")
    )
