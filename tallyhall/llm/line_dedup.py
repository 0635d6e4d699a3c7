"""Line-level deduplication: find lines shared by many documents and build a per-document bitmap of the lines to keep.

Only hashes are sorted. They are range-partitioned on (hash, document, position) to avoid skew: a line that occurs in a
third of the corpus is spread over a third of the tasks. Each task streams through its range, and the first document for
each hash keeps the line. Texts are not shuffled unless the bitmaps are too large to broadcast, and then only once.

Edge cases: a null or empty text is one empty line. Rows that share an id count as one document and are all returned;
null ids count as one document, which has the lowest priority for keeping a line. Very long texts are processed whole.
Other columns pass through regardless of their names. An empty table gives an empty result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.arrays import (
    run_start_mask,
    offsets_to_segment_ids,
    find_run_offsets,
)
from tallyhall.llm.frames import (
    document_key,
    select_id_and_text,
    map_batches,
    map_texts,
    unique_column_name,
)
from tallyhall.llm.words import WHITESPACE_BYTES, to_utf8_bytes
from tallyhall.scratch import materialize

OCCURRENCES = "high long, low long, doc_id long, text_hash long, position int"
LINE_HASH = ["high", "low"]
MAX_BROADCAST_BYTES = 32 << 20
# Estimated size in a broadcast table: the fixed overhead per bitmap, and the additional size per run.
BITMAP_BYTES, RUN_BYTES = 128, 32


@dataclass(frozen=True)
class LineDedupConfig:
    """Criteria for duplicate lines. Lines are compared after trimming ASCII whitespace and lowercasing A-Z.

    A line of at least ``min_chars`` code points that occurs in at least ``min_documents`` documents is removed from all
    but the document with the largest id, or the smallest id if ``keep_in_newest`` is false.
    """

    min_chars: int = 40
    min_documents: int = 5
    keep_in_newest: bool = True

    def __post_init__(self) -> None:
        if self.min_documents < 1:
            raise ValueError("min_documents must be at least 1")


def build_keep_bitmaps(
    docs: DataFrame, rules: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return one (document, keep_runs) row for each document that has lines to drop.

    ``document`` is its ``document_key``. ``keep_runs`` is its run-length encoded bitmap: the (start, end) line numbers
    of each run of ones, 0-based and end-exclusive. The last run has a null end and extends to the end of the text.
    """
    keyed_docs = select_id_and_text(docs).withColumn(
        "text_hash", document_key()["text_hash"]
    )
    # Materialize first, because range partitioning reads its input twice.
    occurrences = materialize(
        map_texts(
            keyed_docs, lambda batch: _hash_lines(batch, rules.min_chars), OCCURRENCES
        )
    )
    doc_order = (
        F.desc_nulls_last("doc_id")
        if rules.keep_in_newest
        else F.asc_nulls_last("doc_id")
    )
    sort_keys = [*LINE_HASH, doc_order, "text_hash", "position"]
    sorted_occurrences = occurrences.repartitionByRange(
        *sort_keys
    ).sortWithinPartitions(*sort_keys)
    candidates = map_batches(
        sorted_occurrences,
        lambda batch: _find_batch_duplicates(batch, rules.min_documents),
        f"{OCCURRENCES}, open boolean",
    )
    candidates = materialize(candidates)
    duplicates = candidates.filter("NOT open").unionByName(
        _resolve_boundary_duplicates(candidates.filter("open"), rules)
    )
    document = F.struct("doc_id", "text_hash").alias("document")
    dropped_positions = duplicates.groupBy(document).agg(
        F.sort_array(F.collect_set("position")).alias("zeros")
    )
    return materialize(
        dropped_positions.select(
            "document", _build_keep_runs(F.col("zeros")).alias("keep_runs")
        )
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, counts: str = "lines"
) -> DataFrame:
    """Return every row of ``docs`` with the dropped lines removed from ``text``.

    The column named by ``counts`` is added or replaced with a struct of n_lines (before dropping) and n_dropped.
    """
    key_col = unique_column_name(docs, "document")
    runs_col = unique_column_name(docs, "keep_runs")
    joined = docs.withColumn(key_col, document_key()).join(
        _prepare_bitmaps_for_join(bitmaps).toDF(key_col, runs_col), key_col, "left"
    )

    def filter_lines(lines: Column) -> Column:
        def slice_run(run: Column) -> Column:
            return F.slice(
                lines,
                run["start"] + 1,
                F.coalesce(run["end"], F.size(lines)) - run["start"],
            )

        kept_lines = F.coalesce(F.flatten(F.transform(runs_col, slice_run)), lines)
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"), kept_lines.alias("kept")
        )

    # Wrap the lines in a one-element array so that each text is split only once, however many runs it has.
    result_col = unique_column_name(docs, "edit")
    wrapped_lines = F.array(F.split(F.coalesce("text", F.lit("")), "\n"))
    filtered = joined.withColumn(
        result_col, F.explode(F.transform(wrapped_lines, filter_lines))
    )
    n_lines = F.col(result_col)["n_lines"]
    kept_lines = F.col(result_col)["kept"]
    text = F.when(F.col(runs_col).isNull(), F.col("text")).otherwise(
        F.concat_ws("\n", kept_lines)
    )
    line_counts = F.struct(
        n_lines.alias("n_lines"), (n_lines - F.size(kept_lines)).alias("n_dropped")
    )
    return filtered.withColumns({"text": text, counts: line_counts}).drop(
        key_col, runs_col, result_col
    )


def _prepare_bitmaps_for_join(bitmaps: DataFrame) -> DataFrame:
    """Choose a join hint by estimated size. A bitmap can have any number of runs, so a row count would not bound it."""
    estimated_bytes = (
        bitmaps.agg(
            F.sum(BITMAP_BYTES + RUN_BYTES * F.size("keep_runs").cast("long"))
        ).first()[0]
        or 0
    )
    return bitmaps.hint(
        "broadcast" if estimated_bytes <= MAX_BROADCAST_BYTES else "shuffle_hash"
    )


def _hash_lines(batch: pa.RecordBatch, min_chars: int) -> list:
    """Return the 128-bit hash, document key and position of each line with at least ``min_chars`` code points."""
    lines = pc.split_pattern(pc.ascii_lower(batch["text"].fill_null("")), "\n")
    normalized_lines = pc.ascii_trim(lines.flatten(), WHITESPACE_BYTES.decode())
    line_indices = np.flatnonzero(
        pc.utf8_length(normalized_lines).to_numpy() >= min_chars
    )
    digests = b"".join(
        map(xxhash.xxh3_128_digest, to_utf8_bytes(normalized_lines.take(line_indices)))
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    offsets = lines.offsets.to_numpy()
    row_indices = offsets_to_segment_ids(offsets)[line_indices]
    return [
        high,
        low,
        batch["doc_id"].take(row_indices),
        batch["text_hash"].take(row_indices),
        line_indices - offsets[row_indices],
    ]


def _find_batch_duplicates(batch: pa.RecordBatch, min_documents: int) -> list:
    """Return the confirmed duplicates and the unresolved (``open``) rows in a batch of sorted occurrences.

    The first and last hash of a batch may continue in another batch or task. Their first ``min_documents`` documents
    are left unresolved; later ones are duplicates regardless of what other batches contain.
    """
    hashes = [batch[name].to_numpy() for name in LINE_HASH]
    doc_keys = [
        batch["doc_id"].fill_null(0).to_numpy(),
        batch["doc_id"].is_null().to_numpy(zero_copy_only=False),
    ]
    run_offsets = find_run_offsets(*hashes)
    run_ids = offsets_to_segment_ids(run_offsets)
    cumulative_docs = np.cumsum(run_start_mask(*hashes, *doc_keys))
    doc_ranks = cumulative_docs - cumulative_docs[run_offsets[:-1]][run_ids]
    is_frequent = (doc_ranks[run_offsets[1:] - 1] + 1 >= min_documents)[run_ids]
    is_unresolved = ((run_ids == 0) | (run_ids == run_ids[-1])) & (
        doc_ranks < min_documents
    )
    output_mask = is_unresolved | (is_frequent & (doc_ranks > 0))
    return [*batch.filter(output_mask).columns, is_unresolved[output_mask]]


def _resolve_boundary_duplicates(
    unresolved: DataFrame, rules: LineDedupConfig
) -> DataFrame:
    """Return the duplicates among the unresolved occurrences by aggregating them across batch boundaries."""
    retained_doc_id = (F.max if rules.keep_in_newest else F.min)("doc_id").alias(
        "keeper"
    )
    docs_by_hash = (
        unresolved.select(*LINE_HASH, "doc_id").distinct().groupBy(*LINE_HASH)
    )
    frequent_lines = docs_by_hash.agg(
        retained_doc_id, F.count("*").alias("documents")
    ).filter(F.col("documents") >= rules.min_documents)
    return (
        unresolved.join(frequent_lines, LINE_HASH)
        .filter("NOT doc_id <=> keeper")
        .select(unresolved.columns)
    )


def _build_keep_runs(dropped_positions: Column) -> Column:
    starts = F.array_prepend(
        F.transform(dropped_positions, lambda position: position + 1), 0
    )
    runs = F.zip_with(
        starts,
        dropped_positions,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(runs, lambda run: ~run["start"].eqNullSafe(run["end"]))
