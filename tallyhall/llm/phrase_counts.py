"""Count all frequent phrases by dynamic itemset counting (Brin, Motwani, Ullman and Tsur, 1997).

The corpus is materialized as a few shards, which are scanned round-robin. Single words are counted from the first step.
A longer phrase becomes active in the step after both its prefix (all but the last word) and its suffix (all but the
first word) have reached the threshold. It stays active for one full cycle, so a single scan counts phrases of all
lengths and every final count covers each shard exactly once.

Candidates are never enumerated, as that would require all pairs of frequent words. Instead, a bounded hash table
records the step from which each phrase may be extended. Hash collisions only activate phrases earlier than necessary,
so the table size does not affect the counts; an overloaded table just prunes fewer candidates.

Phrases are counted by 64-bit hash. Each task pre-aggregates its counts so that common phrases do not become hot keys,
then shuffles them as packed arrays into hash buckets. Only frequent phrases are resolved back to text, at the end.
"""

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhall.llm.arrays import GOLDEN_GAMMA, mix64, find_run_offsets, sum_by_key
from tallyhall.llm.frames import split_batches_by_text_size
from tallyhall.llm.words import TokenizedTexts, tokenize_clauses
from tallyhall.scratch import LoopCheckpoint, materialize

CLAUSE_BREAKS = b".,;:!?\n\x0b\x0c\r"
NEVER = 255
# A cohort is the set of phrases with the same length that became active in the same step.
COHORT = "bucket long, words long, start long"
TALLIES = f"{COHORT}, tally binary"
PROGRESS = f"{TALLIES}, keys array<long>, counts array<long>"
KEYS_AT_ONCE = 1 << 22
BUCKET_TEXT_BYTES = 1 << 23
SPELLING_MEMORY = 1 << 21
UNSPELLED, SPELLED = 0, 1
# Phrase texts are first resolved from samples expected to contain a phrase at the threshold about this many times.
SPELLING_PARTS = (0.5, 4)


@dataclass(frozen=True)
class PhraseCountConfig:
    """Thresholds for frequent phrases. ``shards`` and ``max_slots`` only affect performance, not the result."""

    min_count: int = 100
    max_words: int = 5
    shards: int = 3
    max_slots: int = 1 << 25

    def __post_init__(self) -> None:
        if min(self.min_count, self.max_words, self.shards, self.max_slots) < 1:
            raise ValueError("all settings of the counting must be positive")
        if self.max_words * self.shards >= NEVER:
            raise ValueError(f"max_words times shards must be below {NEVER}")


class Occurrences(NamedTuple):
    """Occurrences of phrases of length ``words``, with the first word index, hash and activation step of each."""

    words: int
    firsts: np.ndarray
    keys: np.ndarray
    starts: np.ndarray


def count_frequent_phrases(
    texts: DataFrame, counting: PhraseCountConfig = PhraseCountConfig()
) -> DataFrame:
    """Return (lang, phrase, count) for every phrase that occurs at least ``min_count`` times in its language.

    ``texts`` has columns (lang, text). Phrases never cross clause boundaries, and A-Z are lower-cased. The count of the
    empty phrase is the language's total word count.
    """
    observation = Observation()
    sharded = texts.select(
        "lang",
        "text",
        F.pmod(F.xxhash64("text"), F.lit(counting.shards)).alias("shard"),
    )
    sharded = sharded.observe(
        observation, F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")
    )
    corpus = materialize(sharded, folder_per="shard", compression="zstd").withColumn(
        "seed", F.xxhash64("lang")
    )
    total_bytes = observation.get["bytes"]
    sc = texts.sparkSession.sparkContext
    num_slots = (
        1
        << min(
            8 * total_bytes // counting.min_count + 1, counting.max_slots
        ).bit_length()
        - 1
    )
    buckets = max(total_bytes // BUCKET_TEXT_BYTES, sc.defaultParallelism)

    cohort_counts = _count_in_cycles(corpus, counting, num_slots, buckets)
    totals = cohort_counts.select(F.inline(F.arrays_zip("keys", "counts"))).toDF(
        "key", "count"
    )
    return materialize(
        _resolve_phrase_texts(corpus, totals.select("key"), counting, num_slots)
        .join(totals, "key")
        .drop("key")
    )


def _count_in_cycles(
    corpus: DataFrame, counting: PhraseCountConfig, num_slots: int, buckets: int
) -> DataFrame:
    """Scan shards round-robin until every cohort has been counted in every shard, and return the ``PROGRESS`` rows."""
    extendable_since = np.full(num_slots, NEVER, np.uint8)
    checkpoint = LoopCheckpoint()
    progress = corpus.sparkSession.createDataFrame([], PROGRESS).limit(0)
    step = latest_start = 0
    while step < latest_start + counting.shards:
        schedule = corpus.sparkSession.sparkContext.broadcast(
            zlib.compress(extendable_since, 1)
        )
        partial_counts = _scan(
            corpus.filter(F.col("shard") == step % counting.shards),
            schedule,
            step,
            counting,
            buckets,
        )
        active = progress.filter("tally IS NOT NULL").select(partial_counts.columns)
        progress = checkpoint.advance(
            _merge_counts(partial_counts.union(active), step, counting).union(
                progress.filter("tally IS NULL")
            )
        )
        schedule.destroy()
        step += 1
        just_counted = (F.col("start") >= step - counting.shards) & (
            F.col("words") < counting.max_words
        )
        frequent_slots = _collect_slots(
            progress.filter(just_counted).select(F.explode("keys").alias("key")),
            num_slots,
        )
        if len(
            frequent_slots := frequent_slots[extendable_since[frequent_slots] == NEVER]
        ):
            extendable_since[frequent_slots] = latest_start = step
    return progress


def _collect_slots(keys: DataFrame, num_slots: int) -> np.ndarray:
    """Collect the distinct hash table slots of the ``key`` column. At most ``num_slots`` values reach the driver."""
    return (
        keys.select(F.col("key").bitwiseAND(num_slots - 1).cast("int"))
        .distinct()
        .toArrow()[0]
        .to_numpy()
    )


def _find_occurrences(
    batch: pa.RecordBatch, extendable_since: np.ndarray, max_words: int
) -> tuple[TokenizedTexts, list[Occurrences]]:
    """Return the tokenized batch and its occurrences of currently or previously active phrases, grouped by length."""
    words, joins_next = tokenize_clauses(batch["text"], CLAUSE_BREAKS)
    word_keys = mix64(
        words.hashes() ^ np.repeat(_language_seeds(batch), np.diff(words.bounds))
    )
    occurrences = [
        Occurrences(
            1, np.arange(len(word_keys)), word_keys, np.zeros(len(word_keys), np.uint8)
        )
    ]
    for length in range(1, max_words):
        _, positions, keys, starts = occurrences[-1]
        ready_step = np.maximum(
            extendable_since.take(keys.view(np.int64) & (len(extendable_since) - 1)),
            starts,
        )
        pair_ready_step = np.maximum(ready_step[:-1], ready_step[1:])
        is_adjacent = joins_next[:-1] if length == 1 else np.diff(positions) == 1
        extendable = np.flatnonzero(is_adjacent & (pair_ready_step != NEVER))
        positions = positions.take(extendable)
        keys = mix64(
            keys.take(extendable) * GOLDEN_GAMMA + word_keys.take(positions + length)
        )
        occurrences.append(
            Occurrences(length + 1, positions, keys, pair_ready_step.take(extendable))
        )
    return words, occurrences


def _language_seeds(batch: pa.RecordBatch) -> np.ndarray:
    """Return the hash of each text's language, which is also the key of that language's empty phrase."""
    return batch["seed"].to_numpy().view(np.uint64)


def _scan(
    shard: DataFrame,
    schedule: Broadcast,
    step: int,
    counting: PhraseCountConfig,
    buckets: int,
) -> DataFrame:
    """Return partial counts (``TALLIES`` schema) for the phrases that are active in this step."""
    active_starts = range(max(0, step - counting.shards + 1), step + 1)

    def pre_aggregate(
        slices: Iterator[pa.RecordBatch], extendable_since: np.ndarray
    ) -> dict[tuple[int, int], tuple]:
        """Consume slices until the buffer limit is reached, and return their keys and counts by cohort."""
        keys_by_cohort = defaultdict(list)
        word_counts = []
        num_buffered = 0
        for batch in slices:
            words, occurrences = _find_occurrences(
                batch, extendable_since, counting.max_words
            )
            word_counts.append((_language_seeds(batch), np.diff(words.bounds)))
            for length, _, keys, starts in occurrences:
                for start in active_starts:
                    keys_by_cohort[length, start].append(
                        active_keys := keys[starts == start]
                    )
                    num_buffered += len(active_keys)
            if (num_buffered := num_buffered + batch.num_rows) >= KEYS_AT_ONCE:
                break
        cohort_counts = {
            cohort: np.unique(np.concatenate(parts), return_counts=True)
            for cohort, parts in keys_by_cohort.items()
        }
        return (
            cohort_counts | {(0, 0): sum_by_key(word_counts)}
            if cohort_counts and 0 in active_starts
            else cohort_counts
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = split_batches_by_text_size(batches)
        extendable_since = np.frombuffer(zlib.decompress(schedule.value), np.uint8)
        while cohort_counts := pre_aggregate(slices, extendable_since):
            for (length, start), (keys, counts) in cohort_counts.items():
                bucket_ids = (keys >> np.uint64(32)).view(np.int64) * buckets >> 32
                offsets = find_run_offsets(bucket_ids)
                if packed := [
                    _pack_counts(keys[low:high], counts[low:high])
                    for low, high in pairwise(offsets)
                ]:
                    cohort_columns = {
                        "words": [length] * len(packed),
                        "start": [start] * len(packed),
                    }
                    yield pa.record_batch(
                        {
                            "bucket": bucket_ids[offsets[:-1]],
                            **cohort_columns,
                            "tally": packed,
                        }
                    )

    return shard.select("seed", "text").mapInArrow(count_partition, TALLIES)


def _merge_counts(
    partial_counts: DataFrame, step: int, counting: PhraseCountConfig
) -> DataFrame:
    """Merge partial counts into one ``PROGRESS`` row per bucket and cohort.

    Each row holds the frequent keys with their counts, plus the counts of all keys until the cohort's cycle ends.
    """

    def merge_cohort(cohort: tuple[pa.Scalar, ...], parts: pa.Table) -> pa.Table:
        bucket, length, start = (value.as_py() for value in cohort)
        keys, counts = sum_by_key(_unpack_counts(parts["tally"]))
        packed = pa.array(
            [
                (
                    _pack_counts(keys, counts)
                    if step + 1 < start + counting.shards
                    else None
                )
            ],
            pa.binary(),
        )
        is_frequent = counts >= counting.min_count
        frequent_columns = {
            "keys": [keys[is_frequent].view(np.int64)],
            "counts": [counts[is_frequent].view(np.int64)],
        }
        return pa.table(
            {
                "bucket": [bucket],
                "words": [length],
                "start": [start],
                "tally": packed,
                **frequent_columns,
            }
        )

    return partial_counts.groupBy("bucket", "words", "start").applyInArrow(
        merge_cohort, PROGRESS
    )


def _pack_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize sorted keys and counts, grouping bytes by significance (byte shuffle) to improve compression."""
    return np.column_stack((keys, counts.view(np.uint64))).view(np.uint8).T.tobytes()


def _unpack_counts(packed_counts: Iterable[pa.BinaryScalar]) -> Iterator[np.ndarray]:
    for packed in packed_counts:
        yield np.frombuffer(packed.as_buffer(), np.uint8).reshape(16, -1).T.copy().view(
            np.uint64
        ).T


def _resolve_phrase_texts(
    corpus: DataFrame, keys: DataFrame, counting: PhraseCountConfig, num_slots: int
) -> DataFrame:
    """Return (key, lang, phrase) for each of ``keys``.

    Common phrases appear in every task, so a full scan would shuffle them all from each one. Most phrases are therefore
    resolved from small samples first, and the full corpus is scanned only for the remaining keys.
    """
    first_shard = corpus.filter("shard = 0")
    base_fraction = counting.shards / counting.min_count
    samples = [
        first_shard.sample(min(1.0, expected_hits * base_fraction), seed)
        for seed, expected_hits in enumerate(SPELLING_PARTS)
    ]
    slot_states = np.full(num_slots, NEVER, np.uint8)
    resolved = []
    for subset in (*samples, corpus):
        slot_states[slot_states == UNSPELLED] = SPELLED
        slot_states[_collect_slots(keys, num_slots)] = UNSPELLED
        phrases = _scan_phrase_texts(
            subset,
            corpus.sparkSession.sparkContext.broadcast(zlib.compress(slot_states, 1)),
            counting.max_words,
        )
        joined = materialize(keys.join(phrases.distinct(), "key", "left"))
        resolved.append(joined.filter("phrase IS NOT NULL"))
        keys = joined.filter("phrase IS NULL").select("key")
    return reduce(DataFrame.union, resolved)


def _scan_phrase_texts(
    corpus: DataFrame, compressed_slot_states: Broadcast, max_words: int
) -> DataFrame:
    """Return (key, lang, phrase) for all phrases in ``UNSPELLED`` slots, with best-effort deduplication per task."""

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slot_states = np.frombuffer(
            zlib.decompress(compressed_slot_states.value), np.uint8
        )
        # Initialize each cache entry with a key that maps to a different entry, so there are no false hits.
        emitted_cache = ~np.arange(min(SPELLING_MEMORY, 2 * len(slot_states)))

        def register_new_keys(keys: np.ndarray) -> np.ndarray:
            unresolved = np.flatnonzero(
                slot_states.take(keys & (len(slot_states) - 1)) == UNSPELLED
            )
            cache_misses = unresolved[
                emitted_cache.take(keys[unresolved] & (len(emitted_cache) - 1))
                != keys[unresolved]
            ]
            distinct_keys, first_indices = np.unique(
                keys[cache_misses], return_index=True
            )
            emitted_cache[distinct_keys & (len(emitted_cache) - 1)] = distinct_keys
            return cache_misses[first_indices]

        for batch in split_batches_by_text_size(batches):
            words, occurrences = _find_occurrences(batch, slot_states, max_words)
            new_indices = register_new_keys(keys := batch["seed"].to_numpy())
            parts = [
                (
                    keys[new_indices],
                    batch["lang"].take(new_indices),
                    pa.array([""] * len(new_indices), pa.string()),
                )
            ]
            for length, positions, keys, _ in occurrences:
                new_indices = register_new_keys(keys := keys.view(np.int64))
                row_indices = (
                    np.searchsorted(words.bounds, positions[new_indices], "right") - 1
                )
                parts.append(
                    (
                        keys[new_indices],
                        batch["lang"].take(row_indices),
                        words.spelled(positions[new_indices], length),
                    )
                )
            yield pa.concat_batches(
                [
                    pa.record_batch(list(part), ["key", "lang", "phrase"])
                    for part in parts
                ]
            )

    return corpus.select("seed", "lang", "text").mapInArrow(
        resolve_partition, "key long, lang string, phrase string"
    )
