"""Detect verbatim or paraphrased benchmark items in documents using latent semantic retrieval.

1. Embed every passage of every document in the latent space of the corpus.
2. Embed every sliding window of every item and cluster the windows into inverted lists. Compare each passage with its
   nearest list by cosine similarity. A verbatim run of ``2 * passage_words - 1`` words always contains a passage that
   equals a window, so such runs are never missed.
3. Keep a candidate only if the words around the passage overlap with the words around the window.
4. Align the item with that part of the document. The item has leaked if there is a long verbatim run, if the longest
   common subsequence covers most of the item, or if it covers half of the item and the answer is also present.

Boilerplate shared by many items, such as a prompt, is not indexed and has no weight in an alignment. An item with too
few non-boilerplate words to be recognized when paraphrased only matches if the whole item appears verbatim.

Matching ignores case and punctuation. Documents are never shuffled: executors index the benchmark in bounded-size
blocks, which are broadcast. Each pass over the corpus embeds every passage once and looks it up in multiple blocks.

Scripts written without spaces are compared by character. In word-count thresholds, each character counts as the
fraction of a word typical for its script, so that a common phrase of a dozen characters is not flagged as a leak.

Edge cases: texts and items that are null or have no words match nothing. Long ones are never truncated. Duplicate rows
produce each match once, and duplicates of an item do not turn its text into boilerplate. Null IDs are reported as is.
Other columns are ignored, and are preserved when filtering. If either table is empty, there are no matches.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    normalize_rows,
)
from tallyhall.llm.frames import (
    DOCUMENT,
    document_key,
    select_id_and_text,
    prepare_lookup_table,
    map_texts,
    unique_column_name,
)
from tallyhall.llm.latent import (
    SLICE_BYTES,
    LatentSpace,
    split_into_passages,
    fit_latent_space,
    term_ids,
)
from tallyhall.llm.words import WHOLE_WORD, tokenize_multilingual
from tallyhall.scratch import materialize

MATCHES = f"{DOCUMENT}, item_id long, common_share double, longest_run long, answer_found boolean, is_short boolean"
# An item without an answer is treated as a cloze task whose answer is its last few words.
CLOZE_WORDS = 3
# Maximum distance, in words, from the end of the question to its answer.
ANSWER_REACH = 32
MIN_CONTEXT_OVERLAP = 0.4
MIN_CONTENT_SHARE = 0.5
CLUSTERING_ROUNDS = 4
ROWS_AT_ONCE = 1 << 15
CACHED_ROWS = 1 << 11
# A passage may be frequent in both the documents and the items, so candidate pairs are streamed to bound memory use.
PAIRS_AT_ONCE = 1 << 18
# Scale factor for quantizing window vectors to int8. Quantization changes a cosine similarity by about 0.002.
BYTE_STEPS = 127


@dataclass(frozen=True)
class DecontaminationConfig:
    """Settings for candidate retrieval and thresholds for what counts as a leak.

    An item is short if it has fewer than ``min_item_words`` non-boilerplate words. A word is boilerplate if it is part
    of an n-gram of ``passage_words`` words that occurs in at least ``shared_by`` distinct items.

    The benchmark is indexed in blocks of ``block_bytes``, each using about ten times that in memory. A task holds
    ``blocks_per_pass`` blocks, which determines the number of passes over the corpus but never affects the result.
    """

    passage_words: int = 7
    rank: int = 32
    min_cosine: float = 0.7
    lists_per_window: int = 3
    min_item_words: int = 5
    shared_by: int = 5
    verbatim_words: int = 13
    min_share: float = 0.7
    min_share_with_answer: float = 0.5
    block_bytes: int = 1 << 20
    blocks_per_pass: int = 16


class EmbeddedTexts(NamedTuple):
    """Word hashes and text offsets for a batch of texts, plus the start position and embedding of each passage."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    vectors: np.ndarray


class Alignment(NamedTuple):
    """Overlap between an item and a span of text: common subsequence share, longest verbatim run and answer presence."""

    common_share: float
    longest_run: int
    answer_found: bool
    is_short: bool = False


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return one row per matching (document, item) pair, with doc_id, item_id and the fields of ``Alignment``.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. Matches flagged ``is_short`` may be coincidental.
    """
    return _find_matches(docs, benchmark, rules).select(
        "document.doc_id", "item_id", *Alignment._fields
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: DecontaminationConfig = DecontaminationConfig(),
    *,
    spare_short: bool = False,
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a benchmark item. With ``spare_short``, short items are ignored."""
    join_key = unique_column_name(docs, "document")
    matches = _find_matches(docs, benchmark, rules)
    contaminated = materialize(
        matches.filter(~(F.col("is_short") & spare_short)).select("document").distinct()
    ).toDF(join_key)
    return (
        docs.withColumn(join_key, document_key())
        .join(prepare_lookup_table(contaminated), join_key, "left_anti")
        .drop(join_key)
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rules: DecontaminationConfig
) -> DataFrame:
    texts = select_id_and_text(docs).select(document_key().alias("document"), "text")
    answer = (
        (F.col("answer") if "answer" in benchmark.columns else F.lit(None))
        .cast("string")
        .alias("answer")
    )
    items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string"), answer
    )
    space = fit_latent_space(texts, rules.passage_words, rules.rank)
    total_bytes = (
        items.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "text", "answer")) + 1)
        ).first()[0]
        or 1
    )
    num_blocks = -(-total_bytes // rules.block_bytes)
    items = items.select(
        F.pmod(F.xxhash64(*items.columns), F.lit(num_blocks)).alias("block"), "*"
    )
    items = _with_shared_ngrams(items.distinct(), rules)

    def search_blocks(first_block: int) -> DataFrame:
        indexes = _build_indexes(
            items,
            range(first_block, min(first_block + rules.blocks_per_pass, num_blocks)),
            space,
            rules,
        )
        return materialize(
            map_texts(
                texts,
                lambda batch: _match_batch(batch, space, indexes),
                MATCHES,
                SLICE_BYTES,
            )
        )

    return reduce(
        DataFrame.union, map(search_blocks, range(0, num_blocks, rules.blocks_per_pass))
    ).distinct()


def _build_indexes(
    items: DataFrame, block_ids: range, space: LatentSpace, rules: DecontaminationConfig
) -> list["BenchmarkIndex"]:
    """Embed and cluster the given blocks on the executors. The driver only collects and forwards the built indexes."""

    def build_index(block: pa.Table) -> pa.Table:
        # Sort so that clustering does not depend on the row order produced by the shuffle.
        sorted_block = block.sort_by(
            [(name, "ascending") for name in ("item_id", "text", "answer")]
        )
        return pa.table({"packed": [BenchmarkIndex(sorted_block, space, rules).pack()]})

    block_items = items.filter(
        F.col("block").between(block_ids[0], block_ids[-1])
    ).repartition(len(block_ids), "block")
    packed_indexes = block_items.groupBy("block").applyInArrow(
        build_index, "packed binary"
    )
    return [
        BenchmarkIndex.unpack(packed, rules) for (packed,) in packed_indexes.collect()
    ]


def _with_shared_ngrams(items: DataFrame, rules: DecontaminationConfig) -> DataFrame:
    """Add a ``shared`` column with the start positions of each item's boilerplate n-grams, or null if it has none."""

    def hash_ngrams(batch: pa.RecordBatch) -> list:
        words = tokenize_multilingual(batch["text"])
        counts = np.maximum(np.diff(words.bounds) - rules.passage_words + 1, 0)
        hashes = words.hashes()
        starts = concat_ranges(words.bounds[:-1], counts)
        item_indices = offsets_to_segment_ids(lengths_to_offsets(counts))
        ngram_hashes = hashes[starts]
        for offset in range(1, rules.passage_words):
            ngram_hashes = mix64(ngram_hashes * GOLDEN_GAMMA + hashes[starts + offset])
        return [
            batch["wording"].take(item_indices),
            starts - words.bounds[item_indices],
            ngram_hashes.view(np.int64),
        ]

    items = items.withColumn("wording", F.xxhash64("text"))
    ngrams = map_texts(
        items.select("wording", "text"),
        hash_ngrams,
        "wording long, start long, run long",
    )
    item_counts = ngrams.groupBy("run").agg(
        F.count_distinct("wording").alias("holders")
    )
    shared_ngrams = ngrams.join(
        item_counts.filter(F.col("holders") >= rules.shared_by), "run", "semi"
    )
    shared_starts = shared_ngrams.groupBy("wording").agg(
        F.collect_set("start").alias("shared")
    )
    return materialize(items.join(shared_starts, "wording", "left"))


def _match_batch(
    batch: pa.RecordBatch, space: LatentSpace, indexes: list["BenchmarkIndex"]
) -> list:
    """Match a batch of (document, text) against the indexes and return the columns of the ``MATCHES`` schema."""
    texts = embed_texts(batch["text"], space)
    matches = [match for index in indexes for match in index.leaks(texts)]
    documents = batch["document"].take(
        np.array([text_index for text_index, _, _ in matches], np.int64)
    )
    alignment_columns = [
        [alignment[i] for _, _, alignment in matches]
        for i in range(len(Alignment._fields))
    ]
    return [documents, [item_id for _, item_id, _ in matches], *alignment_columns]


def embed_texts(texts: pa.Array, space: LatentSpace) -> EmbeddedTexts:
    """Split texts into passages and embed them in the latent space."""
    words = tokenize_multilingual(texts)
    hashes = words.hashes()
    passages, starts = split_into_passages(
        term_ids(hashes), words.bounds, space.passage_words
    )
    return EmbeddedTexts(hashes, words.bounds, starts, space.embed(passages))


class BenchmarkIndex:
    """An inverted file (IVF) index over the window embeddings of one block of items (item_id, text, answer, shared)."""

    def __init__(
        self, items: pa.Table, space: LatentSpace, rules: DecontaminationConfig
    ):
        self.rules = rules
        self.ids = items["item_id"].to_pylist()
        words, answers = (
            tokenize_multilingual(items[name].combine_chunks())
            for name in ("text", "answer")
        )
        self.hashes = words.hashes()
        self.bounds = words.bounds
        self.answer_hashes = answers.hashes()
        self.answer_bounds = answers.bounds
        terms = term_ids(self.hashes)
        lengths = np.diff(self.bounds)
        window_size = rules.passage_words
        shared = items["shared"].combine_chunks()
        self.own = np.ones(len(terms), bool)
        shared_starts = (
            self.bounds[shared.value_parent_indices().to_numpy()]
            + shared.flatten().to_numpy()
        )
        self.own[shared_starts + np.arange(window_size)[:, None]] = False
        self.weights, self.twelfths = (
            space.idf[terms] * self.own,
            words.twelfths() * self.own,
        )

        size_cumsum = lengths_to_offsets(self.twelfths)
        content_cumsum = lengths_to_offsets(self.own)
        cloze_starts = (
            np.searchsorted(
                size_cumsum,
                size_cumsum[self.bounds[1:]] - CLOZE_WORDS * WHOLE_WORD,
                "right",
            )
            - 1
        )
        self.cloze_spans = np.column_stack(
            (cloze_starts, np.searchsorted(size_cumsum, size_cumsum[self.bounds[1:]]))
        )
        item_sizes = np.diff(size_cumsum[self.bounds])
        content_lengths = np.diff(content_cumsum[self.bounds])
        self.answer_reaches = (
            ANSWER_REACH * WHOLE_WORD * content_lengths // np.maximum(item_sizes, 1)
        )

        self.is_short = item_sizes < rules.min_item_words * WHOLE_WORD
        starts = concat_ranges(
            self.bounds[:-1], np.maximum(lengths - window_size + 1, 0) * ~self.is_short
        )
        starts = starts[
            content_cumsum[starts + window_size] - content_cumsum[starts] == window_size
        ]
        vectors = space.embed(terms[starts + np.arange(window_size)[:, None]])
        self.centres = _cluster(
            vectors, int(np.sqrt(len(vectors) * rules.lists_per_window))
        )
        assignments = _nearest_centroids(vectors, self.centres, rules.lists_per_window)
        self.listed = (
            np.argsort(assignments.ravel(), kind="stable")
            // max(1, assignments.shape[1])
        ).astype(np.int32)
        self.list_bounds = np.searchsorted(
            np.sort(assignments.ravel()), np.arange(len(self.centres) + 1)
        )
        self.window_starts = starts.astype(np.int32)
        self.window_vectors = np.rint(vectors * BYTE_STEPS).astype(np.int8)

        # Items not guaranteed to contain a full boilerplate-free passage are also indexed by their rarest word.
        fallback_items = np.flatnonzero(
            (lengths > 0)
            & (
                self.is_short
                | (lengths < 2 * window_size - 1)
                | (content_lengths < lengths)
            )
        )
        rarity = space.idf[terms] + self.own * space.idf.max()
        spans = zip(self.bounds[fallback_items], self.bounds[fallback_items + 1])
        rarest_positions = [start + rarity[start:end].argmax() for start, end in spans]
        self.anchors = np.array(
            sorted(rarest_positions, key=self.hashes.__getitem__), np.int64
        )

    def pack(self) -> bytes:
        """Serialize the index. ``rules`` is excluded because its class may not be importable on a worker."""
        return pickle.dumps(vars(self) | {"rules": None})

    @classmethod
    def unpack(cls, packed: bytes, rules: DecontaminationConfig) -> "BenchmarkIndex":
        """Deserialize the output of ``pack``. ``rules`` must be the config that the index was built with."""
        index = cls.__new__(cls)
        vars(index).update(pickle.loads(packed), rules=rules)
        return index

    def leaks(self, texts: EmbeddedTexts) -> list[tuple[int, int | None, Alignment]]:
        """Return (text index, item_id, best alignment) for each matching pair of text and item."""
        best_alignments = {}
        for text_index, item_index, start in _deduplicate_best_effort(
            self._places(texts)
        ):
            if (
                (best := best_alignments.get((text_index, item_index)))
                and best.common_share == 1
                and best.answer_found
            ):
                continue
            text_hashes = texts.hashes[
                texts.bounds[text_index] : texts.bounds[text_index + 1]
            ]
            if alignment := self._leak(
                item_index, text_hashes, start - texts.bounds[text_index]
            ):
                best_alignments[text_index, item_index] = max(
                    alignment, best_alignments.get((text_index, item_index), alignment)
                )
        return [
            (text_index, self.ids[item_index], alignment)
            for (text_index, item_index), alignment in best_alignments.items()
        ]

    def _places(self, texts: EmbeddedTexts) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, implied item start position) for candidates with enough context overlap."""
        hashes, bounds = texts.hashes, texts.bounds
        for text_positions, item_positions in _rebatch_pairs(
            chain(self._similar_windows(texts), self._anchor_hits(hashes))
        ):
            text_indices, item_indices = (
                np.searchsorted(bounds, text_positions, "right") - 1,
                np.searchsorted(self.bounds, item_positions, "right") - 1,
            )
            text_context, _ = self._context(text_positions, bounds, text_indices)
            item_context, in_bounds = self._context(
                item_positions, self.bounds, item_indices
            )
            overlap = (
                self.hashes[item_context][:, :, None] == hashes[text_context][:, None]
            ).any(axis=2) & in_bounds
            weights = self.weights[item_context] * in_bounds
            is_valid = (weights * overlap).sum(
                axis=1
            ) >= MIN_CONTEXT_OVERLAP * weights.sum(axis=1)
            is_valid |= overlap.sum(axis=1) >= min(
                self.rules.verbatim_words, 2 * self.rules.passage_words
            )
            is_valid &= ~self.is_short[item_indices] | (overlap == in_bounds).all(
                axis=1
            )
            yield from zip(
                *(
                    column[is_valid].tolist()
                    for column in (
                        text_indices,
                        item_indices,
                        text_positions - item_positions + self.bounds[item_indices],
                    )
                )
            )

    def _context(
        self, starts: np.ndarray, bounds: np.ndarray, segment_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word positions of each passage and its two neighbours, clipped to the text, and an in-bounds mask."""
        positions = starts[:, None] + np.arange(
            -self.rules.passage_words, 2 * self.rules.passage_words
        )
        clipped = np.clip(
            positions, bounds[segment_ids, None], bounds[segment_ids + 1, None] - 1
        )
        return clipped, clipped == positions

    def _similar_windows(
        self, texts: EmbeddedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions of (passage, window) pairs with a cosine similarity of at least ``min_cosine``."""
        if not len(self.centres):
            return
        for batch_start in range(0, len(texts.starts), ROWS_AT_ONCE):
            vectors = texts.vectors[batch_start : batch_start + ROWS_AT_ONCE]
            cluster_ids = _nearest_centroids(vectors, self.centres, 1)[:, 0]
            order = np.argsort(cluster_ids)
            for members in np.split(order, find_run_offsets(cluster_ids[order])[1:-1]):
                windows = self.listed[
                    slice(
                        *self.list_bounds[
                            cluster_ids[members[0]] : cluster_ids[members[0]] + 2
                        ]
                    )
                ]
                window_matrix = (
                    self.window_vectors.take(windows, axis=0).astype(np.float32).T
                )
                for chunk in np.array_split(
                    members, len(members) * len(windows) // PAIRS_AT_ONCE + 1
                ):
                    hits = np.flatnonzero(
                        vectors[chunk] @ window_matrix
                        >= self.rules.min_cosine * BYTE_STEPS
                    )
                    if len(hits):
                        member_indices, window_indices = np.divmod(hits, len(windows))
                        yield texts.starts[
                            batch_start + chunk[member_indices]
                        ], self.window_starts[windows[window_indices]]

    def _anchor_hits(
        self, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        anchor_hashes = self.hashes[self.anchors]
        hits = np.flatnonzero(np.isin(term_ids(hashes), term_ids(anchor_hashes)))
        low = np.searchsorted(anchor_hashes, hashes[hits])
        high = np.searchsorted(anchor_hashes, hashes[hits], "right")
        counts = high - low
        for start, end in pairwise(
            find_run_offsets(np.cumsum(counts) // PAIRS_AT_ONCE)
        ):
            yield np.repeat(hits[start:end], counts[start:end]), self.anchors[
                concat_ranges(low[start:end], counts[start:end])
            ]

    def _leak(self, item_index: int, text: np.ndarray, start: int) -> Alignment | None:
        """Align an item with the words of ``text`` around ``start``. Return None if it does not qualify as a leak."""
        span = slice(*self.bounds[item_index : item_index + 2])
        question = self.hashes[span].tolist()
        weights = self.weights[span]
        first = max(0, start - len(question) // 2)
        last = start + len(question) * 3 // 2
        if self.is_short[item_index]:
            if start < 0 or text[start : start + len(question)].tolist() != question:
                return None
            longest_run = int(self.twelfths[span].sum()) // WHOLE_WORD
            return Alignment(
                1.0,
                longest_run,
                self._holds_answer(item_index, text, first, last),
                is_short=True,
            )
        candidate_words = text[first:last].tolist()
        present_mask = bytes(map(set(candidate_words).__contains__, question))
        # Stop words alone can form a long common subsequence, so the rare words must also be present.
        has_content = (
            weights @ np.frombuffer(present_mask, bool)
            >= MIN_CONTENT_SHARE * weights.sum()
        )
        if not has_content and b"\x01" * self.rules.verbatim_words not in present_mask:
            return None
        answer_found = self._holds_answer(item_index, text, first, last)
        non_boilerplate_words = self.hashes[span][self.own[span]].tolist()
        common_share = longest_common_subsequence(
            non_boilerplate_words, candidate_words
        ) / len(non_boilerplate_words)
        longest_run = (
            longest_common_substring(
                question, candidate_words, self.twelfths[span].tolist()
            )
            // WHOLE_WORD
        )
        is_paraphrase = has_content and common_share >= (
            self.rules.min_share_with_answer if answer_found else self.rules.min_share
        )
        return (
            Alignment(common_share, longest_run, answer_found)
            if is_paraphrase or longest_run >= self.rules.verbatim_words
            else None
        )

    def _holds_answer(
        self, item_index: int, text: np.ndarray, first: int, last: int
    ) -> bool:
        """Return whether the item's answer appears in ``text[first:last]`` or shortly after it."""
        answer = self.answer_hashes[
            slice(*self.answer_bounds[item_index : item_index + 2])
        ].tolist()
        answer = (
            answer
            or self.hashes[
                slice(
                    *np.maximum(self.cloze_spans[item_index], self.bounds[item_index])
                )
            ].tolist()
        )
        search_region = text[
            first : last + self.answer_reaches[item_index] + len(answer)
        ].tolist()
        return 0 < len(answer) == longest_common_substring(answer, search_region)


def longest_common_subsequence(left: list[int], right: list[int]) -> int:
    """Return the longest common subsequence length, using the bit-parallel algorithm of Crochemore et al. (2001)."""
    masks: dict[int, int] = {}
    for position, word in enumerate(left):
        masks[word] = masks.get(word, 0) | 1 << position
    row = all_ones = (1 << len(left)) - 1
    for word in right:
        matched = row & masks.get(word, 0)
        row = ((row + matched) | (row - matched)) & all_ones
    return len(left) - row.bit_count()


def longest_common_substring(
    left: list[int], right: list[int], weights: list[int] | None = None
) -> int:
    """Return the length of the longest common run of words, weighting the words of ``left`` by ``weights`` (default 1)."""
    weights = weights or [1] * len(left)
    positions: dict[int, list[int]] = {}
    for position, word in enumerate(left):
        positions.setdefault(word, []).append(position)
    longest, suffix_lengths = 0, {}
    for word in right:
        suffix_lengths = {
            position: suffix_lengths.get(position - 1, 0) + weights[position]
            for position in positions.get(word, ())
        }
        longest = max(longest, 0, *suffix_lengths.values())
    return longest


def _rebatch_pairs(
    pairs: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[np.ndarray]:
    """Regroup arbitrarily sized chunks of position pairs into batches of at most ``ROWS_AT_ONCE``."""
    buffer, num_buffered = [], 0
    for chunk in pairs:
        buffer.append(np.array(chunk))
        num_buffered += len(chunk[0])
        if num_buffered >= ROWS_AT_ONCE:
            yield from np.array_split(
                np.hstack(buffer), -(-num_buffered // ROWS_AT_ONCE), axis=1
            )
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.hstack(buffer)


def _deduplicate_best_effort(candidates: Iterator[tuple]) -> Iterator[tuple]:
    """Deduplicate candidates within fixed-size chunks to bound memory use. Duplicates across chunks are kept."""
    while chunk := sorted(set(islice(candidates, PAIRS_AT_ONCE))):
        yield from chunk


def _cluster(vectors: np.ndarray, count: int) -> np.ndarray:
    """Run spherical k-means with ``count`` clusters and return the centroids."""
    centroids = vectors[np.random.default_rng(0).permutation(len(vectors))[:count]]
    for _ in range(CLUSTERING_ROUNDS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_centroids(vectors, centroids, 1).ravel(), vectors)
        centroids = normalize_rows(sums)
    return centroids


def _nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of the ``count`` nearest centroids for each vector."""
    nearest = np.empty((len(vectors), min(count, len(centroids))), np.int64)
    for batch_start in range(0, len(vectors), CACHED_ROWS):
        similarities = vectors[batch_start : batch_start + CACHED_ROWS] @ centroids.T
        for rank in range(nearest.shape[1]):
            nearest[batch_start : batch_start + CACHED_ROWS, rank] = best = (
                similarities.argmax(axis=1)
            )
            similarities[np.arange(len(best)), best] = -np.inf
    return nearest
