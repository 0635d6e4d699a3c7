"""Score toxicity with an exact k-nearest-neighbour classifier over TF-IDF cosine similarity.

Terms are words, prefix stems of longer words, and character unigrams and bigrams in scripts written without spaces.
A term's weight is the square root of its count times its corpus-wide inverse document frequency (IDF). Every term in
the examples is indexed. Out-of-vocabulary terms cannot match, but count towards the norm with a document frequency of 1.

Abuse is often a few words in a long text, so unboosted neighbours would only share its topic and language. Marker
terms, which indicate toxic examples, are therefore learned and boosted; no term is dropped. Each text's exact nearest
neighbours are found with a block-max inverted index and cast distance-weighted votes. An example with markers does not
vote on a text without any, since they share only harmless words. Platt scaling, fitted on leave-one-out votes, converts
the votes to a probability. The neighbours are returned as evidence. Scores depend only on the text.

Edge cases: a text that is null, empty or shares no term with any example has no neighbours and gets the calibrated
score for that case. Long texts are not truncated. Ties between neighbours are broken deterministically, and duplicate
texts count as one example. Every row is scored regardless of its id. Without usable labels, every score is 0.5. Other
columns are never read. Empty input produces an empty result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    offsets_to_segment_ids,
    lookup_sorted,
    concat_ranges,
    find_run_offsets,
    sigmoid,
)
from tallyhall.llm.block_max import BlockMaxIndex, SparseRows
from tallyhall.llm.frames import (
    broadcast_from_factory,
    select_id_and_text,
    sample_labelled_documents,
    map_batches,
    map_texts,
    sum_over_texts,
)
from tallyhall.llm.optimise import minimise
from tallyhall.llm.words import tokenize_multilingual
from tallyhall.scratch import materialize

STEM_BYTES = 5
SCORES = "doc_id long, score double, evidence array<struct<example_id: long, cosine: double, toxic: boolean>>"
# Added to a neighbour's distance, so that an identical example has a large but finite vote.
DISTANCE_FLOOR = 0.05
# Slices are small enough for the row index to fit in the low bits of a term hash, so one sort counts all terms.
SLICE_BYTES = 1 << 20
ROW_MASK = (1 << 13) - 1
# Number of (term, toxic example) pairs per fetch. Affects the number of fetches, but not which markers are selected.
PAIRS_AT_ONCE = 1 << 22


@dataclass(frozen=True)
class ToxicityConfig:
    """Settings for example sampling, neighbour voting and term boosting.

    Markers and calibration are fitted on a random sample of ``max_examples``. Of those, ``indexed_per_label`` per
    label are indexed as neighbours. If their total term count exceeds ``max_postings``, the longest are dropped.

    A term's lift is the toxic rate of the examples containing it, rescaled so that the base rate is 0 and the maximum
    is 1. A marker needs ``min_examples`` toxic examples and ``min_lift``. A lift of 1 scales its weight by ``boost``.
    """

    max_examples: int = 20_000
    indexed_per_label: int = 3_000
    max_postings: int = 3_000_000
    neighbours: int = 15
    boost: float = 12.0
    min_examples: int = 3
    min_lift: float = 0.25


@dataclass(frozen=True)
class TermSpace:
    """Sorted term hashes of the examples. ``weights`` has an extra last entry for out-of-vocabulary terms."""

    vocabulary: np.ndarray
    is_marker: np.ndarray
    weights: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return each text's L2-normalised TF-IDF vector, restricted to the vocabulary."""
        terms, text_indices, counts = count_terms(texts)
        return self.weigh(
            lookup_sorted(self.vocabulary, terms), text_indices, counts, len(texts)
        )

    def weigh(
        self,
        vocab_indices: np.ndarray,
        text: np.ndarray,
        counts: np.ndarray,
        num_texts: int,
    ) -> SparseRows:
        """Build TF-IDF vectors from term counts. ``vocab_indices`` is -1 for out-of-vocabulary terms."""
        weights = np.sqrt(counts, dtype=np.float64) * self.weights[vocab_indices]
        weights /= np.sqrt(np.bincount(text, weights**2))[text]
        in_vocab = np.flatnonzero(vocab_indices >= 0)
        in_vocab = in_vocab[
            np.argsort(
                text[in_vocab].astype(np.min_scalar_type(num_texts)), kind="stable"
            )
        ]
        return SparseRows(
            vocab_indices[in_vocab],
            weights[in_vocab],
            lengths_to_offsets(np.bincount(text[in_vocab], minlength=num_texts)),
        )

    def have_markers(self, vectors: SparseRows) -> np.ndarray:
        """Return whether each vector contains a marker term."""
        return (
            np.diff(lengths_to_offsets(self.is_marker[vectors.terms])[vectors.bounds])
            > 0
        )


class KnnClassifier:
    """Distance-weighted k-NN classifier over indexed (doc_id, label) examples."""

    def __init__(
        self,
        examples: pa.Table,
        vectors: SparseRows,
        space: TermSpace,
        num_neighbours: int,
    ):
        self.space = space
        self.neighbours = num_neighbours
        order = _order_by_dominant_term(vectors)
        sorted_vectors = vectors.take(order)
        self.index = BlockMaxIndex(sorted_vectors, len(space.vocabulary))
        # Append a sentinel element for the -1 padding in short neighbour lists to point to.
        self.ids, labels = (
            np.append(examples[name].to_numpy()[order], 0)
            for name in ("doc_id", "label")
        )
        self.toxic = labels == 1
        self.marked = np.append(space.have_markers(sorted_vectors), False)

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return the vote margin and the supporting neighbours for each text."""
        vectors = self.space.vectors(texts)
        rows, cosines = self.index.nearest(vectors, self.neighbours)
        found = rows >= 0
        columns = [self.ids[rows[found]], cosines[found], self.toxic[rows[found]]]
        neighbours = pa.StructArray.from_arrays(
            columns, ["example_id", "cosine", "toxic"]
        )
        evidence = pa.ListArray.from_arrays(
            lengths_to_offsets(found.sum(axis=1)).astype(np.int32), neighbours
        )
        return self._margins(vectors, rows, cosines), evidence

    def judge_by_others(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the leave-one-out vote margin for each (doc_id, text) row."""
        vectors = self.space.vectors(batch["text"])
        nearest = self.index.nearest(vectors, self.neighbours + 1)
        non_self_indices = np.argsort(
            self.ids[nearest[0]] == batch["doc_id"].to_numpy()[:, None],
            axis=1,
            kind="stable",
        )[:, :-1]
        return self._margins(
            vectors,
            *(np.take_along_axis(values, non_self_indices, 1) for values in nearest),
        )

    def _margins(
        self, vectors: SparseRows, rows: np.ndarray, cosines: np.ndarray
    ) -> np.ndarray:
        """Return the toxic share of the votes, shrunk towards zero when neighbours are few or distant."""
        can_vote = self.space.have_markers(vectors)[:, None] | ~self.marked[rows]
        votes = can_vote * cosines**2 / (1 - cosines + DISTANCE_FLOOR)
        return (votes * self.toxic[rows]).sum(axis=1) / (votes.sum(axis=1) + 1)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> DataFrame:
    """Return doc_id, a toxicity score from 0 to 1, and evidence (nearest neighbour first) for each row.

    ``labels`` has the columns ``doc_id`` and ``label``, where 1 means toxic.
    """
    texts = select_id_and_text(docs)
    sample = sample_labelled_documents(docs, labels, config.max_examples)
    # Deduplicate texts, otherwise every word in a repeated text would look predictive of its label.
    deduplicated = sample.groupBy("text", "label").agg(
        F.min("doc_id").alias("doc_id"), F.min("draw").alias("draw")
    )
    examples = materialize(deduplicated.select("doc_id", "label", "draw", "text"))
    classifier = _broadcast_classifier(texts, examples, config)

    def compute_margins(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            classifier.value.judge_by_others(batch),
            batch["label"],
        ]

    votes = (
        map_texts(
            examples,
            compute_margins,
            "doc_id long, margin double, label int",
            SLICE_BYTES,
        )
        .toArrow()
        .sort_by("doc_id")
    )
    slope, intercept = _fit_platt_scaling(
        votes["margin"].to_numpy(), votes["label"].to_numpy()
    )

    def score_batch(batch: pa.RecordBatch) -> list:
        margins, evidence = classifier.value.judge(batch["text"])
        return [batch["doc_id"], sigmoid(slope * margins + intercept), evidence]

    return map_texts(texts, score_batch, SCORES, SLICE_BYTES)


def count_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (term hash, text index, count) for the distinct terms of each text in a slice, sorted by hash."""
    tokens = tokenize_multilingual(texts)
    token_hashes = tokens.hashes()
    text_indices = offsets_to_segment_ids(tokens.bounds)
    is_long = tokens.lengths > STEM_BYTES
    bigram_starts = np.flatnonzero(np.diff(tokens.starts) == tokens.lengths[:-1])
    hashes = np.concatenate(
        (
            tokens.hashes(STEM_BYTES),
            token_hashes[is_long],
            token_hashes[bigram_starts] * GOLDEN_GAMMA
            + token_hashes[bigram_starts + 1],
        )
    )
    keys = mix64(hashes).view(np.int64) & ~ROW_MASK | np.concatenate(
        (text_indices, text_indices[is_long], text_indices[bigram_starts])
    )
    keys, counts = np.unique(keys, return_counts=True)
    return keys & ~ROW_MASK, keys & ROW_MASK, counts


def _broadcast_classifier(
    texts: DataFrame, examples: DataFrame, config: ToxicityConfig
) -> Broadcast:
    """Broadcast a ``KnnClassifier``, serialised as term counts, which are a fifth of the size of its index."""
    index_examples = _select_index_examples(examples, config)
    (terms, offsets), (counts, _) = _flatten_lists(
        index_examples["terms"]
    ), _flatten_lists(index_examples["counts"])
    vocabulary, terms = np.unique(terms, return_inverse=True)
    terms, counts = terms.astype(np.int32), counts.astype(
        np.min_scalar_type(counts.max(initial=0))
    )
    weights = _compute_idf(texts, vocabulary)
    markers, lifts = learn_markers(examples, config)
    marker_indices = lookup_sorted(vocabulary, markers)
    weights[marker_indices[marker_indices >= 0]] *= (
        1 + (config.boost - 1) * lifts[marker_indices >= 0]
    )
    space = TermSpace(
        vocabulary, np.isin(np.arange(len(vocabulary)), marker_indices), weights
    )
    example_labels = index_examples.select(["doc_id", "label"])
    return broadcast_from_factory(
        texts.sparkSession,
        lambda: KnnClassifier(
            example_labels,
            space.weigh(
                terms, offsets_to_segment_ids(offsets), counts, len(example_labels)
            ),
            space,
            config.neighbours,
        ),
    )


def _order_by_dominant_term(vectors: SparseRows) -> np.ndarray:
    """Return a row order by the term contributing most to each vector's cosines, to keep block-max bounds tight."""
    contributions = (
        vectors.weights * np.bincount(vectors.terms, vectors.weights)[vectors.terms]
    )
    row_indices = offsets_to_segment_ids(vectors.bounds)
    max_contributions, dominant_terms = np.zeros((2, len(vectors.bounds) - 1))
    np.maximum.at(max_contributions, row_indices, contributions)
    is_dominant = contributions == max_contributions[row_indices]
    dominant_terms[row_indices[is_dominant]] = vectors.terms[is_dominant]
    return np.lexsort((max_contributions, dominant_terms))


def _select_index_examples(examples: DataFrame, config: ToxicityConfig) -> pa.Table:
    """Return (doc_id, label, size, terms, counts) for the examples to index."""

    def count_batch_terms(batch: pa.RecordBatch) -> list:
        terms, text_indices, counts = count_terms(batch["text"])
        order = np.argsort(text_indices.astype(np.uint16), kind="stable")
        sizes = np.bincount(text_indices, minlength=batch.num_rows)
        list_columns = (
            pa.ListArray.from_arrays(
                lengths_to_offsets(sizes).astype(np.int32), values[order]
            )
            for values in (terms, counts)
        )
        return [batch["doc_id"], batch["label"], sizes, *list_columns]

    clean, toxic = (
        examples.filter(f"label = {n}").orderBy("draw").limit(config.indexed_per_label)
        for n in (0, 1)
    )
    sampled = examples.join(F.broadcast(clean.union(toxic).select("doc_id")), "doc_id")
    schema = "doc_id long, label int, size long, terms array<long>, counts array<long>"
    term_counts = materialize(
        map_texts(sampled, count_batch_terms, schema, SLICE_BYTES)
    )
    sizes = np.sort(term_counts.select("size").toArrow()["size"].to_numpy())
    size_cutoff = sizes[np.cumsum(sizes) > config.max_postings].min(
        initial=config.max_postings + 1
    )
    return (
        term_counts.filter(F.col("size") < int(size_cutoff)).toArrow().sort_by("doc_id")
    )


def _flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().astype(np.int64), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def learn_markers(
    examples: DataFrame, config: ToxicityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms to boost and their lifts, selected from all eligible terms in ``examples`` (doc_id, label, text)."""
    toxic_ids = np.sort(
        examples.filter("label = 1").select("doc_id").toArrow()["doc_id"].to_numpy()
    )

    def build_postings(batch: pa.RecordBatch) -> list:
        terms, text_indices, _ = count_terms(batch["text"])
        offsets = find_run_offsets(terms)
        example_indices = lookup_sorted(toxic_ids, batch["doc_id"].to_numpy()).astype(
            np.int32
        )[text_indices]
        toxic_postings = pa.ListArray.from_arrays(
            lengths_to_offsets(example_indices >= 0)[offsets].astype(np.int32),
            example_indices[example_indices >= 0],
        )
        return [terms[offsets[:-1]], toxic_postings, np.diff(offsets)]

    partial_postings = map_texts(
        examples,
        build_postings,
        "term long, holders array<int>, total long",
        SLICE_BYTES,
    )
    merged_postings = F.sort_array(F.flatten(F.collect_list("holders")))
    term_stats = partial_postings.groupBy("term").agg(
        merged_postings.alias("holders"), F.sum("total").alias("total")
    )
    base_rate = len(toxic_ids) / (examples.count() + 1)
    toxic_count = F.size("holders")
    lift = (toxic_count / (F.col("total") + 1) - base_rate) / (1 - base_rate)
    eligible_terms = term_stats.filter(
        (toxic_count >= config.min_examples) & (lift >= config.min_lift)
    )
    expected_count = (F.col("total") - toxic_count) * base_rate / (1 - base_rate)
    candidates = materialize(
        eligible_terms.select(
            "term", "holders", expected_count.alias("by_chance"), lift.alias("lift")
        )
    )
    selected_terms = examples.sparkSession.createDataFrame(
        pa.table(
            {"term": _select_marker_terms(candidates.drop("lift"), len(toxic_ids))}
        )
    )
    markers = (
        candidates.select("term", "lift")
        .join(F.broadcast(selected_terms), "term")
        .toArrow()
    )
    return markers["term"].to_numpy(), markers["lift"].to_numpy()


def _select_marker_terms(candidates: DataFrame, num_examples: int) -> np.ndarray:
    """Greedily select terms while one covers at least one more toxic example than expected (``by_chance``).

    Selecting a term halves the residual weight of the toxic examples containing it (``holders``). This excludes
    harmless words that near-duplicates of one toxic text happen to share.

    Candidates stay in Spark and only the top-ranked batch is collected. Gains never increase, so the batch's best term
    is the global best until it falls below the batch's lowest initial gain. All candidates are then re-ranked.
    """
    residuals, selected = np.ones(num_examples), []
    batch_size = max(
        1,
        PAIRS_AT_ONCE
        // (candidates.agg(F.max(F.size("holders"))).first()[0] or PAIRS_AT_ONCE),
    )
    while (
        top_candidates := _rank_by_gain(candidates, residuals, selected)
        .limit(batch_size)
        .toArrow()
        .sort_by("term")
    ):
        terms, expected_counts, gains = (
            top_candidates[name].to_numpy() for name in ("term", "by_chance", "gain")
        )
        example_indices, offsets = _flatten_lists(top_candidates["holders"])
        term_indices = offsets_to_segment_ids(offsets)
        is_selected = np.zeros(len(terms), bool)
        is_last_batch = len(terms) < batch_size
        # Break ties by the lower hash, which is the earlier position.
        cutoff = (
            (-1, len(terms))
            if is_last_batch
            else (-gains.min(), np.flatnonzero(gains == gains.min())[-1])
        )
        while (-gains.max(), best := gains.argmax()) <= cutoff:
            is_selected[best] = True
            residuals[example_indices[offsets[best] : offsets[best + 1]]] /= 2
            gains = np.where(
                is_selected,
                0,
                np.bincount(term_indices, residuals[example_indices], len(terms))
                - expected_counts,
            )
        selected.extend(terms[is_selected])
        if is_last_batch:
            break
    return np.sort(np.array(selected, np.int64))


def _rank_by_gain(
    candidates: DataFrame, residuals: np.ndarray, selected: list[int]
) -> DataFrame:
    """Return the remaining eligible candidates, sorted by descending ``gain``."""
    selected_terms = np.array(selected, np.int64)

    def with_gains(batch: pa.RecordBatch) -> list:
        example_indices, offsets = _flatten_lists(batch["holders"])
        gains = (
            np.bincount(
                offsets_to_segment_ids(offsets),
                residuals[example_indices],
                batch.num_rows,
            )
            - batch["by_chance"].to_numpy()
        )
        return [
            *batch.columns,
            np.where(np.isin(batch["term"].to_numpy(), selected_terms), 0, gains),
        ]

    scored = map_batches(
        candidates,
        with_gains,
        "term long, holders array<int>, by_chance double, gain double",
    )
    return scored.filter("gain >= 1").orderBy(F.desc("gain"), "term")


def _compute_idf(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Return each term's smoothed IDF over ``texts``, followed by the IDF for a document frequency of 1."""
    broadcast_vocabulary = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def accumulate(frequencies: np.ndarray, text_batch: pa.Array) -> None:
        terms, _, _ = count_terms(text_batch)
        offsets = find_run_offsets(terms)
        vocab_indices = lookup_sorted(broadcast_vocabulary.value, terms[offsets[:-1]])
        frequencies[vocab_indices[vocab_indices >= 0]] += np.diff(offsets)[
            vocab_indices >= 0
        ]
        frequencies[-1] += len(text_batch)

    frequencies = sum_over_texts(
        texts, (len(vocabulary) + 1,), accumulate, np.int64, SLICE_BYTES
    )
    num_documents, frequencies[-1] = frequencies[-1], 1
    return np.log((1 + num_documents) / (1 + frequencies)) + 1


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic slope and intercept, using Platt's smoothed targets to keep them finite."""
    num_toxic = labels.sum()
    targets = np.where(
        labels == 1,
        (num_toxic + 1) / (num_toxic + 2),
        1 / (len(labels) - num_toxic + 2),
    )
    design_matrix = np.column_stack((margins, np.ones(len(margins))))

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = design_matrix @ parameters
        return (np.logaddexp(0, log_odds) - targets * log_odds).sum(), (
            sigmoid(log_odds) - targets
        ) @ design_matrix

    return minimise(objective, np.zeros(2), tolerance=1e-9)
