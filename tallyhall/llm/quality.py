"""Document quality scoring with a conditional random field (CRF) over lines.

The CRF labels each line good or bad from the structural features of that line and its two neighbours. A document's
score is the length-weighted mean probability that its lines are good. Scores depend only on the text.

Labels are given per document and propagated to its lines. Each training sequence concatenates two documents, so the CRF
also sees label transitions and learns to detect quality changes within a text.

Edge cases: a null or empty text is treated as one empty line and scored normally. A very long text is scored in full,
but capped at its share of the line budget in training. Every row is scored regardless of its id, and duplicate rows are
used once in training. Unless the labels include both good and bad documents, every score is 0.5 and a warning is
issued. Other columns are never read, and filtering preserves them regardless of their names. An empty table gives an
empty result.
"""

import warnings
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.llm import crf
from tallyhall.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    mix64,
    offsets_to_segment_ids,
)
from tallyhall.llm.frames import (
    select_id_and_text,
    sample_labelled_documents,
    map_texts,
    unique_column_name,
    with_text_metric,
)
from tallyhall.llm.words import WHITESPACE_BYTES, concat_texts, tokenize_whitespace
from tallyhall.scratch import materialize

LETTER, CAPITAL, DIGIT, BLANK, STOP, COMMA, EXCLAMATION, DIVIDER, SYMBOL = CLASSES = (
    range(9)
)
# Bytes in each character class. Unlisted ASCII bytes are symbols, and all non-ASCII bytes count as letters.
CLASS_BYTES = {
    LETTER: b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    CAPITAL: b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    DIGIT: b"0123456789",
    BLANK: WHITESPACE_BYTES,
    STOP: b".?",
    COMMA: b",;:'\"()-",
    EXCLAMATION: b"!",
    DIVIDER: b"|/\\<>",
}
BYTE_TO_CLASS = bytes(
    next(
        (char_class for char_class, members in CLASS_BYTES.items() if byte in members),
        SYMBOL,
    )
    for byte in range(256)
)
SHORT_WORD_BYTES = 3


@dataclass(frozen=True)
class LineFeatures:
    """Per-line ``features`` and ``lengths`` for a batch of texts. ``bounds`` holds the line offsets of each text."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF, with the mean (``centre``) and scale (``spread``) used to standardise line features."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return the score of each text and the probability that each of its lines is good."""
        lines = extract_line_features(texts)
        blocks = _context_features(
            (lines.features - self.centre) / self.spread, lines.bounds
        )
        emissions = sum(
            np.einsum("ij,j->i", block, weights)
            for block, weights in zip(blocks, np.split(self.weights, 3))
        )
        line_probs = crf.compute_marginals(emissions, self.transitions, lines.bounds)
        text_ids = offsets_to_segment_ids(lines.bounds)
        scores = np.bincount(text_ids, line_probs * lines.lengths) / np.bincount(
            text_ids, lines.lengths
        )
        return scores, pa.ListArray.from_arrays(
            lines.bounds.astype(np.int32), line_probs.astype(np.float32)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 100_000,
    penalty: float = 1.0,
) -> QualityModel:
    """Fit the CRF on a random sample of at most ``max_documents`` labelled documents and ``max_lines`` total lines.

    ``labels`` has columns ``doc_id`` and ``label`` (1 for good). If the sample has too many lines, its longest
    documents are truncated to equal-length windows at random offsets. Features are extracted on the executors, so no
    text is collected to the driver.
    """

    def featurize_batch(batch: pa.RecordBatch) -> list:
        lines = extract_line_features(batch["text"])
        serialized = [
            doc_features.tobytes()
            for doc_features in np.split(lines.features, lines.bounds[1:-1])
        ]
        return [batch["draw"], batch["label"], np.diff(lines.bounds), serialized]

    sample_df = sample_labelled_documents(docs, labels, min(max_documents, max_lines))
    features_df = materialize(
        map_texts(
            sample_df,
            featurize_batch,
            "draw long, label int, lines long, features binary",
        )
    )
    doc_stats = features_df.select("label", "lines").toArrow()
    num_features = extract_line_features(pa.array([""])).features.shape[1]
    if len(doc_stats["label"].unique()) < 2:
        warnings.warn(
            "quality cannot be learned without both good and bad examples", stacklevel=2
        )
        return QualityModel(
            np.zeros(num_features),
            np.ones(num_features),
            np.zeros(3 * (num_features + 1)),
            np.zeros((2, 2)),
        )

    window_size = F.least(
        "lines", F.lit(_max_min_fair_cap(doc_stats["lines"].to_numpy(), max_lines))
    )
    bytes_per_line = 8 * num_features
    window_start = F.pmod("draw", F.col("lines") - window_size + 1)
    window_features = F.substring(
        "features",
        (window_start * bytes_per_line + 1).cast("int"),
        (window_size * bytes_per_line).cast("int"),
    )
    train_table = (
        features_df.withColumns({"lines": window_size, "features": window_features})
        .toArrow()
        .sort_by("draw")
    )
    features = np.frombuffer(b"".join(train_table["features"].to_pylist())).reshape(
        -1, num_features
    )
    line_counts = train_table["lines"].to_numpy()
    sequence_offsets = np.append(lengths_to_offsets(line_counts)[:-1:2], len(features))
    # Floor the standard deviation so that features that are nearly constant in the sample do not blow up at inference.
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.05)
    design_matrix = np.hstack(
        list(_context_features((features - mean) / std, sequence_offsets))
    )
    line_labels = np.repeat(train_table["label"].to_numpy(), line_counts)
    return QualityModel(
        mean, std, *crf.fit(design_matrix, line_labels, sequence_offsets, penalty)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return doc_id, score (0 to 1) and line_scores (the probability that each line is good) for each row."""
    schema = "doc_id long, score double, line_scores array<float>"
    return map_texts(
        select_id_and_text(docs),
        lambda batch: [batch["doc_id"], *model.judge(batch["text"])],
        schema,
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``min_score``. Does not shuffle."""
    score_col = unique_column_name(docs, "score")
    scored_df = with_text_metric(
        docs, score_col, "double", lambda texts: model.judge(texts)[0]
    )
    return scored_df.filter(F.col(score_col) >= min_score).drop(score_col)


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Extract structural features for each line. Line lengths include the line feed.

    No vocabulary features are used, so one model works across many languages.
    """
    data, text_offsets = concat_texts(texts)
    byte_offsets = np.append(
        0, np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n")) + 1
    )
    lengths = np.diff(byte_offsets)
    line_offsets = np.searchsorted(byte_offsets, text_offsets)
    num_lines = len(lengths)
    byte_classes = np.frombuffer(data.translate(BYTE_TO_CLASS), np.uint8)[
        : byte_offsets[-1]
    ]
    bin_indices = np.repeat(np.arange(num_lines) * len(CLASSES), lengths) + byte_classes
    class_fractions = (
        np.bincount(bin_indices, minlength=num_lines * len(CLASSES)).reshape(
            num_lines, -1
        )
        / lengths[:, None]
    )

    words = tokenize_whitespace(texts)
    hashes = words.hashes()
    word_offsets = np.searchsorted(words.starts, byte_offsets)
    line_ids = offsets_to_segment_ids(word_offsets)
    word_counts = np.diff(word_offsets)

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.bincount(line_ids[mask], minlength=num_lines) / (word_counts + 1)

    sorted_line_word_keys = np.sort(
        line_ids.view(np.uint64) << np.uint64(32) | hashes >> np.uint64(32)
    )
    hash_prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes)))
    line_hashes = np.diff(hash_prefix_sums[word_offsets]) + mix64(
        offsets_to_segment_ids(line_offsets).view(np.uint64)
    )
    is_duplicate_line = word_counts > 0
    is_duplicate_line[np.unique(line_hashes, return_index=True)[1]] = False

    features = np.column_stack(
        (
            np.sqrt(class_fractions),
            np.log(lengths),
            np.log1p(word_counts),
            word_counts == 0,
            word_fraction(words.lengths <= SHORT_WORD_BYTES),
            word_fraction(~run_start_mask(line_ids, hashes)),
            word_fraction(~run_start_mask(sorted_line_word_keys)),
            is_duplicate_line,
            byte_classes[byte_offsets[:-1]] == CAPITAL,
            (lengths > 1) & (byte_classes[byte_offsets[1:] - 2] == STOP),
        )
    )
    return LineFeatures(features, lengths, line_offsets)


def _max_min_fair_cap(sizes: np.ndarray, budget: int) -> int:
    """Return the largest cap such that ``sizes``, clipped to it, sum to at most ``budget``."""
    return (
        bisect_right(
            range(budget + 1), budget, key=lambda cap: np.minimum(sizes, cap).sum()
        )
        - 1
    )


def _context_features(
    features: np.ndarray, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the current, previous and next line's features, each with a bias term. Missing neighbours are all zeros."""
    current = np.column_stack((features, np.ones(len(features))))
    yield current
    for shift, boundary_rows in ((1, offsets[:-1]), (-1, offsets[1:] - 1)):
        neighbours = np.roll(current, shift, axis=0)
        neighbours[boundary_rows] = 0
        yield neighbours
