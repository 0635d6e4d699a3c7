"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three characters, in descending order of frequency. N-grams are
extracted from lowercased words, which are runs of letters and combining marks padded with a space at each end. A
language's profile is computed over all of its labelled texts. A document is assigned the language with the smallest
out-of-place distance: the sum of rank differences between the document's n-grams and the language's profile. An n-gram
missing from the language incurs a penalty equal to the full profile length. Predictions depend only on the text, and
text is never shuffled.

Edge cases: a text that is null, empty or has no letters is ``und`` with score 0, as is every text if there are no
profiles. Rows with a null language are excluded from training. Very long texts are processed in chunks, not truncated.
Frequency ties are broken by code point, and distance ties by language name. Duplicate rows are all counted, and each
gets a prediction regardless of its id. Other columns are never read. An empty table gives an empty result.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    lookup_sorted,
    sum_by_key,
)
from tallyhall.llm.frames import (
    broadcast_from_factory,
    select_id_and_text,
    map_batches,
    map_texts,
)
from tallyhall.llm.words import SPACE, to_utf8_bytes
from tallyhall.scratch import materialize

UNDETERMINED = "und"
# Three 21-bit code points fit in one integer, so n-grams are counted exactly, without hashing.
GRAM_SHIFTS = (42, 21, 0)
POINT_MASK = (1 << 21) - 1
CHARACTERS_AT_ONCE = 1 << 19
# A slice of this size has at most about a thousand rows, so a row index and any n-gram can be packed into one integer.
SLICE_BYTES = 1 << 18
TRAINING_SLICE_BYTES = 1 << 22
# Profiles are broadcast to every executor. This limit is 16 MB, enough for two thousand languages.
MAX_PROFILE_ROWS = 2_000_000
PREDICTIONS = "doc_id long, lang_pred string, score double, margin double"


def learn_profiles(labelled_docs: DataFrame, size: int = 1000) -> DataFrame:
    """Return the top ``size`` n-grams per language in ``labelled_docs`` (lang, text) as lang, rank (0-based), gram."""

    def count_ngrams(batch: pa.RecordBatch) -> list:
        langs = batch["lang"].unique()
        counts_by_lang = [
            _EncodedTexts(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ).gram_counts()
            for lang in langs
        ]
        codes, counts = zip(*counts_by_lang)
        return [
            langs.take(
                offsets_to_segment_ids(lengths_to_offsets(list(map(len, codes))))
            ),
            np.concatenate(codes),
            np.concatenate(counts),
        ]

    texts = labelled_docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    partial_counts = map_texts(
        texts, count_ngrams, "lang string, code long, count long", TRAINING_SLICE_BYTES
    )
    total_counts = partial_counts.groupBy("lang", "code").agg(
        F.sum("count").alias("count")
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "code")
    )
    top_ngrams = (
        total_counts.withColumn("place", frequency_rank)
        .filter(F.col("place") <= size)
        .selectExpr("lang", "place - 1", "code")
    )
    profile_schema = "lang string, rank int, gram string"
    return materialize(
        map_batches(
            top_ngrams,
            lambda batch: [*batch.columns[:2], _decode_ngrams(batch["code"])],
            profile_schema,
        )
    )


def identify_languages(
    docs: DataFrame, profiles: DataFrame, document_size: int = 300
) -> DataFrame:
    """Predict each row's language from its top ``document_size`` n-grams, returning doc_id, lang_pred, score, margin.

    ``score`` is 1 - distance / maximum possible distance. ``margin`` is the score gap to the second-best language.

    Raises:
        ValueError: If the profiles are too large to broadcast, for example because the labels are not languages.
    """
    profile_table = (
        profiles.select("lang", "rank", "gram").limit(MAX_PROFILE_ROWS + 1).toArrow()
    )
    if profile_table.num_rows > MAX_PROFILE_ROWS:
        raise ValueError(f"the profiles hold more than {MAX_PROFILE_ROWS} n-grams")
    broadcast_model = broadcast_from_factory(
        docs.sparkSession, lambda: _Languages.of(profile_table, document_size)
    )

    def predict(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], *broadcast_model.value.nearest(batch["text"])]

    return map_texts(select_id_and_text(docs), predict, PREDICTIONS, SLICE_BYTES)


class _EncodedTexts:
    """Concatenated texts, encoded as indices into their sorted ``alphabet``. Non-word characters become spaces."""

    def __init__(self, texts: pa.Array):
        padded_texts = [
            f" {text.decode(errors='replace')} " for text in to_utf8_bytes(texts)
        ]
        code_points = np.frombuffer(
            "".join([*padded_texts, "  "]).encode("utf-32-le"), np.uint32
        )
        unique_points = np.flatnonzero(np.bincount(code_points))
        characters = list(map(chr, unique_points))
        normalized_points = [
            ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else SPACE
            for char in characters
        ]
        # Index 0 is the padding for short n-grams, and index 1 is the space.
        self.alphabet = np.unique([0, *normalized_points])
        symbol_lookup = np.zeros(unique_points[-1] + 1, np.int32)
        is_letter = np.zeros(unique_points[-1] + 1, bool)
        symbol_lookup[unique_points], is_letter[unique_points] = np.searchsorted(
            self.alphabet, normalized_points
        ), list(map(str.isalpha, characters))
        self.symbols = symbol_lookup.take(code_points)
        self.bounds = lengths_to_offsets(list(map(len, padded_texts)))
        self.has_letter = np.logical_or.reduceat(
            is_letter.take(code_points), self.bounds[:-1]
        )

    def gram_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the code of each distinct n-gram and its count across all texts."""
        ngrams, counts = self._counted(by_text=False)
        return self.codes(ngrams), counts

    def profiles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, rank, n-gram) arrays for the ``size`` most frequent n-grams of each text."""
        keys, counts = self._counted(by_text=True)
        text_ids, ngrams = np.divmod(keys, len(self.alphabet) ** 3)
        order = np.argsort((text_ids << 40) - counts, kind="stable")
        ranks = (
            np.arange(len(text_ids))
            - np.searchsorted(text_ids, np.arange(len(self.bounds)))[text_ids]
        )
        top_mask = ranks < size
        return text_ids[top_mask], ranks[top_mask], ngrams[order[top_mask]]

    def codes(self, ngrams: np.ndarray) -> np.ndarray:
        """Convert n-grams to packed code points, which unlike alphabet indices are stable across batches."""
        symbols = np.unravel_index(ngrams, (len(self.alphabet),) * 3)
        return sum(
            self.alphabet[symbol] << shift
            for symbol, shift in zip(symbols, GRAM_SHIFTS)
        )

    def _counted(self, by_text: bool) -> tuple[np.ndarray, np.ndarray]:
        partial_counts = (
            np.unique(keys, return_counts=True) for keys in self._keys(by_text)
        )
        total_counts = next(partial_counts)
        for chunk_counts in partial_counts:
            total_counts = sum_by_key([total_counts, chunk_counts])
        return total_counts

    def _keys(self, by_text: bool) -> Iterator[np.ndarray]:
        """Yield n-gram keys per chunk: three base-``len(alphabet)`` digits, prefixed by the text index if ``by_text``."""
        base = len(self.alphabet)
        for start in range(0, self.bounds[-1], CHARACTERS_AT_ONCE):
            chunk = self.symbols[start : start + CHARACTERS_AT_ONCE + 2].astype(
                np.int64
            )
            first = chunk[:-2]
            second = chunk[1:-1]
            third = chunk[2:]
            text_ids = (
                offsets_to_segment_ids(np.clip(self.bounds - start, 0, len(first)))
                if by_text
                else 0
            )
            unigrams = (text_ids * base + first) * base**2
            bigrams = unigrams + second * base
            yield np.concatenate(
                (
                    unigrams[first > 1],
                    bigrams[first + second > 2],
                    (bigrams + third)[second > 1],
                )
            )


@dataclass(frozen=True)
class _Languages:
    """A language classifier that maps each language name to its profile's n-gram codes, in rank order."""

    profiles: dict[str, np.ndarray]
    document_size: int

    @classmethod
    def of(cls, rows: pa.Table, document_size: int) -> "_Languages":
        """Build a classifier from (lang, rank, gram) rows."""
        codes_by_lang: dict[str, list[int]] = {}
        for lang, _, ngram in sorted(zip(*rows.to_pydict().values())):
            codes_by_lang.setdefault(lang, []).append(
                sum(ord(char) << shift for char, shift in zip(ngram, GRAM_SHIFTS))
            )
        return cls(
            {lang: np.array(codes) for lang, codes in codes_by_lang.items()},
            document_size,
        )

    def nearest(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the predicted language, score and margin of each text."""
        encoded = _EncodedTexts(texts)
        text_ids, doc_ranks, ngrams = encoded.profiles(self.document_size)
        unique_ngrams, ngram_indices = np.unique(ngrams, return_inverse=True)
        codes = encoded.codes(unique_ngrams)
        missing_penalty = max([self.document_size, *map(len, self.profiles.values())])
        max_distance = (
            np.maximum(np.bincount(text_ids, minlength=len(texts)), 1) * missing_penalty
        )
        best_lang = np.zeros(len(texts), np.int64)
        best_distance = max_distance
        second_distance = max_distance
        for lang_index, profile in enumerate(self.profiles.values()):
            # Profile n-grams that occur in none of the texts are written to the extra last slot.
            lang_ranks = np.full(len(codes) + 1, 2 * missing_penalty)
            lang_ranks[lookup_sorted(codes, profile)] = np.arange(len(profile))
            distance = np.bincount(
                text_ids,
                np.minimum(
                    np.abs(lang_ranks[ngram_indices] - doc_ranks), missing_penalty
                ),
                len(texts),
            )
            best_lang[distance < best_distance] = lang_index
            best_distance, second_distance = np.minimum(
                best_distance, distance
            ), np.minimum(second_distance, np.maximum(best_distance, distance))
        has_letter = encoded.has_letter
        predictions = pa.array([*self.profiles, UNDETERMINED]).take(
            np.where(has_letter, best_lang, len(self.profiles))
        )
        return (
            predictions,
            has_letter * (1 - best_distance / max_distance),
            has_letter * (second_distance - best_distance) / max_distance,
        )


def _decode_ngrams(codes: pa.Array) -> list[str]:
    code_points = codes.to_numpy()[:, None] >> GRAM_SHIFTS & POINT_MASK
    return ["".join(map(chr, ngram)).rstrip("\0") for ngram in code_points]
