"""Tests for phrase counting and collocation mining. All texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from tallyhall.llm import phrase_counts, queries, queries_sql
from tallyhall.llm.collocations import (
    mine_collocations,
    score_phrases,
    top_collocations,
)
from tallyhall.llm.phrase_counts import PhraseCountConfig, count_frequent_phrases
from tests.llm.corpora import ascii_lower, use_small_batches, to_sorted_tuples
from tests.support import FORCE_SPLIT_SETTINGS, assert_matches_sql, settings

TEXTS = "lang string, text string"
COUNTS = "lang string, phrase string, count long"
TEXT_FRAGMENTS = [
    "a",
    "B",
    "b",
    "É",
    "c\0",
    "x\xa0y",
    "w" * 40,
    "new  York",
    "as\tit were so to speak",
    "\r",
    ".",
    "?!",
    "(d)",
]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    random_rows = [
        (
            rng.choice(["en", "fr", "und"]),
            " ".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(60))),
        )
        for _ in range(90)
    ]
    return [
        *random_rows,
        *random_rows[:5],
        ("en", None),
        ("en", ""),
        ("tiny", "a"),
        ("echo", "la " * 200_000),
    ]


def reference_phrase_counts(rows, min_count, max_words):
    counts = Counter()
    for lang, text in rows:
        for clause in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", clause)
            counts[lang, ""] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, " ".join(words[start : start + size]))
                    for start in range(len(words) - size + 1)
                )
    return {key: count for key, count in counts.items() if count >= min_count}


@pytest.mark.parametrize(
    ("shards", "max_words", "max_slots"),
    [(1, 5, 2**20), (3, 3, 2**20), (2, 5, 256), (2, 4, 1)],
)
def test_counts_match_brute_force_despite_hash_collisions(
    spark, rows, monkeypatch, shards, max_words, max_slots
):
    monkeypatch.setattr(phrase_counts, "KEYS_AT_ONCE", 500)
    with use_small_batches(spark):
        texts_df = spark.createDataFrame(rows, TEXTS).coalesce(2)
        counts_df = count_frequent_phrases(
            texts_df, PhraseCountConfig(4, max_words, shards, max_slots)
        )
    assert to_sorted_tuples(counts_df) == to_sorted_tuples(
        (*key, count)
        for key, count in reference_phrase_counts(rows, 4, max_words).items()
    )


def test_phrase_lengths_are_interleaved_and_each_cohort_scans_every_shard_once(
    spark, monkeypatch
):
    original_scan, cohorts = phrase_counts._scan, []

    def spy_scan(*args):
        counts_df = original_scan(*args)
        cohorts.append(
            to_sorted_tuples(
                counts_df.filter("words > 0").select("words", "start").distinct()
            )
        )
        return counts_df

    monkeypatch.setattr(phrase_counts, "_scan", spy_scan)
    texts_df = spark.createDataFrame(
        [("en", "one two three" + "." * i) for i in range(90)], TEXTS
    )
    count_frequent_phrases(
        texts_df.coalesce(1), PhraseCountConfig(min_count=5, max_words=3, shards=3)
    )
    unigrams = (1, 0)
    bigrams = (2, 1)
    trigrams = (3, 2)
    assert cohorts == [
        [unigrams],
        [unigrams, bigrams],
        [unigrams, bigrams, trigrams],
        [bigrams, trigrams],
        [trigrams],
    ]


@pytest.mark.parametrize("percent", [100, 60])
def test_scores_and_ranks_match_brute_force(spark, rows, percent):
    counts = reference_phrase_counts(rows, 4, 5)
    expected = []
    for lang in {lang for lang, _ in counts}:
        lang_counts, scored = {
            phrase: count
            for (phrase_lang, phrase), count in counts.items()
            if phrase_lang == lang
        }, []
        for phrase, phrase_count in lang_counts.items():
            superphrase_counts = [
                lang_counts[longer]
                for longer in lang_counts
                if longer != phrase and f" {phrase} " in f" {longer} "
            ]
            if (
                " " in phrase
                and 100 * max(superphrase_counts, default=0) < percent * phrase_count
            ):
                split_counts = [
                    (lang_counts[phrase[:i]], lang_counts[phrase[i + 1 :]])
                    for i, char in enumerate(phrase)
                    if char == " "
                ]
                lifts = [
                    (
                        *pair,
                        lang_counts[""],
                        1000 * phrase_count * lang_counts[""] // (pair[0] * pair[1]),
                    )
                    for pair in split_counts
                ]
                scored.append(
                    (phrase, phrase_count, *min(lifts, key=lambda lift: lift[-1]))
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        expected += [(lang, rank, *row) for rank, row in enumerate(scored[:150], 1)]
    counts_df = spark.createDataFrame(
        [(*key, count) for key, count in counts.items()], COUNTS
    )
    with settings(spark, FORCE_SPLIT_SETTINGS if percent == 60 else {}):
        assert to_sorted_tuples(
            top_collocations(score_phrases(counts_df, percent), 150)
        ) == to_sorted_tuples(expected)


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    phrase_count = 10**13 + 1
    left_count = 3 * 10**13 + 3
    right_count = 10**14 + 7
    total_words = 3 * 10**14 + 20
    counts_df = spark.createDataFrame(
        [
            ("en", "", total_words),
            ("en", "x", left_count),
            ("en", "y", right_count),
            ("en", "x y", phrase_count),
        ],
        COUNTS,
    )
    assert to_sorted_tuples(score_phrases(counts_df)) == [
        ("en", "x y", phrase_count, left_count, right_count, total_words, 999)
    ]


def test_null_language_is_treated_as_undetermined(spark):
    docs_df = spark.createDataFrame(
        [(None, "Ad hoc, ad"), ("und", "hoc. AD HOC")], TEXTS
    )
    assert to_sorted_tuples(mine_collocations(docs_df, PhraseCountConfig(2, 2, 1))) == [
        ("und", "ad hoc", 2, 3, 3, 6, 1333)
    ]


def test_query_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    assert_matches_sql(
        queries.strongest_collocations(spark, data_dir),
        data_dir,
        queries_sql.TOP_COLLOCATIONS_SQL,
    )
