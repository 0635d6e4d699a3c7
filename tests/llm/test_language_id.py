"""Tests for language identification. All sentences are synthetic."""

from collections import Counter, defaultdict

import pytest
import regex

from tallyhall.llm import language_id, queries
from tallyhall.llm.language_id import identify_languages, learn_profiles
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    use_small_batches,
    generate_text,
    to_sorted_tuples,
)

LABELLED_SCHEMA = "lang string, text string"
EXAMPLES = [
    (
        "en",
        "The children were walking through the woods, and they thought that nothing was there.",
    ),
    ("en", "Where is the other thing?"),
    ("en", "Where is the other thing?"),
    (
        "de",
        "Die Kinder gingen durch den schönen Wald und dachten, dass sich dort nichts rührt.",
    ),
    ("ru", "Дети шли через лес и думали, что там никого нет."),
    ("hi", "बच्चे जंगल में चल रहे थे"),
    ("zh", "孩子们走过森林，以为那里什么都没有。𠮷"),
    (None, "This text teaches nothing."),
    ("hollow", None),
    ("digits", "12 34"),
]


def profile(texts, profile_size):
    words = [
        f" {word} "
        for text in texts
        for word in regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())
    ]
    counts = Counter(
        word[start : start + n]
        for word in words
        for n in (1, 2, 3)
        for start in range(len(word) - n + 1)
    )
    return sorted(counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], ngram))[
        :profile_size
    ]


def reference_profiles(examples, profile_size):
    texts_by_lang = defaultdict(list)
    for lang, text in examples:
        texts_by_lang[lang].append(text)
    return {
        lang: ngrams
        for lang in texts_by_lang
        if lang and (ngrams := profile(texts_by_lang[lang], profile_size))
    }


def prediction(text, profiles, profile_size, doc_profile_size):
    if not regex.search(r"\p{L}", text or ""):
        return "und", 0, 0
    doc_profile = profile([text], doc_profile_size)
    (best_distance, lang), (second_distance, _), *_ = sorted(
        (
            sum(
                abs(ngrams.index(ngram) - rank) if ngram in ngrams else profile_size
                for rank, ngram in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, ngrams in profiles.items()
    )
    return (
        lang,
        pytest.approx(1 - best_distance / (profile_size * len(doc_profile))),
        pytest.approx(
            (second_distance - best_distance) / (profile_size * len(doc_profile))
        ),
    )


@pytest.mark.parametrize("characters_at_once", [50, 1 << 19])
def test_profiles_and_distances_match_brute_force(
    spark, monkeypatch, characters_at_once
):
    monkeypatch.setattr(language_id, "CHARACTERS_AT_ONCE", characters_at_once)
    texts = [
        "THE OTHER WOODS",
        "durch den Wald",
        "через лес",
        "जंगल",
        "森林𠮷",
        "a",
        "ᚠᚢᚦ",
        "x\0y",
        generate_text(1, 3000),
    ]
    texts += [None, "", " \n", "12 + 3 😀", "\N{COMBINING ACUTE ACCENT}"]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    with use_small_batches(spark):
        profiles_df = learn_profiles(
            spark.createDataFrame(EXAMPLES, LABELLED_SCHEMA).coalesce(2), size=60
        )
        predictions = identify_languages(
            spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(1), profiles_df, 25
        ).collect()
    expected = reference_profiles(EXAMPLES, 60)
    assert to_sorted_tuples(profiles_df) == to_sorted_tuples(
        (lang, *entry) for lang in expected for entry in enumerate(expected[lang])
    )
    assert list(map(tuple, predictions)) == [
        (doc_id, *prediction(text, expected, 60, 25)) for doc_id, text in rows
    ]
    assert [row.lang_pred for row in predictions[:5]] == ["en", "de", "ru", "hi", "zh"]


def test_very_long_text_is_classified_without_truncation(spark):
    profiles_df = learn_profiles(spark.createDataFrame(EXAMPLES, LABELLED_SCHEMA))
    docs_df = spark.createDataFrame(
        [(1, EXAMPLES[0][1] * 8_000 + EXAMPLES[3][1] * 80_000)], DOCUMENTS_SCHEMA
    )
    assert identify_languages(docs_df, profiles_df).first().lang_pred == "de"


def test_distance_ties_are_broken_by_language_name(spark):
    profiles_df = learn_profiles(
        spark.createDataFrame(
            [("b", "same words"), ("a", "same words")], LABELLED_SCHEMA
        )
    )
    docs_df = spark.createDataFrame([(1, "Same words!")], DOCUMENTS_SCHEMA)
    assert to_sorted_tuples(identify_languages(docs_df, profiles_df)) == [
        (1, "a", 1.0, 0.0)
    ]


def test_predicts_undetermined_without_labelled_examples(spark):
    profiles_df = learn_profiles(
        spark.createDataFrame([(None, "words")], LABELLED_SCHEMA)
    )
    assert to_sorted_tuples(
        identify_languages(
            spark.createDataFrame([(1, "words")], DOCUMENTS_SCHEMA), profiles_df
        )
    ) == [(1, "und", 0, 0)]


def test_raises_when_profiles_are_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_PROFILE_ROWS", 10)
    profiles_df = learn_profiles(spark.createDataFrame(EXAMPLES, LABELLED_SCHEMA))
    with pytest.raises(ValueError, match="more than 10"):
        identify_languages(spark.createDataFrame([], DOCUMENTS_SCHEMA), profiles_df)


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels_df = queries.read_table(spark, data_dir, "documents").select(
        "doc_id", "lang"
    )
    held_out_df = (
        queries.document_languages(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    accuracy_df = (
        held_out_df.selectExpr("lang", "int(lang = lang_pred) AS right")
        .groupBy("lang")
        .avg("right")
    )
    assert min(accuracy for _, accuracy in accuracy_df.collect()) >= 0.97
