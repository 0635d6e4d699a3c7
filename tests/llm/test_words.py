import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tallyhall.llm.words import (
    tokenize_alphanumeric,
    tokenize_multilingual,
    tokenize_whitespace,
)
from tests.llm.corpora import split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAb é\0\n\t\x0b\x1c\xa0.😀", max_size=90), max_size=6
)


def spelled(tokens):
    decoded = [
        tokens.data[start : start + length].decode()
        for start, length in zip(tokens.starts, tokens.lengths)
    ]
    return [decoded[start:end] for start, end in zip(tokens.bounds, tokens.bounds[1:])]


@given(TEXTS_STRATEGY)
def test_whitespace_tokenizer_matches_regex_reference(texts):
    assert spelled(tokenize_whitespace(pa.array(texts, pa.string()))) == [
        split_words(text) for text in texts
    ]


def test_token_hashes_are_case_insensitive_and_collision_free_across_lengths():
    distinct_words = [
        "a" * length + suffix for length in range(70) for suffix in ("b", "c", "b\0")
    ]
    hashes = (
        tokenize_whitespace(
            pa.array([" ".join(distinct_words), "\t".join(distinct_words).upper()])
        )
        .hashes()
        .tolist()
    )
    assert len(set(hashes)) == len(distinct_words)
    assert hashes[: len(distinct_words)] == hashes[len(distinct_words) :]


def test_alphanumeric_tokenizer_ignores_unicode_case_and_punctuation():
    tokens = tokenize_alphanumeric(pa.array(["«ÉTÉ»\xa0it’s—Ñu, 4!!", None, ""]))
    assert spelled(tokens) == [re.split(" ", "été it s ñu 4"), [], []]


def test_multilingual_tokenizer_segments_only_scripts_without_spaces():
    tokens = tokenize_multilingual(
        pa.array(["「ÉTÉ」是𠮷12の。", None, "ไทย ก 한국어😀", "？"])
    )
    assert spelled(tokens) == [
        ["été", "是", "𠮷", "12", "の"],
        [],
        ["ไท", "ทย", "ก", "한국어😀"],
        [],
    ]
    assert tokens.twelfths().tolist() == [12, 8, 8, 12, 4, 3, 3, 3, 12]


def test_alphanumeric_tokenizer_handles_invalid_utf8():
    invalid_utf8 = pa.array([b"ab \xff CD \xe2"]).view(pa.string())
    assert spelled(tokenize_alphanumeric(invalid_utf8)) == [
        ["ab", "\ufffd", "cd", "\ufffd"]
    ]
