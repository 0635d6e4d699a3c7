"""Tests for secret scanning. All keys, passwords and tokens are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from tallyhall.llm import queries, randomness
from tallyhall.llm.randomness import ALPHABETS, infer_encoding, randomness_p_value
from tallyhall.llm.secret_scan import find_secrets, min_reportable_grade
from tests.llm.corpora import DOCUMENTS_SCHEMA, to_sorted_tuples


def generate_token(rng, encoding, length):
    return "".join(rng.choices(ALPHABETS[encoding], k=length))


def find_pattern_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (match.start(), 0, "assign", match.end())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 8
    ]
    for order, kind, pattern, min_length in (
        (1, "access", "AKIA[A-Z0-9]+", 16),
        (2, "hex", "[0-9a-f]+", 32),
    ):
        matches = (
            match for match in re.finditer(pattern, text) if len(match[0]) >= min_length
        )
        spans += [(match.start(), order, kind, match.end()) for match in matches]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]


@pytest.mark.parametrize(
    "encoding", ["base16", "base32", "base36", "base62", "base64url"]
)
@pytest.mark.parametrize("length", [20, 40, 200])
def test_random_tokens_have_roughly_uniform_p_values(encoding, length):
    rng = random.Random(length)
    p_values = np.array(
        [
            randomness_p_value(generate_token(rng, encoding, length), encoding)
            for _ in range(1500)
        ]
    )
    assert (p_values < 0.01).mean() < 0.02
    assert 0.1 < (p_values < 0.2).mean() < 0.24


def test_each_randomness_test_detects_its_target_pattern():
    assert randomness.symbol_uniformity_p_value(np.array([20, 20] + [0] * 14)) < 1e-6
    assert (
        randomness.class_uniformity_p_value(
            np.array([4] * 10 + [0] * 6), np.array([10, 6])
        )
        < 1e-4
    )
    assert randomness.runs_p_value(np.arange(40) % 2 == 0) < 1e-6
    assert randomness.serial_correlation_p_value(np.arange(62), 62) < 1e-6


def test_infers_token_encoding():
    tokens = [
        "09af",
        "09AF",
        "AZ27",
        "az09",
        "aZ09",
        "aZ+/",
        "aZ-_",
        "aZ+_",
        "word",
        "1234",
    ]
    expected = [
        "base16",
        "base16_upper",
        "base32",
        "base36",
        "base62",
        "base64",
        "base64url",
        None,
        None,
        None,
    ]
    assert [infer_encoding(token) for token in tokens] == expected


def test_stratum_threshold_rises_with_share_of_non_random_tokens():
    random_token_counts = np.array([0, 90, 400, 500, 1000, 8000])
    assert min_reportable_grade(random_token_counts, 0.05) == 1
    assert (
        min_reportable_grade(random_token_counts + [0, 9000, 3000, 100, 0, 0], 0.05)
        == 3
    )
    assert min_reportable_grade(np.array([0, 900, 300, 100, 50, 0]), 0.05) == 5


def test_query_matches_regex_reference(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "toKen",
        '"',
        "'",
        " = ",
        ":",
        "=",
        " ",
        "\n",
        "😀é",
    ]
    fragments += [
        "short",
        "abcdefgh",
        "AKIA",
        "AKIA" + "X" * 11,
        "AKIA" + "Q7" * 6,
        "f" * 31,
        "0a" * 16,
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=40))) for doc_id in range(300)]
    rows += [
        (300, None),
        (301, ""),
        (None, "x" * 1_000_000 + " secret=12345678"),
        rows[0],
    ]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_rows = queries.secret_spans(spark, str(tmp_path)).collect()

    def build_expected_row(doc_id, text):
        spans = find_pattern_spans(text or "")
        counts = (
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
            spans,
        )

    rows_without_random_spans = [
        (*row[:5], re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans))
        for row in result_rows
    ]
    assert to_sorted_tuples(rows_without_random_spans) == to_sorted_tuples(
        build_expected_row(*row) for row in rows
    )


def test_detects_standalone_random_tokens_but_not_identifiers(spark):
    rng = random.Random(0)
    words = "Abstract Request Handler Factory Session Manager Provider Default Stream Context Builder".split()
    secrets = [
        generate_token(rng, encoding, length)
        for encoding in ("base32", "base62", "base64")
        for length in range(24, 64)
    ]
    non_secrets = [
        separator.join(rng.sample(words, 5))
        for separator in ("", "/", "_")
        for _ in range(150)
    ]
    non_secrets += [
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "A1" * 20,
        "Donaudampfschifffahrtsgesellschaft",
    ]
    docs_df = spark.createDataFrame(
        [
            (doc_id, f"é {token} .")
            for doc_id, token in enumerate(secrets + non_secrets)
        ],
        DOCUMENTS_SCHEMA,
    )
    spans_by_doc = {
        doc_id: to_sorted_tuples(spans)
        for doc_id, spans in find_secrets(docs_df).collect()
        if spans
    }
    assert (
        sum(
            spans_by_doc.get(doc_id) == [("random", 2, 2 + len(token))]
            for doc_id, token in enumerate(secrets)
        )
        >= 112
    )
    assert sum(doc_id >= len(secrets) for doc_id in spans_by_doc) <= 0.1 * len(
        spans_by_doc
    )


def test_min_token_length_is_configurable(spark):
    # A synthetic 18-character token.
    docs_df = spark.createDataFrame(
        [(1, "use q7Zt0LbX4mKe9RwA2c here")], DOCUMENTS_SCHEMA
    )
    assert find_secrets(docs_df).first().spans == []
    assert to_sorted_tuples(
        find_secrets(docs_df, min_token_length=16).first().spans
    ) == [("random", 4, 22)]
