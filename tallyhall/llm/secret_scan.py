"""Detect secrets in text using known patterns and statistical randomness tests.

A long token is a candidate if it fits an encoding. Random tokens have uniform p-values, while those of names and paths
cluster near zero. The separation depends on length and encoding, so tokens are stratified by both. Each stratum gets
its own threshold from its corpus-wide histogram: the lowest that keeps the estimated false discovery rate within the
limit (following Storey, 2002). The estimate assumes that all tokens above the highest threshold are random. Pattern
matches are reported regardless of the test results.

Edge cases: a null or empty text has no spans. Every row is returned regardless of its id, and duplicate rows are
counted each time they occur. A very long text is scanned in full. Spans with the same start follow the order of
``SECRET_KINDS``. Other columns are never read. An empty table gives an empty result.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.frames import select_id_and_text, map_texts
from tallyhall.llm.randomness import infer_encoding, randomness_p_value
from tallyhall.scratch import materialize

KEYWORDS = "password|passwd|secret|token|api_?key"
# Maps each secret kind to (regex, capture group to check, minimum length of that group).
PATTERNS = {
    "assign": (
        re.compile(
            rf"""({KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        8,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]{32,}"), 0, 32),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*PATTERNS, RANDOM_KIND)
TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
# Candidate thresholds for each stratum. A token's grade is the number of thresholds its p-value meets or exceeds.
P_VALUE_THRESHOLDS = (0.001, 0.01, 0.05, 0.1, 0.2)
FINDINGS_SCHEMA = "doc_id long, spans array<struct<kind: string, start: long, end: long, stratum: string, grade: int>>"


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, min_token_length: int = 20
) -> DataFrame:
    """Return doc_id and spans, a list of (kind, start, end) sorted by start, for each row.

    Offsets are in code points, with the end exclusive. A pattern's span covers its whole match, and random tokens
    inside such a span are not reported. Only tokens of at least ``min_token_length`` characters are tested; well below
    the default, the tests cannot distinguish random tokens from words.
    """
    token_pattern = re.compile(f"{TOKEN_CHAR_PATTERN}{{{min_token_length},}}")
    findings_df = materialize(
        map_texts(
            select_id_and_text(docs),
            lambda batch: _scan(batch, token_pattern),
            FINDINGS_SCHEMA,
        )
    )
    # The counts are safe to collect: one row per (encoding, log2 length bucket, grade), a few hundred at most.
    tokens_df = findings_df.select(F.inline("spans")).filter(
        F.col("kind") == RANDOM_KIND
    )
    histograms = defaultdict(lambda: np.zeros(len(P_VALUE_THRESHOLDS) + 1))
    for stratum, grade, count in (
        tokens_df.groupBy("stratum", "grade").count().collect()
    ):
        histograms[stratum][grade] = count
    reportable_keys = [
        f"{stratum} {grade}"
        for stratum, histogram in histograms.items()
        for grade in range(
            min_reportable_grade(histogram, false_discovery_rate),
            len(P_VALUE_THRESHOLDS) + 1,
        )
    ]

    def is_reportable(span: Column) -> Column:
        return (span.kind != RANDOM_KIND) | F.concat_ws(
            " ", span.stratum, span.grade
        ).isin(reportable_keys)

    spans = F.transform(
        F.filter("spans", is_reportable),
        lambda span: span.dropFields("stratum", "grade"),
    )
    return findings_df.select("doc_id", spans.alias("spans"))


def min_reportable_grade(histogram: np.ndarray, false_discovery_rate: float) -> int:
    """Return the lowest grade to report for a stratum with ``histogram[g]`` tokens of grade g."""
    reported_counts = np.cumsum(histogram[::-1])[::-1][1:]
    # Add two standard errors so that sampling noise alone does not raise the threshold of a small stratum.
    estimated_random_count = (
        reported_counts[-1] + 2 * np.sqrt(reported_counts[-1]) + 1
    ) / (1 - P_VALUE_THRESHOLDS[-1])
    meets_fdr = (
        estimated_random_count * (1 - np.array(P_VALUE_THRESHOLDS))
        >= (1 - false_discovery_rate) * reported_counts
    )
    return int(meets_fdr.argmax()) + 1


def _scan(batch: pa.RecordBatch, token_pattern: re.Pattern) -> list:
    # The prefilter matches every text that has a span, and is much cheaper than the full scan.
    prefilter_pattern = (
        f"(?i:{KEYWORDS})|AKIA|{token_pattern.pattern}|{PATTERNS['hex'][0].pattern}"
    )
    texts = batch["text"].cast(pa.large_binary()).fill_null(b"")
    spans: list[list[tuple]] = [[] for _ in texts]
    for row_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, prefilter_pattern)
    ).to_pylist():
        text = texts[row_index].as_py().decode(errors="replace")
        matches = sorted(_find_pattern_matches(text), key=lambda span: span[1])
        spans[row_index] = sorted(
            [*matches, *_grade_tokens(text, token_pattern, matches)],
            key=lambda span: span[1],
        )
    return [batch["doc_id"], spans]


def _find_pattern_matches(text: str) -> Iterator[tuple]:
    for kind, (pattern, group, min_length) in PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[group]) >= min_length:
                yield kind, *match.span(), None, None


def _grade_tokens(
    text: str, token_pattern: re.Pattern, matches: list[tuple]
) -> Iterator[tuple]:
    """Yield graded spans for tokens that are not inside a pattern match and meet the lowest p-value threshold."""
    starts = [span[1] for span in matches]
    running_max_ends = list(accumulate((span[2] for span in matches), max, initial=0))
    for token in token_pattern.finditer(text):
        if token.end() > running_max_ends[bisect_right(starts, token.start())] and (
            encoding := infer_encoding(token[0])
        ):
            if grade := bisect_right(
                P_VALUE_THRESHOLDS, randomness_p_value(token[0], encoding)
            ):
                yield RANDOM_KIND, *token.span(), f"{encoding}/{len(token[0]).bit_length()}", grade
