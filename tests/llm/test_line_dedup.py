import random
from collections import defaultdict

import pytest

from tallyhall.llm import line_dedup, queries, queries_sql
from tallyhall.llm.line_dedup import LineDedupConfig, apply_bitmaps, build_keep_bitmaps
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    ascii_lower,
    use_small_batches,
    generate_text,
    to_sorted_tuples,
)
from tests.support import assert_matches_sql, get_final_plan

FOOTER = "All rights to this footer are reserved forever"


def reference_line_dedup(rows, config):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        canonical_id = (max if config.keep_in_newest else min)(
            doc_ids - {None}, default=None
        )
        return (
            len(normalize(line)) < config.min_chars
            or len(doc_ids) < config.min_documents
            or doc_id == canonical_id
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, text if kept_lines == lines else "\n".join(kept_lines), len(
            lines
        ), len(lines) - len(kept_lines)


def run_line_dedup(docs_df, config=LineDedupConfig()):
    return to_sorted_tuples(
        apply_bitmaps(docs_df, build_keep_bitmaps(docs_df, config)).select(
            "doc_id", "text", "lines.*"
        )
    )


@pytest.mark.parametrize(
    "rules",
    [
        LineDedupConfig(),
        LineDedupConfig(min_chars=0, min_documents=2, keep_in_newest=False),
    ],
)
def test_matches_brute_force_when_lines_span_batches_and_tasks(spark, rules):
    rng = random.Random(1)
    line_pool = [generate_text(seed, 14) for seed in range(90)] + [
        "",
        "short",
        "é" * 39,
        "é" * 40,
        "É" * 40,
        f" {FOOTER.upper()}\r",
    ]
    rows = [
        (
            doc_id,
            "\n".join(rng.choices(line_pool + [FOOTER] * 20, k=rng.randrange(1, 12))),
        )
        for doc_id in range(-5, 80)
    ]
    rows += [
        (90, None),
        (91, ""),
        (None, FOOTER),
        (None, line_pool[0]),
        (3, f"{FOOTER}\n"),
        *rows[:4],
    ]
    rows += [(50, "\n".join([FOOTER, "between"] * 300))]
    with use_small_batches(spark):
        assert run_line_dedup(
            spark.createDataFrame(rows, DOCUMENTS_SCHEMA), rules
        ) == to_sorted_tuples(reference_line_dedup(rows, rules))


def test_bitmaps_are_run_length_encoded_and_canonical_document_keeps_repeated_lines(
    spark,
):
    rows = [(doc_id, FOOTER) for doc_id in (1, 2, 3)]
    rows += [(4, f"a\n{FOOTER}\n{FOOTER}\nb\nc"), (5, f"{FOOTER}\n{FOOTER}")]
    bitmaps = (
        build_keep_bitmaps(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
        .select("document.doc_id", "keep_runs")
        .collect()
    )
    assert {doc_id: to_sorted_tuples(runs) for doc_id, runs in bitmaps} == {
        1: [(1, None)],
        2: [(1, None)],
        3: [(1, None)],
        4: [(0, 1), (3, None)],
    }
    assert build_keep_bitmaps(
        spark.createDataFrame(rows[1:] * 2, DOCUMENTS_SCHEMA)
    ).isEmpty()


def test_handles_document_with_many_bitmap_runs(spark):
    rows = [
        (0, "\n".join([FOOTER, "x"] * 50_000)),
        *((doc_id, FOOTER) for doc_id in range(1, 5)),
    ]
    assert run_line_dedup(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))[0] == (
        0,
        "\n".join("x" * 50_000),
        100_000,
        50_000,
    )


@pytest.mark.parametrize("repeats, texts_move", [(1, False), (100, True)])
def test_texts_are_shuffled_only_when_bitmaps_exceed_broadcast_limit(
    spark, monkeypatch, repeats, texts_move
):
    monkeypatch.setattr(line_dedup, "MAX_BROADCAST_BYTES", 2000)
    rows = [(doc_id, "\n".join([FOOTER, "x"] * repeats)) for doc_id in range(6)]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    deduplicated_df = apply_bitmaps(docs_df, build_keep_bitmaps(docs_df)).select(
        "doc_id", "text", "lines.*"
    )
    assert (
        "Exchange hashpartitioning" in get_final_plan(deduplicated_df)
    ) == texts_move
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        reference_line_dedup(rows, LineDedupConfig())
    )


def test_query_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert_matches_sql(
        queries.deduplicated_lines(spark, data_dir),
        data_dir,
        queries_sql.LINE_DEDUP_SQL,
    )
