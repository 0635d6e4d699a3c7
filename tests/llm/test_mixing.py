import math
import random
from collections import Counter, defaultdict

import pytest

from tallyhall.llm import mixing, queries
from tallyhall.llm.mixing import MixConfig, allocate_copies, mix_sources
from tallyhall.scratch import materialize
from tests.llm.corpora import to_sorted_tuples, split_words
from tests.support import get_final_plan

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = (
        ["big"] * 900
        + ["Z"] * 10
        + ["a"] * 150
        + ["é"] * 60
        + [None] * 200
        + ["😀"] * 40
    )
    rows = [
        (doc_id, "w\t" * rng.randrange(60), source)
        for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame(
        [*rows, (-1, None, "hollow"), (None, "no id", "a")], SCHEMA
    )


@pytest.fixture(scope="module")
def allocated(docs):
    return allocate_copies(docs).collect()


def reference_capped_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in sizes.keys() - capped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in sizes.keys() - capped
            if words_per_weight * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return {
                source: words_per_weight * weight for source, weight in weights.items()
            } | capped
        capped |= newly_capped


def test_targets_are_capped_and_excess_is_redistributed(docs, allocated):
    sizes = Counter()
    for _, text, source in docs.collect():
        sizes[source] += len(split_words(text))
    assert {row.source: row.source_size for row in allocated} == sizes
    assert {row.source: row.target for row in allocated} == pytest.approx(
        reference_capped_targets(sizes)
    )
    assert {row.copies for row in allocated if row.source == "Z" and row.size} == {3}


def test_targets_for_many_sources_avoid_single_partition_shuffle(
    spark, split_groups, monkeypatch
):
    plans = []
    sizes = {f"host{i}": 1 + i**3 // 20_000 for i in range(300)} | {None: 7}
    monkeypatch.setattr(
        mixing,
        "materialize",
        lambda df: plans.append(get_final_plan(df)) or materialize(df),
    )
    rows = [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    targets = dict(
        allocate_copies(spark.createDataFrame(rows, SCHEMA))
        .select("source", "target")
        .collect()
    )
    assert targets == pytest.approx(reference_capped_targets(sizes))
    assert not any("SinglePartition" in plan or "row_number" in plan for plan in plans)


def test_share_exceeding_all_caps_allocates_max_copies(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, "a b c", "y")], SCHEMA)
    allocation_df = allocate_copies(docs, MixConfig(share=10)).select(
        "doc_id", "target", "copies"
    )
    assert to_sorted_tuples(allocation_df) == [(1, 6.0, 3), (2, 9.0, 3)]


def test_sample_matches_full_sort_by_pareto_rank(docs, allocated):
    draws = dict(docs.select("doc_id", mixing.uniform_draw(0)).collect())
    rows_by_source = defaultdict(list)
    for row in allocated:
        if row.size:
            rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        full_copies, remaining_budget = divmod(rows[0].target, rows[0].source_size)
        scale = remaining_budget / sum(row.size * math.log1p(row.size) for row in rows)

        def pareto_rank(row):
            draw = draws[row.doc_id]
            inclusion_prob = min(1, scale * math.log1p(row.size))
            return (
                draw / (1 - draw) * (1 - inclusion_prob) / inclusion_prob
                if inclusion_prob
                else math.inf
            )

        for row in sorted(rows, key=pareto_rank):
            assert row.copies == full_copies + (row.size / 2 <= remaining_budget)
            remaining_budget -= row.size
        assert abs(sum(row.size * row.copies for row in rows) - rows[0].target) <= 30


def test_mix_replicates_rows_as_allocated_regardless_of_partitioning(docs, allocated):
    mixed_df = mix_sources(docs.repartition(5)).select("doc_id", "copy")
    assert to_sorted_tuples(mixed_df) == to_sorted_tuples(
        (row.doc_id, copy_idx + 1)
        for row in allocated
        for copy_idx in range(row.copies)
    )


def test_handles_named_weights_and_duplicate_rows(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, "a b c d", None),
        (3, "a b c d", "left out"),
    ]
    allocation_df = allocate_copies(
        spark.createDataFrame(rows, SCHEMA), MixConfig({"x": 2, None: 1})
    )
    assert to_sorted_tuples(allocation_df.select("doc_id", "target", "copies")) == [
        (1, 8.0, 2),
        (1, 8.0, 2),
        (2, 4.0, 1),
        (3, 0.0, 0),
    ]


def test_heavily_duplicated_source_is_within_one_document_of_target(spark, any_size):
    rows = [(1, "w " * 11, "echo")] * 1000 + [
        (doc_id, "w " * 11, "other") for doc_id in range(2, 502)
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    config = MixConfig([1])
    copy_counts_df = (
        allocate_copies(docs, config).groupBy("source", "target").sum("copies")
    )
    assert to_sorted_tuples(copy_counts_df) == [
        ("echo", 8250.0, 750),
        ("other", 8250.0, 750),
    ]
    assert to_sorted_tuples(mix_sources(docs, config).groupBy("source").count()) == [
        ("echo", 750),
        ("other", 750),
    ]


def test_query_samples_each_source_within_half_a_document_of_target(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    word_counts = {
        row.doc_id: len(split_words(row.text))
        for row in queries.read_table(spark, data_dir, "documents").collect()
    }
    for row in queries.source_mix(spark, data_dir).collect():
        assert row.size == word_counts.pop(row.doc_id) and row.taken in (
            0,
            row.size,
            2 * row.size,
            3 * row.size,
        )
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    assert not word_counts
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2
        for source, target in reference_capped_targets(sizes).items()
    )
