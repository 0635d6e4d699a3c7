"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import os
import random
import re
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tallyhall.llm import decontamination, latent, queries
from tallyhall.llm.decontamination import (
    BenchmarkIndex,
    DecontaminationConfig,
    drop_contaminated,
    embed_texts,
    find_contamination,
    longest_common_substring,
    longest_common_subsequence,
)
from tallyhall.llm.words import tokenize_alphanumeric
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    replace_random_words,
    generate_text,
    to_sorted_tuples,
)

ITEMS_SCHEMA = "item_id long, text string"
WORD_IDS_STRATEGY = st.lists(st.integers(0, 3), max_size=15)


def embed_passage(passage, seed):
    return f"{generate_text(seed + 10_000, 40 + seed % 7)} {passage} {generate_text(seed + 20_000, 40)}"


def find_contaminated_pairs(
    spark, docs, items, schema=ITEMS_SCHEMA, rules=DecontaminationConfig()
):
    matches_df = find_contamination(
        spark.createDataFrame(docs, DOCUMENTS_SCHEMA),
        spark.createDataFrame(items, schema),
        rules,
    )
    return to_sorted_tuples(matches_df.select("doc_id", "item_id"))


@given(WORD_IDS_STRATEGY, WORD_IDS_STRATEGY)
def test_common_subsequence_and_substring_match_dynamic_programming(left, right):
    lcs_lengths, suffix_lengths = np.zeros((2, len(left) + 1, len(right) + 1), int)
    for i, a in enumerate(left, 1):
        for j, b in enumerate(right, 1):
            lcs_lengths[i, j] = (
                lcs_lengths[i - 1, j - 1] + 1
                if a == b
                else max(lcs_lengths[i - 1, j], lcs_lengths[i, j - 1])
            )
            suffix_lengths[i, j] = suffix_lengths[i - 1, j - 1] + 1 if a == b else 0
    assert longest_common_subsequence(left, right) == lcs_lengths[-1, -1]
    assert longest_common_substring(left, right) == suffix_lengths.max()


def test_distributed_svd_matches_dense_svd_on_low_rank_matrix(spark):
    texts = [generate_text(seed, 7) for seed in range(6) for _ in range(2**seed)]
    docs_df = spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)
    counts = np.zeros((len(texts), latent.NUM_TERMS))
    np.add.at(
        counts,
        (
            np.arange(len(texts)).repeat(7),
            latent.term_ids(tokenize_alphanumeric(pa.array(texts)).hashes()),
        ),
        1,
    )
    idf = latent.compute_passage_idf(docs_df, 7)
    assert np.allclose(
        idf[1:], np.log((len(texts) + 2) / (np.count_nonzero(counts, axis=0) + 1))[1:]
    )
    vectors, values = latent.compute_truncated_svd(docs_df, idf, 7, rank=6)
    _, exact_values, exact_vectors = np.linalg.svd(counts * idf, full_matrices=False)
    assert np.allclose(values, exact_values[:6], rtol=1e-4)
    assert np.allclose(np.abs(exact_vectors[:6] @ vectors), np.eye(6), atol=1e-3)


def test_detects_verbatim_items_of_any_length_at_any_offset(spark):
    items = [
        (length, generate_text(length, length))
        for length in (5, 6, 8, 12, 13, 14, 30, 200)
    ]
    docs = [
        (100 * item_id + seed, embed_passage(text, seed))
        for item_id, text in items
        for seed in range(7)
    ]
    expected = [(doc_id, doc_id // 100) for doc_id, _ in docs]
    excerpt = " ".join(items[-1][1].split()[50:63])
    docs += [(seed, embed_passage(excerpt, seed)) for seed in range(7)]
    docs += [
        (7, items[6][1].upper().replace(" ", "!!\n")),
        (8, f"{generate_text(1, 200_000)} {items[6][1]}"),
    ]
    docs += [(None, items[5][1])]
    expected += [*((seed, 200) for seed in range(7)), (7, 30), (8, 30), (None, 14)]
    docs += [
        (9, None),
        (10, ""),
        docs[0],
        *((-seed, generate_text(seed, 300)) for seed in range(1000, 1100)),
    ]
    items += [(1, None), (2, ""), (3, "ba ce"), items[0]]
    expected += {
        (doc_id, 3)
        for doc_id, text in docs
        if re.search(r"(?i)\bba\W+ce\b", text or "")
    }
    assert find_contaminated_pairs(
        spark, docs, items, rules=DecontaminationConfig(block_bytes=700)
    ) == to_sorted_tuples(expected)


def test_detects_items_in_unsegmented_scripts_but_ignores_boilerplate(spark):
    items = [
        (
            1,
            "下列各项说法中哪一项是正确的，一列火车每小时行驶120公里，三小时后它离出发的车站有多远？",
        ),
        (
            2,
            "次のうち正しいものはどれですか。太郎は毎朝七時に家を出て、自転車で図書館へ向かいます。",
        ),
        (
            3,
            "ข้อใดต่อไปนี้ถูกต้องเกี่ยวกับแม่น้ำที่ยาวที่สุดในประเทศและจังหวัดที่ไหลผ่าน",
        ),
        (4, "月亮为什么会发光？"),
    ]
    docs = [
        (10 * item_id + n, f"{text[3] * n}{text}{text[5] * 9}")
        for item_id, text in items
        for n in range(7)
    ]
    docs += [
        (17, items[0][1].replace("，", ", ")),
        (18, items[0][1].replace("火车", "汽车").replace("正确", "对")),
    ]
    expected = [(doc_id, doc_id // 10) for doc_id, _ in docs]
    clean_docs = [
        (-item_id, embed_passage(text[:15], item_id)) for item_id, text in items[:3]
    ]
    clean_docs += [
        (100 + seed, "".join(random.Random(seed).choices(items[2][1], k=400)))
        for seed in range(20)
    ]
    assert find_contaminated_pairs(spark, docs + clean_docs, items) == to_sorted_tuples(
        expected
    )
    decontaminated_df = drop_contaminated(
        spark.createDataFrame(docs + clean_docs, DOCUMENTS_SCHEMA),
        spark.createDataFrame(items, ITEMS_SCHEMA),
    )
    assert to_sorted_tuples(decontaminated_df) == to_sorted_tuples(clean_docs)


def test_short_items_are_matched_verbatim_and_flagged(spark):
    items = [
        (1, generate_text(1, 5)),
        (2, "Who wrote Moby Dick?"),
        (3, "你好"),
        (4, "Syzygy"),
    ]
    docs = [
        (item_id, embed_passage(text.upper(), item_id)) for item_id, text in items
    ] + [(5, "syzygy")]
    docs += [
        (6, "Dick, who wrote Moby?"),
        (7, "Who really wrote Moby Dick"),
        (8, "好你 syzygys"),
        (9, "Moby Dick"),
    ]
    docs_df = spark.createDataFrame(docs, DOCUMENTS_SCHEMA)
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    matches_df = find_contamination(docs_df, benchmark_df).select(
        "doc_id", "item_id", "is_short"
    )
    assert to_sorted_tuples(matches_df) == [
        (1, 1, False),
        (2, 2, True),
        (3, 3, True),
        (4, 4, True),
        (5, 4, True),
    ]
    assert to_sorted_tuples(
        drop_contaminated(docs_df, benchmark_df, spare_short=True)
    ) == to_sorted_tuples(docs[1:])


def test_detects_most_paraphrases(spark):
    def paraphrase(text, seed):
        rng = random.Random(seed)
        words = replace_random_words(text, 6, seed).split()
        for _ in range(2):
            words.insert(
                rng.randrange(len(words)), words.pop(rng.randrange(len(words)))
            )
            words.insert(rng.randrange(len(words)), "ba")
        return " ".join(words)

    items = [(seed, generate_text(seed, 36)) for seed in range(200)]
    matches = find_contaminated_pairs(
        spark,
        [(seed, embed_passage(paraphrase(text, seed), seed)) for seed, text in items],
        items,
    )
    assert all(doc_id == item_id for doc_id, item_id in matches)
    assert len(matches) >= 0.9 * len(items)


def test_partial_question_is_contamination_only_with_its_answer(spark):
    question_words = [f"term{i}" for i in range(20)]
    partial_question = " ".join(question_words[:12])
    docs = [
        (1, f"{partial_question} and so it is Forty-Two."),
        (2, f"{partial_question} and so it is seven."),
        (3, "It is forty two."),
    ]
    docs += [(seed, generate_text(seed, 200)) for seed in range(10, 40)]
    benchmark_df = spark.createDataFrame(
        [(0, " ".join(question_words), "forty two")], f"{ITEMS_SCHEMA}, answer string"
    )
    assert to_sorted_tuples(
        drop_contaminated(spark.createDataFrame(docs, DOCUMENTS_SCHEMA), benchmark_df)
    ) == to_sorted_tuples(docs[1:])


def test_ignores_prefix_shared_by_all_items(spark):
    prefix = "Read the text below and say which answer is right"
    items = [(seed, f"{prefix} {generate_text(seed, 40)}") for seed in range(30)]
    docs = [(seed, embed_passage(prefix, seed)) for seed in range(100, 160)] + [
        (7, embed_passage(items[7][1], 7))
    ]
    assert find_contaminated_pairs(spark, docs, items) == [(7, 7)]


def test_ignores_long_boilerplate_at_any_position_and_across_blocks(spark):
    prompt = "The following is a multiple choice question about general knowledge so answer it with one letter only"
    items = [(seed, f"{prompt} {generate_text(seed, 20)}") for seed in range(20)]
    items += [
        (seed, f"first{seed} a{seed} b{seed} {prompt} c{seed} d{seed} e{seed}")
        for seed in range(20, 30)
    ]
    items += [(seed, f"{prompt} term{seed}") for seed in range(30, 40)]
    items += [(seed, generate_text(99, 30)) for seed in range(40, 50)]
    docs = [(seed, embed_passage(prompt, seed)) for seed in range(100, 150)] + [
        (150, embed_passage("term31", 0))
    ]
    docs += [(seed, embed_passage(items[seed][1], seed)) for seed in (7, 22, 33)]
    docs += [
        (8, embed_passage(generate_text(8, 20), 8)),
        (40, embed_passage(replace_random_words(generate_text(99, 30), 2, 0), 40)),
    ]
    expected = [(seed, seed) for seed in (7, 8, 22, 33)] + [
        (40, item_id) for item_id in range(40, 50)
    ]
    assert find_contaminated_pairs(
        spark, docs, items, rules=DecontaminationConfig(block_bytes=600)
    ) == to_sorted_tuples(expected)


def test_matches_are_independent_of_candidate_batch_size(spark, monkeypatch):
    items = [
        f"{generate_text(0, 9)} {generate_text(seed, 30)}" for seed in range(1, 21)
    ] + [f"rare {generate_text(n, 7)}" for n in range(20)]
    docs = [embed_passage(text, seed) for seed, text in enumerate(items)]
    latent_space = latent.fit_latent_space(
        spark.createDataFrame(list(enumerate(docs)), DOCUMENTS_SCHEMA), 7, 32
    )
    block = pa.table(
        {"item_id": range(40), "text": items, "answer": pa.nulls(40, pa.string())}
    )
    block = block.append_column("shared", pa.nulls(40, pa.list_(pa.int64())))
    index = BenchmarkIndex(block, latent_space, DecontaminationConfig())
    embedded_docs = embed_texts(pa.array(docs), latent_space)
    baseline = sorted(index.leaks(embedded_docs))
    assert {(doc_idx, item_idx) for doc_idx, item_idx, _ in baseline} >= {
        (i, i) for i in range(40)
    }
    monkeypatch.setattr(decontamination, "ROWS_AT_ONCE", 50)
    monkeypatch.setattr(decontamination, "PAIRS_AT_ONCE", 7)
    assert sorted(index.leaks(embedded_docs)) == baseline


def test_multiple_blocks_share_one_corpus_pass(spark, monkeypatch):
    map_texts_spy = Mock(wraps=decontamination.map_texts)
    monkeypatch.setattr(decontamination, "map_texts", map_texts_spy)
    items = [(seed, generate_text(seed, 30)) for seed in range(40)]
    docs = [(seed, embed_passage(text, seed)) for seed, text in items]
    block_bytes = sum(len(text) + 1 for _, text in items) // 12 + 1
    for blocks_per_pass, expected_passes in ((16, 1), (5, 3)):
        map_texts_spy.reset_mock()
        config = DecontaminationConfig(
            block_bytes=block_bytes, blocks_per_pass=blocks_per_pass
        )
        assert find_contaminated_pairs(
            spark, docs, items, rules=config
        ) == to_sorted_tuples((seed, seed) for seed in range(40))
        corpus_passes = [
            call
            for call in map_texts_spy.call_args_list
            if "document" in call.args[0].columns
        ]
        assert (len(corpus_passes), map_texts_spy.call_count) == (
            expected_passes,
            expected_passes + 1,
        )


def test_benchmark_is_clustered_on_executors(spark, monkeypatch):
    driver_pid = os.getpid()
    original_cluster = decontamination._cluster

    def cluster_on_executor(vectors, num_clusters):
        if os.getpid() == driver_pid:
            raise RuntimeError("clustered outside a task")
        return original_cluster(vectors, num_clusters)

    monkeypatch.setattr(decontamination, "_cluster", cluster_on_executor)
    assert find_contaminated_pairs(
        spark,
        [(1, embed_passage(generate_text(1, 30), 1))],
        [(7, generate_text(1, 30))],
    ) == [(1, 7)]


def test_empty_benchmark_matches_nothing(spark):
    assert find_contaminated_pairs(spark, [(1, generate_text(1, 50))], []) == []


def test_query_matches_substring_search(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    docs, items = (
        queries.read_table(spark, data_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    expected = [
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text.lower() in doc.text.lower()
    ]
    assert expected
    assert to_sorted_tuples(
        queries.benchmark_leaks(spark, data_dir).select("doc_id", "item_id")
    ) == to_sorted_tuples(expected)
