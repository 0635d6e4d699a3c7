import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhall.llm import queries
from tallyhall.scratch import materialize
from tests.llm.corpora import replace_random_words, generate_text, to_sorted_tuples

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = "Document keep_runs lines edit score size origin plan label draw node count host rank width message".split()
CONFLICTING_COLUMNS += "shard block windows seed key phrase code lang_pred".split()
QUERIES = [
    queries.deduplicated_lines,
    queries.formatted_conversations,
    queries.nearest_vectors,
    queries.near_duplicate_groups,
    queries.secret_spans,
    queries.source_mix,
    queries.toxicity_scores,
    queries.benchmark_leaks,
    queries.url_verdicts,
    queries.quality_scores,
    queries.document_languages,
    queries.training_triplets,
    queries.strongest_collocations,
]
FOOTER = "This footer is repeated below a good many of the documents."
BENCHMARK_ITEM = generate_text(777, 30)


def write_tables(spark, data_dir, extra_columns=(), **rows_by_table):
    for name, schema in SCHEMAS.items():
        df = spark.createDataFrame(rows_by_table.get(name, []), schema).coalesce(1)
        extra_exprs = {
            column: F.lit("extra")
            for column in extra_columns
            if column not in df.columns
        }
        df.withColumns(extra_exprs).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def planted_folder(spark, tmp_path_factory):
    """Write synthetic tables with known defects and return their directory.

    Documents 0-5 share a footer, 40-59 are low quality, 60 and 61 are exact and near duplicates,
    and 62 contains a benchmark item.
    """
    texts = {
        doc_id: f"{generate_text(doc_id, 120).capitalize()}." for doc_id in range(63)
    }
    texts |= {doc_id: texts[doc_id].replace(" ", "$$$ ") for doc_id in range(40, 60)}
    texts |= {doc_id: f"{texts[doc_id]}\n{FOOTER}" for doc_id in range(6)}
    texts |= {
        60: texts[10],
        61: replace_random_words(texts[11], 1, 0),
        62: f"{texts[62]} {BENCHMARK_ITEM}.",
        None: f"{generate_text(99, 20_000)}.",
    }
    documents = [
        (doc_id, text, None, ("a", "b", None)[len(text) % 3], len(text))
        for doc_id, text in texts.items()
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("planted"),
        CONFLICTING_COLUMNS,
        documents=[
            *documents,
            documents[20],
            (70, None, None, None, None),
            (71, "", "en", "a", 0),
        ],
        labels=[(doc_id, int(doc_id < 40), 0) for doc_id in [*range(0, 60, 2), 70, 71]],
        benchmark=[(0, BENCHMARK_ITEM)],
        embeddings=[(0, [1.0, 2.0], 0), (1, [2.0, 1.0], 0), (2, [1.0, 1.0], 1)],
        pages=[(0, "http://example.org/", "<p>Hello</p>")],
        conversations=[(0, 0, "user", "Hello")],
    )


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_return_empty_results(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


@pytest.mark.parametrize("query", QUERIES)
def test_extra_input_columns_do_not_leak_into_results(spark, planted_folder, query):
    rows = query(spark, planted_folder).collect()
    assert rows
    assert not any("extra" in tuple(row) for row in rows)


def test_document_operators_handle_pathological_texts(spark, tmp_path):
    """Use deliberately corrupted texts: a huge token, a long run of newlines, heavy repetition and invalid UTF-8."""
    texts = [
        b"a0" * 2_000_000,
        b"\n" * 300_000,
        f"{BENCHMARK_ITEM} ".encode() * 5_000,
        b"\xff\xe2 ab" * 20,
        b"\0",
    ] * 2
    data_dir = write_tables(
        spark,
        tmp_path,
        labels=[(doc_id, 1, doc_id % 2) for doc_id in range(5)],
        benchmark=[(0, BENCHMARK_ITEM)],
    )
    raw_df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text binary")
    docs_df = raw_df.selectExpr(
        "doc_id", "string(text)", "'en' AS lang", "'web' AS source", "0L AS n_chars"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet", mode="append")
    for query in (
        queries.secret_spans,
        queries.toxicity_scores,
        queries.document_languages,
    ):
        assert len(query(spark, data_dir).collect()) == len(texts)
    assert queries.strongest_collocations(spark, data_dir).first().a >= 2 * 4_999
    assert to_sorted_tuples(corpus_pipeline.run(spark, data_dir).select("doc_id")) == [
        (0,),
        (3,),
        (4,),
    ]


def test_each_stage_removes_expected_defects(spark, planted_folder):
    docs_df = queries.read_table(spark, planted_folder, "documents")
    input_dtypes = docs_df.dtypes
    removed_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, planted_folder))
        assert output_df.dtypes == input_dtypes
        removed_ids_by_stage.append(
            sorted(
                row.doc_id
                for row in docs_df.select("doc_id")
                .exceptAll(output_df.select("doc_id"))
                .collect()
            )
        )
        docs_df = output_df
    assert removed_ids_by_stage == [[*range(40, 60), 70, 71], [], [20, 60, 61], [62]]
    assert to_sorted_tuples(
        docs_df.filter(F.col("text").contains(FOOTER)).select("doc_id")
    ) == [(5,)]
    assert docs_df.filter("n_chars != length(text)").isEmpty()
    mixed_df = corpus_pipeline.mix_to_target_weights(spark, docs_df, planted_folder)
    assert to_sorted_tuples(mixed_df.select(CONFLICTING_COLUMNS).distinct()) == [
        ("extra",) * len(CONFLICTING_COLUMNS)
    ]
    assert mixed_df.drop("copy").subtract(docs_df).isEmpty()


def test_pipeline_output_has_no_duplicates_or_benchmark_contamination(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    texts = [
        row.text
        for row in corpus_pipeline.run(spark, data_dir).filter("copy = 1").collect()
    ]
    assert len(set(texts)) == len(texts) > 100
    benchmark_items = queries.read_table(spark, data_dir, "benchmark").collect()
    assert not any(item.text in text for item in benchmark_items for text in texts)
