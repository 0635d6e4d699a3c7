"""Queries that run each operator on a full table with production parameters. Each takes (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.llm.chat_threads import format_conversations, thread_messages
from tallyhall.llm.collocations import mine_collocations, top_collocations
from tallyhall.llm.decontamination import find_contamination
from tallyhall.llm.frames import select_id_and_text
from tallyhall.llm.hard_negatives import mine_hard_negatives
from tallyhall.llm.language_id import identify_languages, learn_profiles
from tallyhall.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tallyhall.llm.mixing import allocate_copies
from tallyhall.llm.near_dedup import find_near_duplicates
from tallyhall.llm.neighbours import nearest_neighbours
from tallyhall.llm.quality import fit_quality_model, score_quality
from tallyhall.llm.secret_scan import PATTERNS, find_secrets
from tallyhall.llm.signatures import SimilarityConfig
from tallyhall.llm.toxicity import score_toxicity
from tallyhall.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    label_pages_by_quality,
    create_rule_table,
)

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read one column of the ``labels`` table as (doc_id, label)."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's total and dropped line counts and a digest of the remaining text."""
    docs = select_id_and_text(read_table(spark, data_dir, "documents"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return apply_bitmaps(docs, build_keep_bitmaps(docs)).select(
        "doc_id", "lines.*", digest
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation branch as paginated ChatML in reply order, without the quotes used for threading."""
    return format_conversations(
        thread_messages(read_table(spark, data_dir, "conversations"))
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on 4-word shingles, and whether to keep the document."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern match counts by kind, a digest of the matches, and all spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's total and target, and the words it contributes to the mix."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    allocation_df = allocate_copies(read_table(spark, data_dir, "documents"))
    return allocation_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, holding out a fifth of the labels from training."""
    held_out = _in_fold(0, folds=5)
    labels = read_labels(spark, data_dir, "toxic").filter(~held_out)
    scores = score_toxicity(read_table(spark, data_dir, "documents"), labels)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", _predicted_label(), "evidence"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains the item, verbatim or paraphrased."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the static rules, falling back to its host's rate of low-quality pages."""
    pages = read_table(spark, data_dir, "pages")
    model = fit_quality_model(
        read_table(spark, data_dir, "documents"),
        read_labels(spark, data_dir, "quality"),
    )
    return classify_urls(
        pages, label_pages_by_quality(pages, model), create_rule_table(spark, URL_RULES)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and bad line count, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, folds=3)
    model = fit_quality_model(
        docs, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    num_bad_lines = F.size(F.filter("line_scores", lambda score: score < 0.5)).alias(
        "n_bad_lines"
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", _predicted_label(), num_bad_lines
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents when training the profiles."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, folds=3)
    predictions = identify_languages(docs, learn_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def training_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five positives, each with ten hard negatives, for each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return mine_hard_negatives(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def strongest_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words that occur at least 100 times."""
    return top_collocations(
        mine_collocations(read_table(spark, data_dir, "documents")), 2000
    )


def _in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _predicted_label() -> Column:
    return (F.col("score") >= 0.5).cast("int").alias("predicted")
