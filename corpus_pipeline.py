"""Five-stage pipeline that turns raw documents into a training data mix.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <input folder> <output folder>

The input folder contains ``documents``, ``labels`` and ``benchmark``. Each stage consumes the previous stage's output,
which is written to Parquet and read back. Every stage except the last preserves its input columns, whatever the
schema. See each operator's module for how it handles nulls and duplicate rows.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall import build_session
from tallyhall.llm.decontamination import drop_contaminated
from tallyhall.llm.frames import unique_column_name
from tallyhall.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tallyhall.llm.mixing import mix_sources
from tallyhall.llm.near_dedup import drop_near_duplicates
from tallyhall.llm.quality import drop_low_quality, fit_quality_model
from tallyhall.llm.queries import read_labels, read_table
from tallyhall.scratch import new_scratch_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the line classifier on the labelled documents and drop the documents it rejects."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_labels(spark, sf_dir, "quality"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long lines shared by five or more documents, update ``n_chars`` and drop documents that become blank."""
    counts_col = unique_column_name(docs, "lines")
    deduped_df = apply_bitmaps(docs, build_keep_bitmaps(docs), counts_col)
    is_changed = F.col(counts_col)["n_dropped"] > 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", F.when(is_changed, length).otherwise(F.col("n_chars"))
        )
    return deduped_df.filter(~is_changed | F.col("text").rlike(r"\S")).drop(counts_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity of at least 0.8)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source to its target weight. ``copy`` indexes the copies of a document."""
    return mix_sources(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Stage outputs remain in the shared folder; intermediate tables are deleted."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    input_dir, output_dir = sys.argv[1:]
    run(build_session(), input_dir).write.parquet(output_dir)
