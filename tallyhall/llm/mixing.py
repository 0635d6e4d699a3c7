"""Mix sources to target weights by Pareto order sampling (Rosén, 1997).

Each source gets a target word count. Its documents are first replicated as many whole times as fit in the target. The
remainder is sampled: documents are ranked by the odds of a uniform draw divided by their inclusion odds, and selected
in rank order while that moves the total closer to the target. A source therefore misses its target by at most half a
document. A histogram of ranks locates the narrow bin containing the cutoff, which avoids sorting each source.
Sources can have high cardinality (e.g. crawl hosts): they share one task only after a check confirms there are few.

Edge cases: null text has zero words, and documents with zero words are never selected. A null source is treated like
any other. Draws depend only on id, text and seed, so results are deterministic and null ids are supported. Duplicate
rows are numbered and sampled independently. Long texts are never split. Other columns are passed through regardless of
their names. Empty input produces an empty result.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.llm.frames import (
    prepare_lookup_table,
    map_texts,
    unique_column_name,
    with_text_metric,
)
from tallyhall.llm.words import tokenize_whitespace
from tallyhall.operators.windows import number_rows
from tallyhall.scratch import materialize
from tallyhall.sizing import coalesce_if_tiny


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence cycled over the sources
    in code point order, nulls last. The total budget is ``share`` times the corpus word count. Each target is capped at
    ``max_copies`` times the source size, and the excess is redistributed to the other sources by weight. Within a
    source, the probability of an extra copy is proportional to ``importance`` applied to the document's word count.
    The default slightly downweights very short documents.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    share: float = 1.0
    max_copies: int = 3
    importance: Callable[[Column], Column] = F.log1p
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.share < 0 or self.max_copies < 1:
            raise ValueError(
                "a recipe needs weights and a share that are not negative, and at least one copy"
            )


def allocate_copies(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return doc_id, source, size (in words), source_size, target and copies for each (doc_id, text, source) row."""
    sizes, _ = _compute_document_sizes(docs, config)
    rows = sizes.join(_build_sampling_plan(sizes, config), "origin")
    copies = _num_copies(F.col("size"), F.col("draw"), F.col("plan"), config).alias(
        "copies"
    )
    return rows.select(
        "doc_id", "origin.source", "size", "plan.source_size", "plan.target", copies
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each row once per copy assigned by ``allocate_copies``, adding or replacing a 1-based ``copy`` column."""
    (sizes, duplicate_keys), size_col = _compute_document_sizes(
        docs, config
    ), unique_column_name(docs, "size")
    sized_docs = with_text_metric(docs, size_col, "long", _word_counts)
    draw = uniform_draw(config.seed)
    rows = sized_docs.select(
        F.struct("*").alias("row"),
        _source_join_key().alias("origin"),
        draw.alias("draw"),
    )
    rows = _reseed_duplicate_draws(rows, duplicate_keys).join(
        _build_sampling_plan(sizes, config), "origin"
    )
    copies = _num_copies(F.col("row")[size_col], F.col("draw"), F.col("plan"), config)
    copy_numbers = F.slice(
        F.sequence(F.lit(1), F.lit(config.max_copies)), 1, copies.cast("int")
    )
    rows = rows.select("row", F.explode(copy_numbers).alias("copy"))
    return (
        rows.select(F.col("row").withField("copy", F.col("copy")).alias("row"))
        .select("row.*")
        .drop(size_col)
    )


def _word_counts(texts: pa.Array) -> np.ndarray:
    return np.diff(tokenize_whitespace(texts).bounds)


def _source_join_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source"))


def uniform_draw(seed: int) -> Column:
    """Return a deterministic pseudo-random value in the open interval (0, 1) for each document."""
    return _hash_to_uniform(
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), "text")
    )


def _hash_to_uniform(hash_value: Column) -> Column:
    return (F.shiftrightunsigned(hash_value, 12) + 0.5) / 2**52


def _compute_document_sizes(
    docs: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame | None]:
    """Return (doc_id, origin, draw, size) per row, and the original (origin, draw) keys of duplicate rows, if any.

    Duplicate rows are reseeded, so each row has its own draw.
    """
    draw = uniform_draw(config.seed).alias("draw")
    rows = docs.select(
        F.col("doc_id").cast("long"),
        _source_join_key().alias("origin"),
        draw,
        F.col("text").cast("string"),
    )
    schema = "doc_id long, origin struct<source: string>, draw double, size long"
    sizes = materialize(
        map_texts(
            rows,
            lambda batch: [*batch.columns[:3], _word_counts(batch["text"])],
            schema,
        )
    )
    duplicate_keys = materialize(
        sizes.groupBy("origin", "draw").count().filter("count > 1").drop("count")
    )
    if duplicate_keys.isEmpty():
        return sizes, None
    duplicate_keys = prepare_lookup_table(duplicate_keys)
    return materialize(_reseed_duplicate_draws(sizes, duplicate_keys)), duplicate_keys


def _reseed_duplicate_draws(
    rows: DataFrame, duplicate_keys: DataFrame | None
) -> DataFrame:
    """Rehash duplicate draws with each row's ordinal. Numbering stays distributed even for heavily skewed keys."""
    if duplicate_keys is None:
        return rows
    duplicates = rows.join(duplicate_keys, duplicate_keys.columns, "semi").withColumn(
        "spread", F.monotonically_increasing_id()
    )
    numbered = number_rows(
        materialize(duplicates),
        duplicate_keys.columns,
        ["spread"],
        "ordinal",
        stored=True,
    )
    reseeded = numbered.withColumn(
        "draw", _hash_to_uniform(F.xxhash64("draw", "ordinal"))
    ).select(*rows.columns)
    return reseeded.unionByName(
        rows.join(duplicate_keys, duplicate_keys.columns, "anti")
    )


def _pareto_rank(
    size: Column, draw: Column, scale: Column, config: MixConfig
) -> Column:
    """Return the Pareto rank q (draw odds / inclusion odds) as q / (1 + q). It is 0 at inclusion probability 1."""
    probability = F.least(F.lit(1.0), scale * config.importance(size))
    return (
        draw * (1 - probability) / (draw * (1 - probability) + (1 - draw) * probability)
    )


def _num_copies(size: Column, draw: Column, plan: Column, config: MixConfig) -> Column:
    is_sampled = F.coalesce(
        _pareto_rank(size, draw, plan["scale"], config) <= plan["last_rank"],
        F.lit(False),
    )
    return F.when(size > 0, plan["whole_copies"] + is_sampled.cast("long")).otherwise(0)


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    single_group = sources.withColumns({"group": F.lit(0), "is_null": source.isNull()})
    numbered = number_rows(single_group, ["group"], ["is_null", "origin"], "place")
    weight = F.lit([float(value) for value in weights])[
        (F.col("place") - 1) % len(weights)
    ]
    return numbered.select(*sources.columns, weight.alias("weight"))


def _solve_words_per_weight(sources: DataFrame, config: MixConfig) -> float:
    """Solve for words per unit of weight, redistributing the excess of capped sources until no more hit the cap.

    Each iteration runs one aggregation over the sources and collects at most two rows per configured weight.
    """
    words_per_weight = 0.0
    cap = F.col("source_size") * config.max_copies
    while True:
        grouped = sources.groupBy(
            "weight", (cap < F.col("weight") * words_per_weight).alias("is_capped")
        )
        totals = grouped.agg(
            F.count("*").alias("sources"), F.sum("source_size").alias("words")
        ).collect()
        uncapped_weight = math.fsum(
            row.weight * row.sources for row in totals if not row.is_capped
        )
        capped_words = config.max_copies * sum(
            row.words for row in totals if row.is_capped
        )
        remaining_words = config.share * sum(row.words for row in totals) - capped_words
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return words_per_weight
        words_per_weight = remaining_words / uncapped_weight


def _compute_source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source from materialized totals, splitting its target into whole copies and a remainder."""
    size = F.col("size")
    # Sum as decimals because floating-point sums depend on row order.
    mass = (
        F.sum(F.when(size > 0, size * config.importance(size)).cast("decimal(38, 6)"))
        .cast("double")
        .alias("mass")
    )
    sources = sizes.groupBy("origin").agg(
        F.sum(size).alias("source_size"), F.count("*").alias("rows"), mass
    )
    sources = materialize(_with_source_weights(sources, config.weights))
    cap = (F.col("source_size") * config.max_copies).cast("double")
    target = F.least(
        cap,
        F.col("weight") * _solve_words_per_weight(coalesce_if_tiny(sources), config),
    )

    whole_copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sources = sources.withColumn("target", target).withColumn(
        "whole_copies", whole_copies
    )
    sources = sources.withColumn(
        "remainder", F.col("target") - F.col("whole_copies") * F.col("source_size")
    )
    return sources.withColumn("scale", F.try_divide("remainder", "mass")).drop(
        "weight", "mass"
    )


def _build_sampling_plan(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return an (origin, plan) lookup table with the per-source parameters that determine a document's copy count."""
    targets = _compute_source_targets(sizes, config)
    rank = _pareto_rank(F.col("size"), F.col("draw"), F.col("scale"), config)
    ranked = (
        sizes.join(prepare_lookup_table(targets), "origin")
        .filter("size > 0 AND remainder > 0")
        .withColumn("rank", rank)
    )
    # Use sqrt(rows) bins per source so that both the histogram and the cutoff bin fit in a single task.
    ranked = ranked.withColumn("bin", F.floor(F.col("rank") * F.sqrt("rows")))

    bins = ranked.groupBy("origin", "bin").agg(
        F.sum("size").alias("words"), F.first("remainder").alias("remainder")
    )
    words_before_bin = F.sum("words").over(
        Window.partitionBy("origin").orderBy("bin")
    ) - F.col("words")
    bins = bins.select(
        "origin", "bin", "words", (F.col("remainder") - words_before_bin).alias("room")
    )
    cutoff_bins = materialize(bins.filter("room > 0 AND room <= words").drop("words"))

    cutoff_bin_ranks = ranked.join(
        prepare_lookup_table(cutoff_bins), ["origin", "bin"]
    ).groupBy("origin", "rank")
    cutoff_bin_ranks = cutoff_bin_ranks.agg(
        F.sum("size").alias("words"), F.first("room").alias("room")
    )
    midpoint = (
        F.sum("words").over(Window.partitionBy("origin").orderBy("rank"))
        - F.col("words") / 2
    )
    by_source = cutoff_bin_ranks.withColumn("fits", midpoint <= F.col("room")).groupBy(
        "origin"
    )
    # If no document in the cutoff bin fits, set the cutoff just below the bin's lowest rank.
    cutoff_rank = F.coalesce(
        F.max(F.when(F.col("fits"), F.col("rank"))), F.min("rank") * (1 - 2**-52)
    )
    plans = targets.join(
        by_source.agg(cutoff_rank.alias("last_rank")), "origin", "left"
    )
    plan = F.struct(
        "source_size", "target", "whole_copies", "scale", "last_rank"
    ).alias("plan")
    return prepare_lookup_table(materialize(plans.select("origin", plan)))
