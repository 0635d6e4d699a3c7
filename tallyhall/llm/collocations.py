"""Mine collocations: frequent phrases whose words co-occur far more often than expected by chance.

Each split of a phrase into two parts has a lift: the phrase's count divided by the count expected if the parts were
independent. A phrase is scored by its minimum lift, so a strong pair with an unrelated word attached scores low. The
counts come from ``phrase_counts``.

Edge cases: a null language becomes ``und``, and null or empty text has no words. Long texts are never truncated, and
duplicate rows are counted every time. Ties between splits go to the earliest. Ties in score are broken by higher count,
then by the phrase's byte order. Only ``lang`` and ``text`` are read. Empty input returns an empty result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.frames import prepare_lookup_table
from tallyhall.llm.phrase_counts import PhraseCountConfig, count_frequent_phrases
from tallyhall.operators.windows import number_rows
from tallyhall.scratch import materialize

PHRASE_KEY = ["lang", "phrase"]


def mine_collocations(
    docs: DataFrame,
    config: PhraseCountConfig = PhraseCountConfig(),
    subsumption_percent: int = 100,
) -> DataFrame:
    """Count the frequent phrases in ``docs`` (lang, text) per language and score them with ``score_phrases``."""
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    return score_phrases(
        count_frequent_phrases(docs.select(lang, F.col("text").cast("string")), config),
        subsumption_percent,
    )


def score_phrases(counts: DataFrame, subsumption_percent: int = 100) -> DataFrame:
    """Score the multi-word phrases in the materialized output of ``count_frequent_phrases``.

    Returns lang, phrase, a, l, r, n and score. ``a`` is the phrase count, ``l`` and ``r`` are the counts of the two
    parts of its weakest split, and ``n`` is the language's total word count. The score is exactly
    ``floor(1000 * a * n / (l * r))``. A phrase is dropped if a longer phrase containing it accounts for at least
    ``subsumption_percent`` of its occurrences.
    """
    count_lookup = prepare_lookup_table(counts)
    num_words = F.size(F.split("phrase", " "))
    split_index = F.col("cut")
    splits = materialize(
        counts.filter(F.col("phrase").contains(" "))
        .select(
            *PHRASE_KEY,
            F.col("count").alias("a"),
            F.explode(F.sequence(F.lit(1), num_words - 1)).alias("cut")
        )
        .withColumn(
            "head",
            F.call_function(
                "substring_index", F.col("phrase"), F.lit(" "), split_index
            ),
        )
        .withColumn(
            "tail",
            F.call_function(
                "substring_index", F.col("phrase"), F.lit(" "), split_index - num_words
            ),
        )
        .join(count_lookup.toDF("lang", "head", "l"), ["lang", "head"])
        .join(count_lookup.toDF("lang", "tail", "r"), ["lang", "tail"])
        .join(
            prepare_lookup_table(
                counts.filter("phrase = ''").selectExpr("lang", "count AS n")
            ),
            "lang",
        )
    )
    subphrases = splits.selectExpr(
        "lang", "a", "stack(2, head, l, tail, r) AS (phrase, count)"
    )
    subsumed = (
        subphrases.filter(100 * F.col("a") >= subsumption_percent * F.col("count"))
        .select(*PHRASE_KEY)
        .distinct()
    )
    score = F.expr(
        "1000 * CAST(a AS DECIMAL(38)) * n DIV (CAST(l AS DECIMAL(38)) * r)"
    ).alias("score")
    weakest_splits = splits.groupBy(*PHRASE_KEY, "a", "n").agg(
        F.min(F.struct(score, "cut", "l", "r")).alias("weakest")
    )
    return weakest_splits.join(subsumed, PHRASE_KEY, "anti").select(
        *PHRASE_KEY, "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def top_collocations(scored: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` phrases per language with a 1-based ``rank``. Large languages are ranked across many tasks."""
    with_sort_keys = scored.withColumns(
        {"minus_score": -F.col("score"), "minus_a": -F.col("a")}
    )
    ranked = number_rows(
        with_sort_keys, ["lang"], ["minus_score", "minus_a", "phrase"], "rank"
    )
    return ranked.filter(F.col("rank") <= top_k).select(
        "lang", "rank", *scored.drop("lang").columns
    )
