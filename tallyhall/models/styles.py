"""Cluster players into playing styles with k-means on their score distributions, as a basis for fair divisions."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.rules import MAX_GUESSES, DEFAULT_RULES, Rules
from tallyhall.schemas import PLAYER
from tallyhall.scratch import materialize


def build_player_profiles(scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build each player's ``profile``: their score distribution over one to six guesses and the penalty."""
    score = F.col("score")
    outcomes = _possible_scores(rules)
    return (
        scores.filter(score.isin(outcomes))
        .groupBy(*PLAYER)
        .agg(
            F.count("*").alias("scored_days"),
            F.avg(score).alias("average"),
            F.array(
                *(F.count_if(score == outcome) / F.count("*") for outcome in outcomes)
            ).alias("profile"),
        )
    )


def cluster_styles(
    scores: DataFrame, rules: Rules = DEFAULT_RULES, num_styles: int = 4, seed: int = 1
) -> DataFrame:
    """Return player profiles with a ``style`` cluster fitted across all leagues. Style 0 has the best mean score."""
    players = materialize(build_player_profiles(scores, rules))
    distinct_profiles = [
        row.profile for row in players.select("profile").distinct().take(num_styles + 1)
    ]
    if len(distinct_profiles) <= num_styles:
        # K-means needs more distinct points than clusters, so fall back to one style per profile.
        distinct_profiles.sort(
            key=lambda profile: (np.dot(profile, _possible_scores(rules)), profile)
        )
        profiles = F.lit(distinct_profiles).cast("array<array<double>>")
        return players.withColumn(
            "style", F.array_position(profiles, F.col("profile")).cast("int") - 1
        )
    features_df = players.withColumn("features", array_to_vector("profile"))
    model = KMeans(k=num_styles, seed=seed, tol=1e-3).fit(features_df)
    mean_scores = np.array(model.clusterCenters()) @ _possible_scores(rules)
    style_by_cluster = F.lit(mean_scores.argsort().argsort().tolist())
    return model.transform(features_df).select(
        *players.columns, F.get(style_by_cluster, "prediction").alias("style")
    )


def style_profiles(players: DataFrame) -> DataFrame:
    """Return the number of ``players`` and the mean ``profile`` for each style."""
    mean_profile = F.array(
        *(F.avg(F.col("profile")[outcome]) for outcome in range(MAX_GUESSES + 1))
    )
    return players.groupBy("style").agg(
        F.count("*").alias("players"), mean_profile.alias("profile")
    )


def _possible_scores(rules: Rules) -> list[int]:
    return [*range(1, MAX_GUESSES + 1), rules.penalty]
