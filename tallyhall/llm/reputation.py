"""Empirical-Bayes reputation scores for web hosts.

The model is hierarchical: a host's bad-page rate has a beta prior centred on the rate of its registered domain, the
domain's on that of its suffix, and the suffix's on the global rate. The dispersion at each level is estimated from the
counts by the method of moments. A host with few labelled pages is shrunk towards its siblings, one with many is
dominated by its own data, and one with none falls back to the prior. Pages are aggregated per host first, so very large
hosts add no downstream cost.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.arrays import sigmoid
from tallyhall.llm.frames import map_batches
from tallyhall.llm.hosts import with_suffix_and_domain
from tallyhall.scratch import materialize

# Bounds on the intraclass correlation between pages of one child, equivalent to prior strengths of 1 to 999 pages.
MIN_CORRELATION, MAX_CORRELATION = 0.001, 0.5
# Domains under the same suffix have unrelated owners, so the suffix prior is capped at a strength of two pages.
MIN_DOMAIN_CORRELATION = 1 / 3
# Initial estimate, also used as the fallback for a level where no parent has two labelled children to compare.
DEFAULT_CORRELATION = 0.05
REPUTATION_SCHEMA = "site string, domain string, suffix string, labelled long, bad_rate double, bad_rate_at_least double"


def compute_host_reputation(
    pages: DataFrame, confidence: float = 0.95, suffix_list: DataFrame | None = None
) -> DataFrame:
    """Return domain, suffix, labelled, bad_rate and bad_rate_at_least for each site in ``pages`` (site, bad).

    ``bad`` is a boolean, or null for an unlabelled page. ``bad_rate`` is the posterior mean. ``bad_rate_at_least`` is
    the lower credible bound, which the true rate exceeds with probability ``confidence``. See
    ``with_suffix_and_domain`` for ``suffix_list``.
    """
    counts_df = pages.groupBy("site").agg(
        F.count("bad").alias("n"), F.count_if("bad").alias("bad")
    )
    sites_df = materialize(with_suffix_and_domain(materialize(counts_df), suffix_list))
    site_correlation, domains_df = _pool_child_counts(sites_df, ["suffix", "domain"])
    domain_correlation, suffixes_df = _pool_child_counts(
        domains_df, ["suffix"], MIN_DOMAIN_CORRELATION
    )
    suffix_correlation, totals_df = _pool_child_counts(suffixes_df, [])
    n, n_bad = totals_df.first()

    df = sites_df.withColumnsRenamed({"n": "site_n", "bad": "site_bad"})
    df = df.join(
        domains_df.toDF("suffix", "domain", "domain_n", "domain_bad"),
        ["suffix", "domain"],
    )
    df = df.join(suffixes_df.toDF("suffix", "suffix_n", "suffix_bad"), "suffix")
    df = df.withColumns(
        {
            "mean": F.lit(((n_bad or 0) + 0.5) / ((n or 0) + 1)),
            "strength": F.lit(0.0) + (n or 0) + 1,
        }
    )
    df = _derive_child_prior(df, suffix_correlation)
    for parent, child, correlation in (
        ("suffix", "domain", domain_correlation),
        ("domain", "site", site_correlation),
    ):
        # Build each child's prior from its siblings only, to avoid double-counting its own pages.
        child_weight = _effective_sample_weight(F.col(f"{child}_n"), correlation)
        sibling_counts = (
            F.col(f"{parent}_{name}") - F.col(f"{child}_{name}") * child_weight
            for name in ("n", "bad")
        )
        df = _derive_child_prior(_update_posterior(df, *sibling_counts), correlation)
    df = _update_posterior(df, F.col("site_n"), F.col("site_bad"))

    def add_lower_bound(batch: pa.RecordBatch) -> list:
        mean = batch["mean"].to_numpy()
        strength = batch["strength"].to_numpy()
        return [
            *batch.columns[:-1],
            beta_quantile(mean * strength, (1 - mean) * strength, 1 - confidence),
        ]

    return map_batches(
        df.select("site", "domain", "suffix", "site_n", "mean", "strength"),
        add_lower_bound,
        REPUTATION_SCHEMA,
    )


def beta_quantile(a: np.ndarray, b: np.ndarray, q: float) -> np.ndarray:
    """Return the ``q`` quantile of each Beta(a, b) by numerically integrating the density of its log-odds."""
    # The grid is dense at the mode and widens exponentially, to handle both sharp peaks and very long tails.
    scale = np.minimum(np.sqrt(1 / a + 1 / b), 1)
    edges = np.log(a / b)[:, None] + scale[:, None] * np.sinh(np.linspace(-10, 10, 400))
    midpoints = (edges[:, 1:] + edges[:, :-1]) / 2
    log_density = a[:, None] * midpoints - (a + b)[:, None] * np.logaddexp(0, midpoints)
    masses = np.exp(log_density - log_density.max(axis=1, keepdims=True)) * np.diff(
        edges
    )
    excess_mass = np.cumsum(masses, axis=1) - q * masses.sum(axis=1, keepdims=True)
    bin_index = np.arange(len(a)), (excess_mass >= 0).argmax(axis=1)
    return sigmoid(
        edges[:, 1:][bin_index]
        - np.diff(edges)[bin_index] * excess_mass[bin_index] / masses[bin_index]
    )


def _pool_child_counts(
    children_df: DataFrame,
    parent_cols: list[str],
    min_correlation: float = MIN_CORRELATION,
) -> tuple[float, DataFrame]:
    """Return the within-child (intraclass) correlation and the effective counts (n, bad) aggregated per parent."""
    n = F.col("n").cast("double")
    n_bad = F.col("bad").cast("double")
    # Kleinman's (1973) weights saturate with size, so one very large child cannot dominate the estimate.
    weight = n * _effective_sample_weight(n, DEFAULT_CORRELATION)
    rate = n_bad / n
    total_weight = F.sum(weight)
    mean = F.sum(weight * rate) / F.sum(weight)
    parent_stats_df = (
        children_df.filter(n > 0)
        .groupBy(*parent_cols)
        .agg(
            F.count("*").alias("children"),
            (F.sum(weight * rate**2) - total_weight * mean**2).alias("scatter"),
            (
                mean
                * (1 - mean)
                * (F.sum(weight / n) - F.sum(weight**2 / n) / total_weight)
            ).alias("if_independent"),
            (
                mean * (1 - mean) * (total_weight - F.sum(weight**2) / total_weight)
            ).alias("if_identical"),
        )
    )
    # Interpolate the observed sum of squares between its expected values at correlation 0 and correlation 1.
    excess, max_excess = (
        F.sum(F.col(name) - F.col("if_independent"))
        for name in ("scatter", "if_identical")
    )
    estimate = (
        parent_stats_df.filter("children > 1")
        .agg(F.when(max_excess > 1e-9, excess / max_excess))
        .first()[0]
    )
    correlation = min(
        max(DEFAULT_CORRELATION if estimate is None else estimate, min_correlation),
        MAX_CORRELATION,
    )
    page_weight = _effective_sample_weight(n, correlation)
    return correlation, children_df.groupBy(*parent_cols).agg(
        F.sum(n * page_weight).alias("n"), F.sum(n_bad * page_weight).alias("bad")
    )


def _effective_sample_weight(n: Column, correlation: float) -> Column:
    """Return the per-page weight (inverse design effect) that stops a large child from dominating its parent."""
    return 1 / (1 + (n - 1) * correlation)


def _update_posterior(df: DataFrame, n: Column, n_bad: Column) -> DataFrame:
    """Update the beta distribution (mean, strength) after observing ``n_bad`` bad pages out of ``n``."""
    strength = F.col("strength")
    return df.withColumns(
        {
            "mean": (F.col("mean") * strength + n_bad) / (strength + n),
            "strength": strength + n,
        }
    )


def _derive_child_prior(df: DataFrame, correlation: float) -> DataFrame:
    """Derive a child's prior from its parent's posterior, keeping the mean and adding the between-child variance."""
    return df.withColumn(
        "strength", 1 / (correlation + (1 - correlation) / (F.col("strength") + 1)) - 1
    )
