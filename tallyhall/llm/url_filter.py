"""Allow or block pages by URL using a rule table, falling back to host reputation.

Edge cases: a URL that is null or has no ``://`` has an empty host and path, and all such pages share one reputation.
Long URLs and pages are not truncated. Every row is classified regardless of its id. When matching rules have equal
length, block takes precedence. Outcomes with a null id or value are ignored, and a page is bad if any of its outcomes
is. Without outcomes, only rules can block. Other columns are never read. Empty input produces an empty result.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.llm.frames import prepare_lookup_table, with_text_metric
from tallyhall.llm.hosts import host_suffixes, label_count
from tallyhall.llm.quality import QualityModel
from tallyhall.llm.reputation import compute_host_reputation
from tallyhall.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# HTML-to-text replacements, in order: hidden elements and boilerplate, whitespace, block-level tags, all other tags,
# and spaces around line breaks. Unclosed elements match to the end of the input, which keeps matching linear-time.
MARKUP_REPLACEMENTS = (
    (
        r"(?is)<(script|style|head|nav|aside|footer)\b.*?(?:</\1|\z)[^>]*>?|<!--.*?(?:-->|\z)",
        "",
    ),
    (r"\s{2,}|[^\S ]|&#?\w{1,8};", " "),
    (r"(?i)</?(?:p|div|br|li|tr|h[1-6]|article|section|blockquote|pre)\b[^>]*>?", "\n"),
    (r"(?i)<[a-z/!][^>]*>?", ""),
    (r" ?\n[ \n]*", "\n"),
)


@dataclass(frozen=True)
class UrlPolicy:
    """Reputation settings for pages that match no rule.

    A page is blocked if its host's bad-page rate exceeds ``max_bad_rate`` at the given ``confidence`` level.
    ``suffix_list``, from ``read_suffix_list``, determines which hosts have the same owner and share a reputation.
    """

    max_bad_rate: float = 0.3
    confidence: float = 0.95
    suffix_list: DataFrame | None = None


def create_rule_table(spark: SparkSession, rules: Mapping[str, str]) -> DataFrame:
    """Convert a small rule-to-verdict mapping to the DataFrame that ``classify_urls`` expects."""
    columns = (
        pa.array(values, pa.string()) for values in (rules.keys(), rules.values())
    )
    return spark.createDataFrame(pa.table(list(columns), ["rule", "verdict"]))


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: DataFrame,
    policy: UrlPolicy = UrlPolicy(),
) -> DataFrame:
    """Return page_id, host, path, rule, verdict, bad_rate and bad_rate_at_least for each row of ``pages`` (page_id, url).

    ``outcomes`` (page_id, bad) labels some of the pages. ``rules`` (rule, verdict) may be of any size. A rule is a host
    plus a path prefix, such as ``example.org/es/``. It matches that host and all subdomains; the longest match wins.

    Raises:
        ValueError: If a rule's verdict is neither "allow" nor "block".
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.translate(
        F.regexp_extract(url, "://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase
    )
    path = F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)
    # Strip user info, port and trailing dot, which do not identify a different site.
    site = F.regexp_replace("host", r"^.*@|\.?(:[0-9]*)?$", "")
    parsed = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "site", site
    )
    rule_matches = _match_rules(parsed, rules)

    page_labels = outcomes.groupBy("page_id").agg(
        F.bool_or(F.col("bad").cast("boolean")).alias("bad")
    )
    labelled = parsed.join(
        prepare_lookup_table(materialize(page_labels)), "page_id", "left"
    )
    reputation = compute_host_reputation(
        labelled, policy.confidence, policy.suffix_list
    )
    enriched = parsed.join(
        prepare_lookup_table(
            materialize(reputation.select("site", "bad_rate", "bad_rate_at_least"))
        ),
        "site",
    )
    enriched = enriched.withColumn("address", _address_key()).join(
        prepare_lookup_table(rule_matches), "address", "left"
    )
    reputation_verdict = F.when(
        F.col("bad_rate_at_least") > policy.max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    verdict = F.coalesce("verdict", reputation_verdict).alias("verdict")
    return enriched.select(
        "page_id", "host", "path", "rule", verdict, "bad_rate", "bad_rate_at_least"
    )


def label_pages_by_quality(
    pages: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Derive outcomes (page_id, bad) from the quality score of the text in ``html``. Pages without text get null."""
    texts = pages.select(
        "page_id", extract_visible_text(F.col("html").cast("string")).alias("text")
    )
    scored = with_text_metric(
        texts, "score", "double", lambda text_batch: model.judge(text_batch)[0]
    )
    return scored.select(
        "page_id", F.when(F.col("text") != "", F.col("score") < min_score).alias("bad")
    )


def extract_visible_text(html: Column) -> Column:
    """Extract a page's text content, with one line per block element."""
    for pattern, replacement in MARKUP_REPLACEMENTS:
        html = F.regexp_replace(html, pattern, replacement)
    return F.btrim(html, F.lit(" \n"))


def _address_key() -> Column:
    """Hash host and path into a fixed-size join key."""
    return F.unhex(F.sha2(F.concat("host", "path"), 256))


def _match_rules(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Return (address, rule, verdict) for each address that matches a rule.

    Each address is looked up once per distinct path-prefix length among the rules for each of its host suffixes. It is
    therefore never joined to non-matching rules, however many rules its host has.
    """
    rules = rules.select("rule", "verdict").dropna(subset="rule")
    host_suffix = F.substring_index("rule", "/", 1)
    is_valid = F.coalesce(F.col("verdict").isin(ALLOW, BLOCK), F.lit(False))
    max_labels, invalid_count = rules.agg(
        F.max(label_count(host_suffix)), F.count_if(~is_valid)
    ).first()
    if invalid_count:
        raise ValueError(f"a rule must say {ALLOW!r} or {BLOCK!r}")
    prefix_lengths = rules.select(
        host_suffix.alias("ending"),
        (F.length("rule") - F.length(host_suffix)).alias("chars"),
    ).distinct()
    matches = (
        parsed.withColumn(
            "ending", F.explode(host_suffixes(F.col("host"), max_labels or 1))
        )
        .join(prepare_lookup_table(materialize(prefix_lengths)), "ending")
        .withColumn("rule", F.concat("ending", F.left("path", "chars")))
        .join(prepare_lookup_table(rules), "rule")
    )
    best_rule = F.max(
        F.struct(F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict")
    ).alias("best")
    best_matches = matches.groupBy(_address_key().alias("address")).agg(best_rule)
    return materialize(best_matches.select("address", "best.rule", "best.verdict"))
