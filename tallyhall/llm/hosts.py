"""Extract suffixes, public suffixes and registered domains from host names."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.llm.frames import prepare_lookup_table

IP_ADDRESS_PATTERN = r"^([0-9.]+|\[.*\])$"
# Fallbacks when no suffix list is given: country-code second-level domains and common hosting services.
COUNTRY_SUFFIX_PATTERN = (
    r"(^|\.)(ac|co|com|edu|go|gob|gov|mil|ne|net|or|org)\.[a-z]{2}$"
)
HOSTING_SUFFIXES = "appspot.com blogspot.com github.io gitlab.io herokuapp.com netlify.app pages.dev".split()


def label_count(host: Column) -> Column:
    """Return the number of dot-separated labels in a host name."""
    return F.size(F.split(host, r"\."))


def host_suffixes(host: Column, max_labels: int) -> Column:
    """Return the distinct suffixes of a host name that have 1 to ``max_labels`` labels."""
    return F.array_distinct(
        F.array(
            *(
                F.substring_index(host, ".", -num_labels)
                for num_labels in range(1, max_labels + 1)
            )
        )
    )


def read_suffix_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a file in Public Suffix List format into a DataFrame with one column, ``entry``."""
    entries = spark.read.text(path).select(
        F.lower(F.regexp_extract("value", r"^\S*", 0)).alias("entry")
    )
    return entries.filter("entry != '' AND NOT startswith(entry, '//')")


def with_suffix_and_domain(
    sites: DataFrame, suffix_list: DataFrame | None = None
) -> DataFrame:
    """Add the public ``suffix`` and the registered ``domain`` of each distinct ``site``.

    Entries of ``suffix_list`` are joined to the suffixes of each site; ``*.`` and ``!`` mark wildcards and exceptions.
    Without a list, the fallbacks above apply. An IP address is its own domain and has the suffix ``[address]``.
    """
    site, min_labels = F.col("site"), F.lit(1)
    if suffix_list is None:
        suffix_list = sites.sparkSession.createDataFrame(
            pa.table({"entry": HOSTING_SUFFIXES})
        )
        min_labels += site.rlike(COUNTRY_SUFFIX_PATTERN).cast("int")
    entry = F.col("entry")
    entries = suffix_list.select(
        F.regexp_replace(entry, r"^(\*\.|!)", ""),
        label_count(entry),
        entry.startswith("!"),
    )
    entries = entries.toDF("ending", "labels", "is_exception")
    max_labels = entries.agg(F.max("labels")).first()[0] or 1
    matches = sites.select(
        "site", F.explode(host_suffixes(site, max_labels)).alias("ending")
    ).join(prepare_lookup_table(entries), "ending")
    matched_label_count = F.expr(
        "coalesce(max(if(is_exception, labels - 1, NULL)), max(labels)) AS labels"
    )
    suffix_label_count = F.greatest("labels", min_labels)
    is_ip_address = site.rlike(IP_ADDRESS_PATTERN)

    def extract_suffix(num_labels: Column) -> Column:
        return F.call_function("substring_index", site, F.lit("."), -num_labels)

    return sites.join(
        matches.groupBy("site").agg(matched_label_count), "site", "left"
    ).select(
        *sites.columns,
        F.when(is_ip_address, "[address]")
        .otherwise(extract_suffix(suffix_label_count))
        .alias("suffix"),
        F.when(is_ip_address, site)
        .otherwise(extract_suffix(suffix_label_count + 1))
        .alias("domain"),
    )
