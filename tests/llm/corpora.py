"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from itertools import accumulate, product

from tests.support import settings

DOCUMENTS_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wa".split()
VOCABULARY = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(SYLLABLES, repeat=length)
]
ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))


def generate_text(seed, num_words):
    """Generate text by sampling words from a Zipf distribution."""
    return " ".join(
        random.Random(seed).choices(
            VOCABULARY, cum_weights=ZIPF_CUM_WEIGHTS, k=num_words
        )
    )


def replace_random_words(text, num_replacements, seed):
    """Replace randomly chosen words with out-of-vocabulary tokens."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def ascii_lower(text):
    return text.encode().lower().decode()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))


def to_sorted_tuples(rows):
    """Convert a DataFrame or an iterable of rows to a list of tuples, using a null-safe sort order."""
    return sorted(
        (tuple(row) for row in (rows.collect() if hasattr(rows, "collect") else rows)),
        key=repr,
    )


def use_small_batches(spark, batch_rows=7):
    """Disable partition coalescing and shrink Arrow batches, so that groups span partition and batch boundaries."""
    return settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
        },
    )
