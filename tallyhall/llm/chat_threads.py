"""Thread and format chat messages by linking quotes to their sources, using only DataFrame operations.

Quoted passages are hashed and joined to the message in the same conversation where they first appeared. A quote that
links to an earlier message is removed. Any other line that starts with ``>`` is left unchanged.

A message's parent is the message it quotes at the shallowest nesting level; ties go to the most quoted text, then to
the latest message. Without a link, the parent is the previous message. The same applies when a speaker only quotes
themselves while replying to someone else. The first reply to a message continues its branch. Each later reply starts a
new branch, with the parent repeated as context. Within a branch, every message therefore directly follows its parent.

A conversation is never collected into one task: it is numbered with a range sort and formatted in bounded-size pages.

Edge cases: duplicate rows are removed. Distinct messages with the same turn are all kept, in a deterministic order, and
null turns sort last. A null conv_id is a regular conversation. Null text is treated as empty, long text is never
truncated, and a null role is rendered as "unknown". Other columns are ignored. Empty input returns an empty result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.llm.frames import prepare_lookup_table
from tallyhall.llm.quotes import paragraphs, passages
from tallyhall.scratch import LoopCheckpoint, materialize

# ChatML format string for one message; the placeholders are role and text.
CHATML_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
MIN_SENTENCE_CHARS = 20


def thread_messages(
    messages: DataFrame, min_sentence_chars: int = MIN_SENTENCE_CHARS
) -> DataFrame:
    """Split conversations of (conv_id, turn, role, text) into reply branches.

    Returns conv_id, branch, position (0-based), turn, reply_to, is_context, role and text. ``branch`` is the 0-based
    index of the message that starts the branch, and ``reply_to`` is the parent's turn. Every message appears once, plus
    once with ``is_context`` set for each additional branch that forks from it. A quote is linked by matching a whole
    paragraph of any length, or a sentence of at least ``min_sentence_chars``.
    """
    parsed = _parse_and_number_messages(messages, min_sentence_chars)
    replies = materialize(_resolve_reply_parents(parsed, _find_quote_links(parsed)))
    first_replies = replies.groupBy("parent").agg(F.min("message").alias("message"))
    replies_with_roots = replies.join(
        _resolve_thread_roots(first_replies), "message", "left"
    )
    branch = F.coalesce("start.number", "message.number").alias("branch")
    position = (F.coalesce("depth", F.lit(0)) + (branch > 0).cast("long")).alias(
        "position"
    )

    unlinked_indices = F.array_except(
        F.sequence(F.lit(0), F.size("written") - 1), F.coalesce("linked", F.array())
    )
    text = F.btrim(
        F.concat_ws("\n", F.transform(unlinked_indices, lambda i: F.col("written")[i])),
        F.lit("\n"),
    )
    threaded = parsed.join(replies_with_roots, "message", "left").withColumn(
        "text", text
    )
    threaded = materialize(
        threaded.select(
            "message", "parent", branch, position, "turn", "reply_to", "role", "text"
        )
    )

    branch_parents = threaded.filter("branch > 0 AND position = 1").selectExpr(
        "parent AS message", "branch", "0 AS position"
    )
    context_rows = branch_parents.join(
        threaded.drop("branch", "position"), "message"
    ).withColumn("is_context", F.lit(True))
    combined = threaded.withColumn("is_context", F.lit(False)).unionByName(context_rows)
    return combined.select(
        "message.conv_id",
        "branch",
        "position",
        "turn",
        "reply_to",
        "is_context",
        "role",
        "text",
    )


def format_conversations(
    threaded: DataFrame, page_messages: int = 256, template: str = CHATML_TEMPLATE
) -> DataFrame:
    """Format each branch in pages, returning conv_id, branch, page (0-based), turns, reply_to and text.

    Every ``<|`` in a role or text is escaped with a backslash, so that a message cannot inject a control token.
    """
    role = F.replace(F.coalesce("role", F.lit("unknown")), F.lit("\n"), F.lit(" "))
    escaped = (
        F.replace(column, F.lit("<|"), F.lit("<\\|"))
        for column in (role, F.col("text"))
    )
    formatted = F.format_string(template, *escaped).alias("text")
    pages = threaded.groupBy(
        "conv_id", "branch", F.floor(F.col("position") / page_messages).alias("page")
    )
    pages = pages.agg(
        F.sort_array(
            F.collect_list(F.struct("position", "turn", "reply_to", formatted))
        ).alias("rows")
    )
    turns = F.col("rows.turn").alias("turns")
    text = F.concat_ws("", "rows.text").alias("text")
    return pages.select("conv_id", "branch", "page", turns, "rows.reply_to", text)


def _parse_and_number_messages(
    messages: DataFrame, min_sentence_chars: int
) -> DataFrame:
    """Deduplicate messages and key them by (conv_id, number), with turn, role, ``written`` paragraphs and passage hashes.

    Rows are numbered within each range partition, then shifted by per-partition offsets to make the numbers consecutive.
    """

    def hash_passages(paragraph: Column, paragraph_index: Column) -> Column:
        def build_passage_struct(passage: Column) -> Column:
            digest = F.xxhash64("conv_id", passage).alias("digest")
            chars = F.length(passage).alias("chars")
            return F.struct(
                paragraph_index.alias("paragraph"),
                paragraph.depth.alias("level"),
                digest,
                chars,
            )

        return F.transform(
            passages(paragraph.body, min_sentence_chars), build_passage_struct
        )

    deduplicated = messages.select(
        "conv_id", "turn", F.col("role").cast("string"), F.col("text").cast("string")
    ).distinct()
    sort_keys = [
        "conv_id",
        F.asc_nulls_last("turn"),
        F.xxhash64("role", F.lit(0), "text"),
    ]
    sorted_df = deduplicated.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    partition_key = F.struct("conv_id", F.spark_partition_id().alias("part")).alias(
        "place"
    )
    sorted_df = sorted_df.select(
        "*", partition_key, F.monotonically_increasing_id().alias("serial")
    )
    # Exploding a one-element array ensures each text is parsed only once, however many columns are derived from it.
    with_paragraphs = sorted_df.withColumn(
        "paragraphs", F.explode(F.array(paragraphs(F.col("text"))))
    )
    digests = F.flatten(F.transform("paragraphs", hash_passages)).alias("passages")
    parsed = materialize(
        with_paragraphs.select(
            "place", "serial", "turn", "role", "paragraphs.written", digests
        ),
        compression="zstd",
    )

    partition_stats = parsed.groupBy("place").agg(
        F.min("serial").alias("first"), F.count("*").alias("size")
    )
    preceding_rows = F.sum("size").over(
        Window.partitionBy("place.conv_id").orderBy("place.part")
    ) - F.col("size")
    offsets = prepare_lookup_table(
        materialize(
            partition_stats.select(
                "place", (preceding_rows - F.col("first")).alias("shift")
            )
        )
    )
    message_key = F.struct("place.conv_id", F.expr("serial + shift AS number")).alias(
        "message"
    )
    return parsed.join(offsets, "place").select(
        message_key, "turn", "role", "written", "passages"
    )


def _find_quote_links(parsed: DataFrame) -> DataFrame:
    """Return the most directly ``quoted`` message and the ``linked`` paragraphs for each message that quotes earlier ones."""
    passage_rows = parsed.select("message", F.inline("passages"))
    first_occurrence = F.min(F.struct("level", "message")).alias("first")
    digest_stats = passage_rows.groupBy("digest").agg(
        first_occurrence, F.max("level").alias("deepest")
    )
    sources = materialize(digest_stats.filter("deepest > first.level").drop("deepest"))
    quotes = passage_rows.filter("level > 0").join(
        prepare_lookup_table(sources), "digest"
    )
    quotes = quotes.selectExpr(
        "*", "first.message AS quoted", "first.level - level AS nearness"
    )
    quotes = quotes.filter(
        "nearness < 0 AND quoted < message AND quoted.conv_id <=> message.conv_id"
    )
    quote_stats = quotes.groupBy("message", "quoted", "nearness")
    quote_stats = quote_stats.agg(
        F.sum("chars").alias("chars"), F.collect_set("paragraph").alias("linked")
    )
    quoted = F.max(F.struct("nearness", "chars", "quoted"))["quoted"].alias("quoted")
    return quote_stats.groupBy("message").agg(
        quoted, F.flatten(F.collect_list("linked")).alias("linked")
    )


def _resolve_reply_parents(parsed: DataFrame, quote_links: DataFrame) -> DataFrame:
    """Return (message, parent, reply_to, linked) for every message except the first in each conversation."""
    speakers = parsed.select("message", "turn", "role")
    previous_key = F.col("message").withField("number", F.col("message.number") - 1)
    replies = speakers.withColumn("previous", previous_key).join(
        quote_links, "message", "left"
    )
    replies = replies.withColumn("quoted", F.coalesce("quoted", "previous"))
    for join_key in ("previous", "quoted"):
        replies = replies.join(
            speakers.toDF(join_key, f"{join_key}_turn", f"{join_key}_role"), join_key
        )
    is_self_quote = "quoted_role <=> role AND NOT previous_role <=> role"
    parent_expr = f"if({is_self_quote}, previous, quoted)"
    turn_expr = f"if({is_self_quote}, previous_turn, quoted_turn)"
    return replies.selectExpr(
        "message", f"{parent_expr} AS parent", f"{turn_expr} AS reply_to", "linked"
    )


def _resolve_thread_roots(replies: DataFrame) -> DataFrame:
    """Find each message's root (``start``) and ``depth`` in chains of (message, parent), using pointer jumping."""
    checkpoint = LoopCheckpoint()
    pointers = checkpoint.advance(
        replies.selectExpr(
            "message", "parent AS start", "1L AS depth", "parent.number > 0 AS moving"
        )
    )
    while not pointers.filter("moving").isEmpty():
        jumped = pointers.filter("moving").join(
            pointers.toDF("start", "further", "steps", "goes_on"), "start", "left"
        )
        update_exprs = (
            "coalesce(further, start)",
            "depth + coalesce(steps, 0)",
            "coalesce(goes_on, false)",
        )
        pointers = checkpoint.advance(
            pointers.filter("NOT moving").union(
                jumped.selectExpr("message", *update_exprs)
            )
        )
    return pointers.drop("moving")
