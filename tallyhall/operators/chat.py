"""Parse chat export lines into senders, results and complete messages.

The input schema is ``league_id, export_id, line_no, line``. Each line belongs to the nearest header at or before it
in the same export.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallyhall.functions.headers import (
    header_name,
    extract_header_text,
    header_time,
    is_header,
    fill_unknown_player,
)
from tallyhall.functions.periods import floor_div
from tallyhall.functions.results import (
    is_solved,
    parse_puzzle_number,
    parse_score_token,
    may_contain_result,
    extract_result,
    token_to_score,
)
from tallyhall.functions.text import trim
from tallyhall.functions.tiles import all_tiles_correct, is_tile_row
from tallyhall.operators.windows import (
    apply_by_group_size,
    carry_forward,
    carry_forward_in_blocks,
    number_rows,
)
from tallyhall.rules import FAILED_TOKEN, DEFAULT_RULES, Rules
from tallyhall.schemas import EXPORT, EXPORT_LINE, LEAGUE, PLAYER_DAY
from tallyhall.sizing import (
    repartition_by_key,
    get_max_group_rows,
    is_small,
    estimate_partitions,
    spread,
)

CONTENT_COLUMNS = ["sender", "posted_at", "body"]
TIME_ORDER_COLUMNS = ["posted_at", "export_id", "line_no"]


def with_parsed_results(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the result pattern's ``match`` for each line, and the ``puzzle`` and ``token`` parsed from it."""
    match = F.col("match")
    return lines.withColumn("match", extract_result(F.col("line"), rules)).withColumns(
        {"puzzle": parse_puzzle_number(match), "token": parse_score_token(match)}
    )


def estimate_line_partitions(lines: DataFrame) -> int | None:
    """Estimate the partition count needed to bound the lines per task, or return None for a small input.

    Pass the lines unfiltered, so that counting them does not trigger any parsing.
    """
    return None if is_small(lines) else estimate_partitions(lines)


def with_senders(
    lines: DataFrame,
    rules: Rules = DEFAULT_RULES,
    partitions: int | None = None,
    **extra_columns: Column
) -> DataFrame:
    """Return each line's position, forward-filled ``sender`` and ``extra_columns``, without shuffling the line text.

    Callers may filter the lines first but must keep all headers, or results will be attributed to the wrong sender.
    """
    line = F.col("line")
    projected = lines.select(
        *EXPORT_LINE,
        F.when(is_header(line, rules), header_name(line)).alias("sender"),
        *(value.alias(name) for name, value in extra_columns.items()),
    )
    filled = carry_forward(projected, EXPORT, "line_no", ["sender"], partitions)
    return filled.withColumn("sender", fill_unknown_player(F.col("sender")))


def attribute_senders(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each line's position, ``is_header`` and ``sender``, which is ``Unknown`` if no header provides one."""
    attributed = with_senders(
        lines,
        rules,
        estimate_line_partitions(lines),
        is_header=is_header(F.col("line"), rules),
    )
    return attributed.select(*EXPORT_LINE, "is_header", "sender")


def parse_lines(
    lines: DataFrame, rules: Rules = DEFAULT_RULES, export: Sequence[str] = EXPORT
) -> DataFrame:
    """Parse the fields an import needs: line position, ``sender`` for headers, ``puzzle`` and ``token`` for results.

    Lines are parsed independently, so this also supports streaming. ``export`` lists the export key columns.
    """
    line = F.col("line")
    sender = F.when(is_header(line, rules), header_name(line)).alias("sender")
    return with_parsed_results(lines, rules).select(
        *export, "line_no", sender, "puzzle", "token"
    )


def extract_parsed_submissions(
    parsed_lines: DataFrame,
    export: Sequence[str] = EXPORT,
    partitions: int | None = None,
    keep_all: bool = False,
) -> DataFrame:
    """Return the result rows from the ``parse_lines`` output of complete exports, with the sender as ``player``.

    With ``keep_all``, rows without a result are returned too.
    """
    filled = carry_forward(parsed_lines, export, "line_no", ["sender"], partitions)
    results = filled if keep_all else filled.filter("puzzle IS NOT NULL")
    return results.select(
        *export,
        "line_no",
        fill_unknown_player(F.col("sender")).alias("player"),
        "puzzle",
        "token",
    )


def filter_relevant_lines(
    lines: DataFrame, rules: Rules = DEFAULT_RULES, also: Column | None = None
) -> DataFrame:
    """Keep headers, candidate result lines and lines matching ``also``. Other lines cannot affect a submission."""
    line = F.col("line")
    is_relevant = may_contain_result(line) | is_header(line, rules)
    return lines.filter(is_relevant if also is None else is_relevant | also)


def extract_submissions(
    lines: DataFrame,
    rules: Rules = DEFAULT_RULES,
    export: Sequence[str] = EXPORT,
    also: Column | None = None,
) -> DataFrame:
    """Return the position, ``player``, ``puzzle`` and ``token`` of each result line, including duplicates.

    If the predicate ``also`` is given, every line kept by ``filter_relevant_lines`` is returned, with a null
    ``puzzle`` where it has no result.
    """
    parsed_lines = parse_lines(filter_relevant_lines(lines, rules, also), rules, export)
    return extract_parsed_submissions(
        parsed_lines, export, estimate_line_partitions(lines), keep_all=also is not None
    )


def get_first_submissions(
    submissions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each player's first submission per puzzle, ordered by export and line, with its ``score`` added."""
    value_columns = [
        column
        for column in submissions.columns
        if column not in (*PLAYER_DAY, *EXPORT_LINE)
    ]
    return (
        submissions.groupBy(*PLAYER_DAY)
        .agg(F.min(F.struct("export_id", "line_no", *value_columns)).alias("first"))
        .select(*PLAYER_DAY, "first.*")
        .withColumn("score", token_to_score(F.col("token"), rules))
    )


def extract_submissions_with_tiles(
    lines: DataFrame, rules: Rules = DEFAULT_RULES, **features: Column
) -> DataFrame:
    """Return submissions with the number of ``tile_rows`` below them and the ``implied_token`` of those rows, if any.

    Tile rows are counted up to the next header or result; other lines are ignored. Each of ``features`` is a numeric
    or boolean expression over the columns of ``with_parsed_results``, aggregated to its maximum over the result line
    and its tile rows. These values are computed at the scan, so the line text is never shuffled.
    """
    line = F.col("line")
    is_result = F.isnotnull("puzzle")
    may_start_section = may_contain_result(line) | is_header(line, rules)
    parsed = (
        with_parsed_results(lines.filter(may_start_section | is_tile_row(line)), rules)
        .withColumn("sender", F.when(is_header(line, rules), header_name(line)))
        .select(
            *EXPORT_LINE,
            "sender",
            F.when(F.isnotnull("sender") | is_result, F.col("line_no")).alias(
                "section"
            ),
            "puzzle",
            token_to_score(F.col("token"), rules).alias("score"),
            F.when(
                F.isnull("sender") & F.isnull("match"), all_tiles_correct(line)
            ).alias("winning"),
            *(feature.alias(name) for name, feature in features.items()),
        )
    )
    sections = (
        carry_forward(
            parsed,
            EXPORT,
            "line_no",
            ["sender", "section"],
            estimate_line_partitions(lines),
        )
        .filter(is_result | F.isnotnull("winning"))
        .groupBy(
            *EXPORT,
            F.col("section").alias("line_no"),
            fill_unknown_player(F.col("sender")).alias("player"),
        )
        .agg(
            *(F.max(column).alias(column) for column in ("puzzle", "score", *features)),
            F.count("winning").alias("tile_rows"),
            F.max_by("winning", F.when(F.isnotnull("winning"), F.col("line_no"))).alias(
                "won"
            ),
        )
    )
    score, won = F.col("score"), F.col("won")
    return sections.filter(is_result).select(
        *EXPORT_LINE,
        "player",
        "puzzle",
        F.when(is_solved(score), score.cast("string"))
        .otherwise(FAILED_TOKEN)
        .alias("token"),
        "tile_rows",
        F.when(won, F.col("tile_rows").cast("string"))
        .when(~won, FAILED_TOKEN)
        .alias("implied_token"),
        *features,
    )


def assemble_messages(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per message: its first line's position, ``sender``, ``posted_at``, ``body`` and ``line_count``.

    Lines before an export's first header also form one message. Very long messages are concatenated per block first.
    """
    line = F.col("line")
    partitions = estimate_line_partitions(lines)
    marked = lines.withColumn(
        "header_no", F.when(is_header(line, rules), F.col("line_no"))
    )

    def concat_fragments(grouped: GroupedData) -> DataFrame:
        return grouped.agg(
            *(
                F.min(column).alias(column)
                for column in ("line_no", "sender", "posted_at")
            ),
            F.array_join(
                F.sort_array(F.collect_list(F.struct("line_no", "body")))["body"], "\n"
            ).alias("body"),
            F.sum("line_count").alias("line_count"),
        )

    header = F.when(F.col("line_no") == F.col("header_no"), line)
    line_fragments = carry_forward_in_blocks(
        marked, EXPORT, "line_no", ["header_no"], partitions
    ).withColumns(
        {
            "sender": header_name(header),
            "posted_at": header_time(header),
            "body": F.coalesce(extract_header_text(header), line),
            "line_count": F.lit(1),
        }
    )
    # Assign each fragment to its header's block, so adjacent messages stay co-located and compress well.
    header_block = floor_div(F.col("header_no"), get_max_group_rows(lines.sparkSession))
    block_fragments = concat_fragments(
        line_fragments.groupBy(*EXPORT, "_block", "header_no")
    ).withColumn("_block", header_block)
    if not is_small(lines):
        block_fragments = repartition_by_key(
            block_fragments, partitions, *EXPORT, "_block"
        )
    messages = concat_fragments(
        block_fragments.groupBy(*EXPORT, "_block", "header_no")
    ).drop("_block", "header_no")
    return messages.withColumns(
        {"sender": fill_unknown_player(F.col("sender")), "body": trim(F.col("body"))}
    )


def deduplicate_posts(messages: DataFrame) -> DataFrame:
    """Deduplicate posts across exports, adding a ``copies`` count and a chronological ``message_no``.

    Each post keeps its position in the first export that contains it. Identical messages within one export are
    separate posts; the nth occurrence is treated as the same post in every export.
    """
    posts = apply_by_group_size(
        messages,
        LEAGUE,
        _deduplicate_posts_by_league,
        _deduplicate_posts_by_digest,
        stored=True,
    )
    return posts.select(*EXPORT_LINE, "message_no", *CONTENT_COLUMNS, "copies")


def _deduplicate_posts_by_league(messages: DataFrame) -> DataFrame:
    """Deduplicate leagues that fit in one task, using a single shuffle for both windows and the aggregation."""
    occurrence = F.row_number().over(
        Window.partitionBy(*EXPORT, *CONTENT_COLUMNS).orderBy("line_no")
    )
    posts = _aggregate_duplicates(
        spread(messages, *LEAGUE)
        .withColumn("repeat", occurrence)
        .groupBy(*LEAGUE, *CONTENT_COLUMNS, "repeat")
    )
    message_no = F.row_number().over(
        Window.partitionBy(*LEAGUE).orderBy(*TIME_ORDER_COLUMNS)
    )
    return posts.drop("repeat").withColumn("message_no", message_no.cast("long"))


def _deduplicate_posts_by_digest(messages: DataFrame) -> DataFrame:
    # Compare by digest, so the text is shuffled only when it is joined back to the deduplicated posts.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*CONTENT_COLUMNS)), 256)).alias("digest")
    hashed = messages.select(*EXPORT_LINE, "posted_at", digest)
    occurrences = number_rows(hashed, [*EXPORT, "digest"], ["line_no"], "repeat")
    posts = _aggregate_duplicates(
        occurrences.groupBy("league_id", "digest", "repeat", "posted_at")
    )
    numbered = number_rows(
        posts.drop("digest", "repeat"), LEAGUE, TIME_ORDER_COLUMNS, "message_no"
    )
    return (
        numbered.drop("posted_at")
        .join(messages, EXPORT_LINE)
        .select(*EXPORT_LINE, "message_no", *CONTENT_COLUMNS, "copies")
    )


def _aggregate_duplicates(posts: GroupedData) -> DataFrame:
    return posts.agg(
        F.min("export_id").alias("export_id"),
        F.min_by("line_no", "export_id").alias("line_no"),
        F.count("*").alias("copies"),
    )
