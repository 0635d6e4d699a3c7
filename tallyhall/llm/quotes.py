"""Column expressions that parse a message into original text and nested quotes."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTE_PREFIX_PATTERN = r"^ {0,3}>[> \t]*"
ATTRIBUTION_PATTERN = r"(?i)\b(wrote|writes|said):\s*$"
SENTENCE_END_PATTERN = r"(?<=[.!?]) "


def paragraphs(text: Column) -> Column:
    """Split a text into (written, depth, body) paragraphs. Joining ``written`` with line feeds reconstructs the text.

    ``depth`` is the number of leading ``>`` markers, which are stripped from ``body``. Lines inside code fences are
    never treated as quotes. An attribution line such as "Ann wrote:" is grouped with the quote it introduces, but
    excluded from its body.
    """

    def group_lines(lines: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            line, prev_line, second_prev_line = (
                F.get(lines, index - lag) for lag in range(3)
            )
            follows_attribution = (
                prev_line.introduces
                | prev_line.blank & second_prev_line.introduces.eqNullSafe(True)
            )
            is_quote_padding = line.blank & (line.depth > 0) & (prev_line.depth > 0)
            is_break = (
                line.introduces | prev_line.blank | (line.depth != prev_line.depth)
            )
            return (
                (index == 0)
                | (index == F.size(lines))
                | is_break & ~follows_attribution & ~is_quote_padding
            )

        def build_paragraph(paragraph_lines: Column) -> Column:
            content_lines = F.filter(
                paragraph_lines, lambda line: ~line.blank & ~line.introduces
            )
            depth = F.coalesce(F.get(content_lines, 0).depth, F.lit(0))
            body = F.concat_ws(" ", content_lines.body)
            return F.struct(
                F.concat_ws("\n", paragraph_lines.written).alias("written"),
                depth.alias("depth"),
                body.alias("body"),
            )

        def split_at(boundaries: Column) -> Column:
            ends = F.slice(boundaries, 2, F.size(boundaries))
            return F.transform(
                ends,
                lambda end, i: F.slice(lines, boundaries[i] + 1, end - boundaries[i]),
            )

        return F.transform(
            _let(F.filter(F.sequence(F.lit(0), F.size(lines)), is_boundary), split_at),
            build_paragraph,
        )

    return _let(_let(_parse_lines(text), _mark_attribution_lines), group_lines)


def passages(body: Column, min_chars: int) -> Column:
    """Return a paragraph's full body and each of its sentences with at least ``min_chars`` characters.

    Case and whitespace are normalised, so a quote still matches after being rewrapped or trimmed to a few sentences.
    """

    def split_passages(normalised: Column) -> Column:
        sentences = F.filter(
            F.split(normalised, SENTENCE_END_PATTERN),
            lambda sentence: F.length(sentence) >= min_chars,
        )
        return F.array_remove(
            F.array_append(F.array_remove(sentences, normalised), normalised), ""
        )

    return _let(
        F.trim(F.regexp_replace(F.lower(body), r"(?U)\s{2,}|[^\S ]", " ")),
        split_passages,
    )


def _parse_lines(text: Column) -> Column:
    """Parse a text into one (written, depth, body, blank) struct per line."""

    def parse_line(line: Column, is_code: Column) -> Column:
        def build_struct(prefix: Column) -> Column:
            depth = F.length(prefix) - F.length(F.replace(prefix, F.lit(">")))
            body = F.substr(line, F.length(prefix) + 1)
            is_blank = (F.trim(body) == "").alias("blank")
            return F.struct(
                line.alias("written"),
                depth.alias("depth"),
                body.alias("body"),
                is_blank,
            )

        return _let(
            F.when(is_code | ~line.contains(">"), "").otherwise(
                F.regexp_extract(line, QUOTE_PREFIX_PATTERN, 0)
            ),
            build_struct,
        )

    def parse_segment(segment: Column, index: Column) -> Column:
        return F.transform(
            F.split(segment, "\n"), lambda line: parse_line(line, index % 2 == 1)
        )

    # Split before every code fence, so odd segments are code. The extra line from the prepended line feed is dropped.
    unix_text = F.replace(F.coalesce(text, F.lit("")), F.lit("\r\n"), F.lit("\n"))
    segments = F.split(F.concat(F.lit("\n"), unix_text), "\n(?=```)")
    return F.filter(
        F.flatten(F.transform(segments, parse_segment)), lambda _, index: index > 0
    )


def _mark_attribution_lines(lines: Column) -> Column:
    def mark_line(line: Column, index: Column) -> Column:
        next_line = F.get(lines, index + 1)
        second_next_line = F.get(lines, index + 2)
        next_depth = F.greatest(
            next_line.depth, F.when(next_line.blank, second_next_line.depth), F.lit(0)
        )
        return line.withField(
            "introduces",
            (next_depth > line.depth) & line.body.rlike(ATTRIBUTION_PATTERN),
        )

    return F.transform(lines, mark_line)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once even if it is referenced inside an array lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]
