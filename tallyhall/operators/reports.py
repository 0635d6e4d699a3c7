"""Render chat reports and chart data for all leagues at once.

Reports are represented as one row per line, so even a very large league's report is processed in parallel.
``paginate`` concatenates the lines into pages of bounded size for posting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.functions.periods import floor_div
from tallyhall.functions.results import token_value
from tallyhall.functions.text import pad_right, format_one_decimal, two_decimals
from tallyhall.operators.averages import build_average_leaderboard
from tallyhall.operators.standings import get_latest_per_player, player_week_window
from tallyhall.operators.windows import number_rows, with_totals
from tallyhall.rules import DEFAULT_RULES, Rules
from tallyhall.schemas import LEAGUE

# Chat report templates. Names are padded to NAME_WIDTH code points before formatting.
NAME_WIDTH = 6
WEEKLY_TITLE = "Player     Week     Score   Rank"
WEEKLY_LINE_FORMAT = "%s %4d - %4d %5d  %4s"
OVERALL_TITLE = "Player  AT Score  AT Rank"
OVERALL_LINE_FORMAT = "%s %10s %8s"
PROGRESS_TITLE_FORMAT = "%s week %d - %d"
PROGRESS_SCORE_LINE_FORMAT = "%s - Score: %d, AT_score: %s"
PROGRESS_RANK_LINE_FORMAT = "%s - Rank: %s, AT_rank: %s"
BOARD_TITLE_FORMAT = "🏆 %s Leaderboard"
BOARD_LINE_FORMAT = "%s %s: %s"
MEDALS = ["🥇", "🥈", "🥉"]
EMPTY_BOARD_MESSAGE = "No scores yet."

REPORT_NAMES = ("weekly", "overall", "progress_score", "progress_rank")
CHART_VALUE_COLUMNS = {"score": "overall_score", "rank": "overall_rank"}
LINES_PER_PAGE = 1000


def build_progress_series(
    standings: DataFrame, modes: Sequence[str] = tuple(CHART_VALUE_COLUMNS)
) -> DataFrame:
    """Build the progress chart data: one ``running_value`` per ``chart_mode``, player and week."""
    points = (
        F.struct(
            F.lit(mode).alias("chart_mode"),
            F.col(CHART_VALUE_COLUMNS[mode]).alias("running_value"),
        )
        for mode in modes
    )
    return (
        standings.withColumn(
            "point_no", F.row_number().over(player_week_window()).cast("long")
        )
        .select("*", F.inline(F.array(*points)))
        .select(
            "league_id",
            "chart_mode",
            "player",
            "week_start",
            "point_no",
            "running_value",
        )
    )


def render_league_reports(
    standings: DataFrame,
    reports: Sequence[str] = REPORT_NAMES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Render the selected reports for every league as ``league_id, report, line_no, line``.

    ``weekly`` and ``overall`` show the league's latest week, ordered by running score. The two ``progress`` reports
    show every player's latest row, including players who have left.
    """
    latest = with_totals(
        get_latest_per_player(standings),
        LEAGUE,
        last_start=(F.max, "week_start"),
        last_end=(F.max, "week_end"),
    )
    entries = (
        latest.select(
            "league_id",
            "player",
            F.inline(F.array(*(_format_report_entry(name, rules) for name in reports))),
        )
        .filter("shown")
        .drop("shown")
    )
    report_keys = ["league_id", "report"]
    return _prepend_heading(
        number_rows(entries, report_keys, ["sort_value", "player"], "place"),
        report_keys,
        [F.col("title")],
    )


def progress_summary(standings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Render the progress chart captions as ``league_id, chart_mode, line_no, line``."""
    captions = render_league_reports(
        standings, [f"progress_{mode}" for mode in CHART_VALUE_COLUMNS], rules
    )
    return captions.select(
        "league_id",
        F.substring_index("report", "_", -1).alias("chart_mode"),
        "line_no",
        "line",
    )


def with_board_line(leaderboard: DataFrame) -> DataFrame:
    """Add each player's formatted leaderboard ``line``: medal or place, name and average."""
    place = F.col("place")
    medal = F.when(place <= len(MEDALS), F.element_at(F.lit(MEDALS), place.cast("int")))
    place_label = F.coalesce(medal, F.concat(place.cast("string"), F.lit(".")))
    return leaderboard.withColumn(
        "line",
        F.format_string(
            BOARD_LINE_FORMAT, place_label, "player", two_decimals(F.col("average"))
        ),
    )


def render_board_lines(boards: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Prepend the leaderboard title to ``with_board_line`` output, returning ``league_id, line_no, line``."""
    return _prepend_heading(
        boards, LEAGUE, [F.lit(BOARD_TITLE_FORMAT % rules.game), F.lit("")]
    )


def render_medal_board(
    live_scores: DataFrame, leagues: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Render the average leaderboard for every league in either table, or a one-line notice if it has no scores."""
    has_value = token_value(F.col("token"), rules).isNotNull().alias("has_value")
    empty_notices = (
        live_scores.select("league_id", has_value)
        .unionByName(leagues.select("league_id", F.lit(False).alias("has_value")))
        .groupBy("league_id")
        .agg(F.bool_or("has_value").alias("has_scores"))
        .filter("NOT has_scores")
        .select(
            "league_id",
            F.lit(1).cast("long").alias("line_no"),
            F.lit(EMPTY_BOARD_MESSAGE).alias("line"),
        )
    )
    return render_board_lines(
        with_board_line(build_average_leaderboard(live_scores, rules)), rules
    ).unionByName(empty_notices)


def paginate(lines: DataFrame, lines_per_page: int = LINES_PER_PAGE) -> DataFrame:
    """Concatenate ``line_no, line`` rows into ``page_no, text``, grouping by all other columns.

    Only very large leagues have more than one page. Joining the pages with newlines gives the full report.
    """
    report_keys = [
        column for column in lines.columns if column not in ("line_no", "line")
    ]
    page_no = floor_div(F.col("line_no") - 1, lines_per_page) + 1
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    return lines.groupBy(*report_keys, page_no.alias("page_no")).agg(
        F.array_join(sorted_lines, "\n").alias("text")
    )


def paginate_boards(
    lines: DataFrame, lines_per_page: int = LINES_PER_PAGE
) -> DataFrame:
    """Paginate leaderboards, adding a trailing newline to every page except the empty-league notice."""
    text = F.col("text")
    terminated_text = F.when(text == EMPTY_BOARD_MESSAGE, text).otherwise(
        F.concat(text, F.lit("\n"))
    )
    return paginate(lines, lines_per_page).withColumn("text", terminated_text)


def _format_report_entry(report: str, rules: Rules) -> Column:
    """Format a player's latest standings row as an entry struct for the given report."""
    padded_name = pad_right(F.col("player"), NAME_WIDTH)
    week_rank, overall_rank, overall_score = (
        format_one_decimal(F.col(column))
        for column in ("week_rank", "overall_rank", "overall_score")
    )
    caption = F.format_string(
        PROGRESS_TITLE_FORMAT, F.lit(rules.game), "last_start", "last_end"
    )
    if report == "weekly":
        title = F.lit(WEEKLY_TITLE)
        line = F.format_string(
            WEEKLY_LINE_FORMAT,
            padded_name,
            "week_start",
            "week_end",
            "score",
            week_rank,
        )
    elif report == "overall":
        title = F.lit(OVERALL_TITLE)
        line = F.format_string(
            OVERALL_LINE_FORMAT, padded_name, overall_score, overall_rank
        )
    elif report == "progress_score":
        title = caption
        line = F.format_string(
            PROGRESS_SCORE_LINE_FORMAT, "player", "score", overall_score
        )
    elif report == "progress_rank":
        title = caption
        line = F.format_string(
            PROGRESS_RANK_LINE_FORMAT, "player", week_rank, overall_rank
        )
    else:
        raise ValueError(
            f"unknown report {report!r}; choose from {', '.join(REPORT_NAMES)}"
        )
    is_shown = (
        F.lit(True)
        if report.startswith("progress")
        else F.col("week_start") == F.col("last_start")
    )
    return F.struct(
        F.lit(report).alias("report"),
        is_shown.alias("shown"),
        F.col("overall_rank" if report == "progress_rank" else "overall_score").alias(
            "sort_value"
        ),
        title.alias("title"),
        line.alias("line"),
    )


def _prepend_heading(
    ranked: DataFrame, report_keys: Sequence[str], heading: Sequence[Column]
) -> DataFrame:
    """Convert ``place, line`` to ``line_no, line``. The heading is exploded from the first-place row to avoid a join."""
    is_first = F.col("place") == 1
    lines = F.when(is_first, F.array(*heading, "line")).otherwise(F.array("line"))
    first_line_no = F.when(is_first, 1).otherwise(F.col("place") + len(heading))
    return ranked.select(
        *report_keys, "place", F.posexplode(lines).alias("offset", "line")
    ).select(*report_keys, (first_line_no + F.col("offset")).alias("line_no"), "line")
