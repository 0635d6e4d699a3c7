"""DuckDB SQL equivalents of the queries in ``reports``."""

from tallyhall.queries.common_sql import BOARD_LINE_EXPR, averages_sql, standings_sql


def _report_ctes(standings_table: str) -> str:
    """Build the report CTEs. The final one, ``texts``, holds the lines of all four reports."""
    return f"""
    latest AS (
        SELECT *, player || repeat(' ', greatest(6 - length(player), 0)) AS padded FROM {standings_table}
        QUALIFY week_start = max(week_start) OVER (PARTITION BY league_id, player)),
    this_week AS (SELECT * FROM latest QUALIFY week_start = max(week_start) OVER (PARTITION BY league_id)),
    entries AS (
        SELECT league_id, player, 'weekly' AS report, overall_score AS sort_value,
               padded || printf(' %4d - %4d %5d  %4.1f', week_start, week_end, score, week_rank) AS line
        FROM this_week
        UNION ALL
        SELECT league_id, player, 'overall', overall_score,
               padded || printf(' %10.1f %8.1f', overall_score, overall_rank)
        FROM this_week
        UNION ALL
        SELECT league_id, player, 'progress_score', overall_score,
               player || printf(' - Score: %d, AT_score: %.1f', score, overall_score)
        FROM latest
        UNION ALL
        SELECT league_id, player, 'progress_rank', overall_rank,
               player || printf(' - Rank: %.1f, AT_rank: %.1f', week_rank, overall_rank)
        FROM latest),
    captions AS (
        SELECT league_id, 'Riddle week ' || max(week_start) || ' - ' || max(week_end) AS caption
        FROM latest GROUP BY league_id),
    texts AS (
        SELECT league_id, report,
               1 + row_number() OVER (PARTITION BY league_id, report ORDER BY sort_value, player) AS line_no, line
        FROM entries
        UNION ALL
        SELECT league_id, unnest(['weekly', 'overall', 'progress_score', 'progress_rank']), 1,
               unnest(['Player     Week     Score   Rank', 'Player  AT Score  AT Rank', caption, caption])
        FROM captions)"""


PUBLISH_LEAGUE_REPORTS = f"WITH fresh AS ({standings_sql('stored_scores')}), {_report_ctes('fresh')} SELECT * FROM texts"

WEEKLY_REPORT = f"WITH {_report_ctes('stored_standings')} SELECT * EXCLUDE (report) FROM texts WHERE report = 'weekly'"

OVERALL_REPORT = f"WITH {_report_ctes('stored_standings')} SELECT * EXCLUDE (report) FROM texts WHERE report = 'overall'"

PROGRESS_SUMMARY = f"""
    WITH {_report_ctes("stored_standings")}
    SELECT league_id, replace(report, 'progress_', '') AS chart_mode, line_no, line
    FROM texts WHERE report LIKE 'progress%'"""

PROGRESS_SERIES = """
    SELECT league_id, chart_mode, player, week_start,
           row_number() OVER (PARTITION BY league_id, chart_mode, player ORDER BY week_start) AS point_no, running_value
    FROM (
        SELECT *, 'score' AS chart_mode, overall_score AS running_value FROM stored_standings
        UNION ALL SELECT *, 'rank', overall_rank FROM stored_standings)"""

MEDAL_BOARD = f"""
    WITH board AS ({averages_sql("live_scores")})
    SELECT league_id, place + 2 AS line_no, {BOARD_LINE_EXPR} AS line FROM board
    UNION ALL SELECT DISTINCT league_id, 1, '🏆 Riddle Leaderboard' FROM board
    UNION ALL SELECT DISTINCT league_id, 2, '' FROM board
    UNION ALL
    SELECT league_id, 1, 'No scores yet.'
    FROM (SELECT league_id FROM leagues UNION SELECT league_id FROM live_scores) ANTI JOIN board USING (league_id)"""
