"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

WHITESPACE_CHARS = r"\t\n\v\f\r\x{85}\p{Z}"
HEADER_PATTERN = "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}, "
GAME_PATTERN = "[Rr][Ii][Dd][Dd][Ll][Ee]"
RESULT_PATTERN = f"{GAME_PATTERN}[{WHITESPACE_CHARS}]+([0-9,{WHITESPACE_CHARS}]+)[{WHITESPACE_CHARS}]+([1-6Xx])/6"
PLAIN_RESULT_PATTERN = (
    f"{GAME_PATTERN}[{WHITESPACE_CHARS}]+([0-9]+)[{WHITESPACE_CHARS}]+([1-6Xx])/6"
)


def trim_sql(text: str) -> str:
    """Build an expression that strips leading and trailing whitespace from ``text``."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def token_score_sql(token: str) -> str:
    """Build an expression that maps a token to its score, or to null if the token is invalid."""
    return f"CAST(list_position(['1', '2', '3', '4', '5', '6', 'X'], replace({trim_sql(token)}, 'x', 'X')) AS BIGINT)"


def week_start_sql(puzzle: str) -> str:
    """Build an expression for the first puzzle number of the week containing ``puzzle``."""
    return f"({puzzle} - (({puzzle} - 1) % 7 + 7) % 7)"


def result_columns_sql(text: str, pattern: str = RESULT_PATTERN) -> str:
    """Build the ``puzzle`` and ``token`` column expressions for the first result in ``text``."""
    return f"""
        TRY_CAST(regexp_replace(regexp_extract({text}, '{pattern}', 1), '[^0-9]', '', 'g') AS BIGINT) AS puzzle,
        CASE WHEN puzzle IS NOT NULL THEN upper(regexp_extract({text}, '{pattern}', 2)) END AS token"""


def standings_sql(scores_table: str) -> str:
    """Build a standings query over a daily score table. Tied players get the average of their row numbers as rank."""
    return f"""
        SELECT league_id, player, week_start, week_start + 6 AS week_end, score, week_rank,
               sum(week_rank) OVER so_far AS overall_rank, CAST(sum(score) OVER so_far AS DOUBLE) AS overall_score
        FROM (
            SELECT *, avg(pos) OVER (PARTITION BY league_id, week_start, score) AS week_rank
            FROM (
                SELECT *, row_number() OVER (PARTITION BY league_id, week_start ORDER BY score) AS pos
                FROM (
                    SELECT league_id, player, {week_start_sql("puzzle")} AS week_start,
                           CAST(coalesce(sum(score), 0) AS BIGINT) AS score
                    FROM {scores_table} GROUP BY ALL)))
        WINDOW so_far AS (PARTITION BY league_id, player ORDER BY week_start)"""


def averages_sql(live_scores_table: str) -> str:
    """Build a query for each player's result count, average score and rank within their league."""
    return f"""
        SELECT *, row_number() OVER (PARTITION BY league_id ORDER BY average, player) AS place
        FROM (
            SELECT league_id, player, count(*) AS results, CAST(sum(value) AS DOUBLE) / count(*) AS average
            FROM (SELECT *, {token_score_sql("token")} AS value FROM {live_scores_table})
            WHERE value IS NOT NULL GROUP BY ALL)"""


def upsert_sql(target: str, source: str, key_cols: str) -> str:
    """Build a query for the result of upserting ``source`` into ``target`` on ``key_cols``."""
    return f"SELECT * FROM {target} ANTI JOIN {source} USING ({key_cols}) UNION ALL BY NAME SELECT * FROM {source}"


def merge_counts_sql(source: str, order_col: str) -> str:
    """Build a query for per-league merge counts, classifying each source row by earlier rows with the same key."""
    return f"""
        SELECT league_id, count(*) FILTER (rows_before = 0) AS inserted,
               count(*) FILTER (rows_before > 0 AND scores_before = 0) AS updated,
               count(*) FILTER (scores_before > 0) AS existing
        FROM (
            SELECT *, count(*) OVER earlier AS rows_before, count(score) OVER earlier AS scores_before
            FROM (SELECT * FROM {source} UNION ALL BY NAME SELECT * FROM stored_scores)
            WINDOW earlier AS (PARTITION BY league_id, player, puzzle ORDER BY {order_col} NULLS FIRST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
        WHERE {order_col} IS NOT NULL GROUP BY league_id"""


BOARD_LINE_EXPR = "coalesce(['🥇', '🥈', '🥉'][place], place || '.') || ' ' || player || ': ' || printf('%.2f', average)"

SUBMISSIONS_CTES = f"""
    marked AS (SELECT *, regexp_matches(line, '{HEADER_PATTERN}') AS is_header FROM chat_lines),
    headers AS (SELECT league_id, export_id, line_no AS header_no, line AS header FROM marked WHERE is_header),
    attributed AS (
        SELECT marked.*, header_no, {result_columns_sql("line")},
               coalesce(nullif({trim_sql("regexp_extract(header, '^[^-]*-([^:]*):', 1)")}, ''), 'Unknown') AS sender
        FROM marked ASOF LEFT JOIN headers
          ON marked.league_id = headers.league_id AND marked.export_id = headers.export_id AND line_no >= header_no),
    submissions AS (
        SELECT league_id, export_id, line_no, sender AS player, puzzle, token, {token_score_sql("token")} AS score
        FROM attributed WHERE puzzle IS NOT NULL),
    known AS (SELECT * FROM submissions SEMI JOIN puzzles USING (puzzle)),
    firsts AS (
        SELECT * FROM submissions
        QUALIFY row_number() OVER (PARTITION BY league_id, player, puzzle ORDER BY export_id, line_no) = 1)"""

SCORE_SHEETS_CTES = f"""{SUBMISSIONS_CTES},
    export_days AS (
        SELECT league_id, export_id, unnest(generate_series(min(puzzle), max(puzzle))) AS puzzle, max(puzzle) AS newest
        FROM known GROUP BY league_id, export_id),
    sheets AS (
        SELECT league_id, export_id, player, puzzle,
               coalesce(arg_min(score, line_no), CASE WHEN puzzle < newest THEN 7 END) AS score
        FROM (SELECT DISTINCT league_id, export_id, player FROM known)
        JOIN export_days USING (league_id, export_id)
        LEFT JOIN known USING (league_id, export_id, player, puzzle)
        GROUP BY league_id, export_id, player, puzzle, newest)"""

CORRECTED_CTES = f"""
    last_corrections AS (
        SELECT league_id, player, puzzle, score FROM score_corrections SEMI JOIN puzzles USING (puzzle)
        WHERE {trim_sql("player")} <> '' AND (score IS NULL OR score BETWEEN 1 AND 7)
        QUALIFY row_number() OVER (PARTITION BY league_id, player, puzzle ORDER BY seq DESC) = 1),
    corrected AS ({upsert_sql("stored_scores", "last_corrections", "league_id, player, puzzle")})"""
