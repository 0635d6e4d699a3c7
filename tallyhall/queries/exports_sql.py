"""DuckDB SQL reference implementations of the ``exports`` queries."""

from tallyhall.queries.common_sql import (
    GAME_PATTERN,
    RESULT_PATTERN,
    SCORE_SHEETS_CTES,
    WHITESPACE_CHARS,
    SUBMISSIONS_CTES,
    merge_counts_sql,
    standings_sql,
    trim_sql,
    upsert_sql,
    week_start_sql,
)

_MERGED_CTES = f"""{SCORE_SHEETS_CTES},
    imported AS (
        SELECT league_id, player, puzzle, arg_min(score, export_id) FILTER (score IS NOT NULL) AS score
        FROM sheets GROUP BY ALL),
    merged AS (
        SELECT league_id, player, puzzle, coalesce(stored_scores.score, imported.score) AS score
        FROM stored_scores FULL JOIN imported USING (league_id, player, puzzle))"""

IMPORT_EXPORTS = f"WITH {_MERGED_CTES} SELECT * FROM merged"

IMPORT_COUNTS = f"WITH {SCORE_SHEETS_CTES} {merge_counts_sql('sheets', 'export_id')}"

IMPORT_LOG = f"""
    WITH {SCORE_SHEETS_CTES},
    replayed AS (
        SELECT *, count(*) OVER earlier AS rows_before, count(score) OVER earlier AS scores_before
        FROM (SELECT * FROM sheets UNION ALL BY NAME SELECT * FROM stored_scores)
        WINDOW earlier AS (PARTITION BY league_id, player, puzzle ORDER BY export_id NULLS FIRST
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
    counted AS (
        SELECT league_id, export_id, line_count, count(*) FILTER (rows_before = 0) AS inserted,
               count(*) FILTER (rows_before > 0 AND scores_before = 0) AS updated,
               count(*) FILTER (scores_before > 0) AS existing
        FROM (SELECT league_id, export_id, count(*) AS line_count FROM chat_lines GROUP BY ALL)
        LEFT JOIN replayed USING (league_id, export_id) GROUP BY ALL)
    SELECT *, (
        SELECT CAST(coalesce(sum(score), 0) AS BIGINT) FROM replayed
        WHERE league_id = counted.league_id AND scores_before = 0 AND coalesce(export_id <= counted.export_id, true)
    ) AS score_sum
    FROM counted"""

QUARANTINED_RESULTS = f"""
    WITH {SUBMISSIONS_CTES}
    SELECT * EXCLUDE (score), 'unknown_puzzle' AS reject_reason FROM submissions ANTI JOIN puzzles USING (puzzle)"""

FIRST_TALLY = f"WITH {_MERGED_CTES} {standings_sql('imported')}"

TALLY_EXPORTS = f"""
    WITH {_MERGED_CTES}, fresh AS ({standings_sql("merged")})
    {upsert_sql("stored_standings", "fresh", "league_id, player, week_start")}"""

ATTRIBUTE_SENDERS = f"WITH {SUBMISSIONS_CTES} SELECT league_id, export_id, line_no, is_header, sender FROM attributed"

EXTRACT_SUBMISSIONS = (
    f"WITH {SUBMISSIONS_CTES} SELECT * EXCLUDE (score) FROM submissions"
)

_TIMESTAMP_PATTERN = f"^([0-9][0-9]?)/([0-9][0-9]?)/([0-9][0-9]), ([0-9][0-9]?):([0-9][0-9])(?:[{WHITESPACE_CHARS}](AM|PM))? - "

ASSEMBLE_CHAT_MESSAGES = f"""
    WITH {SUBMISSIONS_CTES},
    messages AS (
        SELECT league_id, export_id, min(line_no) AS first_line, sender, count(*) AS line_count,
               regexp_extract(arg_min(line, line_no), '{_TIMESTAMP_PATTERN}', ['mo', 'd', 'y', 'h', 'mi', 'half']) AS t,
               string_agg(CASE WHEN is_header THEN regexp_replace(line, '^[^-]*-[^:]*:', '') ELSE line END,
                          chr(10) ORDER BY line_no) AS text
        FROM attributed GROUP BY league_id, export_id, header_no, sender)
    SELECT league_id, export_id, first_line AS line_no, sender,
           CASE WHEN t.half = '' THEN try_strptime(concat_ws(' ', '20' || t.y, t.mo, t.d, t.h, t.mi), '%Y %m %d %H %M')
                ELSE try_strptime(concat_ws(' ', '20' || t.y, t.mo, t.d, t.h, t.mi, t.half), '%Y %m %d %I %M %p')
           END AS posted_at,
           {trim_sql("text")} AS body, line_count
    FROM messages"""

CONSOLIDATE_CHAT_EXPORTS = f"""
    WITH repeats AS (
        SELECT *, row_number() OVER (PARTITION BY league_id, export_id, sender, posted_at, body ORDER BY line_no) AS nth
        FROM ({ASSEMBLE_CHAT_MESSAGES}) WHERE posted_at IS NOT NULL),
    posts AS (
        SELECT *, count(*) OVER same_post AS copies FROM repeats
        WINDOW same_post AS (PARTITION BY league_id, sender, posted_at, body, nth)
        QUALIFY export_id = min(export_id) OVER same_post)
    SELECT league_id, export_id, line_no,
           row_number() OVER (PARTITION BY league_id ORDER BY posted_at, export_id, line_no) AS message_no,
           sender, posted_at, body, copies
    FROM posts"""

EXPORT_QUALITY_REPORT = f"""
    WITH {SUBMISSIONS_CTES}
    SELECT league_id, export_id, count(*) AS line_count, count(*) FILTER (is_header) AS header_count,
           count(a.puzzle) AS result_count, count(a.puzzle) FILTER (sender = 'Unknown') AS unknown_senders,
           count(a.puzzle) - count(p.puzzle) AS unknown_puzzles,
           count(DISTINCT sender) FILTER (p.puzzle IS NOT NULL) AS players,
           min(p.puzzle) AS first_puzzle, max(p.puzzle) AS last_puzzle,
           coalesce(players * (last_puzzle - first_puzzle + 1), 0)
               - count(DISTINCT (sender, p.puzzle)) FILTER (p.puzzle IS NOT NULL) AS missing_days
    FROM attributed a LEFT JOIN puzzles p ON a.puzzle = p.puzzle
    GROUP BY league_id, export_id"""

REJECTED_RESULT_LINES = f"""
    WITH {SUBMISSIONS_CTES}
    SELECT league_id, export_id, line_no, sender AS player, line,
           CASE WHEN NOT regexp_matches(line, '{RESULT_PATTERN}') THEN 'malformed'
                WHEN puzzle IS NULL THEN 'bad_number' ELSE 'unknown_puzzle' END AS reason
    FROM attributed ANTI JOIN known USING (league_id, export_id, line_no)
    WHERE regexp_matches(line, '(?s){GAME_PATTERN}.*[0-9Xx]/[0-9]')"""

CONFLICTING_SUBMISSIONS = f"""
    WITH {SUBMISSIONS_CTES}
    SELECT league_id, player, puzzle, count(*) AS posts,
           first(token ORDER BY export_id, line_no) AS first_token,
           last(token ORDER BY export_id, line_no) AS last_token,
           min(score) AS best_score, max(score) AS worst_score
    FROM submissions GROUP BY ALL HAVING count(DISTINCT token) > 1"""

TILE_GRID_MISMATCHES = f"""
    WITH {SUBMISSIONS_CTES},
    stops AS (SELECT * FROM attributed WHERE is_header OR puzzle IS NOT NULL),
    tiles AS (
        SELECT league_id, export_id, line_no, {trim_sql("line")} AS tile_row FROM chat_lines
        WHERE regexp_full_match(tile_row, '[🟩🟧🟨🟦⬛⬜]{{5}}')),
    grids AS (
        SELECT s.league_id, s.export_id, s.line_no, sender AS player, puzzle, token, count(*) AS tile_rows,
               CASE WHEN regexp_full_match(arg_max(tile_row, t.line_no), '[🟩🟧]+')
                    THEN CAST(count(*) AS VARCHAR) ELSE 'X' END AS implied_token
        FROM tiles t ASOF JOIN stops s
          ON t.league_id = s.league_id AND t.export_id = s.export_id AND t.line_no > s.line_no
        GROUP BY ALL)
    SELECT * FROM grids WHERE token <> implied_token"""

BLOCKED_LATE_RESULTS = f"""
    WITH {SUBMISSIONS_CTES}
    SELECT league_id, player, puzzle, firsts.score AS posted_score, export_id, line_no
    FROM firsts JOIN stored_scores USING (league_id, player, puzzle)
    WHERE token <> 'X' AND stored_scores.score = 7"""

PENALTY_BREAKDOWN = f"""
    WITH {SUBMISSIONS_CTES},
    kept AS (SELECT * FROM firsts SEMI JOIN puzzles USING (puzzle)),
    days AS (
        SELECT league_id, unnest(generate_series(min(puzzle), max(puzzle))) AS puzzle, max(puzzle) AS newest
        FROM kept GROUP BY league_id),
    members AS (SELECT league_id, player, min(puzzle) AS joined, max(puzzle) AS gone FROM kept GROUP BY ALL)
    SELECT league_id, player, count(*) FILTER (token <> 'X') AS solved, count(*) FILTER (token = 'X') AS failed,
           count(*) FILTER (puzzle < joined) AS missed_before,
           count(*) FILTER (token IS NULL AND puzzle BETWEEN joined AND gone) AS missed_between,
           count(*) FILTER (puzzle > gone AND puzzle < newest) AS missed_after,
           count(*) FILTER (token IS NULL AND puzzle = newest) AS pending
    FROM members JOIN days USING (league_id) LEFT JOIN kept USING (league_id, player, puzzle)
    GROUP BY ALL"""

PUZZLE_DIFFICULTY = f"""
    WITH {SUBMISSIONS_CTES}
    SELECT *, row_number() OVER (ORDER BY average DESC, puzzle) AS place
    FROM (
        SELECT puzzle, released_on, count(*) AS results, CAST(sum(score) AS DOUBLE) / count(*) AS average,
               CAST(median(score) AS DOUBLE) AS median, count(*) FILTER (token = 'X') / count(*) AS fail_rate
        FROM firsts JOIN puzzles USING (puzzle) GROUP BY ALL)"""

LINKED_LEAGUES = f"""
    WITH RECURSIVE {SUBMISSIONS_CTES},
    posts AS (SELECT DISTINCT league_id, line FROM attributed WHERE is_header AND puzzle IS NOT NULL),
    links AS MATERIALIZED (
        SELECT DISTINCT a.league_id AS source, b.league_id AS target FROM posts a JOIN posts b USING (line)),
    reach(league_id, other) AS (
        SELECT DISTINCT league_id, league_id FROM chat_lines
        UNION
        SELECT league_id, target FROM reach JOIN links ON other = source)
    SELECT league_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY league_id"""

EXACT_ACTIVE_PLAYERS = f"""
    WITH {SUBMISSIONS_CTES}, dated AS (SELECT *, {week_start_sql("puzzle")} AS week FROM known)
    SELECT week_start, count(*) FILTER (week = week_start) AS results,
           count(DISTINCT (league_id, player)) FILTER (week = week_start) AS week_players,
           count(DISTINCT (league_id, player)) AS four_week_players
    FROM (SELECT DISTINCT week AS week_start FROM dated) JOIN dated ON week BETWEEN week_start - 21 AND week_start
    GROUP BY week_start"""
