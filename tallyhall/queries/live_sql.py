"""DuckDB SQL reference implementations of the ``live`` queries. For streaming jobs, the SQL returns the final table."""

from tallyhall.queries.common_sql import (
    BOARD_LINE_EXPR,
    CORRECTED_CTES,
    GAME_PATTERN,
    PLAIN_RESULT_PATTERN,
    RESULT_PATTERN,
    SCORE_SHEETS_CTES,
    WHITESPACE_CHARS,
    averages_sql,
    result_columns_sql,
    standings_sql,
    trim_sql,
    upsert_sql,
    token_score_sql,
)

_SENDER_PATTERN = rf"\][{WHITESPACE_CHARS}]*([^:\n]*):"


def _parsed_cte(pattern: str = RESULT_PATTERN) -> str:
    return f"""
    parsed AS (
        SELECT *, {trim_sql("body")} AS trimmed_body, {result_columns_sql("body", pattern)},
               CASE WHEN regexp_matches(raw_header, '{_SENDER_PATTERN}')
                    THEN regexp_extract(raw_header, '{_SENDER_PATTERN}', 1) ELSE 'Unknown' END AS player
        FROM live_messages)"""


def _winners_ctes(body_col: str = "trimmed_body", pattern: str = RESULT_PATTERN) -> str:
    return f"""{_parsed_cte(pattern)},
    unseen AS (
        SELECT * FROM parsed WHERE puzzle IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY league_id, raw_header, {body_col} ORDER BY seq) = 1),
    winners AS (
        SELECT league_id, player, puzzle, token, CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS saved_on
        FROM unseen QUALIFY row_number() OVER (PARTITION BY league_id, player, puzzle ORDER BY seq DESC) = 1)"""


PARSE_LIVE_MESSAGES = f"""
    WITH {_parsed_cte()}
    SELECT DISTINCT seq, league_id, player, trimmed_body AS body, puzzle, token
    FROM parsed WHERE regexp_matches(parsed.body, '{GAME_PATTERN}')"""

LIVE_SCORE_CAPTURE = f"WITH {_winners_ctes()} {upsert_sql('live_scores', 'winners', 'league_id, player, puzzle')}"

LIVE_LEADERBOARD = f"""
    WITH captured AS ({LIVE_SCORE_CAPTURE})
    SELECT league_id, player, average, place, {BOARD_LINE_EXPR} AS line FROM ({averages_sql("captured")})"""

LEGACY_LIVE_LEADERBOARD = (
    f"WITH {_winners_ctes('body', PLAIN_RESULT_PATTERN)} {averages_sql('winners')}"
)

STREAM_SUBMISSIONS = f"""
    WITH {_parsed_cte()} SELECT seq, league_id, received_at, player, puzzle, token FROM parsed WHERE puzzle IS NOT NULL"""

STREAM_DEDUP_MESSAGES = f"""
    WITH {_parsed_cte()}
    SELECT seq, league_id, received_at, raw_header, trimmed_body AS body
    FROM parsed WHERE regexp_matches(parsed.body, '{GAME_PATTERN}')
    QUALIFY row_number() OVER (PARTITION BY league_id, raw_header, trimmed_body ORDER BY seq) = 1"""

STREAM_RECENT_DEDUP = (
    f"SELECT league_id, raw_header, body FROM ({STREAM_DEDUP_MESSAGES})"
)

STREAM_HOURLY_ACTIVITY = f"""
    WITH {_parsed_cte()}
    SELECT league_id, to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, count(*) AS messages,
           count(puzzle) AS results, count(puzzle) FILTER (player = 'Unknown') AS unknown_senders
    FROM (SELECT DISTINCT * FROM parsed) GROUP BY ALL"""

STREAM_RESULT_BURSTS = f"""
    WITH {_parsed_cte()},
    timed AS (
        SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER in_time AS silence
        FROM (SELECT DISTINCT seq, league_id, received_at FROM parsed WHERE puzzle IS NOT NULL)
        WINDOW in_time AS (PARTITION BY league_id ORDER BY received_at, seq)),
    numbered AS (
        SELECT *, count(*) FILTER (silence > 1800000000) OVER (PARTITION BY league_id ORDER BY received_at) AS burst
        FROM timed)
    SELECT league_id, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS results
    FROM numbered GROUP BY league_id, burst"""

STREAM_EXPORT_IMPORT = f"""
    WITH {SCORE_SHEETS_CTES}
    SELECT league_id, player, puzzle, score, CASE WHEN score IS NOT NULL THEN export_id END AS export_id FROM sheets
    QUALIFY row_number() OVER (PARTITION BY league_id, player, puzzle ORDER BY score IS NULL, sheets.export_id) = 1"""

STREAM_SCORE_CORRECTIONS = f"""
    WITH {CORRECTED_CTES}
    SELECT league_id, player, CAST(coalesce(sum(corrected.score), 0) AS BIGINT) AS total_score,
           count(last_corrections.puzzle) AS corrected_days
    FROM corrected LEFT JOIN last_corrections USING (league_id, player, puzzle) GROUP BY ALL"""

STREAM_WEEKLY_STANDINGS = f"""
    WITH {_parsed_cte()},
    played AS (
        SELECT league_id, player, puzzle, arg_min({token_score_sql("token")}, seq) AS score
        FROM parsed SEMI JOIN puzzles USING (puzzle) GROUP BY ALL),
    days AS (
        SELECT league_id, unnest(generate_series(min(puzzle), max(puzzle))) AS puzzle, max(puzzle) AS newest
        FROM played GROUP BY league_id),
    filled AS (
        SELECT league_id, player, puzzle, coalesce(score, CASE WHEN puzzle < newest THEN 7 END) AS score
        FROM (SELECT DISTINCT league_id, player FROM played) JOIN days USING (league_id)
        LEFT JOIN played USING (league_id, player, puzzle))
    {standings_sql("filled")}"""

STREAM_PENDING_PLAYERS = f"""
    WITH {_parsed_cte()}
    SELECT league_id, player, max(max(puzzle)) OVER (PARTITION BY league_id) AS open_puzzle, max(puzzle) AS last_puzzle
    FROM parsed SEMI JOIN puzzles USING (puzzle)
    GROUP BY league_id, player QUALIFY open_puzzle - last_puzzle BETWEEN 1 AND 7"""

LIVE_LEAD_CHANGES = f"""
    WITH {_winners_ctes()},
    standing AS (
        SELECT league_id, player, {token_score_sql("token")} AS score, seq AS since,
               lead(seq) OVER (PARTITION BY league_id, player, puzzle ORDER BY seq) AS replaced_at
        FROM unseen),
    boards AS (
        SELECT u.league_id, seq, s.player, CAST(sum(score) AS DOUBLE) / count(*) AS average
        FROM unseen u JOIN standing s
          ON u.league_id = s.league_id AND since <= seq AND (replaced_at IS NULL OR seq < replaced_at)
        GROUP BY ALL),
    leaders AS (
        SELECT league_id, seq, first(player ORDER BY average, player) AS leader, min(average) AS average
        FROM boards GROUP BY ALL)
    SELECT league_id, seq, leader, lag(leader) OVER (PARTITION BY league_id ORDER BY seq) AS previous_leader, average
    FROM leaders QUALIFY leader IS DISTINCT FROM previous_leader"""

SORTED_ARRIVAL_DELAYS = r"""
    WITH stamped AS (
        SELECT DISTINCT seq, epoch_us(received_at) AS arrived,
               epoch_us(try_strptime(raw_header[1:19], '[%H:%M, %d/%m/%Y]')) AS sent
        FROM live_messages WHERE regexp_matches(raw_header, '^\[\d\d:\d\d, \d\d/\d\d/\d{4}\]'))
    SELECT CAST(make_timestamp(arrived) AS DATE) AS received_on, list_sort(list((arrived - sent) / 1e6)) AS delays
    FROM stamped WHERE sent IS NOT NULL GROUP BY ALL"""
