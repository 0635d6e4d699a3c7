"""DuckDB SQL equivalents of the queries in ``scores``."""

from tallyhall.queries.common_sql import (
    CORRECTED_CTES,
    merge_counts_sql,
    trim_sql,
    token_score_sql,
)

_ENTRIES_CTES = f"""
    checked AS (
        SELECT DISTINCT *, {token_score_sql("token")} AS value,
               CASE WHEN coalesce({trim_sql("player")}, '') = '' THEN 'no_player'
                    WHEN puzzle IS NULL OR puzzle NOT IN (SELECT puzzle FROM puzzles) THEN 'unknown_puzzle'
                    WHEN token IS NOT NULL AND value IS NULL THEN 'bad_token' END AS reject_reason
        FROM score_entries),
    entries AS (SELECT seq, league_id, player, puzzle, value AS score FROM checked WHERE reject_reason IS NULL)"""

_GRID_CTES = f"""{_ENTRIES_CTES},
    days AS (
        SELECT league_id, unnest(generate_series(min(puzzle), max(puzzle))) AS puzzle, max(puzzle) AS newest
        FROM entries GROUP BY league_id),
    grid AS (SELECT * FROM (SELECT DISTINCT league_id, player FROM entries) JOIN days USING (league_id))"""

NORMALIZE_SCORE_ENTRIES = f"""
    WITH {_ENTRIES_CTES}
    SELECT seq, league_id, player, puzzle, CASE WHEN reject_reason IS NULL THEN value END AS score, reject_reason
    FROM checked"""

PLAYER_PUZZLE_GRID = f"WITH {_GRID_CTES} SELECT league_id, player, puzzle FROM grid"

FILL_MISSED_DAYS = f"""
    WITH {_GRID_CTES}
    SELECT league_id, player, puzzle, coalesce(score, CASE WHEN puzzle < newest THEN 7 END) AS score, seq
    FROM grid LEFT JOIN entries USING (league_id, player, puzzle)"""

MERGE_SCORE_ENTRIES = f"""
    WITH {_ENTRIES_CTES},
    incoming AS (
        SELECT league_id, player, puzzle, arg_min(score, seq) FILTER (score IS NOT NULL) AS score
        FROM entries GROUP BY ALL)
    SELECT league_id, player, puzzle, coalesce(stored_scores.score, incoming.score) AS score
    FROM stored_scores FULL JOIN incoming USING (league_id, player, puzzle)"""

MERGE_AUDIT = f"WITH {_ENTRIES_CTES} {merge_counts_sql('entries', 'seq')}"

APPLY_SCORE_CORRECTIONS = f"WITH {CORRECTED_CTES} SELECT * FROM corrected"

MIGRATE_LIVE_SCORES = f"""
    WITH live AS (
        SELECT *, {token_score_sql("token")} AS value FROM live_scores SEMI JOIN puzzles USING (puzzle)
        WHERE value IS NOT NULL)
    SELECT league_id, player, puzzle, coalesce(s.score, value) AS score,
           CASE WHEN s.score IS NULL AND value IS NOT NULL THEN 'live' ELSE 'stored' END AS origin
    FROM stored_scores s FULL JOIN live USING (league_id, player, puzzle)"""

SETTLE_SCORE_HISTORY = """
    WITH kept AS (SELECT *, true AS present FROM stored_scores SEMI JOIN puzzles USING (puzzle)),
    spans AS (SELECT league_id, min(puzzle) AS oldest, max(puzzle) AS newest FROM kept GROUP BY league_id),
    due AS (
        SELECT * FROM (SELECT DISTINCT league_id, player FROM kept) JOIN spans USING (league_id)
        JOIN puzzles ON puzzle BETWEEN oldest AND newest)
    SELECT league_id, player, puzzle, CASE WHEN puzzle < newest THEN CAST(7 AS BIGINT) END AS score,
           CASE WHEN present THEN 'closed' ELSE 'added' END AS change_kind
    FROM due LEFT JOIN kept USING (league_id, player, puzzle)
    WHERE present IS NULL OR (kept.score IS NULL AND puzzle < newest)"""

SCAN_SCORES = """
    SELECT *, row_number() OVER (PARTITION BY request, league_id ORDER BY puzzle, player) AS row_no
    FROM (
        SELECT 'range' AS request, * FROM stored_scores WHERE puzzle BETWEEN 1850 AND 1862
        UNION ALL SELECT 'from', * FROM stored_scores WHERE puzzle >= 1865
        UNION ALL SELECT 'until', * FROM stored_scores WHERE puzzle <= 1820
        UNION ALL SELECT 'exact', * FROM stored_scores WHERE puzzle = 1860
        UNION ALL SELECT 'all', * FROM stored_scores)"""

RECENT_SCORES = """
    SELECT *, row_number() OVER (PARTITION BY league_id ORDER BY puzzle DESC, player DESC) AS from_end
    FROM stored_scores QUALIFY from_end <= 10"""

IMPORT_COVERAGE_GAPS = """
    WITH days AS (
        SELECT league_id, unnest(generate_series(min(puzzle), max(puzzle))) AS puzzle
        FROM stored_scores GROUP BY league_id),
    uncovered AS (
        SELECT *, puzzle - row_number() OVER (PARTITION BY league_id ORDER BY puzzle) AS run
        FROM days ANTI JOIN stored_scores USING (league_id, puzzle)),
    gaps AS (
        SELECT league_id, min(puzzle) AS gap_start, max(puzzle) AS gap_end, count(*) AS gap_days
        FROM uncovered GROUP BY league_id, run)
    SELECT *, (SELECT count(*) FROM stored_scores s
               WHERE s.league_id = gaps.league_id AND puzzle = gap_start - 1 AND score IS NULL) AS left_pending
    FROM gaps"""

RECONCILE_SCORE_TABLES = f"""
    SELECT league_id, count(*) FILTER (value = score) AS agreeing,
           count(*) FILTER (in_live AND score IS NOT NULL AND value IS DISTINCT FROM score) AS differing,
           count(*) FILTER (in_live AND in_stored AND score IS NULL) AS pending,
           count(*) FILTER (in_stored IS NULL) AS live_only, count(*) FILTER (in_live IS NULL) AS stored_only
    FROM (SELECT *, {token_score_sql("token")} AS value, true AS in_live FROM live_scores)
    FULL JOIN (SELECT *, true AS in_stored FROM stored_scores) USING (league_id, player, puzzle)
    GROUP BY league_id"""
