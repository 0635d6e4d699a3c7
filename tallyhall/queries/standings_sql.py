"""DuckDB SQL equivalents of the queries in ``standings``."""

from tallyhall.queries.common_sql import (
    CORRECTED_CTES,
    standings_sql,
    upsert_sql,
    week_start_sql,
)

_FRESH_STANDINGS_CTE = f"fresh AS ({standings_sql('stored_scores')})"

WEEK_RANGES = f"""
    SELECT league_id, week_start, week_start + 6 AS week_end, count(DISTINCT puzzle) AS puzzles_seen
    FROM (SELECT *, {week_start_sql("puzzle")} AS week_start FROM stored_scores) GROUP BY ALL"""

WRITE_WEEKLY_SCORES = f"WITH {_FRESH_STANDINGS_CTE} SELECT league_id, player, week_start, week_end, score FROM fresh"

WEEKLY_RANKING = f"WITH {_FRESH_STANDINGS_CTE} SELECT league_id, player, week_start, week_end, score, week_rank FROM fresh"

RUNNING_STANDINGS = f"""
    WITH {_FRESH_STANDINGS_CTE}
    SELECT *, row_number() OVER (PARTITION BY league_id, week_start ORDER BY overall_rank, player) AS place
    FROM fresh"""

CURRENT_STANDINGS = f"""
    WITH {_FRESH_STANDINGS_CTE}
    SELECT *, row_number() OVER (PARTITION BY league_id, week_start ORDER BY overall_score, player) AS place
    FROM fresh QUALIFY week_start = max(week_start) OVER (PARTITION BY league_id)"""

TOTAL_SCORES = """
    SELECT *, row_number() OVER (PARTITION BY league_id ORDER BY total_score, player) AS place
    FROM (
        SELECT league_id, player, CAST(coalesce(sum(score), 0) AS BIGINT) AS total_score
        FROM stored_scores GROUP BY ALL)"""

REBUILD_STANDINGS = f"WITH {_FRESH_STANDINGS_CTE} {upsert_sql('stored_standings', 'fresh', 'league_id, player, week_start')}"

COMPACT_LEAGUE_TABLES = f"""
    WITH {CORRECTED_CTES}, redone AS ({standings_sql("corrected")})
    SELECT table_name, week_start, count(*) AS current_rows, count(*) AS kept_rows,
           CAST(coalesce(sum(score), 0) AS BIGINT) AS score_sum, sum(overall_rank) AS overall_rank_sum
    FROM (
        SELECT 'scores' AS table_name, {week_start_sql("puzzle")} AS week_start, score FROM corrected
        UNION ALL BY NAME
        SELECT 'standings' AS table_name, *
        FROM ({upsert_sql("stored_standings", "redone", "league_id, player, week_start")}))
    GROUP BY ALL"""

REFRESH_CORRECTED_STANDINGS = f"""
    WITH {_FRESH_STANDINGS_CTE}, {CORRECTED_CTES}, redone AS ({standings_sql("corrected")})
    SELECT changed.*, fresh.score AS old_score, fresh.week_rank AS old_week_rank
    FROM (SELECT * FROM redone EXCEPT SELECT * FROM fresh) changed
    LEFT JOIN fresh USING (league_id, player, week_start)"""

STANDINGS_HISTORY = f"""
    WITH {_FRESH_STANDINGS_CTE}
    SELECT 'earlier' AS season, * FROM stored_standings UNION ALL BY NAME SELECT 'current' AS season, * FROM fresh"""

SCAN_STANDINGS = """
    SELECT 'within' AS request, * FROM stored_standings WHERE week_start >= 1770 AND week_end <= 1802
    UNION ALL SELECT 'from', * FROM stored_standings WHERE week_start >= 1800
    UNION ALL SELECT 'until', * FROM stored_standings WHERE week_end <= 1778
    UNION ALL SELECT 'puzzle', * FROM stored_standings WHERE 1790 BETWEEN week_start AND week_end
    UNION ALL SELECT 'all', * FROM stored_standings"""

LATEST_PER_PLAYER = """
    SELECT league_id, player, week_start, week_end, score, week_rank,
           overall_score AS at_score, overall_rank AS at_rank,
           row_number() OVER (PARTITION BY league_id ORDER BY overall_score, player) AS score_place,
           row_number() OVER (PARTITION BY league_id ORDER BY overall_rank, player) AS rank_place
    FROM (SELECT * FROM stored_standings QUALIFY week_start = max(week_start) OVER (PARTITION BY league_id, player))"""

RECENT_STANDINGS = """
    SELECT *,
           row_number() OVER (PARTITION BY league_id ORDER BY week_start DESC, overall_score DESC, player DESC)
               AS from_end
    FROM stored_standings QUALIFY from_end <= 8"""

AUDIT_STORED_STANDINGS = """
    SELECT league_id, player, week_start,
           week_rank, avg(pos) OVER (PARTITION BY league_id, week_start, score) AS expected_week_rank,
           overall_score, CAST(sum(score) OVER so_far AS DOUBLE) AS expected_overall_score,
           overall_rank, sum(week_rank) OVER so_far AS expected_overall_rank
    FROM (SELECT *, row_number() OVER (PARTITION BY league_id, week_start ORDER BY score) AS pos FROM stored_standings)
    WINDOW so_far AS (PARTITION BY league_id, player ORDER BY week_start)
    QUALIFY abs(week_rank - expected_week_rank) > 0.01 OR abs(overall_score - expected_overall_score) > 0.01
         OR abs(overall_rank - expected_overall_rank) > 0.01"""
