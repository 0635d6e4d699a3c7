"""DuckDB SQL reference implementations of the ``players`` queries."""

from tallyhall.queries.common_sql import (
    averages_sql,
    standings_sql,
    token_score_sql,
    week_start_sql,
)

AVERAGE_SCORES = averages_sql("live_scores")

SCORE_DISTRIBUTION = f"""
    SELECT league_id, player,
           count(*) FILTER (value = 1) AS solved_in_1, count(*) FILTER (value = 2) AS solved_in_2,
           count(*) FILTER (value = 3) AS solved_in_3, count(*) FILTER (value = 4) AS solved_in_4,
           count(*) FILTER (value = 5) AS solved_in_5, count(*) FILTER (value = 6) AS solved_in_6,
           count(*) FILTER (value = 7) AS failed, count(*) FILTER (value < 7) / count(*) AS solve_rate
    FROM (SELECT *, {token_score_sql("token")} AS value FROM live_scores) WHERE value IS NOT NULL GROUP BY ALL"""

GLOBAL_TOP_PLAYERS = f"""
    SELECT row_number() OVER (ORDER BY average, results DESC, league_id, player) AS place,
           league_id, league_name, player, results, average
    FROM (SELECT * EXCLUDE (place) FROM ({AVERAGE_SCORES})) LEFT JOIN leagues USING (league_id)
    WHERE results >= 7 QUALIFY place <= 100"""

EXACT_PLAYER_PERCENTILE = f"""
    SELECT league_id, player, average, 1 - cume_dist() OVER (ORDER BY average) AS better_than FROM ({AVERAGE_SCORES})"""

WEEKLY_TITLES = f"""
    WITH finished AS (
        SELECT *, score = min(score) OVER (PARTITION BY league_id, week_start) AS won
        FROM ({standings_sql("stored_scores")})
        JOIN (SELECT league_id, max(puzzle) AS newest FROM stored_scores GROUP BY league_id) USING (league_id)
        WHERE week_end < newest)
    SELECT league_id, player, count(*) AS weeks_played, count(*) FILTER (week_rank = 1) AS wins,
           count(*) FILTER (won AND week_rank > 1) AS shared_wins, max(week_start) FILTER (won) AS last_win_week
    FROM finished GROUP BY ALL"""

STANDINGS_MOVERS = f"""
    WITH placed AS (
        SELECT league_id, player, week_start, overall_score,
               rank() OVER (PARTITION BY league_id, week_start ORDER BY overall_score) AS place
        FROM ({standings_sql("stored_scores")}))
    SELECT this.*, earlier.place AS previous_place, earlier.place - this.place AS climbed
    FROM placed this LEFT JOIN placed earlier
      ON this.league_id = earlier.league_id AND this.player = earlier.player
     AND this.week_start = earlier.week_start + 7"""

SOLVE_STREAKS = """
    WITH solved AS (
        SELECT *, puzzle - row_number() OVER (PARTITION BY league_id, player ORDER BY puzzle) AS run
        FROM stored_scores WHERE score BETWEEN 1 AND 6),
    streaks AS (
        SELECT league_id, player, min(puzzle) AS began, max(puzzle) AS ended, count(*) AS days
        FROM solved GROUP BY league_id, player, run),
    members AS (
        SELECT league_id, player, newest - 1 + count(score) FILTER (puzzle = newest) AS due
        FROM (SELECT *, max(puzzle) OVER (PARTITION BY league_id) AS newest FROM stored_scores)
        GROUP BY league_id, player, newest)
    SELECT league_id, player, coalesce(max(days), 0) AS longest_streak,
           first(began ORDER BY days DESC, began) AS longest_start,
           coalesce(max(days) FILTER (ended = due), 0) AS current_streak
    FROM members LEFT JOIN streaks USING (league_id, player) GROUP BY ALL"""

ROLLING_FORM = """
    SELECT a.league_id, a.player, a.puzzle, count(b.score) AS scored_days, avg(b.score) AS form
    FROM stored_scores a JOIN stored_scores b
      ON a.league_id = b.league_id AND a.player = b.player AND b.puzzle BETWEEN a.puzzle - 6 AND a.puzzle
    GROUP BY ALL"""

HEAD_TO_HEAD_RECORDS = """
    SELECT *, (wins + draws / 2) / nullif(wins + draws + losses, 0) AS win_share
    FROM (
        SELECT a.league_id, a.player, count(*) FILTER (a.score < b.score) AS wins,
               count(*) FILTER (a.score = b.score) AS draws, count(*) FILTER (a.score > b.score) AS losses
        FROM stored_scores a LEFT JOIN stored_scores b
          ON a.league_id = b.league_id AND a.puzzle = b.puzzle AND a.player <> b.player
        GROUP BY ALL)"""

WEEKLY_PARTICIPATION = f"""
    SELECT league_id, week_start, count(DISTINCT (league_id, player)) AS players,
           count(DISTINCT (league_id, player)) FILTER (score BETWEEN 1 AND 6) AS active_players,
           count(*) FILTER (score BETWEEN 1 AND 6) AS solved, count(*) FILTER (score = 7) AS penalties,
           count(*) FILTER (score IS NULL) AS pending, solved / nullif(solved + penalties, 0) AS solve_rate
    FROM (SELECT *, {week_start_sql("puzzle")} AS week_start FROM stored_scores)
    GROUP BY GROUPING SETS ((league_id, week_start), (week_start))"""

PLAYER_RETENTION = f"""
    WITH active AS (
        SELECT *, min(week) OVER (PARTITION BY league_id, player) AS cohort_week
        FROM (
            SELECT DISTINCT league_id, player, {week_start_sql("puzzle")} AS week
            FROM stored_scores WHERE score BETWEEN 1 AND 6)),
    cohorts AS (SELECT cohort_week, count(*) AS cohort_size FROM active WHERE week = cohort_week GROUP BY cohort_week)
    SELECT cohort_week, (week - cohort_week) // 7 AS weeks_later, count(*) AS active_players, cohort_size,
           count(*) / cohort_size AS retention
    FROM active JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week, cohort_size"""
