"""Jobs that publish user-facing output: weekly results, chat reports, chart data and model estimates."""

from pyspark.sql import DataFrame

from tallyhall import schemas
from tallyhall.models.skill import fit_skills
from tallyhall.models.styles import cluster_styles, style_profiles
from tallyhall.operators import reports
from tallyhall.operators.standings import compute_standings_at_scale, weekly_scores
from tallyhall.operators.windows import apply_per_league
from tallyhall.scratch import materialize
from tallyhall.sources.scans import scan_weeks
from tallyhall.sources.tables import WeeklyTable
from tallyhall.sources.workspace import Workspace


def write_weekly_scores(
    workspace: Workspace, weeks: list[int] | None = None
) -> DataFrame:
    """Write the totals for the weeks starting at ``weeks``, or for all weeks by default. Returns all stored weeks."""
    scores_table = workspace.continued_table(schemas.STORED_SCORES)
    scores = (
        scores_table.read()
        if weeks is None
        else scan_weeks(scores_table, weeks, workspace.rules)
    )
    weekly_table = WeeklyTable(
        workspace.spark,
        workspace.output_path(schemas.WEEKLY_SCORES),
        schemas.WEEKLY_SCORES,
    )
    weekly_table.replace_weeks(weekly_scores(scores, workspace.rules))
    return weekly_table.read()


def publish_reports(workspace: Workspace) -> DataFrame:
    """Write standings for all weeks, plus each league's four text reports and chart series. Returns the report lines."""
    standings = workspace.table(schemas.PUBLISHED_STANDINGS)
    scores = workspace.continued_table(schemas.STORED_SCORES).read()
    standings.replace(compute_standings_at_scale(scores, workspace.rules))
    lines = materialize(
        apply_per_league(
            standings.read(),
            lambda df: reports.render_league_reports(df, rules=workspace.rules),
        )
    )
    workspace.table(schemas.REPORT_TEXTS).replace(reports.paginate(lines))
    workspace.table(schemas.CHART_SERIES).replace(
        reports.build_progress_series(standings.read())
    )
    return lines


def publish_medal_boards(workspace: Workspace) -> DataFrame:
    """Write each league's average-score leaderboard as text. Returns the rendered lines."""
    live_scores = workspace.continued_table(schemas.LIVE_SCORES).read()
    lines = materialize(
        reports.render_medal_board(
            live_scores, workspace.read(schemas.LEAGUES), workspace.rules
        )
    )
    workspace.table(schemas.BOARD_TEXTS).replace(reports.paginate_boards(lines))
    return lines


def publish_skills(workspace: Workspace) -> DataFrame:
    """Fit player skills and puzzle difficulties, and write the difficulties. Returns each player's adjusted average."""
    live_scores = workspace.continued_table(schemas.LIVE_SCORES).read()
    fit = fit_skills(live_scores, workspace.read(schemas.PUZZLES), workspace.rules)
    workspace.table(schemas.PUZZLE_DIFFICULTIES).replace(fit.puzzles)
    return fit.players


def publish_styles(workspace: Workspace) -> DataFrame:
    """Cluster players by playing style and write each cluster's size and mean profile. Returns each player's style."""
    players = cluster_styles(
        workspace.continued_table(schemas.STORED_SCORES).read(), workspace.rules
    )
    workspace.table(schemas.STYLE_PROFILES).replace(style_profiles(players))
    return players.drop("profile")
