"""Command-line interface for batch jobs, streaming jobs, queries and table maintenance."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall import schemas
from tallyhall.plans import compaction, intake, publishing, tally, upkeep
from tallyhall.queries import exports, live, models, players, reports, scores, standings
from tallyhall.rules import DEFAULT_RULES, Rules
from tallyhall.scratch import scratch_scope
from tallyhall.session import build_session
from tallyhall.sources import folders, scans
from tallyhall.sources.calendar import build_calendar
from tallyhall.sources.commits import find_superseded_folders
from tallyhall.sources.tables import Table, WeeklyTable
from tallyhall.sources.workspace import (
    Workspace,
    get_input_path,
    get_input_table,
    read_input,
)
from tallyhall.streaming import bot, feed_jobs, league_jobs, uploads
from tallyhall.streaming.runner import Feed

EXPORT_JOBS = {
    "tally": tally.tally_exports,
    "first-tally": tally.first_tally,
    "import-exports": tally.import_exports,
    "archive-chats": tally.archive_chats,
    "rejected-lines": tally.quarantine_rejected_lines,
}
TABLE_JOBS = {
    "route-exports": intake.route_exports,
    "add-export": intake.add_export,
    "import-databases": intake.import_databases,
    "rebuild-standings": tally.rebuild_standings,
    "check-entries": upkeep.normalize_entries,
    "audit-merge": upkeep.audit_entry_merge,
    "merge-entries": upkeep.merge_entries,
    "apply-corrections": upkeep.apply_corrections,
    "migrate-live-scores": upkeep.migrate_live_scores,
    "settle-history": upkeep.settle_history,
    "compact-league-tables": compaction.compact_league_tables,
    "write-weeks": publishing.write_weekly_scores,
    "publish-reports": publishing.publish_reports,
    "publish-boards": publishing.publish_medal_boards,
    "publish-skills": publishing.publish_skills,
    "publish-styles": publishing.publish_styles,
}
STREAM_JOBS = {
    "live-capture": bot.start_score_capture,
    "live-leaderboard": bot.start_leaderboard,
    "live-legacy-leaderboard": bot.start_legacy_leaderboard,
    "live-submissions": feed_jobs.start_submission_log,
    "live-dedup": feed_jobs.start_message_dedup,
    "live-recent-dedup": feed_jobs.start_recent_dedup,
    "live-activity": feed_jobs.start_hourly_activity,
    "live-bursts": feed_jobs.start_result_bursts,
    "live-exports": league_jobs.start_export_import,
    "live-tally": uploads.start_upload_tally,
    "live-corrections": league_jobs.start_score_corrections,
    "live-results": league_jobs.start_held_results,
    "live-standings": league_jobs.start_weekly_standings,
    "live-reminders": league_jobs.start_pending_players,
}
QUERIES = {
    name: function
    for module in (exports, scores, standings, reports, players, live, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
TABLES = {
    spec.name: spec
    for spec in vars(schemas).values()
    if isinstance(spec, schemas.TableSpec)
}

CommandResult = DataFrame | tally.Import | tally.Tally | None
CommandHandler = Callable[[SparkSession, argparse.Namespace], CommandResult]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and clean up its intermediate results."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    with scratch_scope(spark):
        _print_result(args.command(spark, args), args.rows)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser with job, query and table subcommands. Help text comes from the job or handler docstring."""
    parser = argparse.ArgumentParser(prog="tallyhall", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to show"
    )
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: CommandHandler, job: Callable | None = None
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(job or handler).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=handler, job=job)
        return subparser

    for name, job in (EXPORT_JOBS | TABLE_JOBS).items():
        batch_parser = _add_workspace_args(add_command(name, _run_batch, job))
        if name in EXPORT_JOBS:
            batch_parser.add_argument(
                "--exports",
                dest="export_dir",
                help="folder of text files, instead of chat_lines",
            )
        if job is publishing.write_weekly_scores:
            batch_parser.add_argument(
                "--weeks",
                type=int,
                nargs="+",
                help="first puzzle of each week (default: all)",
            )
        if job in (intake.route_exports, intake.import_databases):
            batch_parser.add_argument("folder", help="folder of the files")
        if job is intake.import_databases:
            batch_parser.add_argument(
                "--puzzle-column",
                default="puzzle",
                help="what the files call the puzzle number",
            )
        if job is intake.add_export:
            batch_parser.add_argument("path", help="the text file")
            batch_parser.add_argument(
                "--league", dest="league_id", type=int, required=True
            )
            batch_parser.add_argument(
                "--export", dest="export_id", type=int, required=True
            )

    for name, job in STREAM_JOBS.items():
        stream_parser = _add_workspace_args(add_command(name, _run_stream, job))
        stream_parser.add_argument(
            "--feed", help="folder in which files arrive (default: the input table)"
        )
        stream_parser.add_argument(
            "--format", choices=["parquet", "json", "text"], default=Feed.format
        )
        stream_parser.add_argument(
            "--drain", action="store_true", help="take what is there and stop"
        )
        stream_parser.add_argument(
            "--poll-seconds", type=int, default=Feed.poll_seconds
        )
        stream_parser.add_argument("--files-per-batch", type=int)
        stream_parser.add_argument(
            "--calendar",
            help="folder in which calendar days arrive (default: the input table)",
        )
        if job is uploads.start_upload_tally:
            stream_parser.add_argument(
                "--marks",
                help="folder in which end marks arrive (default: the input table)",
            )
        if job is feed_jobs.start_recent_dedup:
            stream_parser.add_argument(
                "--memory-days",
                dest="memory",
                type=_days,
                default=feed_jobs.MESSAGE_RETENTION,
            )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help=", ".join(sorted(QUERIES))
    )
    query_parser.add_argument("--input", required=True, help="folder of input tables")
    query_parser.add_argument(
        "--save", help="new folder for the whole result, as Parquet"
    )

    for name, handler in (("scores", _scan_scores), ("standings", _scan_standings)):
        scan_parser = add_command(name, handler)
        scan_parser.add_argument(
            "--input", required=True, help="folder of input or maintained tables"
        )
        scan_parser.add_argument("--league", type=int, help="only this league")
        scan_parser.add_argument("--from", dest="lower", type=int, help="lowest puzzle")
        scan_parser.add_argument(
            "--until", dest="upper", type=int, help="highest puzzle"
        )
        scan_parser.add_argument(
            "--puzzle", type=int, help="one puzzle; ignored if there is a bound"
        )

    for name, handler in (("show", _show_table), ("compact", _compact_table)):
        table_parser = add_command(name, handler)
        table_parser.add_argument("table", choices=sorted(TABLES), metavar="TABLE")
        table_parser.add_argument(
            "--output", required=True, help="folder of the tables that jobs maintain"
        )
        if handler is _compact_table:
            table_parser.add_argument(
                "--buckets",
                type=int,
                help="keep stored_scores in so many buckets by player; 0 undoes",
            )

    calendar_parser = add_command("calendar", _write_calendar)
    calendar_parser.add_argument(
        "--input", required=True, help="folder of input tables"
    )
    calendar_parser.add_argument("--first-puzzle", type=int, required=True)
    calendar_parser.add_argument(
        "--first-day",
        type=date.fromisoformat,
        required=True,
        help="its date, as YYYY-MM-DD",
    )
    calendar_parser.add_argument("--last-day", type=date.fromisoformat, required=True)
    return parser


def _add_workspace_args(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument("--input", required=True, help="folder of input tables")
    parser.add_argument(
        "--output", required=True, help="folder of the tables that jobs maintain"
    )
    parser.add_argument(
        "--game", default=DEFAULT_RULES.game, help="the word that opens a result"
    )
    parser.add_argument(
        "--penalty",
        type=int,
        default=DEFAULT_RULES.penalty,
        help="the score of a failed or missed day",
    )
    parser.add_argument(
        "--anchor-puzzle",
        type=int,
        default=DEFAULT_RULES.anchor_puzzle,
        help="a puzzle of known weekday",
    )
    parser.add_argument(
        "--anchor-weekday",
        type=int,
        default=DEFAULT_RULES.anchor_weekday,
        help="that weekday; Sunday is 0",
    )
    parser.add_argument(
        "--header-pattern",
        default=DEFAULT_RULES.header_pattern,
        help="what opens a message in an export",
    )
    return parser


def _create_workspace(spark: SparkSession, args: argparse.Namespace) -> Workspace:
    rules = Rules(
        args.game,
        args.penalty,
        args.anchor_puzzle,
        args.anchor_weekday,
        args.header_pattern,
    )
    return Workspace(spark, args.input, args.output, rules)


def _days(number: str) -> timedelta:
    return timedelta(days=float(number))


def _get_job_kwargs(args: argparse.Namespace) -> dict:
    """Return the CLI arguments matching the job's parameter names, excluding ``workspace`` and ``feed``."""
    param_names = inspect.signature(args.job).parameters.keys() - {"workspace", "feed"}
    return {name: getattr(args, name) for name in param_names}


def _run_batch(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    return args.job(_create_workspace(spark, args), **_get_job_kwargs(args))


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    marks_dir = getattr(args, "marks", None)
    source_config = Feed(
        args.feed,
        args.format,
        args.drain,
        args.poll_seconds,
        args.files_per_batch,
        args.calendar,
        marks_dir,
    )
    return args.job(
        _create_workspace(spark, args), source_config, **_get_job_kwargs(args)
    ).finish()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a predefined query and show its first rows or save the full result."""
    result_df = QUERIES[args.name](spark, args.input)
    if not args.save:
        return result_df
    result_df.write.parquet(args.save)
    return None


def _scan_scores(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show daily scores for a puzzle range or a single puzzle."""
    table = get_input_table(spark, args.input, schemas.STORED_SCORES)
    return _filter_by_league(
        scans.scan_scores(
            table, minimum=args.lower, maximum=args.upper, puzzle=args.puzzle
        ),
        args.league,
    )


def _scan_standings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show weekly standings for a puzzle range or for the week containing a given puzzle."""
    table = get_input_table(spark, args.input, schemas.STORED_STANDINGS)
    standings_df = scans.scan_standings(
        table, lower=args.lower, upper=args.upper, puzzle=args.puzzle
    )
    return _filter_by_league(standings_df, args.league).orderBy(
        "league_id", "week_start", "overall_score", "player"
    )


def _filter_by_league(df: DataFrame, league_id: int | None) -> DataFrame:
    return df if league_id is None else df.filter(F.col("league_id") == league_id)


def _show_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the first rows of an output table."""
    spec, path = _resolve_table(spark, args)
    if not spec.key:
        return spark.read.schema(spec.schema).parquet(path)
    return (WeeklyTable if spec is schemas.WEEKLY_SCORES else Table)(
        spark, path, spec
    ).read()


def _compact_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a table into a single Parquet folder and list the superseded folders."""
    spec, path = _resolve_table(spark, args)
    if not spec.key or spec is schemas.WEEKLY_SCORES:
        raise SystemExit(f"{spec.name} is never upserted, so there is nothing to fold")
    if args.buckets and spec is not schemas.STORED_SCORES:
        raise SystemExit("only merges into stored_scores gain from buckets")
    Table(spark, path, spec).compact(args.buckets)
    print(*find_superseded_folders(spark, path), sep="\n")


def _write_calendar(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create or extend the puzzles table, with one puzzle per day."""
    path = get_input_path(args.input, schemas.PUZZLES)
    calendar_df = build_calendar(
        spark, args.first_puzzle, args.first_day, args.last_day
    )
    if folders.is_file(spark, path):
        raise SystemExit(f"{path} is a single file and cannot be extended")
    if folders.exists(spark, path):
        calendar_df = calendar_df.join(
            read_input(spark, args.input, schemas.PUZZLES), "puzzle", "anti"
        )
    calendar_df.write.parquet(path, mode="append")


def _resolve_table(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[schemas.TableSpec, str]:
    path = f"{args.output}/{args.table}"
    if not folders.exists(spark, path):
        raise SystemExit(f"no job has written {path}")
    return TABLES[args.table], path


def _print_result(result: CommandResult, num_rows: int) -> None:
    if isinstance(result, tally.Tally):
        _print_result(result.imported, num_rows)
        _print_result(result.standings, num_rows)
    elif isinstance(result, tally.Import):
        metrics = ("inserted", "updated", "existing")
        totals = result.counts.agg(
            *(F.coalesce(F.sum(metric), F.lit(0)).alias(metric) for metric in metrics)
        ).first()
        print(
            *(f"{metric}: {totals[metric]}" for metric in metrics),
            f"in quarantine: {result.quarantined.count()}",
            sep=", ",
        )
    elif result is not None:
        result.show(num_rows, truncate=False)
