"""Ingestion jobs for files supplied by leagues. All are safe to rerun and leave the source files unchanged."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall import schemas
from tallyhall.operators.keyed import count_distinct_positions
from tallyhall.operators.routing import route_files
from tallyhall.operators.validation import filter_valid, filter_rejected
from tallyhall.plans.totals import PlayerTotals
from tallyhall.schemas import EXPORT, PLAYER
from tallyhall.scratch import materialize, scratch_scope
from tallyhall.sizing import broadcast_if_small
from tallyhall.sources.export_files import read_export_file, read_named_files
from tallyhall.sources.league_databases import TABLE_SPECS, read_league_databases
from tallyhall.sources.side_by_side import write_concurrently
from tallyhall.sources.tables import Table
from tallyhall.sources.workspace import Workspace


def route_exports(workspace: Workspace, folder: str) -> DataFrame:
    """Resolve the league of each export file that is named only after its chat, and write its lines to ``chat_lines``.

    Files with no clear league are recorded in ``quarantined_files``. Returns every file with its league and evidence.
    """
    routes_table = workspace.table(schemas.FILE_ROUTES)
    with scratch_scope(workspace.spark):
        file_names, lines = read_named_files(workspace.spark, folder, mark_last=True)
        lines, scores = (
            materialize(lines),
            workspace.continued_table(schemas.STORED_SCORES).read(),
        )
        routes_table.replace(
            route_files(
                file_names,
                lines,
                workspace.read(schemas.LEAGUES),
                scores,
                workspace.rules,
            )
        )
        files = routes_table.read()
        routed_files = filter_valid(files).select("file_name", *EXPORT)
        routed_lines = lines.join(broadcast_if_small(routed_files), "file_name")
        _get_chat_lines_table(workspace).replace_matching(
            routed_files.select(*EXPORT), routed_lines
        )
        workspace.table(schemas.QUARANTINED_FILES).replace_matching(
            files.select("file_name"), filter_rejected(files)
        )
    return files


def add_export(
    workspace: Workspace, path: str, league_id: int, export_id: int
) -> DataFrame:
    """Load an export file with any name into ``chat_lines`` under the given IDs, and remove it from quarantine.

    Replaces any existing lines of that export. Returns the export's lines.
    """
    table = _get_chat_lines_table(workspace)
    quarantine = workspace.table(schemas.QUARANTINED_FILES)
    export_key = (
        workspace.spark.range(1)
        .select(F.lit(league_id).cast("long"), F.lit(export_id).cast("long"))
        .toDF(*EXPORT)
    )
    with scratch_scope(workspace.spark):
        table.replace_matching(
            export_key, read_export_file(workspace.spark, path, league_id, export_id)
        )
    if quarantine.exists:
        quarantine.upsert(
            quarantine.read().filter(F.col("file_name") == path.rpartition("/")[2]),
            delete_if="true",
        )
    return table.read(export_key)


def import_databases(
    workspace: Workspace, folder: str, puzzle_column: str = "puzzle"
) -> DataFrame:
    """Load leagues' SQLite files into the score, standings and live score tables used by the tally and the bot.

    Only missing rows are inserted, so reloading never overwrites later changes. Where files conflict, the newest takes
    precedence. An invalid file contributes no rows and is listed in ``quarantined_databases`` until it loads. Returns
    the union of the three tables, labelled by ``table_name``, with the standings' ``week_start`` renamed to ``puzzle``.
    """
    tables = {
        name: workspace.continued_table(spec) for name, spec in TABLE_SPECS.items()
    }
    with scratch_scope(workspace.spark):
        rows = materialize(
            read_league_databases(workspace.spark, folder, puzzle_column),
            folder_per="table_name",
        )
        errors = materialize(rows.filter("table_name IS NULL"))
        workspace.table(schemas.QUARANTINED_DATABASES).replace_matching(
            rows.select("path"), errors
        )
        valid_rows = rows.join(
            broadcast_if_small(errors.select("path")), "path", "anti"
        )
        rows_by_table = {
            name: valid_rows.filter(F.col("table_name") == name) for name in tables
        }
        with PlayerTotals(workspace, tables["scores"]).following(
            rows_by_table["scores"]
        ):
            write_concurrently(
                workspace.spark,
                *(
                    partial(_insert_missing_rows, tables[name], rows_by_table[name])
                    for name in tables
                )
            )
    labelled_dfs = (
        table.read().select(F.lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )
    aligned_dfs = (df.withColumnRenamed("week_start", "puzzle") for df in labelled_dfs)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aligned_dfs
    )


def _insert_missing_rows(table: Table, loaded: DataFrame) -> None:
    """Insert the latest row for each key missing from ``table``. Deduplication shuffles only players with duplicates."""
    key, columns = table.spec.key, table.spec.columns
    counts = count_distinct_positions(loaded, PLAYER, table.spec.timeline)
    players_with_duplicates = broadcast_if_small(
        materialize(counts.filter("row_count > positions").select(*PLAYER))
    )
    values = F.struct(*(column for column in columns if column not in key))
    by_key = loaded.join(players_with_duplicates, PLAYER, "semi").groupBy(*key)
    latest = by_key.agg(
        F.max_by(values, F.struct("modified", "path", "position")).alias("newest")
    )
    deduplicated = (
        loaded.join(players_with_duplicates, PLAYER, "anti")
        .select(*columns)
        .unionByName(latest.select(*key, "newest.*"))
    )
    table.upsert(deduplicated.join(table.read(loaded.select("league_id")), key, "anti"))


def _get_chat_lines_table(workspace: Workspace) -> Table:
    """Return the ``chat_lines`` table. In the input folder it supersedes the plain input, so it is seeded from it."""
    in_place = workspace.input_dir == workspace.output_dir
    return (workspace.continued_table if in_place else workspace.table)(
        schemas.CHAT_LINES
    )
