"""Compaction of accumulated upserts in the score and standings tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall import schemas
from tallyhall.operators.standings import assign_weeks
from tallyhall.sources.commits import remove_superseded
from tallyhall.sources.tables import Table
from tallyhall.sources.workspace import Workspace


def compact_league_tables(workspace: Workspace) -> DataFrame:
    """Compact the score and standings tables into one snapshot each, and return a per-week storage report.

    Superseded folders written by this run are removed; ``tallyhall compact`` lists those from earlier runs. In the
    report, ``current_rows`` counts the rows visible to readers, and ``kept_rows`` the rows in all remaining files.
    """
    reports = []
    for name, spec in (
        ("scores", schemas.STORED_SCORES),
        ("standings", schemas.STORED_STANDINGS),
    ):
        table = workspace.continued_table(spec)
        table.create()
        table.compact()
        remove_superseded(workspace.spark, table.path)
        reports.append(
            _summarize_storage_by_week(workspace, table).select(
                F.lit(name).alias("table_name"), "*"
            )
        )
    return reports[0].unionByName(reports[1])


def _summarize_storage_by_week(workspace: Workspace, table: Table) -> DataFrame:
    physical_rows = workspace.spark.read.schema(table.spec.schema).parquet(
        table.path, recursiveFileLookup=True
    )
    current_rows = table.read().withColumn("is_current", F.lit(True))
    rows = current_rows.unionByName(
        physical_rows.select(table.spec.timeline), allowMissingColumns=True
    )
    if "week_start" not in rows.columns:
        rows = assign_weeks(rows, workspace.rules).withColumn(
            "overall_rank", F.lit(None).cast("double")
        )
    return rows.groupBy("week_start").agg(
        F.count("is_current").alias("current_rows"),
        F.count_if(F.isnull("is_current")).alias("kept_rows"),
        F.coalesce(F.sum("score"), F.lit(0)).alias("score_sum"),
        F.sum("overall_rank").alias("overall_rank_sum"),
    )
