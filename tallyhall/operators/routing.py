"""Route export files to leagues when a file is named only after its chat, as in ``Chat with Board club (2).txt``.

Leagues may share a title. In that case, a file is routed to the league whose roster contains the most of its result
senders, provided that league is unique and contains more than half of them.
"""

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhall.operators.chat import extract_submissions
from tallyhall.operators.windows import get_last_rows, with_totals
from tallyhall.rules import DEFAULT_RULES, Rules
from tallyhall.schemas import PLAYER
from tallyhall.scratch import materialize

FILE_NAME = r"\AChat with (.*) \(([0-9]{1,18})\)\.txt\z"
TITLE_LENGTH = 200
UNNAMED = "Unnamed"
# A player name in more than this many leagues of one title is "common" and is never used to join files to leagues.
COMMON_NAME_LEAGUES = 64
TILE_SIDE = 10_000


def format_league_title(name: Column) -> Column:
    """Format a league name as it appears in export file names."""
    return F.coalesce(
        F.substring(F.regexp_replace(name, "[^A-Za-z0-9 ]", "_"), 1, TITLE_LENGTH),
        F.lit(UNNAMED),
    )


def route_files(
    file_names: DataFrame,
    lines: DataFrame,
    leagues: DataFrame,
    scores: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Resolve each ``file_name`` to a ``league_id`` and ``export_id``, or a ``reject_reason``, with match statistics.

    ``lines`` holds the file contents as ``file_name, line_no, line``. The statistics are the file's ``line_count``, its
    number of ``players``, the number of leagues with its title (``candidates``), and its largest player overlap with
    any candidate's roster in ``scores`` (``known_players``). If a file's final line is flagged with ``is_last``, that
    line number is used as the count and the file's lines are scanned only once.
    """
    league_titles = leagues.select(
        "league_id", format_league_title(F.col("league_name")).alias("title")
    )
    senders, file_stats = _get_senders_and_file_stats(lines, rules)
    rosters = scores.select(*PLAYER).distinct().join(league_titles, "league_id")
    overlaps = _find_top_overlaps(
        senders.withColumn("title", _extract_from_file_name(1)), rosters
    )
    best_matches = (
        get_last_rows(overlaps, ["file_name"], ["overlap", "league_id"], 2)
        .groupBy("file_name")
        .agg(
            F.max("overlap").alias("known_players"),
            F.when(
                F.sum("overlap") < 2 * F.max("overlap"),
                F.max_by("league_id", "overlap"),
            ).alias("leader"),
        )
    )
    candidates = league_titles.groupBy("title").agg(
        F.count("*").alias("candidates"), F.min("league_id").alias("first")
    )
    files = (
        file_names.withColumn("title", _extract_from_file_name(1))
        .join(file_stats, "file_name", "left")
        .join(best_matches, "file_name", "left")
        .join(candidates, "title", "left")
        .fillna(
            0, stat_columns := ["line_count", "players", "candidates", "known_players"]
        )
    )
    league_id = F.expr(
        "CASE WHEN candidates = 1 THEN first WHEN 2 * known_players > players THEN leader END"
    )
    reject_reason = F.when(F.isnull("title"), "bad_file_name").when(
        F.col("candidates") == 0, "unknown_title"
    )
    return files.select(
        "file_name",
        league_id.alias("league_id"),
        _extract_from_file_name(2).cast("long").alias("export_id"),
        *stat_columns,
        reject_reason.when(league_id.isNull(), "unclear_league").alias("reject_reason"),
    )


def _get_senders_and_file_stats(
    lines: DataFrame, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct result senders (``file_name, player``) and each file's ``line_count`` and ``players`` count."""
    is_last = (
        F.col("is_last") if "is_last" in lines.columns else F.lit(None).cast("boolean")
    )
    parsed_lines = extract_submissions(lines, rules, ["file_name"], also=is_last)
    player = F.when(F.isnotnull("puzzle"), F.col("player")).alias("player")
    file_players = materialize(
        parsed_lines.groupBy("file_name", player).agg(F.max("line_no").alias("line_no"))
    )
    # Only files without the is_last flag are counted line by line. For stored lines, Parquet pushdown skips the rest.
    unmarked_lines = lines.where(is_last.isNull()).select(
        "file_name", F.lit(1).alias("unmarked")
    )
    file_stats = (
        file_players.unionByName(unmarked_lines, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.coalesce(F.sum("unmarked"), F.max("line_no")).alias("line_count"),
            F.count("player").alias("players"),
        )
    )
    return (
        file_players.where("player IS NOT NULL").select("file_name", "player"),
        file_stats,
    )


def _extract_from_file_name(group: int) -> Column:
    return F.when(
        F.col("file_name").rlike(FILE_NAME),
        F.regexp_extract("file_name", FILE_NAME, group),
    )


def _find_top_overlaps(senders: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return ``file_name, league_id, overlap`` for enough leagues to find each file's highest overlap and detect ties.

    A rare name matches only a few leagues, for which the full overlap is counted. Every other league shares only
    common names with the file, so the top two by common-name overlap are sufficient.
    """
    name_keys = ["title", "player"]
    rosters = materialize(
        with_totals(rosters, name_keys, holders=(F.count, "league_id"))
    )
    is_common = F.col("holders") > COMMON_NAME_LEAGUES
    rare_overlaps = (
        senders.join(rosters.where(~is_common), name_keys)
        .groupBy("file_name", "league_id")
        .count()
    )
    if rosters.where(is_common).isEmpty():
        return rare_overlaps.withColumnRenamed("count", "overlap")

    def collect_names(rows: DataFrame, key_column: str) -> DataFrame:
        return materialize(
            rows.groupBy("title", key_column).agg(
                F.collect_list("player").alias("names")
            )
        )

    names_by_league = collect_names(rosters.where(is_common), "league_id")
    names_by_file = collect_names(
        senders.join(rosters.where(is_common).select(*name_keys).distinct(), name_keys),
        "file_name",
    )
    common_overlap = F.greatest(
        F.size(F.array_intersect("names", "league_names")), F.lit(0)
    )
    full_overlaps = (
        rare_overlaps.join(names_by_file.drop("title"), "file_name", "left")
        .join(
            names_by_league.selectExpr("league_id", "names AS league_names"),
            "league_id",
            "left",
        )
        .select(
            "file_name", "league_id", (F.col("count") + common_overlap).alias("overlap")
        )
    )
    all_overlaps = full_overlaps.union(
        _match_by_common_names(names_by_file, names_by_league)
    )
    return all_overlaps.groupBy("file_name", "league_id").agg(
        F.max("overlap").alias("overlap")
    )


def _match_by_common_names(
    names_by_file: DataFrame, names_by_league: DataFrame
) -> DataFrame:
    """Return each file's top two leagues in every bounded file-by-league tile, using an inverted index of its names."""
    bucket_count_exprs = (
        F.ceil(F.count(key) / TILE_SIDE).alias(f"{key}_parts")
        for key in ("file_name", "league_id")
    )
    bucket_counts = materialize(
        names_by_file.unionByName(names_by_league, allowMissingColumns=True)
        .groupBy("title")
        .agg(*bucket_count_exprs)
    )

    def group_by_tile(rows: DataFrame, key: str, other_key: str) -> GroupedData:
        hash_bucket = f"pmod(xxhash64({key}), {key}_parts)"
        other_buckets = f"explode(sequence(0, {other_key}_parts - 1))"
        replicated = rows.join(
            bucket_counts.where("file_name_parts > 0"), "title"
        ).selectExpr(*rows.columns, hash_bucket, other_buckets)
        replicated = replicated.toDF(*rows.columns, f"{key}_part", f"{other_key}_part")
        return replicated.groupBy("title", "file_name_part", "league_id_part")

    def find_top_two_leagues(
        files: pd.DataFrame, leagues: pd.DataFrame
    ) -> pd.DataFrame:
        inverted_index = defaultdict(list)
        league_ids = leagues["league_id"].to_numpy()
        matches = []
        for league_idx, names in enumerate(leagues["names"]):
            for player in names:
                inverted_index[player].append(league_idx)
        for file_name, names in zip(files["file_name"], files["names"]):
            counts = np.bincount(
                np.concatenate([inverted_index[player] for player in names]).astype(int)
            )
            matches += [
                (file_name, league_ids[league_idx], counts[league_idx])
                for league_idx in np.argsort(counts)[-2:]
            ]
        return pd.DataFrame(matches, columns=["file_name", "league_id", "overlap"])

    tiles = group_by_tile(names_by_file, "file_name", "league_id").cogroup(
        group_by_tile(names_by_league, "league_id", "file_name")
    )
    return tiles.applyInPandas(
        find_top_two_leagues, "file_name STRING, league_id BIGINT, overlap BIGINT"
    )
