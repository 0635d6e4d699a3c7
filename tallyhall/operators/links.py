"""Group leagues that share members using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.functions.headers import is_header
from tallyhall.functions.results import (
    parse_puzzle_number,
    may_contain_result,
    extract_result,
)
from tallyhall.operators.windows import with_totals
from tallyhall.rules import DEFAULT_RULES, Rules
from tallyhall.scratch import materialize


def build_shared_post_edges(
    lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build ``node, parent`` edges between leagues that share an identical header line containing a result.

    Each league is linked only to the lowest league ID with that line, so a line in n leagues produces n - 1 edges.
    """
    line = F.col("line")
    posts = lines.filter(may_contain_result(line) & is_header(line, rules)).select(
        "line", "league_id"
    )
    # Making the result filter depend on ``parent`` prevents predicate pushdown, which would parse all lines at the scan.
    shared_line = F.when(F.col("league_id") > F.col("parent"), line)
    return (
        with_totals(posts, ["line"], parent=(F.min, "league_id"))
        .filter(parse_puzzle_number(extract_result(shared_line, rules)).isNotNull())
        .select(F.col("league_id").alias("node"), "parent")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges with ``node > parent`` until every node points directly to the minimum node of its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The number of edges never grows, and a chain shrinks by a constant factor in each iteration.
    """
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def find_linked_leagues(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return every league with its ``group_id`` (the lowest league ID in its component) and ``group_size``."""
    parents = connected_components(
        build_shared_post_edges(lines, rules)
    ).withColumnRenamed("node", "league_id")
    league_groups = (
        lines.select("league_id")
        .distinct()
        .join(parents, "league_id", "left")
        .select("league_id", F.coalesce("parent", "league_id").alias("group_id"))
    )
    return with_totals(league_groups, ["group_id"], group_size=(F.sum, F.lit(1)))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, parent, parent, node) AS (centre, neighbour)"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood, including itself."""
    neighbours = with_totals(
        _symmetrize_edges(edges), ["centre"], stored=True, lowest=(F.min, "neighbour")
    )
    larger_neighbours = neighbours.filter("neighbour > centre")
    return larger_neighbours.selectExpr(
        "neighbour AS node", "least(centre, lowest) AS parent"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    with_min_parent = with_totals(edges, ["node"], lowest=(F.min, "parent"))
    return with_min_parent.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    return (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("lowest"))
        .filter("lowest < centre AND degree > 1")
        .isEmpty()
    )
