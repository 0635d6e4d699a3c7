"""Tests that table scans return the correct rows and prune period partitions outside the requested bounds."""

import re
from contextlib import contextmanager
from pathlib import Path

import pytest

from tallyhall.queries import scores as score_queries
from tallyhall.queries import standings as standings_queries
from tallyhall.schemas import STORED_SCORES, STORED_STANDINGS
from tallyhall.sources.scans import scan_scores, scan_standings, scan_weeks
from tallyhall.sources.tables import Table
from tests.support import get_final_plan, create_df, collect_sorted_rows

# Periods are 32 days long, so period 57 covers puzzles 1824 to 1855. Out-of-range puzzles go to the first or last period.
FIRST, LAST = 0, 511


def create_updated_table(spark, folder, spec, rows):
    """Write a snapshot, then update or delete rows in every period. Return the table and its current rows."""
    table = Table(spark, f"{folder}/{spec.name}", spec)
    table.upsert(create_df(spark, spec, rows))
    table.upsert(
        create_df(spark, spec, rows[::3]).replace(3, 5, "score"),
        delete_if="player = 'Ben'",
    )
    return table, collect_sorted_rows(table.read())


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("tables")


@pytest.fixture(scope="module")
def scores(spark, folder):
    days = [-9, *range(1790, 1900), 10**15]
    return create_updated_table(
        spark,
        folder,
        STORED_SCORES,
        [(1, player, day, 3) for day in days for player in ("Ann", "Ben")],
    )


@pytest.fixture(scope="module")
def standings(spark, folder):
    weeks = [(start, start + 6) for start in range(1786, 1900, 7)]
    rows = [
        (1, player, *week, 3, 1.0, 1.0, 3.0)
        for week in weeks
        for player in ("Ann", "Ben")
    ]
    return create_updated_table(spark, folder, STORED_STANDINGS, rows)


@contextmanager
def only_readable(table, periods):
    """Temporarily corrupt the files of every partition not in `periods`, so that reading them fails."""
    files = Path(table.path).glob("*/period=*/*.parquet")
    original_contents = {
        path: path.read_bytes()
        for path in files
        if int(path.parent.name.split("=")[1]) not in periods
    }
    for path in original_contents:
        path.write_bytes(b"unreadable")
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)


@pytest.mark.parametrize(
    ("bounds", "days", "periods"),
    [
        ({"minimum": 1824, "maximum": 1855, "puzzle": 1800}, range(1824, 1856), {57}),
        ({"minimum": 1855, "maximum": 1856}, (1855, 1856), {57, 58}),
        ({"minimum": 1888}, range(1888, 2**62), {59, LAST}),
        ({"maximum": 1791}, range(-99, 1792), {FIRST, 55}),
        ({"puzzle": 1860}, [1860], {58}),
        ({"puzzle": 10**15}, [10**15], {LAST}),
        ({"minimum": 1890, "maximum": 1800}, [], set()),
    ],
)
def test_scan_scores_prunes_partitions_outside_bounds(scores, bounds, days, periods):
    table, all_rows = scores
    with only_readable(table, periods):
        actual = list(map(tuple, scan_scores(table, **bounds).collect()))
    assert actual == sorted(
        (row for row in all_rows if row[2] in days), key=lambda row: (row[2], row[1])
    )


def test_scan_weeks_reads_only_overlapping_partitions(scores):
    table, all_rows = scores
    with only_readable(table, {56, 57}):
        assert collect_sorted_rows(scan_weeks(table, [1821])) == [
            row for row in all_rows if 1821 <= row[2] <= 1827
        ]


@pytest.mark.parametrize(
    ("bounds", "starts", "periods"),
    [
        ({"puzzle": 1825}, [1821], {56, 57}),
        ({"puzzle": 1855}, [1849], {57}),
        ({"lower": 1824, "upper": 1861, "puzzle": 1790}, range(1828, 1850), {57}),
        ({"upper": 1827}, range(1822), {55, 56}),
        ({"lower": 1891}, range(1891, 1900), {59}),
    ],
)
def test_scan_standings_prunes_partitions_by_week_start(
    standings, bounds, starts, periods
):
    table, all_rows = standings
    with only_readable(table, periods):
        assert (
            collect_sorted_rows(scan_standings(table, **bounds))
            == [row for row in all_rows if row[2] in starts]
            != []
        )


@pytest.mark.parametrize(
    "query", [score_queries.scan_scores, standings_queries.scan_standings]
)
def test_every_query_scan_has_partition_filters(
    spark, folder, scores, standings, query
):
    plan = get_final_plan(query(spark, str(folder), {"one": {"puzzle": 1850}}))
    filters = re.findall(r"PartitionFilters: \[([^]]*)\]", plan)
    assert filters and all(
        ">= 57" in condition and "<= 57" in condition for condition in filters
    )
