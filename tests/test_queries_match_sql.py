"""Tests that every query expressible in SQL matches its reference SQL exactly on sample, messy and empty tables.

The messy tables are treated as large to exercise the code path for skewed groups. Planning dominates the runtime of
queries this small, so several run concurrently, each in its own Spark session.
"""

import os
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from pathlib import Path

import pytest

from tallyhall.cli import QUERIES
from tests.support import FORCE_SPLIT_SETTINGS, assert_matches_sql, settings

SQL = {
    name.lower(): sql
    for module in ("exports", "scores", "standings", "reports", "players", "live")
    for name, sql in vars(import_module(f"tallyhall.queries.{module}_sql")).items()
    if name.lower() in QUERIES
}
CASES = [(tables, name) for tables in ("sample", "messy") for name in SQL] + [
    ("empty", name) for name in QUERIES
]


@pytest.fixture(scope="module")
def comparisons(request, spark, messy_dir, empty_dir):
    data_dirs = {
        "sample": f"{os.environ.get('TEST_DATA_DIR')}/sf0.01",
        "messy": messy_dir,
        "empty": empty_dir,
    }

    def compare(tables, name):
        session = spark.newSession()
        with settings(session, FORCE_SPLIT_SETTINGS if tables == "messy" else {}):
            result_df = QUERIES[name](session, data_dirs[tables])
            if name in SQL:
                assert_matches_sql(result_df, data_dirs[tables], SQL[name])
            else:
                assert result_df.collect() == []

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["tables"], case["name"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(request, comparisons, tables, name):
    if tables == "sample":
        request.getfixturevalue("data_root")
    comparisons[tables, name].result()


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"`{name}`" not in query_docs] == []
