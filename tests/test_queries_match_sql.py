"""Check that each deterministic query returns the same rows as its naive reference SQL."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from kinelake.cli import QUERIES
from tests.comparison import assert_same_rows, run_sql


def _get_reference_sql(name: str) -> str | None:
    sql_module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(sql_module_name), name.upper(), None)
        if find_spec(sql_module_name)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if _get_reference_sql(name)]
DATASET_FIXTURES = ["sample_dir", "odd_dir", "empty_dir"]
if os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], "odd")):
    DATASET_FIXTURES.append("dirty_dir")


def _assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(data_dir, _get_reference_sql(name))
    )


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield a future for each selected comparison, keyed by query name and dataset fixture.

    The comparisons run concurrently because each one leaves most cores idle.
    """
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (name, data): pool.submit(
                _assert_query_matches_sql, spark, name, request.getfixturevalue(data)
            )
            for name, data in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", DATASET_FIXTURES)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_sql(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize(
    "name",
    [
        "lookup_activity_times",
        "time_range_features",
        "update_history_features",
    ],
)
def test_query_matches_its_sql_without_broadcast_joins(
    spark, odd_dir, no_broadcasts, name
):
    _assert_query_matches_sql(spark, name, odd_dir)
