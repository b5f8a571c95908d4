"""Check that each Spark query with a DuckDB reference statement of the same name returns the same rows."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from ebbwatch.plans.catalog import QUERIES
from tests.support import assert_same_rows, small_partitions, run_duckdb_query


def _get_reference_sql(query_name):
    return getattr(
        importlib.import_module(f"{QUERIES[query_name].__module__}_sql"),
        query_name.upper(),
        None,
    )


@pytest.fixture(
    scope="module",
    params=["odd_dir", pytest.param("sample_dir", marks=pytest.mark.full_size)],
)
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Return a future for each selected query. Queries run concurrently because Spark planning dominates runtime."""
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with small_partitions(spark), ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in selected_names
        }


@pytest.mark.parametrize("name", [name for name in QUERIES if _get_reference_sql(name)])
def test_query_matches_reference_sql(results, data_dir, name):
    expected = run_duckdb_query(data_dir, _get_reference_sql(name))
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)
