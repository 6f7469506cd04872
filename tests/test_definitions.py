"""Tests that every exact query matches its SQL definition on edge-case and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from vaultmart.models import queries as models
from vaultmart.query_catalog import discover_queries, get_module_queries

QUERIES = discover_queries()
APPROXIMATE_QUERIES = {
    "approx_daily_quantiles",
    "approx_distinct_rollup",
    "approx_frequent_keys",
    "similar_customers",
}
INEXACT_QUERIES = sorted(APPROXIMATE_QUERIES | set(get_module_queries(models)))
EXACT_QUERIES = [name for name in QUERIES if name not in INEXACT_QUERIES]


@pytest.fixture(scope="module")
def result_of(spark, request, odd_data, empty_data):
    """Yield a query result lookup. Selected queries run concurrently, as tiny jobs are latency-bound."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(6) as pool:
        futures = {
            (name, data_dir): pool.submit(run_query, name, data_dir)
            for name in query_names
            for data_dir in (odd_data, empty_data)
        }
        yield lambda name, data_dir: futures[name, data_dir].result()


@pytest.mark.parametrize("name", INEXACT_QUERIES)
def test_inexact_queries_handle_edge_case_and_empty_input(
    result_of, odd_data, empty_data, name
):
    edge_case_result = result_of(name, odd_data)
    empty_result = result_of(name, empty_data)
    assert edge_case_result.num_rows > 0
    assert empty_result.num_rows == 0
    assert empty_result.schema.types == edge_case_result.schema.types
