"""Test that corpus queries expressible in SQL match their SQL definitions."""

import pytest

from tests.comparing import assert_same_rows, run_sql
from vaultmart.definitions import load_sql_definition
from vaultmart.llm import queries


@pytest.mark.parametrize(
    "query", [queries.best_matches, queries.exact_copies, queries.repeated_passages]
)
def test_query_matches_sql_definition(spark, medium_data, query):
    expected = run_sql(load_sql_definition(query.__name__), medium_data)
    assert_same_rows(query(spark, medium_data), expected)
