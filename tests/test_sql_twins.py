"""Tests that each query with a reference SQL implementation returns the same results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cartload.catalog import QUERIES
from cartload.sql_twins import has_reference_sql
from tests.comparison import assert_matches_reference_sql
from tests.settings import simulate_large_tables

QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if has_reference_sql(name)]


def run_selected(request, check):
    """Check a test class's selected queries concurrently, since the checks mostly wait on results."""
    tests = (test for test in request.session.items if test.cls is request.cls)
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, name) for name in query_names}


class TestSampleData:
    @pytest.fixture(scope="class")
    @staticmethod
    def checks(request, spark, sample_dir):
        def check(name):
            assert_matches_reference_sql(
                QUERIES[name](spark, sample_dir), name, sample_dir
            )

        return run_selected(request, check)

    @pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
    def test_query(self, checks, name):
        checks[name].result()


class TestMessyDataWithLargeTableSettings:
    @pytest.fixture(scope="class")
    @staticmethod
    def checks(request, spark, messy_dir):
        def check(name):
            assert_matches_reference_sql(
                QUERIES[name](spark, messy_dir), name, messy_dir
            )

        with simulate_large_tables(spark):
            return run_selected(request, check)

    @pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
    def test_query(self, checks, name):
        checks[name].result()


class TestEmptySources:
    @pytest.fixture(scope="class")
    @staticmethod
    def checks(request, spark, empty_dir):
        def check(name):
            result = QUERIES[name](spark, empty_dir)
            if name == "staging_build":
                assert [row[2:] for row in result.collect()] == [(0, 0, 0)] * 53
            elif name.endswith("recommendation_backtest"):
                assert result.collect() == [(0, 0, 0)]
            elif name == "customer_erasure":
                assert [row[1:3] for row in result.collect()] == [(0, 0)] * 13
            elif has_reference_sql(name):
                assert_matches_reference_sql(result, name, empty_dir)
            else:
                assert result.isEmpty()

        return run_selected(request, check)

    @pytest.mark.parametrize("name", QUERIES)
    def test_query(self, checks, name):
        checks[name].result()
