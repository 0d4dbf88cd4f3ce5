"""Test that every query with a reference SQL statement returns the same rows and types as it."""

import pytest

from hireloom.queries import sql
from hireloom.queries.catalog import all_queries
from tests.helpers import assert_same_rows, run_sql_to_arrow, submit_queries

QUERIES_WITH_SQL = sorted(set(sql.names()) & set(all_queries()))


def get_selected_queries(request):
    tests = (item for item in request.session.items if item.cls is request.cls)
    return [test.callspec.params["name"] for test in tests]


def assert_matches_sql(results, name, data_dir):
    actual = results[name].result()
    expected = run_sql_to_arrow(name, data_dir)
    assert actual.column_names == expected.column_names
    assert [t.id for t in actual.schema.types] == [t.id for t in expected.schema.types]
    assert len(expected) > 0
    assert_same_rows(actual, expected)


class TestSharedTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, medium_dir):
        return submit_queries(spark, get_selected_queries(request), medium_dir)

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_reference_sql(self, results, name, medium_dir):
        assert_matches_sql(results, name, medium_dir)
