"""Test that each query raises InputError or returns a fixed row count on empty input tables."""

import pytest

from hireloom.errors import InputError
from hireloom.queries import model
from hireloom.queries.catalog import all_queries
from tests.helpers import submit_queries

EXPECTED_ROW_COUNTS = {
    "date_bounds": 1,
    "raw_column_profile": 8,
    "skill_dashboard": 3,
    "stage_row_counts": 3,
    "title_rule_report": 3,
    "training_summary": 1,
}
QUERIES_REQUIRING_DATA = {"term_vocabulary", "training_set"} | {
    name for name, query in all_queries().items() if query.__module__ == model.__name__
}


@pytest.fixture(scope="module")
def results(spark, empty_dir):
    return submit_queries(spark, all_queries(), empty_dir)


@pytest.mark.parametrize("name", all_queries())
def test_empty_input(results, name):
    if name in QUERIES_REQUIRING_DATA:
        with pytest.raises(InputError):
            results[name].result()
    else:
        assert len(results[name].result()) == EXPECTED_ROW_COUNTS.get(name, 0)
