import logging
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hireloom.operators import labeling, splitting
from hireloom.operators.labeling import PostingColumns
from hireloom.queries import labels
from hireloom.sources.sheets import LABEL_COLUMN
from tests.helpers import run_sql_to_pandas, run_sql_to_arrow, to_sorted_tuples

EXAMPLE_SCHEMA = f"posting_id string, {LABEL_COLUMN} string, copies bigint"


@pytest.fixture
def view(spark):
    df = spark.range(300).selectExpr(
        "id", "'T' AS t", "CAST(NULL AS STRING) AS l", "'D' AS d"
    )
    return labeling.posting_view(df, PostingColumns("id", "t", "l", "d"))


def test_sample_preserves_posting_fields_and_role_distribution(spark, medium_dir):
    sample = to_sorted_tuples(labels.label_sample(spark, medium_dir))
    assert len(set(sample)) == 250
    assert set(sample) <= {
        (*row, "")
        for row in to_sorted_tuples(run_sql_to_arrow("posting_view", medium_dir))
    }
    roles = (
        run_sql_to_pandas("stage_postings", medium_dir).set_index("job_id").role_family
    )
    sample_distribution = roles[[row[0] for row in sample]].value_counts(normalize=True)
    assert (
        roles.value_counts(normalize=True)
        .sub(sample_distribution, fill_value=0)
        .abs()
        .max()
        < 0.15
    )


def test_sample_depends_on_seed_but_not_partitioning(view):
    sample = to_sorted_tuples(labeling.sample_for_labeling(view, 20))
    assert sample[0][1:] == ("T", "", "D", "")
    assert sample == to_sorted_tuples(
        labeling.sample_for_labeling(view.repartition(7), 20)
    )
    assert sample != to_sorted_tuples(labeling.sample_for_labeling(view, 20, seed=1))
    assert labeling.sample_for_labeling(view, 1_000).count() == 300


@settings(max_examples=300)
@given(st.dictionaries(st.text(max_size=2), st.integers(1, 10**12), min_size=1))
def test_train_counts_are_exact_and_proportional(class_sizes):
    train_counts = splitting.allocate_train_counts(class_sizes)
    total = sum(class_sizes.values())
    train_total = sum(train_counts.values())
    assert total - train_total == (total + 4) // 5
    assert all(
        abs(train_counts[label] * total - size * train_total) < total
        for label, size in class_sizes.items()
    )


def test_train_counts_break_ties_by_label_and_avoid_float_rounding_errors():
    assert splitting.allocate_train_counts({"b": 1, "a": 1, "B": 1}) == {
        "B": 1,
        "a": 1,
        "b": 0,
    }
    assert math.ceil(0.07 * 100) == 8
    assert splitting.allocate_train_counts({"a": 100}, 0.07) == {"a": 93}
