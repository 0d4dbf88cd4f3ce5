"""Test sketches and unsupervised models against exact values or known patterns in the test data."""

import random

import numpy as np
import pytest

from hireloom.ml.pay import estimate_salaries
from hireloom.ml.topics import description_topics
from hireloom.operators import sketches
from hireloom.operators.skills import SkillMatcher
from hireloom.operators.synonyms import suggest_skill_synonyms
from hireloom.queries import pay, scrapes, text
from tests.helpers import run_sql_to_pandas


def approx_distinct_count(values):
    return pytest.approx(values[values != ""].nunique(), rel=0.05, abs=2)


def test_skill_reach_is_accurate_at_high_cardinality(spark):
    tagged_df = spark.range(300_000).selectExpr(
        "'bi' AS role_family",
        "CAST(id AS STRING) AS company",
        "'' AS location",
        "array('zql') AS skills",
    )
    for row in sketches.estimate_skill_reach(tagged_df).collect():
        assert (row.companies, row.locations) == (pytest.approx(300_000, rel=0.03), 0)


def test_pay_estimates_beat_median_baseline_on_test_split(spark, medium_dir):
    estimates = pay.estimate_salaries(spark, medium_dir).toPandas().set_index("job_id")
    stated_pay = (
        run_sql_to_pandas("annual_salaries", medium_dir).set_index("job_id").annual_pay
    )
    assert estimates.annual_pay.dropna().to_dict() == stated_pay.to_dict()
    assert (estimates.side == "unknown").equals(estimates.annual_pay.isna())
    assert estimates.estimated_pay.between(0, 1e7).all()
    train = estimates.query("side == 'train'")
    test = estimates.query("side == 'test'")
    assert set(test.index.str[-1]) == set("012") and not set(train.index.str[-1]) & set(
        "012"
    )
    baseline_mae = (test.annual_pay - train.annual_pay.median()).abs().mean()
    assert (test.annual_pay - test.estimated_pay).abs().mean() <= 0.85 * baseline_mae


def test_synonym_suggestions_include_known_aliases_and_exclude_generic_words(
    spark, large_dir
):
    pairs = {
        frozenset(row[:2])
        for row in text.suggest_skill_synonyms(spark, large_dir).collect()
    }
    assert {"fern-learn", "fernlearn"} in pairs and {"ostra", "ostrazql"} in pairs
    assert not {"nice", "years", "ease", "author"} & set().union(*pairs)
