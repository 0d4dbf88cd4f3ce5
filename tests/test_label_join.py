"""Test shuffle size and row preservation when joining a label sheet to materialized postings."""

import re

import pytest

from hireloom.operators import labeling
from hireloom.sources.sheets import LABEL_COLUMN
from hireloom.support.scratch import materialize
from tests.helpers import session_settings, to_sorted_tuples


def test_unlabelled_postings_are_not_shuffled(spark, capsys):
    column_exprs = ("string(id) AS posting_id", "concat('text ', id) AS description")
    postings_df = materialize(spark.range(5_000).selectExpr(*column_exprs))
    labels_df = spark.range(0, 5_000, 100).selectExpr(
        column_exprs[0], f"'bi' AS {LABEL_COLUMN}"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        examples_df = labeling.build_labeled_examples(postings_df, labels_df).select(
            postings_df.columns
        )
        assert sorted(examples_df.collect()) == to_sorted_tuples(
            postings_df.filter("posting_id % 100 = 0")
        )
        examples_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([^)]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) == 50
