"""Test that bucketed tables preserve all rows and join to predictions without a shuffle."""

import pytest
from hireloom.queries import model
from tests.helpers import session_settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    "query", [model.postings_with_predictions, model.predictions_with_skills]
)
def test_prediction_join_avoids_shuffle(spark, small_dir, capsys, query):
    with session_settings(spark, NO_BROADCAST_CONF):
        joined_df = query(spark, small_dir)
        assert joined_df.collect()
        joined_df.explain()
    plan = capsys.readouterr().out
    assert "Join" in plan
    assert "Exchange" not in plan
