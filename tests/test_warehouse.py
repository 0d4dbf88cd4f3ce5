from pathlib import Path
from types import SimpleNamespace

import pytest
from hireloom.operators.skills import extract_skills
from hireloom.plans import warehouse as stages
from hireloom.support.scratch import (
    CHECKPOINT_DIR_KEY,
    new_scratch_path,
)


def list_parquet_files(folder):
    return {str(path) for path in Path(folder).rglob("*.parquet")}


def test_a_cluster_must_name_its_shared_folder():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    cluster = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_DIR_KEY: "hdfs:///shared/"}
    )
    assert new_scratch_path(cluster, "rows").startswith(
        "hdfs:///shared/hireloom-app/rows-"
    )
    cluster.conf.clear()
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(cluster, "rows")
