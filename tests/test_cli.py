import pyarrow.parquet as pq
import pytest

from hireloom.cli import main
from hireloom.plans.warehouse import stage_postings

pytest.importorskip("yaml")


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_cli(*args):
        main([*map(str, args), "--warehouse", str(tmp_path / "warehouse")])
        return capsys.readouterr().out

    return run_cli


def test_query_command_writes_result_to_warehouse(spark, small_dir, tmp_path, run):
    run("query", "distinct_roles", "--data", small_dir)
    assert (
        spark.read.parquet(str(tmp_path / "warehouse/results/distinct_roles")).count()
        == 6
    )


def test_missing_table_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="No complete table"):
        run("stage")
