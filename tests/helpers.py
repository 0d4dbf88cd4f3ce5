"""Test helpers for comparing results and running the reference SQL in DuckDB."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.dataset
from pyspark.sql import DataFrame, DataFrameWriter

from hireloom.queries.catalog import all_queries
from hireloom.queries.sql import build_statement

# Write options that simulate a killed job: data files are written, but no _SUCCESS marker.
NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}


def run_sql_to_arrow(query_name, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(build_statement(query_name)).to_arrow_table()


def run_sql_to_pandas(query_name, data_dir):
    return run_sql_to_arrow(query_name, data_dir).to_pandas()


def to_sorted_tuples(table):
    """Return the rows of a Spark or Arrow table as sorted tuples, with timestamps as integers."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    rows = zip(*(column.to_pylist() for column in columns), strict=True)
    sort_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
    )


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right) or (math.isnan(left) and math.isnan(right))
    return left == right


def assert_same_rows(actual, expected):
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"
    assert len(actual) == len(expected)


def submit_queries(spark, query_names, data_dir):
    """Run queries concurrently, since each uses only one or two cores on inputs this small."""
    queries = all_queries()
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), queries[name]
            )
            for name in query_names
        }


@contextmanager
def session_settings(spark, overrides):
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def fail_on_nth_call(monkeypatch, target, method_name, call_number):
    """Patch a method so that its nth call raises ``SimulatedCrash`` instead of running."""
    original, calls = getattr(target, method_name), []

    def failing_wrapper(*args, **kwargs):
        calls.append(None)
        if len(calls) == call_number:
            raise SimulatedCrash(method_name)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, failing_wrapper)


def track_written_row_counts(monkeypatch):
    """Return a list that records the row count of every subsequent Parquet write."""
    original, row_counts = DataFrameWriter.parquet, []

    def write_and_count(writer, path, *args, **kwargs):
        original(writer, path, *args, **kwargs)
        row_counts.append(
            pyarrow.dataset.dataset(path.removeprefix("file:")).count_rows()
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return row_counts
