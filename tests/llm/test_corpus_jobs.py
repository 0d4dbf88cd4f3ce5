"""Test the production queries against their reference SQL, and each stage of the pipeline."""

import duckdb
import pytest

import corpus_pipeline
from hireloom.llm import queries
from hireloom.support.scratch import materialize
from tests.helpers import assert_same_rows
from tests.llm import corpus

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("name", ["exact_dedup", "near_dedup", "substring_dedup"])
def test_query_matches_reference_sql(spark, medium_dir, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.get_reference_sql(name)).to_arrow_table()
    actual_df = getattr(queries, name)(spark, medium_dir)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected)


def run_stages(spark, docs_df, data_dir):
    results = [corpus.records(docs_df)]
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results.append(corpus.records(docs_df))
    return results


def test_each_pipeline_stage_produces_expected_output(spark, medium_dir):
    raw, filtered, trimmed, deduplicated, mixed, encoded = run_stages(
        spark, queries.read_table(spark, medium_dir), medium_dir
    )
    ids = [
        {row["doc_id"] for row in rows}
        for rows in (raw, filtered, trimmed, deduplicated, mixed)
    ]
    assert ids[0] > ids[1] > ids[2] >= ids[3] > ids[4]
    labels = queries.read_table(spark, medium_dir, "labels").collect()
    assert sum((row.doc_id in ids[1]) != row.quality for row in labels) <= 0.02 * len(
        labels
    )
    lines = [
        line for row in trimmed for line in row["text"].split("\n") if line.strip()
    ]
    assert len(lines) == len(set(lines))
    assert all(row["n_chars"] == len(row["text"]) for row in trimmed)
    assert sorted(row["doc_id"] for row in encoded) == sorted(
        row["doc_id"] for row in mixed
    )
    assert all(row["decodes_back"] and row["n_tokens"] for row in encoded)
