import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Event

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hireloom.llm.batches import TokenizedBatch
from hireloom.llm.tables import checkpointed, salted_join
from hireloom.support.scratch import materialize
from tests.helpers import session_settings, to_sorted_tuples
from tests.llm.corpus import tokenize


@settings(max_examples=200)
@given(st.lists(st.none() | st.text("ab\0é \t\n\x0b\x1c\xa0", max_size=40), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    batch = TokenizedBatch(pa.array(["skipped", *texts], pa.string())[1:])
    expected_words = [word for text in texts for word in tokenize(text)]
    assert batch.counts.tolist() == [len(tokenize(text)) for text in texts]
    word_hash_pairs = set(zip(expected_words, batch.hashes().tolist(), strict=True))
    assert (
        len(word_hash_pairs)
        == len(set(expected_words))
        == len(set(batch.hashes().tolist()))
    )


def test_salted_join_distributes_skewed_key_and_matches_plain_join(spark):
    skewed_df = spark.range(9_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(8_000).selectExpr("id AS key", "-id AS value")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(spark, shuffle_join_conf):
        joined_df = salted_join(skewed_df, lookup_df, "key", ["id"], how="left")
        assert to_sorted_tuples(joined_df) == to_sorted_tuples(
            skewed_df.join(lookup_df, "key", "left")
        )
        partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 1_500


def test_checkpointed_job_deletes_intermediate_files(spark):
    intermediate_files = []

    @checkpointed
    def double_ids(df):
        intermediate_files.extend(materialize(df).inputFiles())
        return df.selectExpr("2 * id")

    codec = spark.conf.get("spark.sql.parquet.compression.codec")
    assert to_sorted_tuples(double_ids(spark.range(2))) == [(0,), (2,)]
    assert intermediate_files and not any(
        Path(path.removeprefix("file://")).exists() for path in intermediate_files
    )
    assert spark.conf.get("spark.sql.parquet.compression.codec") == codec


def test_concurrent_jobs_restore_session_config(spark):
    conf_key = "spark.sql.parquet.compression.codec"
    first_started = Event()
    second_started = Event()
    codec = spark.conf.get(conf_key)

    @checkpointed
    def blocking_job(df, started, wait):
        started.set()
        wait(60)
        return df

    with ThreadPoolExecutor(1) as pool:
        first_future = pool.submit(
            blocking_job, spark.range(1), first_started, second_started.wait
        )
        assert first_started.wait(60)
        blocking_job(spark.range(1), second_started, first_future.result)
    assert spark.conf.get(conf_key) == codec
