"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.errors import require_columns
from hireloom.support.scratch import materialize, stores_only_result

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Only the N most frequent keys are salted, so any other key holds less than 1/N of all rows.
MAX_SALTED_KEYS = 10_000
MIN_ROWS_PER_SALT = 100

_CHECKPOINT_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Once a table is written, its upstream shuffle files are no longer needed for recovery.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
# Maps each session to its number of running checkpointed jobs and its original configuration.
_active_checkpoints: dict[SparkSession, tuple[int, dict[str, str]]] = {}
_active_checkpoints_lock = Lock()


@contextmanager
def _checkpoint_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the checkpoint configuration until the session's last concurrent job finishes."""
    with _active_checkpoints_lock:
        current_conf = {name: spark.conf.get(name) for name in _CHECKPOINT_CONF}
        active_jobs, original_conf = _active_checkpoints.get(spark, (0, current_conf))
        _active_checkpoints[spark] = active_jobs + 1, original_conf
        for name, value in _CHECKPOINT_CONF.items():
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _active_checkpoints_lock:
            active_jobs, _ = _active_checkpoints.pop(spark)
            if active_jobs > 1:
                _active_checkpoints[spark] = active_jobs - 1, original_conf
            else:
                for name, value in original_conf.items():
                    spark.conf.set(name, value)


def checkpointed(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a job in ``stores_only_result``, with zstd compression and early shuffle cleanup."""
    materialized_job = stores_only_result(job)

    @wraps(job)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        with _checkpoint_settings(df.sparkSession):
            return materialized_job(df, *args, **kwargs)

    return wrapper


def fingerprint(value: Column) -> Column:
    """Return the first 128 bits of the value's SHA-256 hash.

    This is cheap to shuffle and long enough to avoid collisions among trillions of values.
    """
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


def pack_rows(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Select ``keys`` and a ``row`` struct of all columns, avoiding temporary column collisions."""
    return df.select(*keys, F.struct("*").alias("row"))


def unpack_rows(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Expand the ``row`` struct and add ``result_cols``, replacing columns of the same name."""
    output_cols = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    output_cols |= {name: value.alias(name) for name, value in result_cols.items()}
    return df.select(*output_cols.values())


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``order_col`` for each id, and all rows with a null id."""
    require_columns(df, [id_col, order_col], "the input")
    has_id = F.col(id_col).isNotNull()
    if (
        df.select(id_col)
        .filter(has_id)
        .groupBy(id_col)
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return df
    packed_df = pack_rows(df, id_col)
    sort_key = F.struct(F.col("row")[order_col], F.to_json("row"))
    deduped_df = (
        packed_df.filter(has_id)
        .groupBy(id_col)
        .agg(F.max_by("row", sort_key).alias("row"))
    )
    return unpack_rows(materialize(deduped_df.unionByName(packed_df.filter(~has_id))))


def join_by_id(docs: DataFrame, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
    """Sort-merge join documents to a table with at most one row per ``doc_id``.

    The hint prevents a broadcast join. The table grows with the corpus, and its compressed size,
    which Spark uses to decide whether to broadcast, is a poor estimate of its size in memory.
    """
    return docs.join(lookup_df.hint("merge"), "doc_id", how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_cols: Sequence[Column | str],
    key_counts: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with one row per key, salting hot keys to mitigate skew.

    ``key_counts`` gives the approximate row ``count`` per key, either as a total or as a few
    partial counts; by default it is computed from ``df``. Only the hottest keys are explicitly
    broadcast, not the lookup table.
    """
    key_counts = df.groupBy(join_key).count() if key_counts is None else key_counts
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # More shuffle partitions imply a larger table, so the hot-key threshold scales with them.
    rows_per_salt = max(MIN_ROWS_PER_SALT, num_partitions // 10)
    hot_keys = F.broadcast(
        key_counts.select(join_key, "count")
        .filter(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), join_key)
        .limit(MAX_SALTED_KEYS)
        .groupBy(join_key)
        .agg(
            F.least(
                F.ceil(F.sum("count") / rows_per_salt), F.lit(4 * num_partitions)
            ).alias("salts")
        )
    )
    num_salts = F.coalesce("salts", F.lit(1))
    salted_df = df.join(hot_keys, join_key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(*salt_cols), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys, join_key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
    )
    return (
        salted_df.drop("salts")
        .join(replicated_df.drop("salts"), [join_key, "salt"], how)
        .drop("salt")
    )
