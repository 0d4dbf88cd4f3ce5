"""Exact deduplication using an index of texts that supports inserts and deletes.

Texts are sharded by their SHA-256 digest. Each shard has a cuckoo filter in front of its stored
content: a miss means the text is new, so only hits are verified against the content. A filter that
overflows is rebuilt at twice the size from the shard's stored digests. The shard count also doubles
as the index grows, so a task always holds about one shard in memory.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.errors import require_columns
from hireloom.llm.cuckoo import CuckooFilter
from hireloom.llm.tables import checkpointed, pack_rows, salted_join, unpack_rows
from hireloom.support.scratch import materialize

SHARD_BYTES = 2 << 20
# Bytes of distinct text a task buffers for the map-side combine before flushing to the shuffle.
COMBINE_BYTES = 32 << 20
_ENTRY_BYTES = 200

# Row kinds, in the order they are processed within a shard.
_FILTER, _ENTRY, _INSERT, _DELETE = range(4)

_ENTRY_SCHEMA = "digest binary, content binary, keep_id long, count long"
_INDEX_SCHEMA = f"shard long, kind int, {_ENTRY_SCHEMA}"


def _to_arrow_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    arrow_types = {"binary": pa.binary(), "long": pa.int64(), "int": pa.int32()}
    fields = [
        (name, arrow_types[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _max_id(left: int | None, right: int | None) -> int | None:
    return left if right is None or (left is not None and left > right) else right


def _combine_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate identical texts within a task so that hot keys do not skew the shuffle."""
    rows = _iter_rows(batches)
    while True:
        groups, buffered_bytes = {}, 0
        for digest, content, doc_id in rows:
            keep_id, count = groups.get((digest, content), (None, 0))
            groups[digest, content] = _max_id(keep_id, doc_id), count + 1
            buffered_bytes += 0 if count else _ENTRY_BYTES + len(content or b"")
            if buffered_bytes > COMBINE_BYTES:
                break
        if not groups:
            return
        yield _to_arrow_batch([key + agg for key, agg in groups.items()], _ENTRY_SCHEMA)


def _update_shard(shard: int, rows: Iterable[tuple]) -> list[tuple]:
    """Apply inserts and deletes to a shard. Its existing rows must come first in ``rows``."""
    cuckoo_filter, entries = None, {}
    for _, kind, digest, content, keep_id, count in rows:
        if kind == _FILTER:
            cuckoo_filter = CuckooFilter(content)
            continue
        if kind == _ENTRY:
            entries[digest] = content, keep_id, count
            continue
        cuckoo_filter = cuckoo_filter or CuckooFilter.holding(entries)
        if digest in cuckoo_filter and digest in entries:
            stored_content, stored_id, stored_count = entries.pop(digest)
            if stored_content != content and None not in (stored_content, content):
                raise ValueError(f"Different texts have the digest {digest.hex()}")
            if kind == _DELETE:
                cuckoo_filter.remove(digest)
            else:
                entries[digest] = (
                    stored_content,
                    _max_id(stored_id, keep_id),
                    stored_count + count,
                )
        elif kind == _INSERT:
            entries[digest] = content, keep_id, count
            if not cuckoo_filter.add(digest):
                cuckoo_filter = CuckooFilter.holding(entries, 2 * cuckoo_filter.buckets)
    filter_bytes = bytes(cuckoo_filter or CuckooFilter.holding(entries))
    entry_rows = [(shard, _ENTRY, digest, *entry) for digest, entry in entries.items()]
    return [(shard, _FILTER, None, filter_bytes, None, len(entries)), *entry_rows]


def _update_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, rows in groupby(_iter_rows(batches), itemgetter(0)):
        yield _to_arrow_batch(_update_shard(shard, rows), _INDEX_SCHEMA)


def _probe_filters(digests: pa.Table, filters: pa.Table) -> pa.Table:
    if not len(filters) or not len(digests):
        return digests[:0]
    cuckoo_filter = CuckooFilter(filters["content"][0].as_py())
    return digests.filter(
        [digest in cuckoo_filter for digest in digests["digest"].to_pylist()]
    )


def _content_bytes(text_col: str = "text") -> Column:
    return F.coalesce(F.col(text_col), F.lit("")).cast("binary")


def _content_digest() -> Column:
    return F.unhex(F.sha2(_content_bytes(), 256)).alias("digest")


def _shard_id(num_shards: int) -> Column:
    return F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long") % num_shards


def _estimate_entry_bytes() -> Column:
    return F.zeroifnull(F.length("content")).cast("long") + _ENTRY_BYTES


@checkpointed
def _update_index(
    table: DataFrame, docs: DataFrame, kind: int, store_texts: bool
) -> DataFrame:
    require_columns(docs, ["doc_id", "text"], "the documents")
    content = _content_bytes() if store_texts else F.lit(None).cast("binary")
    changes = docs.select(
        _content_digest(), content.alias("content"), F.col("doc_id").cast("long")
    )
    old_num_shards, n_bytes = table.agg(
        F.max("shards"), F.zeroifnull(F.sum("n_bytes"))
    ).first()
    n_bytes += changes.agg(F.zeroifnull(F.sum(_estimate_entry_bytes()))).first()[0]
    min_shards = max(
        n_bytes / SHARD_BYTES, docs.sparkSession.sparkContext.defaultParallelism
    )
    num_shards = max(old_num_shards or 1, 2 ** math.ceil(math.log2(min_shards)))
    if num_shards != old_num_shards:
        table = table.filter(F.col("kind") == _ENTRY).withColumn(
            "shard", _shard_id(num_shards)
        )
    combined_changes = changes.mapInArrow(
        _combine_duplicates, _ENTRY_SCHEMA
    ).withColumns({"shard": _shard_id(num_shards), "kind": F.lit(kind)})
    return (
        table.drop("shards", "n_bytes")
        .unionByName(combined_changes)
        .repartition("shard")
        .sortWithinPartitions("shard", "kind")
        .mapInArrow(_update_shards, _INDEX_SCHEMA)
        .withColumns(
            {
                "shards": F.lit(num_shards).cast("long"),
                "n_bytes": _estimate_entry_bytes(),
            }
        )
    )


class DigestIndex:
    """An index of the distinct texts in a corpus, each with its row count and largest ``doc_id``.

    The state is the DataFrame ``table``: write it out to persist the index, and pass it to the
    constructor to resume. Updates materialize a new version and leave this one unchanged. Texts are
    compared without normalization, and null is treated as empty. If ``store_texts`` is false, hits
    are verified against the full digest only and no text is shuffled or stored.
    """

    def __init__(self, table: DataFrame, store_texts: bool = True):
        self.table = table
        self._store_texts = store_texts

    @classmethod
    def empty(cls, spark: SparkSession, store_texts: bool = True) -> "DigestIndex":
        """Create an empty index."""
        fields = (
            field.split()
            for field in f"{_INDEX_SCHEMA}, shards long, n_bytes long".split(",")
        )
        empty_df = spark.range(0).select(
            [F.lit(None).cast(dtype).alias(name) for name, dtype in fields]
        )
        return cls(empty_df, store_texts)

    @property
    def entries(self) -> DataFrame:
        """One row per indexed text: ``digest``, ``content``, ``keep_id`` and ``count``."""
        entry_rows = self.table.filter(F.col("kind") == _ENTRY)
        return entry_rows.select("digest", "content", "keep_id", "count")

    def insert(self, docs: DataFrame) -> "DigestIndex":
        """Return a new index with ``docs`` upserted; every row adds to the count for its text."""
        return self._updated(docs, _INSERT)

    def delete(self, docs: DataFrame) -> "DigestIndex":
        """Return a new index without the texts in ``docs``, ignoring any that are not indexed."""
        return self._updated(docs, _DELETE)

    def _updated(self, docs: DataFrame, kind: int) -> "DigestIndex":
        table = _update_index(self.table, docs, kind, self._store_texts)
        return DigestIndex(table, self._store_texts)

    def find(self, docs: DataFrame) -> DataFrame:
        """Add the ``keep_id`` and ``group_size`` of each text, or null and 0 if it is not indexed.

        Only digests are shuffled to the filters, and only hits are looked up in the stored content.
        """
        filters = self.table.filter(F.col("kind") == _FILTER)
        num_shards = filters.agg(F.max("shards")).first()[0] or 1
        digests = (
            docs.groupBy(_content_digest())
            .count()
            .withColumn("shard", _shard_id(num_shards))
        )
        hits = materialize(
            digests.groupBy("shard")
            .cogroup(filters.select("shard", "content").groupBy("shard"))
            .applyInArrow(_probe_filters, "digest binary, count long, shard long")
        )
        candidates = self.entries.join(hits, "digest", "left_semi")
        joined = salted_join(
            pack_rows(docs, _content_digest()),
            candidates,
            "digest",
            ["row.doc_id"],
            hits,
            "left",
        )
        is_verified = F.col("content").isNull() | (
            F.col("content") == _content_bytes("row.text")
        )
        return unpack_rows(
            joined,
            keep_id=F.when(is_verified, F.col("keep_id")),
            group_size=F.zeroifnull(F.when(is_verified, F.col("count"))),
        )


def find_exact_duplicates(docs: DataFrame, store_texts: bool = True) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every row.

    Among rows with identical text, of any length, the one with the largest ``doc_id`` is kept. Null
    text is treated as empty. Fully duplicated rows each count toward ``group_size`` and get the
    same result. Null ids rank below all other ids. Empty input gives empty output.
    """
    groups = (
        DigestIndex.empty(docs.sparkSession, store_texts)
        .insert(docs)
        .entries.drop("content")
    )
    return unpack_rows(
        salted_join(
            pack_rows(docs, _content_digest()), groups, "digest", ["row.doc_id"], groups
        ),
        keep_id=F.col("keep_id"),
        group_size=F.col("count"),
        kept=F.col("row.doc_id").eqNullSafe(F.col("keep_id")),
        text_sha256=F.lower(F.hex("digest")),
    )
