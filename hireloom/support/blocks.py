"""Term vectors of job postings, stored as sparse matrix blocks with block-local vocabularies.

A block stores each term once, regardless of how many of its postings contain it. Per-term
aggregations and lookups therefore shuffle one row per (block, term) rather than per
(posting, term), and neither the driver nor any task needs the full vocabulary.
"""

import io
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.support.scratch import materialize, new_scratch_path
from hireloom.support.sparse import SparseRows, send_with_tasks

send_with_tasks(__name__)

# A block is flushed once its postings contain this many term occurrences.
TERM_OCCURRENCES_PER_BLOCK = 3_000_000

_ENTRIES_PER_BATCH = 100_000


def _serialize_ints(values: np.ndarray) -> pa.Array:
    """Serialize integers into a single binary cell, using the smallest dtype that fits them."""
    buffer = io.BytesIO()
    np.save(buffer, values.astype(np.min_scalar_type(values.max(initial=0))))
    return pa.array([buffer.getvalue()])


def _deserialize_ints(cell: pa.Array) -> np.ndarray:
    return np.load(io.BytesIO(cell[0].as_py()))


def _to_array_cell(values: np.ndarray | pa.Array) -> pa.Array:
    """Wrap an array in a single list cell; a matrix is stored as a list of its columns."""
    if isinstance(values, np.ndarray) and values.ndim == 2:
        offsets = np.arange(values.shape[1] + 1, dtype=np.int32) * len(values)
        values = pa.ListArray.from_arrays(offsets, values.T.ravel())
    return pa.ListArray.from_arrays([0, len(values)], values)


def _count_block_terms(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    ids, term_lists = pa.Table.from_batches(batches).columns
    encoded = pc.list_flatten(term_lists).combine_chunks().dictionary_encode()
    num_terms = len(encoded.dictionary)
    lengths = pc.list_value_length(term_lists).fill_null(0).to_numpy()
    flat_indices = (np.arange(len(ids)) * num_terms).repeat(
        lengths
    ) + encoded.indices.to_numpy()
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    row_indices, col_indices = np.divmod(flat_indices, num_terms)
    return pa.record_batch(
        {
            "ids": _to_array_cell(ids.combine_chunks()),
            "terms": _to_array_cell(encoded.dictionary),
            "postings": _to_array_cell(np.bincount(col_indices, minlength=num_terms)),
            "sizes": _serialize_ints(np.bincount(row_indices, minlength=len(ids))),
            "columns": _serialize_ints(col_indices),
            "counts": _serialize_ints(counts),
        }
    )


def count_terms_in_blocks(df: DataFrame) -> DataFrame:
    """Count the ``terms`` of each ``job_id`` without a shuffle, returning one row per block.

    Each row holds the block's ``ids``, its distinct ``terms``, their document frequencies
    (``postings``) and the serialized sparse count matrix.
    """
    flush_threshold = TERM_OCCURRENCES_PER_BLOCK

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, occurrences = [], 0
        for batch in batches:
            buffered.append(batch)
            occurrences += len(batch) + len(batch["terms"].flatten())
            if occurrences >= flush_threshold:
                yield _count_block_terms(buffered)
                buffered, occurrences = [], 0
        if occurrences:
            yield _count_block_terms(buffered)

    return df.select("job_id", "terms").mapInArrow(
        count_partition,
        f"ids array<{dict(df.dtypes)['job_id']}>, terms array<string>, postings array<bigint>, "
        "sizes binary, columns binary, counts binary",
    )


def write_blocks(blocks_df: DataFrame) -> DataFrame:
    """Assign ``block`` IDs and write one file per block, so readers load one block at a time."""
    spark = blocks_df.sparkSession
    indexed_df = blocks_df.withColumn("block", F.monotonically_increasing_id())
    path = new_scratch_path(spark, "blocks")
    indexed_df.write.option("maxRecordsPerFile", 1).parquet(path)
    return spark.read.schema(indexed_df.schema).parquet(path)


class Block:
    """Executor-side view of a block: its in-vocabulary ``terms`` and the ``ids`` containing any."""

    def __init__(self, row: pa.RecordBatch):
        self._row = row
        self.terms = row["terms"].flatten()
        sizes, col_indices, counts = (
            _deserialize_ints(row[name]) for name in ("sizes", "columns", "counts")
        )
        index_map = np.full(int(col_indices.max()) + 1, -1, np.int32)
        index_map[self["known"]] = np.arange(len(self.terms))
        col_indices = index_map[col_indices]
        in_vocab = col_indices >= 0
        row_indices = np.arange(len(sizes), dtype=np.int32).repeat(sizes)
        sizes = np.bincount(row_indices[in_vocab], minlength=len(sizes))
        self.ids = row["ids"].flatten().filter(sizes > 0)
        self.counts = SparseRows(
            sizes[sizes > 0], col_indices[in_vocab], counts[in_vocab], len(self.terms)
        )

    def __getitem__(self, name: str) -> np.ndarray:
        """Return an array column as a NumPy array; nested arrays become the columns of a matrix."""
        values = self._row[name].flatten()
        if pa.types.is_list(values.type):
            return values.flatten().to_numpy().reshape(len(values), -1).T.copy()
        return values.to_numpy()

    def weights(self) -> SparseRows:
        """Return the TF-IDF weights, L2-normalized per posting."""
        tfidf = self.counts.values * self["idf"][self.counts.columns]
        (squared_norms,) = replace(self.counts, values=tfidf * tfidf).row_sums(
            np.ones((1, len(self.terms)))
        )
        return replace(
            self.counts, values=tfidf / np.sqrt(squared_norms).repeat(self.counts.sizes)
        )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _lookup_block_terms(
    blocks_df: DataFrame, lookup_df: DataFrame, num_partitions: int, *columns: str
) -> DataFrame:
    """Collect the index (``place``) and ``columns`` of each block's matched terms as ``found``."""
    return (
        blocks_df.select("block", F.posexplode("terms").alias("place", "term"))
        .join(lookup_df, "term")
        .repartition(num_partitions, "block")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("place", *columns))).alias("found"))
    )


@dataclass(frozen=True)
class TermVectors:
    """Term counts and TF-IDF weights of postings, stored in blocks partitioned by block ID.

    ``postings`` lists every ``job_id``, including those with no in-vocabulary terms.
    """

    blocks: DataFrame
    partitions: int
    postings: DataFrame

    @classmethod
    def of(cls, blocks_df: DataFrame, vocabulary_df: DataFrame) -> "TermVectors":
        """Build term vectors from stored blocks and a vocabulary of ``term`` and ``idf``."""
        num_partitions = max(blocks_df.count(), 1)
        block_vocab_df = _lookup_block_terms(
            blocks_df, vocabulary_df, num_partitions, "term", "idf"
        ).selectExpr(
            "block", "found.place AS known", "found.term AS terms", "found.idf AS idf"
        )
        counts_df = blocks_df.drop("terms", "postings").repartition(
            num_partitions, "block"
        )
        postings_df = blocks_df.select(F.explode("ids").alias("job_id"))
        return cls(
            counts_df.join(block_vocab_df.hint("shuffle_hash"), "block"),
            num_partitions,
            postings_df,
        )

    @property
    def _id_type(self) -> str:
        return self.blocks.schema["ids"].dataType.elementType.simpleString()

    def entries(self) -> DataFrame:
        """Return one row per ``job_id`` and ``term``, with its TF-IDF ``weight``."""

        def explode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in map(Block, _iter_rows(batches)):
                weights = block.weights()
                row_indices = np.arange(len(block.ids), dtype=np.int32).repeat(
                    weights.sizes
                )
                for start in range(0, len(row_indices), _ENTRIES_PER_BATCH):
                    chunk = slice(start, start + _ENTRIES_PER_BATCH)
                    yield pa.record_batch(
                        {
                            "job_id": block.ids.take(row_indices[chunk]),
                            "term": block.terms.take(weights.columns[chunk]),
                            "weight": weights.values[chunk],
                        }
                    )

        return self.blocks.mapInArrow(
            explode_blocks, f"job_id {self._id_type}, term string, weight double"
        )

    @contextmanager
    def cached(self) -> Iterator["TermVectors"]:
        """Persist the blocks so that each pass shuffles only the inputs joined to them."""
        try:
            self.blocks.persist().count()
            yield self
        finally:
            self.blocks.unpersist()

    def run_pass(
        self,
        block_fn: Callable[[Block], dict[str, np.ndarray]],
        schema: str,
        *input_dfs: DataFrame,
    ) -> DataFrame:
        """Apply ``block_fn`` to each block and materialize its output with ``ids`` and ``terms``.

        Each of ``input_dfs`` has one row per block; ``block_fn`` reads its arrays by column name.
        """

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in _iter_rows(batches):
                block = Block(row)
                arrays = {"ids": block.ids, "terms": block.terms, **block_fn(block)}
                cells = {
                    name: _to_array_cell(values) for name, values in arrays.items()
                }
                yield pa.record_batch({"block": row["block"], **cells})

        joined_df = self.blocks
        for input_df in input_dfs:
            copartitioned_df = input_df.repartition(self.partitions, "block")
            joined_df = joined_df.join(copartitioned_df.hint("shuffle_hash"), "block")
        base_schema = f"block bigint, ids array<{self._id_type}>, terms array<string>"
        return materialize(
            joined_df.mapInArrow(process_partition, f"{base_schema}, {schema}")
        )

    def hand_out(self, pass_df: DataFrame, term_sums_df: DataFrame) -> DataFrame:
        """Look up the ``sums`` in ``term_sums_df`` for the terms of each block in ``pass_df``."""
        return _lookup_block_terms(
            pass_df, term_sums_df, self.partitions, "sums"
        ).select("block", "found.sums")


def sum_by_term(pass_df: DataFrame, vector_size: int) -> DataFrame:
    """Sum the per-block ``sums`` vectors of a pass element-wise, grouped by ``term``."""
    partial_sums_df = pass_df.select(
        F.inline(F.arrays_zip("terms", "sums")).alias("term", "sums")
    )
    sums = F.array(*(F.sum(F.col("sums")[i]) for i in range(vector_size)))
    return materialize(partial_sums_df.groupBy("term").agg(sums.alias("sums")))
