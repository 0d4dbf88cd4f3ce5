"""Apply NumPy functions to a DataFrame's Arrow batches in size-bounded slices."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

MAX_SLICE_BYTES = 1 << 20


def _split_batch(
    batch: pa.RecordBatch | pa.Array,
) -> Iterator[pa.RecordBatch | pa.Array]:
    if len(batch) < 2 or batch.nbytes <= MAX_SLICE_BYTES:
        yield batch
    else:
        yield from _split_batch(batch[: len(batch) // 2])
        yield from _split_batch(batch[len(batch) // 2 :])


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], list], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch slice; it must return columns matching ``schema``."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _split_batch(batch):
                yield pa.record_batch(func(batch_slice), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_column(
    column: Column, func: Callable[[pa.Array], object], result_type: str
) -> Column:
    """Apply ``func`` to slices of a column as an Arrow UDF; it must return one result per value."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in _split_batch(batch):
                yield pa.array(func(batch_slice), arrow_type)

    # Mark the UDF nondeterministic so the optimizer does not repeat it for every use of its result.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(column)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine_hashes(hash_arrays: list[np.ndarray]) -> np.ndarray:
    """Combine arrays of hashes element-wise into one order-sensitive hash per position."""
    combined = np.zeros(len(hash_arrays[0]), np.uint64)
    for hashes in hash_arrays:
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += hashes
    return mix_bits(combined)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes, indexed by start position."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    return combine_hashes(
        [hashes[offset : offset + num_windows] for offset in range(window_size)]
    )


class TokenizedBatch:
    """A batch of texts split into words on ASCII whitespace, with batch-wide word indices.

    ``data`` holds the UTF-8 bytes of all texts, each followed by a space. Text ``t`` starts at byte
    ``offsets[t]`` and word index ``bounds[t]``. Word ``w`` is ``data[starts[w]:ends[w]]``.
    A null text has no words.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.binary()).fill_null(b"")
        padded_texts = pc.binary_join_element_wise(texts, b"", b" ")
        self.offsets = np.frombuffer(
            padded_texts.buffers()[1], np.int32, len(padded_texts) + 1
        )
        self.data = np.frombuffer(padded_texts.buffers()[2], np.uint8, self.offsets[-1])
        self.is_space = (self.data == 32) | (self.data - np.uint8(9) < 5)
        word_boundaries = np.flatnonzero(np.diff(self.is_space, prepend=True))
        self.starts = word_boundaries[::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def run_starts(self, ngram_size: int) -> np.ndarray:
        """Return the starting word index of each n-gram that does not cross a text boundary."""
        text_ends = np.repeat(self.bounds[1:], self.counts)
        return np.flatnonzero(
            np.arange(ngram_size, len(text_ends) + ngram_size) <= text_ends
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte chunks."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        padded_data = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded_data, strides=(1,))
        chunk_counts = (self.ends - self.starts + 7) >> 3
        first_chunk = np.cumsum(chunk_counts) - chunk_counts
        chunk_offsets = np.repeat(
            self.starts - 8 * first_chunk, chunk_counts
        ) + 8 * np.arange(chunk_counts.sum())
        remaining_bytes = np.repeat(self.ends, chunk_counts) - chunk_offsets
        chunk_values = uint64_view[chunk_offsets] << (
            8 * np.maximum(8 - remaining_bytes, 0)
        ).view(np.uint64)
        return np.add.reduceat(
            combine_hashes([remaining_bytes.view(np.uint64), chunk_values]), first_chunk
        )
