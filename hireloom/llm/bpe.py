"""Byte-level BPE by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes (Berglund and van der Merwe, 2023). Each prefix of a text therefore has one valid
last token: the one compatible with the last token of the preceding prefix. The DP table of last
tokens is filled from left to right, then backtracked to recover the encoding. It remains valid when
text is appended, and an edit only changes the entries near it.
"""

import base64
import gc
from array import array
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.llm.batches import map_column
from hireloom.llm.tables import pack_rows, unpack_rows

# GPT-2 pre-tokenization pattern: splits a text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maximum size of each per-task cache (pieces, prefixes and token pairs).
MAX_CACHE_ENTRIES = 500_000
# Pieces up to this length share the prefix cache; longer ones get their own DP table.
_SHORT_PIECE_BYTES = 48


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file on the driver. Each line holds a Base64-encoded token and its rank."""
    with open(path, "rb") as rank_file:
        records = (line.split() for line in rank_file if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in records}


class _BoundedCache(dict):
    """Memoizes a single-argument function, evicting all entries when the cache is full."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        self[key] = result = self._compute(key)
        return result


class PrefixEncoder:
    """Per-task BPE encoder that builds and backtracks last-token DP tables."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._longest = max(map(len, ranks))
        self._endings = {
            token[start:] for token in ranks for start in range(len(token))
        }
        self._by_id = pa.array(
            map(self._tokens.get, range(max(self._tokens) + 2)), pa.binary()
        )
        self._split = partial(regex.compile(pattern).findall, concurrent=False)
        self._fits = _BoundedCache(self._is_encoding)
        self._prefixes = _BoundedCache(self._last_token)
        self._encoded = _BoundedCache(self._encode_piece)

    def _is_encoding(self, ids: tuple[int, ...]) -> bool:
        """Check whether repeatedly merging the lowest-ranked adjacent pair yields these tokens."""
        get_rank = self._ranks.get
        sentinel_rank = len(self._by_id)
        expected = [self._tokens[token_id] for token_id in ids]
        data = b"".join(expected)
        parts = [data[i : i + 1] for i in range(len(data))]
        pair_ranks = [
            get_rank(data[i : i + 2], sentinel_rank) for i in range(len(data) - 1)
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) < sentinel_rank:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], sentinel_rank)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], sentinel_rank)
        return parts == expected

    def _last_token(self, piece: bytes, table: list[int] | None = None) -> int:
        """Return the last token of the first ``len(table) + 1`` bytes of ``piece``.

        Without a ``table``, return the last token of the whole piece. Shorter prefixes then come
        from the shared prefix cache, which is populated lazily.
        """
        end = len(piece) if table is None else len(table) + 1
        min_start, suffixes = end - 1, self._endings
        while min_start and piece[min_start - 1 : end] in suffixes:
            min_start -= 1
        for start in range(min_start, end - 1):
            token_id = self._ranks.get(piece[start:end])
            if token_id is None:
                continue
            if not start:
                ids = (token_id,)
            else:
                ids = (
                    self._prefixes[piece[:start]] if table is None else table[start - 1]
                ), token_id
            if self._fits[ids]:
                return token_id
        return self._ranks[piece[end - 1 : end]]

    def _complete(
        self, piece: bytes, table: list[int], old_tail: Sequence[int] = ()
    ) -> list[int]:
        """Extend the DP table for a prefix of ``piece`` to cover the whole piece.

        ``old_tail`` holds previously computed entries for the trailing bytes. An entry looks back
        at most one token, so once the new entries match it for the maximum token length, the rest
        can be reused.
        """
        num_matches = 0
        while (remaining := len(piece) - len(table)) > 0:
            if num_matches >= self._longest:
                return table + list(old_tail[-remaining:])
            table.append(self._last_token(piece, table))
            is_match = remaining <= len(old_tail) and table[-1] == old_tail[-remaining]
            num_matches = num_matches + 1 if is_match else 0
        return table

    def _read_back(self, piece: bytes, table: Sequence[int] | None) -> list[int]:
        """Backtrack to get a piece's token ids. In-vocabulary pieces stay whole, as in tiktoken."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        ids, end = [], len(piece)
        while end:
            token_id = self._prefixes[piece[:end]] if table is None else table[end - 1]
            ids.append(token_id)
            end -= len(self._tokens[token_id])
        return ids[::-1]

    def _encode_piece(self, text: str) -> bytes:
        piece = text.encode()
        table = self._complete(piece, []) if len(piece) > _SHORT_PIECE_BYTES else None
        return array("i", self._read_back(piece, table)).tobytes()

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Return the token ids of each text."""
        buffers = (
            b"".join(map(self._encoded.__getitem__, self._split(text)))
            for text in texts
        )
        return [np.frombuffer(buffer, np.int32) for buffer in buffers]

    def reencode(self, text: str, old_table: list[int]) -> tuple[list[int], list[int]]:
        """Return a text's token ids and DP table, reusing the table of a previous version."""
        old_text = b"".join(
            self._tokens[token_id][-1:] for token_id in old_table
        ).decode()
        old, new = (
            [piece.encode() for piece in self._split(s)] for s in (old_text, text)
        )
        head = len(commonprefix([old, new]))
        tail = len(commonprefix([old[head:][::-1], new[head:][::-1]]))
        replaced = old[head : len(old) - tail] or [b""]
        edited = new[head : len(new) - tail]
        start = sum(map(len, old[:head]))
        end = start + sum(map(len, replaced))

        table = old_table[:start]
        for piece in edited:
            prefix_len = len(commonprefix([replaced[0], piece]))
            suffix_len = len(
                commonprefix([replaced[-1][-len(piece) :][::-1], piece[::-1]])
            )
            prefix_table = old_table[start : start + prefix_len]
            table += self._complete(
                piece, prefix_table, old_table[end - suffix_len : end]
            )
        table += old_table[end:]

        ids, offset = [], 0
        for piece in new:
            ids += self._read_back(piece, table[offset : offset + len(piece)])
            offset += len(piece)
        return ids, table

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._by_id) - 1
        tokens = self._by_id.take(
            np.where((flat_ids < 0) | (flat_ids > unk_id), unk_id, flat_ids)
        )
        offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
        token_lists = pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null())
        return pc.binary_join(token_lists, b"")


class _LazyEncoder:
    """Builds an encoder from the broadcast ranks on first use in a task."""

    def __init__(self, ranks: Broadcast, pattern: str):
        self._ranks = ranks
        self._pattern = pattern
        self._encoder = None

    def __call__(self) -> PrefixEncoder:
        if self._encoder is None:
            # A reused worker still holds the last task's encoder: its caches form reference cycles.
            gc.collect()
            self._encoder = PrefixEncoder(self._ranks.value, self._pattern)
        return self._encoder


def _to_python_strings(texts: pa.Array) -> list[str]:
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.binary()).to_pylist()
    ]


class Tokenizer:
    """Encodes and decodes DataFrames with one vocabulary, without special tokens or a shuffle.

    Rows are processed independently, so duplicate rows get identical results and empty input gives
    empty output. Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Runtime
    is linear in the text length, even for a single long word.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._encoder = _LazyEncoder(spark.sparkContext.broadcast(dict(ranks)), pattern)

    def encode(self, docs: DataFrame, round_trip: bool = False) -> DataFrame:
        """Add ``token_ids`` for ``text`` and, if ``round_trip`` is set, the ``decoded`` bytes."""
        get_encoder = self._encoder
        fields = {"token_ids": "array<int>"} | (
            {"decoded": "binary"} if round_trip else {}
        )

        def encode_batch(texts: pa.Array) -> pa.StructArray:
            ids = pa.array(
                get_encoder().encode(_to_python_strings(texts)), pa.list_(pa.int32())
            )
            columns = [ids, get_encoder().decode(ids)] if round_trip else [ids]
            return pa.StructArray.from_arrays(columns, list(fields))

        encoded = map_column(
            F.col("text"), encode_batch, ", ".join(map(" ".join, fields.items()))
        )
        packed_df = pack_rows(docs, encoded.alias("encoded"))
        return unpack_rows(
            packed_df, **{name: F.col("encoded")[name] for name in fields}
        )

    def reencode(self, docs: DataFrame) -> DataFrame:
        """Add ``token_ids`` and ``last_tokens``, the DP table with one token per byte of ``text``.

        To encode incrementally, persist the result, append to or edit its ``text`` and pass it back
        in: only entries near the change are recomputed. Rows without a previous table are encoded
        in full.
        """
        get_encoder = self._encoder
        has_table = ("last_tokens", "array<int>") in docs.dtypes
        old_table = (
            F.col("last_tokens") if has_table else F.lit(None).cast("array<int>")
        )

        def reencode_batch(batch: pa.StructArray) -> list[tuple]:
            texts, tables = batch.flatten()
            pairs = zip(_to_python_strings(texts), tables.to_pylist(), strict=True)
            return [get_encoder().reencode(text, table or []) for text, table in pairs]

        schema = "token_ids array<int>, last_tokens array<int>"
        packed_df = pack_rows(
            docs,
            map_column(F.struct("text", old_table), reencode_batch, schema).alias(
                "new"
            ),
        )
        return unpack_rows(
            packed_df,
            token_ids=F.col("new.token_ids"),
            last_tokens=F.col("new.last_tokens"),
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Add the ``decoded`` bytes for ``token_ids``; null or unknown ids decode to null."""
        get_encoder = self._encoder
        decoded = map_column(
            F.col("token_ids"), lambda ids: get_encoder().decode(ids), "binary"
        )
        return df.withColumn("decoded", decoded)
