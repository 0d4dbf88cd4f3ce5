"""Deduplicate long substrings across a corpus using seed-and-extend matching.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects an anchor for every window of ``min_words``
words: the n-gram of ``anchor_words`` words with the smallest hash. Identical windows select the
same anchor at the same offset, so every repeat has a shared anchor, and only about one word in
seven is indexed.

A seed is one occurrence of a shared anchor, with the span of words whose windows selected it. Each
seed is joined to the anchor's first seed, and the match is extended word by word in both
directions. Windows outside that match may still repeat among later seeds, so they are regrouped by
content. Each seed is therefore compared with at most one candidate per window.

All positions are zero-based word offsets, and ranges exclude their ``end``.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.llm.batches import (
    TokenizedBatch,
    combine_hashes,
    map_batches,
    map_column,
    rolling_hashes,
)
from hireloom.llm.tables import (
    checkpointed,
    fingerprint,
    join_by_id,
    deduplicate_by_id,
    pack_rows,
    salted_join,
    unpack_rows,
)
from hireloom.support.scratch import materialize
from hireloom.support.skew import use_all_cores

_ANCHOR_SCHEMA = (
    "anchor long, doc_id long, position int, start int, end int, earlier_start int"
)
_SEED_SCHEMA = (
    "anchor long, doc_id long, position int, start int, end int, is_first boolean, "
    "before string, after string"
)
_MATCH_FIELDS = ("start", "end", "source_doc_id", "source_start")
_RESULT_SCHEMA = (
    "text string, n_words long, n_removed long, "
    "repeats array<struct<start int, end int, source_doc_id long, source_start int>>"
)


def _previous_occurrence_indexes(keys: np.ndarray) -> np.ndarray:
    """Return the index of each key's previous occurrence, or -1 if there is none."""
    order = np.argsort(keys, kind="stable")
    is_duplicate = keys[order[1:]] == keys[order[:-1]]
    previous = np.full(len(keys), -1)
    previous[order[1:][is_duplicate]] = order[:-1][is_duplicate]
    return previous


def _winnow(batch: pa.RecordBatch, min_words: int, anchor_words: int) -> list:
    """Select a batch's anchors. ``earlier_start`` is set if a whole span repeats within a text."""
    words = TokenizedBatch(batch["text"])
    window_starts = words.run_starts(min_words)
    if not len(window_starts):
        return [[]] * 6
    ngram_hashes = rolling_hashes(words.hashes(), anchor_words)
    max_offset = min_words - anchor_words
    minimizers = (
        window_starts
        + sliding_window_view(ngram_hashes, max_offset + 1).argmin(axis=1)[
            window_starts
        ]
    )
    change_points = np.flatnonzero(np.diff(minimizers, prepend=-1))
    position = minimizers[change_points]
    first_window = window_starts[change_points]
    last_window = window_starts[np.append(change_points[1:], len(window_starts)) - 1]
    doc_idx = words.owners()[position]

    ngram_offsets = (*range(0, max_offset, anchor_words), max_offset)
    content_hashes = [
        ngram_hashes[window + offset]
        for window in (first_window, last_window)
        for offset in ngram_offsets
    ]
    span_keys = [
        part.astype(np.uint64)
        for part in (doc_idx, position - first_window, last_window - first_window)
    ]
    previous = _previous_occurrence_indexes(combine_hashes(span_keys + content_hashes))
    doc_start = words.bounds[doc_idx]
    return [
        ngram_hashes[position].view(np.int64),
        batch["doc_id"].take(doc_idx),
        position - doc_start,
        first_window - doc_start,
        last_window + min_words - doc_start,
        pa.array(first_window[previous] - doc_start, mask=previous < 0),
    ]


def _extract_seed_contexts(batch: pa.RecordBatch) -> list:
    """Return one row per seed, with its span split at the anchor into ``before`` and ``after``.

    The anchor itself is included in ``after``.
    """
    seeds = batch["seeds"].flatten()
    doc_idx = np.repeat(
        np.arange(len(batch)), batch["seeds"].value_lengths().to_numpy()
    )
    position, start, end, anchor, in_first_doc = (
        field.to_numpy(zero_copy_only=False) for field in seeds.flatten()
    )
    doc_anchor_keys = combine_hashes(
        [doc_idx.astype(np.uint64), anchor.view(np.uint64)]
    )

    words = TokenizedBatch(batch["text"])
    keep_mask = ~words.is_space
    keep_mask[words.ends] = True
    normalised_text = np.where(words.is_space, np.uint8(32), words.data)[
        keep_mask
    ].tobytes()
    offsets = np.append(0, np.cumsum(words.ends - words.starts + 1))

    def extract_phrases(start_word: np.ndarray, end_word: np.ndarray) -> pa.Array:
        byte_bounds = (
            offsets[words.bounds[doc_idx] + word].tolist()
            for word in (start_word, end_word)
        )
        phrases = [
            normalised_text[left:right][:-1]
            for left, right in zip(*byte_bounds, strict=True)
        ]
        return pa.array(phrases, pa.binary()).view(pa.string())

    return [
        anchor,
        batch["doc_id"].take(doc_idx),
        position,
        start,
        end,
        in_first_doc & (_previous_occurrence_indexes(doc_anchor_keys) < 0),
        extract_phrases(start, position),
        extract_phrases(position, end),
    ]


def _build_seeds(
    texts: DataFrame, anchors: DataFrame, shared_anchors: DataFrame
) -> DataFrame:
    in_first_doc = (F.col("doc_id") == F.col("first_doc_id")).alias("in_first_doc")
    seed = F.struct("position", "start", "end", "anchor", in_first_doc)
    seeds_by_doc = materialize(
        salted_join(
            anchors, shared_anchors, "anchor", ["doc_id", "position"], shared_anchors
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(seed)).alias("seeds"))
    )
    return map_batches(
        join_by_id(texts, seeds_by_doc), _extract_seed_contexts, _SEED_SCHEMA
    )


def _count_matching_words(
    side: str, context_length: Column, backwards: bool = False
) -> Column:
    """Count the consecutive words on one side of a seed that match the anchor's first seed."""
    seed_words, first_seed_words = (
        F.split(name, " ") for name in (side, f"first_{side}")
    )
    if backwards:
        seed_words = F.reverse(seed_words)
        first_seed_words = F.reverse(first_seed_words)
    mismatch_position = F.array_position(
        F.zip_with(seed_words, first_seed_words, lambda a, b: a.eqNullSafe(b)), False
    )
    is_identical = F.col(side) == F.col(f"first_{side}")
    return (
        F.when(is_identical, context_length)
        .otherwise(mismatch_position - 1)
        .cast("int")
    )


def _extend_seeds(seeds: DataFrame, shared_anchors: DataFrame) -> DataFrame:
    """Find the range, ``left`` to ``right``, in which each later seed matches the first seed."""
    first_seeds = seeds.filter("is_first").select(
        "anchor",
        F.col("doc_id").alias("source_doc_id"),
        *(
            F.col(name).alias(f"first_{name}")
            for name in ("position", "before", "after")
        ),
    )
    position = F.col("position")
    start = F.col("start")
    end = F.col("end")
    context_differs = (F.col("before") != F.col("first_before")) | (
        F.col("after") != F.col("first_after")
    )
    joined_df = salted_join(
        seeds.filter("NOT is_first"),
        first_seeds,
        "anchor",
        ["doc_id", "position"],
        shared_anchors,
    )
    return joined_df.select(
        "doc_id",
        "start",
        "end",
        (
            position - _count_matching_words("before", position - start, backwards=True)
        ).alias("left"),
        (position + _count_matching_words("after", end - position)).alias("right"),
        "source_doc_id",
        (F.col("first_position") - position).alias("shift"),
        F.when(context_differs, F.ltrim(F.concat_ws(" ", "before", "after"))).alias(
            "stretch"
        ),
    )


def _match_later_seeds(extended_seeds: DataFrame, min_words: int) -> DataFrame:
    """Match windows that differ from their anchor's first seed to their own first occurrence."""
    start = F.col("start")
    left = F.col("left")
    right = F.col("right")
    unmatched_windows = F.filter(
        F.sequence(start, F.col("end") - min_words),
        lambda window: (window < left) | (window + min_words > right),
    )
    window_text = F.array_join(
        F.slice("words", F.col("window") - start + 1, min_words), " "
    )
    windows = materialize(
        extended_seeds.filter("stretch IS NOT NULL")
        .withColumn("words", F.split("stretch", " "))
        .withColumn("window", F.explode(unmatched_windows))
        .select(fingerprint(window_text).alias("key"), "doc_id", "window")
    )
    location = F.struct("doc_id", "window")
    first_occurrences = materialize(
        windows.groupBy("key")
        .agg(F.count("*").alias("count"), F.min(location).alias("first"))
        .filter("count > 1")
    )
    return (
        salted_join(
            windows, first_occurrences, "key", ["doc_id", "window"], first_occurrences
        )
        .filter(location > F.col("first"))
        .select(
            "doc_id",
            "window",
            F.col("window") + min_words,
            "first.doc_id",
            "first.window",
        )
    )


@checkpointed
def _find_matches(docs: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Return ``matches`` per ``doc_id``: possibly overlapping ranges covering all its repeats."""
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")
    )
    texts = texts.dropna()
    anchors = materialize(
        map_batches(
            use_all_cores(texts, "doc_id"),
            lambda batch: _winnow(batch, min_words, anchor_words),
            _ANCHOR_SCHEMA,
        )
    )
    within_doc_matches = anchors.filter("earlier_start IS NOT NULL").select(
        "doc_id", "start", "end", "doc_id", "earlier_start"
    )
    anchors = anchors.filter("earlier_start IS NULL")
    shared_anchors = materialize(
        anchors.groupBy("anchor")
        .agg(F.count("*").alias("count"), F.min("doc_id").alias("first_doc_id"))
        .filter("count > 1")
    )
    extended_seeds = materialize(
        _extend_seeds(
            materialize(_build_seeds(texts, anchors, shared_anchors)), shared_anchors
        )
    )
    first_seed_matches = extended_seeds.filter(
        F.col("right") - F.col("left") >= min_words
    ).select("doc_id", "left", "right", "source_doc_id", F.col("left") + F.col("shift"))
    return (
        first_seed_matches.toDF("doc_id", *_MATCH_FIELDS)
        .union(within_doc_matches)
        .union(_match_later_seeds(extended_seeds, min_words))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct(*_MATCH_FIELDS))).alias("matches"))
    )


def _merge_overlapping_matches(
    matches: pa.ListArray, words: TokenizedBatch
) -> list[list[tuple]]:
    """Merge each document's sorted matches where they overlap or are adjacent."""
    repeats = [[] for _ in range(len(matches))]
    doc_idx = np.repeat(
        np.arange(len(matches)), matches.value_lengths().fill_null(0).to_numpy()
    )
    if len(doc_idx):
        start, end, *source_fields = (
            field.to_numpy() for field in matches.flatten().flatten()
        )
        # Pad by one position between documents so that matches never merge across them.
        doc_offset = words.bounds[doc_idx] + doc_idx
        running_max_end = np.maximum.accumulate(doc_offset + end)
        group_starts = np.flatnonzero(
            doc_offset + start > np.append(-1, running_max_end[:-1])
        )
        merged = (
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
            *(field[group_starts] for field in source_fields),
        )
        for row_idx, *repeat in np.column_stack(
            [doc_idx[group_starts], *merged]
        ).tolist():
            repeats[row_idx].append(tuple(repeat))
    return repeats


def _remove_repeats(rows: pa.StructArray) -> pa.StructArray:
    texts, matches = rows.flatten()
    words = TokenizedBatch(texts)
    repeats = _merge_overlapping_matches(matches, words)
    output_texts = texts.cast(pa.binary()).to_pylist()
    for row_idx, doc_repeats in enumerate(repeats):
        if doc_repeats:
            word_offsets = (
                words.starts[words.bounds[row_idx] : words.bounds[row_idx + 1]]
                - words.offsets[row_idx]
            )
            word_offsets = np.append(word_offsets, len(output_texts[row_idx]))
            removed_ranges = [
                (0, 0),
                *(
                    (word_offsets[start], word_offsets[end])
                    for start, end, *_ in doc_repeats
                ),
                (None, None),
            ]
            output_texts[row_idx] = b"".join(
                output_texts[row_idx][left:right]
                for (_, left), (right, _) in pairwise(removed_ranges)
            )
    removed_counts = [
        sum(end - start for start, end, *_ in doc_repeats) for doc_repeats in repeats
    ]
    return pa.StructArray.from_arrays(
        [
            pa.array(output_texts, pa.binary()).view(pa.string()),
            words.counts,
            pa.array(removed_counts, pa.int64()),
            pa.array(repeats, matches.type),
        ],
        ["text", "n_words", "n_removed", "repeats"],
    )


def dedup_substrings(
    docs: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Remove from ``text`` every span of at least ``min_words`` words that also occurs earlier.

    An occurrence is earlier if it has a smaller ``doc_id``, or starts at an earlier word of the
    same document. This is evaluated on the input, so the first occurrence is kept. Words are
    compared exactly, ignoring the whitespace between them, and are removed with their trailing
    whitespace. Adds ``n_words``, ``n_removed`` and ``repeats``: the maximal removed ranges, each
    with the location of an earlier occurrence of its first words. ``anchor_words`` affects only
    performance: a smaller value produces fewer anchors but more chance matches.

    A null text stays null and has zero words. Texts are never truncated. Rows are deduplicated by
    id, keeping the text that sorts last. Rows with a null id pass through unchanged and are never
    the source of a repeat. Empty input produces an empty result.
    """
    if min_words < 1 or anchor_words < 1:
        raise ValueError("min_words and anchor_words must be positive")
    docs = deduplicate_by_id(docs)
    matches = _find_matches(docs, min_words, min(anchor_words, min_words))
    deduped_df = join_by_id(pack_rows(docs, "doc_id"), matches, "left").withColumn(
        "cut",
        map_column(F.struct("row.text", "matches"), _remove_repeats, _RESULT_SCHEMA),
    )
    return unpack_rows(
        deduped_df,
        **{
            name: F.col("cut")[name] for name in deduped_df.schema["cut"].dataType.names
        },
    )
