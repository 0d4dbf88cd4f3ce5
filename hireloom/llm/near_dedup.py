"""Near-duplicate detection using bottom-k MinHash sketches, verified on full shingle sets.

1. Hash shingles with a single hash function; a document's sketch is its k smallest hashes.
   Documents with identical shingle sets are collapsed into one representative.
2. Build an inverted index from sketch values to posting lists. Two sufficiently similar sketches
   share more values than either one's few most frequent, so those are dropped (prefix filtering)
   and boilerplate produces no posting list.
3. Generate candidate pairs: all pairs in a short posting list, member-pivot pairs in a long one.
4. Estimate similarity from the sketch of the union (the k smallest values across both sketches) as
   the fraction of its values present in both. Verify the pairs that pass on their full sets.
5. Compare members of a long posting list that do not match its pivot against the list exactly, in
   tiles of bounded size, unless they have too many unique shingles to match anything. Each stops
   once it connects to the pivot's component, which for edited copies happens in its first tile.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.llm.batches import TokenizedBatch, map_batches, map_column, rolling_hashes
from hireloom.llm.components import find_connected_components
from hireloom.llm.tables import (
    checkpointed,
    join_by_id,
    deduplicate_by_id,
    pack_rows,
    salted_join,
    unpack_rows,
)
from hireloom.support.scratch import materialize
from hireloom.support.skew import use_all_cores

# Probability that the sketches miss a pair whose similarity is exactly at the threshold.
FALSE_NEGATIVE_RATE = 1e-9
# Maximum posting list size for which all pairs are generated.
MAX_SHORT_LIST_SIZE = 8
# Approximate maximum number of documents and shingles on one side of a tile.
TILE_DOCUMENTS = 1_000
TILE_SHINGLES = 500_000
# Growth per round in how much of their pivot group the unmatched members are compared against.
_ROUND_GROWTH_FACTOR = 8
_MATRIX_COLUMNS = 4_096


@dataclass(frozen=True)
class SimilarityRule:
    """Documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    Shingles are n-grams of ``shingle_words`` words with A-Z lower-cased; a shorter text is one
    shingle. ``sketch_size`` trades inverted index size against the number of exact comparisons.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive and threshold within (0, 1]"
            )
        if not 0 < self.sketch_size <= 1_000 or self._least_overlap() < 1:
            raise ValueError(
                "sketch_size must be at most 1000, and larger for a low threshold"
            )

    def _least_overlap(self) -> int:
        k, p = self.sketch_size, self.threshold
        binomial_cdf = accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k)
        )
        return sum(probability <= FALSE_NEGATIVE_RATE for probability in binomial_cdf)

    def needed_overlap(self, union_size: Column) -> Column:
        """Return the minimum overlap of two matching documents in a union sketch of this size."""
        return F.least(
            F.lit(self._least_overlap()), F.ceil(union_size * self.threshold - 1e-9)
        )

    def reached(self, intersection: Column | np.ndarray, union: Column | np.ndarray):
        """Check whether ``intersection / union`` meets the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return intersection * ratio.denominator >= union * ratio.numerator


def _compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text, in ascending order."""
    lowercased = [text and text.lower() for text in texts.cast(pa.binary()).to_pylist()]
    words = TokenizedBatch(pa.array(lowercased, pa.binary()))
    hashes = words.hashes()
    shingles = rolling_hashes(hashes, shingle_words)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_words:
            values = np.sort(shingles[start : end - shingle_words + 1].view(np.int64))
            shingle_sets.append(
                np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
            )
        else:
            shingle_sets.append(
                rolling_hashes(hashes[start:end], max(end - start, 1)).view(np.int64)
            )
    return shingle_sets


def _compute_sketches(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> list:
        shingle_sets = _compute_shingle_sets(batch["text"], rule.shingle_words)
        return [
            batch["doc_id"],
            [len(values) for values in shingle_sets],
            [xxhash.xxh3_128_digest(values.tobytes()) for values in shingle_sets],
            [values[: rule.sketch_size] for values in shingle_sets],
        ]

    schema = "doc_id long, n_shingles long, set_key binary, sketch array<long>"
    return map_batches(use_all_cores(texts, "doc_id"), sketch_batch, schema)


def _with_shingle_sets(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Replace the ``text`` column with its set of ``shingles``."""
    shingle_sets = map_column(
        F.col("text"),
        lambda batch: _compute_shingle_sets(batch, rule.shingle_words),
        "array<long>",
    )
    return texts.withColumn("shingles", shingle_sets).drop("text")


def _build_inverted_index(sketches: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return one row per sketch ``value`` and document, with its list's ``count`` and ``pivot``.

    The pivot is the posting list member with the most frequent values, which among edited copies is
    the one closest to the original. ``fewest_shingles`` is the list's minimum shingle set size.
    """
    postings = sketches.select(
        "doc_id",
        "n_shingles",
        rule.needed_overlap(F.size("sketch")).alias("needed"),
        F.explode("sketch").alias("value"),
    )
    value_counts = materialize(postings.groupBy("value").count().filter("count > 1"))
    doc_window = Window.partitionBy("doc_id")
    rare_postings = materialize(
        salted_join(postings, value_counts, "value", ["doc_id"], value_counts)
        .withColumn(
            "place", F.row_number().over(doc_window.orderBy(F.desc("count"), "value"))
        )
        .withColumn("commonness", F.sum("count").over(doc_window))
        .filter("place >= needed")
        .select("value", "doc_id", "n_shingles", "commonness")
    )
    list_stats = materialize(
        rare_postings.groupBy("value")
        .agg(
            F.count("*").alias("count"),
            F.max(F.struct("commonness", "doc_id"))["doc_id"].alias("pivot"),
            F.min("n_shingles").alias("fewest_shingles"),
        )
        .filter("count > 1")
    )
    return salted_join(
        rare_postings.select("value", "doc_id"),
        list_stats,
        "value",
        ["doc_id"],
        list_stats,
    )


def _generate_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Return candidate (``doc_id``, ``other``) pairs, a bounded number per ``doc_id``."""
    short_lists = postings.filter(F.col("count") <= MAX_SHORT_LIST_SIZE).select(
        "value", "doc_id"
    )
    short_pairs = short_lists.join(
        short_lists.withColumnRenamed("doc_id", "other"), "value"
    ).filter("other < doc_id")
    pivot_pairs = postings.filter(
        (F.col("count") > MAX_SHORT_LIST_SIZE) & (F.col("doc_id") != F.col("pivot"))
    )
    return (
        short_pairs.select("doc_id", "other")
        .union(pivot_pairs.select("doc_id", "pivot"))
        .distinct()
    )


def _filter_pairs(
    predicate: Column, pairs: DataFrame, values: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    """Filter pairs by a predicate on their values, ``own`` and ``others``.

    ``hot_keys`` lists the documents that appear in many pairs and would skew the join.
    """
    with_own = pairs.join(values.toDF("doc_id", "own"), "doc_id")
    joined = salted_join(
        with_own, values.toDF("other", "others"), "other", ["doc_id"], hot_keys
    )
    return joined.filter(predicate).select("doc_id", "other")


def _passes_sketch_filter(rule: SimilarityRule) -> Column:
    union_sketch = F.slice(
        F.sort_array(F.array_union("own", "others")), 1, rule.sketch_size
    )
    overlap = F.size(
        F.array_intersect(F.array_intersect("own", "others"), union_sketch)
    )
    return overlap >= rule.needed_overlap(F.size(union_sketch))


def _meets_jaccard_threshold(rule: SimilarityRule) -> Column:
    overlap = F.size(F.array_intersect("own", "others")).cast("long")
    return rule.reached(overlap, F.size("own") - overlap + F.size("others"))


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of intersection sizes between each left set and each right set."""
    values, codes = np.unique(
        np.concatenate([left.flatten().to_numpy(), right.flatten().to_numpy()]),
        return_inverse=True,
    )
    lengths = np.concatenate(
        [left.value_lengths().to_numpy(), right.value_lengths().to_numpy()]
    )
    rows = np.repeat(np.arange(len(lengths)), lengths)
    present_by_side = np.zeros((2, len(values)), bool)
    present_by_side[(rows >= len(left)).astype(int), codes] = True
    on_both_sides = present_by_side.all(axis=0)
    shared_mask = on_both_sides[codes]
    rows = rows[shared_mask]
    columns = (np.cumsum(on_both_sides) - 1)[codes[shared_mask]]
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, on_both_sides.sum(), _MATRIX_COLUMNS):
        in_chunk = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(lengths), columns[in_chunk].max() - start + 1), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        sizes += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return sizes


def _connect_tile(left: pa.Table, right: pa.Table, rule: SimilarityRule) -> pa.Table:
    """Return at most one edge per document, preserving the tile's connected components.

    An unmatched member is ``settled`` if its component contains a member that matches the pivot.
    """
    shingle_sets = [side["shingles"].combine_chunks() for side in (left, right)]
    overlaps = _intersection_sizes(*shingle_sets)
    left_sizes, right_sizes = (side.value_lengths().to_numpy() for side in shingle_sets)
    rows, columns = np.nonzero(
        rule.reached(overlaps, left_sizes[:, None] - overlaps + right_sizes)
    )
    columns += len(left)
    pivots, ids, is_unmatched = (
        np.concatenate([left[name].to_numpy(), right[name].to_numpy()])
        for name in ("pivot", "doc_id", "stray")
    )
    labels = ids.copy()
    while (labels[rows] != labels[columns]).any():
        np.minimum.at(labels, rows, labels[columns])
        np.minimum.at(labels, columns, labels[rows])
    is_resolved = is_unmatched & np.isin(labels, labels[~is_unmatched])
    edges = pa.table(
        {"pivot": pivots, "doc_id": ids, "other": labels, "settled": is_resolved}
    )
    return edges.filter(pa.array(is_resolved | (labels != ids)))


def _build_pivot_groups(
    shingle_sets: DataFrame, matches: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return the members of each ``pivot``'s long posting lists, flagging non-matches as ``stray``.

    Shingles unique to one member cannot be in an intersection but still enlarge the union, even
    with the list's smallest set. Members that this bound keeps below the threshold are pruned.
    """
    members = shingle_sets.filter(F.size("long_lists") > 0)
    unique_counts = (
        members.select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )
    matches_by_doc = matches.groupBy("doc_id").agg(
        F.collect_list("other").alias("linked")
    )
    n_unique = F.zeroifnull("private")
    size = F.size("shingles").cast("long")

    def can_meet_threshold(long_list: Column) -> Column:
        return rule.reached(
            size - n_unique, F.greatest(size, n_unique + long_list["fewest_shingles"])
        )

    pivots = F.array_distinct(F.filter("long_lists", can_meet_threshold)["pivot"])
    matches_pivot = (F.col("doc_id") == F.col("pivot")) | F.array_contains(
        "linked", F.col("pivot")
    )
    load = F.greatest(F.lit(TILE_SHINGLES // TILE_DOCUMENTS), size)
    return (
        members.join(unique_counts, "doc_id", "left")
        .join(matches_by_doc, "doc_id", "left")
        .withColumn("pivot", F.explode(pivots))
        .withColumns({"stray": ~matches_pivot.eqNullSafe(True), "load": load})
        .select("pivot", "doc_id", "shingles", "stray", "load")
    )


def _compare_in_tiles(
    unmatched: DataFrame,
    pivot_groups: DataFrame,
    grids: DataFrame,
    columns: range,
    rule: SimilarityRule,
) -> DataFrame:
    """Compare unmatched members with the members in the given ``columns`` of their group's grid.

    A grid hashes the unmatched members into ``height`` rows and all members into ``width`` columns.
    """

    def hash_to_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(count_col))

    def explode_blocks(start: int, end: Column) -> Column:
        return F.explode(F.sequence(F.lit(start).cast("long"), end - 1))

    def group_by_tile(members: DataFrame, row: Column, column: Column):
        return (
            salted_join(members, grids, "pivot", ["doc_id"], grids)
            .withColumn("column", column)
            .filter(F.col("column").between(columns[0], columns[-1]))
            .select("pivot", row, "column", "doc_id", "stray", "shingles")
            .toDF("pivot", "row", "column", "doc_id", "stray", "shingles")
            .groupBy("pivot", "row", "column")
        )

    exploded_columns = explode_blocks(
        columns.start, F.least("width", F.lit(columns.stop))
    )
    return (
        group_by_tile(unmatched, hash_to_block("height"), exploded_columns)
        .cogroup(
            group_by_tile(
                pivot_groups, explode_blocks(0, F.col("height")), hash_to_block("width")
            )
        )
        .applyInArrow(
            lambda left, right: _connect_tile(left, right, rule),
            "pivot long, doc_id long, other long, settled boolean",
        )
    )


def _link_unmatched_members(
    pivot_groups: DataFrame, rule: SimilarityRule
) -> Iterator[DataFrame]:
    """Yield edges from comparing unmatched members with more of their pivot group each round.

    ``pivot_groups`` should be materialized. Members marked ``settled`` are dropped from later
    rounds. This loses no connectivity: the remaining unmatched members are still compared with them
    as group members, and they are connected to all others through the pivot.
    """
    n_blocks = F.ceil(F.sum("load") / TILE_SHINGLES)
    grids = pivot_groups.groupBy("pivot").agg(
        F.count("*").alias("count"), n_blocks.alias("width")
    )
    unmatched = pivot_groups.filter("stray")
    columns = range(1)
    while True:
        pending_grids = grids.filter(F.col("width") > columns.start).drop("height")
        heights = unmatched.groupBy("pivot").agg(n_blocks.alias("height"))
        grids = materialize(pending_grids.join(heights, "pivot"))
        (max_width,) = grids.agg(F.zeroifnull(F.max("width"))).first()
        if not max_width:
            return
        edges = materialize(
            _compare_in_tiles(unmatched, pivot_groups, grids, columns, rule)
        )
        yield edges.select("doc_id", "other")
        if max_width <= columns.stop:
            return
        unmatched = unmatched.join(
            edges.filter("settled"), ["pivot", "doc_id"], "left_anti"
        )
        columns = range(columns.stop, columns.stop * _ROUND_GROWTH_FACTOR)


def _build_similarity_edges(
    texts: DataFrame, sketches: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return edges between documents with distinct shingle sets.

    The edges have the same connected components as the full graph of matching pairs.
    """
    postings = materialize(_build_inverted_index(sketches, rule))
    long_lists = postings.filter(F.col("count") > MAX_SHORT_LIST_SIZE)
    hot_keys = long_lists.filter("doc_id = pivot").select(
        F.col("pivot").alias("other"), "count"
    )
    sketches = sketches.select("doc_id", "sketch")
    candidates = materialize(
        _filter_pairs(
            _passes_sketch_filter(rule),
            _generate_candidate_pairs(postings),
            sketches,
            hot_keys,
        )
    )
    docs_to_compare = (
        long_lists.select(
            "doc_id", F.struct("pivot", "fewest_shingles").alias("long_list")
        )
        .union(candidates.select(F.explode(F.array("doc_id", "other")), F.lit(None)))
        .groupBy("doc_id")
        .agg(F.collect_set("long_list").alias("long_lists"))
    )
    shingle_sets = materialize(
        _with_shingle_sets(join_by_id(texts, docs_to_compare), rule)
    )
    shingles = shingle_sets.select("doc_id", "shingles")
    matches = materialize(
        _filter_pairs(_meets_jaccard_threshold(rule), candidates, shingles, hot_keys)
    )
    pivot_groups = materialize(_build_pivot_groups(shingle_sets, matches, rule))
    return reduce(DataFrame.union, _link_unmatched_members(pivot_groups, rule), matches)


@checkpointed
def _find_near_duplicates(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")
    )
    sketches = materialize(_compute_sketches(texts, rule))
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    distinct_sets = materialize(
        sketches.filter(is_eligible)
        .groupBy("set_key", "n_shingles", "sketch")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("count"))
    )
    components = find_connected_components(
        _build_similarity_edges(texts, distinct_sets, rule)
    )
    set_components = distinct_sets.join(
        components, F.col("doc_id") == F.col("node"), "left"
    ).select("set_key", F.coalesce("component", "doc_id").alias("component_id"))
    clustered = salted_join(
        sketches.filter(is_eligible),
        set_components,
        "set_key",
        ["doc_id"],
        distinct_sets,
    )
    return (
        clustered.select("doc_id", "n_shingles", "component_id")
        .union(sketches.filter(~is_eligible).select("doc_id", "n_shingles", "doc_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def find_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Null, empty and blank texts have no shingles and match nothing. Long texts are not truncated.
    Rows that share an id are deduplicated, keeping the text that sorts last. Rows with a null id
    are kept, with a null component. Empty input gives an empty result.
    """
    return _find_near_duplicates(deduplicate_by_id(docs), rule)


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return the documents that :func:`find_near_duplicates` keeps, with all their columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        _find_near_duplicates(docs, rule).filter("NOT kept").select("doc_id")
    )
    return unpack_rows(
        join_by_id(pack_rows(docs, "doc_id"), duplicate_ids, "left_anti")
    )
