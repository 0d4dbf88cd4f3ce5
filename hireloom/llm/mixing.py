"""Mixing sources to target weights, with built-in functions only.

The labels of the documents form a tree, such as domain, language and source. A token budget flows
down it by the weights of siblings. A node that runs short hands the shortage to its siblings, and
only what they cannot supply either goes to the siblings of its parent. Each leaf then reads its
documents in seeded epochs and stops where its budget ends.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.llm.tables import WORD_PATTERN, checkpointed, pack_rows, unpack_rows
from hireloom.support.scratch import materialize
from hireloom.support.skew import Lookup

# The weight of a node among its siblings, by its labels from the root down; "*" matches any label.
Weights = Mapping[tuple[str, ...], float]

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def _node_weight(weights: Weights, depth: int) -> Column:
    """The weight of the node at this depth of ``path``: the first that matches, or else 1."""
    weight = F.lit(1.0)
    for labels, value in reversed(list(weights.items())):
        if len(labels) == depth:
            matches = F.lit(True)
            for level, label in enumerate(labels):
                matches &= F.lit(label == "*") | (F.col("path")[level] == label)
            weight = F.when(matches, float(value)).otherwise(weight)
    return weight


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each ``parent_budget`` by ``weight`` into whole tokens, none beyond its ``capacity``.

    This is water-filling. Were the children that run short first already full, the rest would get
    some number of tokens per weight; the largest such number is the true level. What rounding down
    leaves goes to the largest remainders. The windows hold one row per child, not per document.
    """
    weight = F.col("weight")
    capacity = F.col("capacity")
    total = F.col("parent_budget")
    siblings = Window.partitionBy("parent")
    scarcer = siblings.orderBy(capacity / weight, "path").rowsBetween(*_PRECEDING_ROWS)
    the_rest = siblings.orderBy((capacity / weight).desc(), F.desc("path"))
    level = (total - F.zeroifnull(F.sum(capacity).over(scarcer))) / F.sum(weight).over(
        the_rest
    )
    share, whole = F.col("share"), F.floor("share")
    turn = F.row_number().over(
        siblings.orderBy(whole >= capacity, whole - share, "path")
    )
    gets_one_more = (turn <= total - F.sum(whole).over(siblings)) & (whole < capacity)
    return (
        nodes.withColumn("level", level)
        .withColumn("share", F.least(capacity, F.max("level").over(siblings) * weight))
        .select("path", (whole + gets_one_more.cast("long")).alias("budget"))
    )


def allocate_budget(
    leaves: DataFrame,
    depth: int,
    weights: Weights,
    total_tokens: int,
    max_epochs: float,
) -> DataFrame:
    """Add a ``budget`` to leaves, which have a ``path`` of ``depth`` labels and ``n_tokens``.

    The budgets add up to ``total_tokens``, or to all that ``max_epochs`` epochs can supply if that
    is less. Nothing goes to a node of weight 0 or to those below it, even in a shortage.
    """
    wanted = (
        F.array_min(F.array(*(_node_weight(weights, n + 1) for n in range(depth)))) > 0
    )
    usable = leaves.filter(wanted).withColumn(
        "capacity", F.floor(F.col("n_tokens") * max_epochs)
    )
    budgets = None
    for level in range(1, depth + 1):
        nodes = (
            usable.groupBy(F.slice("path", 1, level).alias("path"))
            .agg(F.sum("capacity").alias("capacity"))
            .withColumn("parent", F.slice("path", 1, level - 1))
            .withColumn("weight", _node_weight(weights, level))
        )
        if budgets is None:
            nodes = nodes.withColumn("parent_budget", F.lit(total_tokens).cast("long"))
        else:
            nodes = nodes.join(budgets.toDF("parent", "parent_budget"), "parent")
        budgets = _allocate_sibling_budgets(nodes)
    return leaves.join(budgets, "path", "left").fillna(0, "budget")


def _shuffle_position(seed: int) -> Column:
    """Where a document stands in the last, unfinished epoch of its leaf."""
    return F.xxhash64(F.lit(seed).cast("long"), "full_epochs", "identity")


def _find_budget_boundary(docs: DataFrame, step: Column) -> DataFrame:
    """Per leaf the ``step`` at which its ``remaining`` tokens run out, and how many are left there.

    ``rows`` is the number of documents at that step.
    """
    earlier = Window.partitionBy("path").orderBy("step").rowsBetween(*_PRECEDING_ROWS)
    return (
        docs.groupBy("path", "full_epochs", "remaining", step.alias("step"))
        .agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
        .withColumn(
            "remaining",
            F.col("remaining") - F.zeroifnull(F.sum("tokens").over(earlier)),
        )
        .filter("remaining >= 0 AND remaining < tokens")
        .drop("tokens")
    )


@checkpointed
def _compute_cutoffs(
    docs: DataFrame,
    depth: int,
    weights: Weights,
    total: int | float,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    """Per leaf its ``full_epochs``, and the ``last_place`` and ``last_tokens`` of the next one.

    The epoch of a leaf of n documents is cut into about the root of n ranges of places. Only their
    sums, and then the documents of one range, are put in order, so no leaf is sorted in one task.
    """
    docs = materialize(docs.select("path", "identity", "tokens")).filter("tokens > 0")
    leaves = materialize(
        docs.groupBy("path").agg(
            F.sum("tokens").alias("n_tokens"), F.count("*").alias("n_docs")
        )
    )
    if isinstance(total, float):
        total = round(total * leaves.agg(F.zeroifnull(F.sum("n_tokens"))).first()[0])
    plans = allocate_budget(leaves, depth, weights, total, max_epochs).selectExpr(
        "path",
        "n_docs",
        "budget DIV n_tokens AS full_epochs",
        "budget % n_tokens AS remaining",
        "63 - CAST(log2(n_docs) / 2 AS INT) AS fine_bits",
    )
    plans = Lookup(plans, "path", "n_docs")
    placed = plans.join(docs).withColumn("place", _shuffle_position(seed))
    coarse = F.expr("shiftright(place, fine_bits)")
    ranges = _find_budget_boundary(placed, coarse).select("path", "step", "remaining")
    in_range = (
        placed.drop("remaining")
        .withColumn("step", coarse)
        .join(ranges, ["path", "step"])
    )
    return (
        _find_budget_boundary(in_range, F.col("place"))
        .join(plans.table.select("path", "n_docs"), "path")
        .selectExpr(
            "path",
            "n_docs",
            "full_epochs",
            "step AS last_place",
            "ceil(remaining / rows) AS last_tokens",
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total: int | float = 1.0,
    levels: Sequence[Column | str] = ("domain", "lang", "source"),
    max_epochs: float = 2,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """One row per document and ``epoch`` (from 0) in which it is drawn, with its ``tokens_used``.

    ``total`` is a number of tokens, or as a float a multiple of the corpus. ``tokens`` counts those
    of a document, by default its words. The ``tokens_used`` of a leaf add up to its budget exactly:
    the last document drawn uses only its first tokens, though its text, like any other, is whole.
    The same seed gives the same draw, and a leaf with a larger budget draws a superset.

    A null label counts as the empty one. Documents without tokens, such as null and empty texts,
    are never drawn. Rows with the same id and text, be the id null or not, all count and are drawn
    together; where a budget ends among them, each uses an equal part of the rest, rounded up.
    An empty table gives an empty result.
    """
    if total < 0 or max_epochs <= 0 or not levels:
        raise ValueError(
            "total must not be negative, and max_epochs and levels are required"
        )
    if any(
        value < 0 or not 0 < len(labels) <= len(levels)
        for labels, value in weights.items()
    ):
        raise ValueError(
            "A weight must not be negative and needs at most one label per level"
        )
    tokens = F.regexp_count("text", F.lit(WORD_PATTERN)) if tokens is None else tokens
    labels = (F.col(level) if isinstance(level, str) else level for level in levels)
    rows = pack_rows(
        docs,
        F.array(
            *(F.coalesce(label.cast("string"), F.lit("")) for label in labels)
        ).alias("path"),
        F.xxhash64("doc_id", "text").alias("identity"),
        F.zeroifnull(tokens).cast("long").alias("tokens"),
    )
    cut_offs = _compute_cutoffs(rows, len(levels), weights, total, max_epochs, seed)
    place = _shuffle_position(seed)
    last_place = F.col("last_place")
    full_epochs = F.col("full_epochs")
    in_last = (place < last_place) | (
        (place == last_place) & (F.col("last_tokens") > 0)
    )
    draws = F.array_repeat("tokens", (full_epochs + in_last.cast("long")).cast("int"))
    is_cut = (F.col("epoch") == full_epochs) & (place == last_place)
    drawn = (
        Lookup(cut_offs, "path", "n_docs")
        .join(rows)
        .select("*", F.posexplode(draws).alias("epoch", "size"))
        .filter("size > 0")
    )
    return unpack_rows(
        drawn,
        epoch=F.col("epoch"),
        tokens_used=F.when(is_cut, F.least("size", "last_tokens")).otherwise(
            F.col("size")
        ),
    )
