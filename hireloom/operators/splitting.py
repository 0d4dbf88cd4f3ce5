"""Stratified train/test splits and cross-validation folds with exact sizes."""

import logging
import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.errors import InputError
from hireloom.functions.keys import seeded_draw
from hireloom.operators.labeling import SEED
from hireloom.sources.sheets import LABEL_COLUMN
from hireloom.sources.tables import local_table
from hireloom.support.scratch import materialize
from hireloom.support.skew import collect_at_most, repeat_rows, running_total

log = logging.getLogger(__name__)

TRAIN, TEST = "train", "test"
TEST_FRACTION = 0.2
MAX_CLASSES = 100_000

# For ranking, random keys are partitioned into 2^12 buckets by their leading bits.
_RANDOM_BUCKET_BITS = 12


def count_rows_per_class(examples: DataFrame) -> dict[str, int]:
    """Count labelled rows per class, including duplicates, with labels in code point order."""
    sizes = examples.groupBy(LABEL_COLUMN).agg(F.sum("copies"))
    return dict(sorted(collect_at_most(sizes, MAX_CLASSES, "different labels")))


def allocate_train_counts(
    sizes: Mapping[str, int], test_fraction: float = TEST_FRACTION
) -> dict[str, int]:
    """Return the number of training rows for each class.

    The test set size is rounded up. The remaining rows are allocated to classes proportionally
    using the largest remainder method, with ties broken by label order.
    """
    if not 0 < test_fraction < 1:
        raise InputError(
            f"The test share must lie between 0 and 1, not {test_fraction}"
        )
    total = sum(sizes.values())
    train_size = total - math.ceil(Fraction(str(test_fraction)) * total)
    train_counts = {label: train_size * size // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(train_size * sizes[label] % total), label)
    )
    for label in by_remainder[: train_size - sum(train_counts.values())]:
        train_counts[label] += 1
    return train_counts


def compute_balanced_weights(train_counts: Mapping[str, int]) -> dict[str, float]:
    """Return per-class row weights that give every non-empty class the same total weight."""
    nonzero_counts = {label: count for label, count in train_counts.items() if count}
    total = sum(nonzero_counts.values())
    return {
        label: total / (len(nonzero_counts) * count)
        for label, count in nonzero_counts.items()
    }


def compute_class_weights(
    examples: DataFrame, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Return each class's labelled and train row counts and ``weight`` (null if no train rows)."""
    sizes = count_rows_per_class(examples)
    train_counts = allocate_train_counts(sizes, test_fraction)
    weights = compute_balanced_weights(train_counts)
    return local_table(
        examples.sparkSession,
        [
            (label, size, train_counts[label], weights.get(label))
            for label, size in sizes.items()
        ],
        f"{LABEL_COLUMN} string, labeled_rows bigint, train_rows bigint, weight double",
    )


def training_summary(
    examples: DataFrame,
    test_fraction: float = TEST_FRACTION,
    sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Summarize the training data in one row: row and posting counts, classes and split sizes."""
    sizes = sizes or count_rows_per_class(examples)
    total = sum(sizes.values())
    train_size = sum(allocate_train_counts(sizes, test_fraction).values())
    return examples.agg(
        F.lit(total).cast("long").alias("labeled_rows"),
        F.count_distinct("posting_id").alias("postings"),
        F.lit(", ".join(sizes)).alias("classes"),
        F.lit(train_size).cast("long").alias("train_rows"),
        F.lit(total - train_size).cast("long").alias("test_rows"),
        F.lit(f"{100 - 100 * test_fraction:g}/{100 * test_fraction:g}").alias("split"),
    )


def _add_random_rank(df: DataFrame, random_key: Column) -> DataFrame:
    """Add ``before``, each row's zero-based rank within its class, ordered by ``random_key``."""
    bucket = F.shiftright(random_key, 64 - _RANDOM_BUCKET_BITS)
    bucketed = df.withColumns({"draw": random_key, "bucket": bucket})
    return running_total(bucketed, [LABEL_COLUMN], ["draw", *df.columns], F.lit(1))


def sample_per_class(
    examples: DataFrame,
    sizes: Mapping[str, int],
    rows_per_class: float,
    seed: int = SEED,
) -> DataFrame:
    """Downsample each class in ``sizes`` to about ``rows_per_class``; smaller ones are kept in full."""
    fractions = [(label, rows_per_class / size) for label, size in sizes.items()]
    fractions_df = local_table(
        examples.sparkSession, fractions, f"{LABEL_COLUMN} string, share double"
    )
    uniform = (
        F.shiftrightunsigned(seeded_draw("fit", seed, "posting_id", LABEL_COLUMN), 11)
        / 2**53
    )
    return (
        examples.join(F.broadcast(fractions_df), LABEL_COLUMN)
        .filter(uniform < F.col("share"))
        .drop("share")
    )


def split_examples(
    examples: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Randomly assign ``side`` (train or test) with the exact :func:`allocate_train_counts` sizes.

    Each copy is assigned independently, so an example may be returned as two rows with its
    ``copies`` divided between them. Classes too small to appear in both sets are logged.
    ``examples`` is scanned three times, or twice if ``sizes`` from :func:`count_rows_per_class`
    is provided.
    """
    sizes = sizes or count_rows_per_class(examples)
    train_counts = allocate_train_counts(sizes, test_fraction)
    if small_classes := [
        label for label, size in sizes.items() if train_counts[label] in (0, size)
    ]:
        log.warning(
            "Classes too small for both train and test: %s", ", ".join(small_classes)
        )
    quota_schema = f"{LABEL_COLUMN} string, quota bigint"
    quota_df = local_table(examples.sparkSession, train_counts.items(), quota_schema)
    exploded = materialize(
        repeat_rows(examples.select("posting_id", LABEL_COLUMN, "copies"))
    )
    random_key = seeded_draw("split", seed, "posting_id", LABEL_COLUMN, "copy")
    train_copies = (
        _add_random_rank(exploded, random_key)
        .join(F.broadcast(quota_df), LABEL_COLUMN)
        .groupBy("posting_id", LABEL_COLUMN)
        .agg(F.count_if(F.col("before") < F.col("quota")).alias("in_train"))
    )
    split_counts = F.create_map(
        F.lit(TRAIN), "in_train", F.lit(TEST), F.col("copies") - F.col("in_train")
    )
    return (
        examples.join(train_copies, ["posting_id", LABEL_COLUMN])
        .select(
            *examples.drop("copies").columns,
            F.explode(split_counts).alias("side", "copies"),
        )
        .filter(F.col("copies") > 0)
    )


def stratified_split(
    examples: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return the id, label and ``side`` of every labelled row, including duplicates."""
    projected = materialize(examples.select("posting_id", LABEL_COLUMN, "copies"))
    return repeat_rows(split_examples(projected, test_fraction, seed)).drop("copy")


def assign_folds(
    examples: DataFrame, num_folds: int = 3, seed: int = SEED
) -> DataFrame:
    """Add a one-based ``fold``, assigning each class's postings round-robin in random order.

    All rows of a posting are placed in the same fold.
    """
    postings = examples.groupBy("posting_id").agg(
        F.min(LABEL_COLUMN).alias(LABEL_COLUMN)
    )
    ranked = _add_random_rank(postings, seeded_draw("fold", seed, "posting_id"))
    fold_offset = F.pmod(
        seeded_draw("first fold", seed, LABEL_COLUMN), F.lit(num_folds)
    )
    fold = ((fold_offset + F.col("before")) % num_folds + 1).cast("int").alias("fold")
    return examples.join(ranked.select("posting_id", fold), "posting_id")
