"""Sample, prefill, standardize and validate label sheets, and join them to postings."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.errors import InputError, require_columns
from hireloom.functions import roles
from hireloom.functions.keys import seeded_draw
from hireloom.functions.text import (
    null_if_empty,
    posting_text,
    to_sorted_string,
    strip_text,
    text_or_empty,
)
from hireloom.sources.sheets import LABEL_COLUMN
from hireloom.support.scratch import materialize
from hireloom.support.skew import Lookup, likely_matches, repeat_rows

SAMPLE_SIZE = 250
SEED = 42


class PostingColumns(NamedTuple):
    """Source column names for a posting's unique id, title, location and description."""

    posting_id: str = "job_id"
    title: str = "title"
    location: str = "location"
    description: str = "description_full"


STAGED_COLUMNS = PostingColumns()


def posting_view(
    postings: DataFrame,
    columns: PostingColumns = STAGED_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Project postings to ``posting_id``, ``title``, ``location`` and ``description`` strings.

    Labeling and the classifier use this view, which decouples them from the staging schema.
    """
    require_columns(postings, columns, "the postings")
    text_columns = (
        text_or_empty(source).alias(name) for name, source in columns._asdict().items()
    )
    return postings.select(*text_columns, *keep)


def view_text() -> Column:
    """Return the classifier's input text for a posting view: title and description, trimmed."""
    return strip_text(posting_text("title", "description"))


def sample_for_labeling(
    view: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Return a blank label sheet of exactly ``size`` random postings, or all if there are fewer.

    Sampling runs on ids only; the text columns are joined back afterwards.
    """
    sort_key = seeded_draw("sample", seed, "posting_id")
    sampled_ids = view.select("posting_id").orderBy(sort_key, "posting_id").limit(size)
    return view.join(sampled_ids, "posting_id", "left_semi").withColumn(
        LABEL_COLUMN, F.lit("")
    )


def prefill_labels(
    sheet: DataFrame,
    postings: DataFrame,
    id_column: str = "job_id",
    label_column: str = "role_family",
) -> DataFrame:
    """Overwrite every label with its posting's rule-based role, or ``''`` for an unknown id."""
    require_columns(postings, (id_column, label_column), "the postings")
    rule_labels = postings.select(
        F.col(id_column).cast("string").alias("posting_id"),
        strip_text(text_or_empty(label_column)).alias(LABEL_COLUMN),
    )
    unlabeled = sheet.drop(LABEL_COLUMN)
    id_counts = unlabeled.groupBy("posting_id").agg(F.count("*").alias("_rows"))
    return (
        Lookup(id_counts.join(rule_labels, "posting_id", "left"), "posting_id", "_rows")
        .join(unlabeled)
        .unionByName(
            unlabeled.filter(F.col("posting_id").isNull()), allowMissingColumns=True
        )
        .select(*unlabeled.columns, text_or_empty(LABEL_COLUMN).alias(LABEL_COLUMN))
    )


def standardize_labels(
    sheet: DataFrame, synonyms: roles.RolePhrases = roles.LABEL_SYNONYMS
) -> DataFrame:
    """Map free-text labels to canonical labels; unrecognized values become ``other``.

    Prefilled labels such as ``data_engineer`` are also unrecognized; use :func:`recode_labels`
    for those.
    """
    return sheet.withColumn(
        LABEL_COLUMN, roles.standardize_label(LABEL_COLUMN, synonyms)
    )


def recode_labels(
    sheet: DataFrame, recodes: roles.RolePhrases = roles.CLASS_RECODES
) -> DataFrame:
    """Map rule-based labels to the classifier's classes; blank labels become ``other``."""
    return sheet.withColumn(LABEL_COLUMN, roles.recode_label(LABEL_COLUMN, recodes))


def label_distribution(sheet: DataFrame) -> DataFrame:
    """Count ``sheet_rows`` per label, in descending order."""
    counts = sheet.groupBy(LABEL_COLUMN).agg(F.count("*").alias("sheet_rows"))
    return counts.orderBy(F.desc("sheet_rows"), LABEL_COLUMN)


def drop_unlabeled(sheet: DataFrame) -> DataFrame:
    """Trim labels, preserving case, and drop rows with a blank label."""
    return sheet.withColumn(LABEL_COLUMN, strip_text(LABEL_COLUMN)).filter(
        F.col(LABEL_COLUMN) != ""
    )


def audit_labels(sheet: DataFrame, view: DataFrame) -> DataFrame:
    """Return the row count, labels and validation status of each posting id in a label sheet.

    ``status`` is ``unknown_id``, ``unlabeled``, ``conflict`` or ``ok`` (usable for training).
    Null ids are treated as ``''``.
    """
    status = (
        F.when(F.col("known").isNull(), "unknown_id")
        .when(F.size("labels") == 0, "unlabeled")
        .when(F.size("labels") > 1, "conflict")
        .otherwise("ok")
    )
    return (
        sheet.groupBy(text_or_empty("posting_id").alias("posting_id"))
        .agg(
            F.count("*").alias("sheet_rows"),
            F.collect_set(null_if_empty(strip_text(LABEL_COLUMN))).alias("labels"),
        )
        .join(
            view.select("posting_id", F.lit(True).alias("known")), "posting_id", "left"
        )
        .select(
            "posting_id",
            "sheet_rows",
            to_sorted_string("labels").alias("labels"),
            status.alias("status"),
        )
    )


def build_labeled_examples(view: DataFrame, sheet: DataFrame) -> DataFrame:
    """Return one example per posting and label, with its sheet row count as ``copies``.

    Collapsing duplicate sheet rows into a count prevents a hot key from skewing the join and
    downstream stages. Text always comes from the view, never the sheet, and nearly all unlabeled
    postings are filtered out before the join.
    """
    require_columns(sheet, ("posting_id", LABEL_COLUMN), "the label sheet")
    labels = (
        drop_unlabeled(sheet)
        .groupBy("posting_id", LABEL_COLUMN)
        .agg(F.count("*").alias("copies"))
    )
    labels = materialize(labels)
    return labels.join(likely_matches(view, labels, "posting_id"), "posting_id")


def build_validated_examples(view: DataFrame, sheet: DataFrame) -> DataFrame:
    """Materialize :func:`build_labeled_examples`, raising a descriptive error if it is empty."""
    examples = materialize(build_labeled_examples(view, sheet))
    if not examples.isEmpty():
        return examples
    if drop_unlabeled(sheet).isEmpty():
        raise InputError(f"The label sheet has no filled {LABEL_COLUMN}")
    raise InputError("No labelled posting_id of the label sheet matches a posting")


def training_set(view: DataFrame, sheet: DataFrame) -> DataFrame:
    """Return the label, location and ``text`` for each labeled sheet row that matches a posting."""
    examples = build_validated_examples(view, sheet).withColumn("text", view_text())
    rows = examples.select("posting_id", LABEL_COLUMN, "location", "text", "copies")
    return repeat_rows(rows).drop("copy")
