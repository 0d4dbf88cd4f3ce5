"""Queries that prepare label sheets and build training data from the final sheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.operators import evaluation, labeling, splitting
from hireloom.plans.classification import (
    write_blank_sheet,
    write_final_sheet,
    write_prefilled_sheet,
)
from hireloom.queries.inputs import DRAFT_LABELS, FINAL_LABELS, Inputs
from hireloom.sources.sheets import read_labels, write_sheet
from hireloom.support.scratch import materialize, new_scratch_path


def _load_labeled_examples(inputs: Inputs) -> DataFrame:
    postings = labeling.posting_view(inputs.staged(), keep=["role_family"])
    return labeling.build_labeled_examples(
        postings.select("posting_id", "role_family"), inputs.table(FINAL_LABELS)
    )


def posting_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the staged postings to the four columns used by label sheets and the classifier."""
    return Inputs(spark, data_dir).view()


def label_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = labeling.SAMPLE_SIZE,
    seed: int = labeling.SEED,
) -> DataFrame:
    """Write a random sample of postings as a blank sheet for manual labeling."""
    path = new_scratch_path(spark, "blank-sheet")
    return write_blank_sheet(
        Inputs(spark, data_dir).staged(), path, size=size, seed=seed
    )


def prefill_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the draft sheet prefilled with each posting's rule-based role, for manual review."""
    inputs = Inputs(spark, data_dir)
    path = new_scratch_path(spark, "prefilled-sheet")
    return write_prefilled_sheet(inputs.table(DRAFT_LABELS), inputs.staged(), path)


def standardize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the draft sheet with its free-text labels mapped to the canonical set."""
    sheet = labeling.standardize_labels(Inputs(spark, data_dir).table(DRAFT_LABELS))
    write_final_sheet(sheet, new_scratch_path(spark, "standardized-sheet"))
    return sheet


def recode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the draft sheet with its rule-based labels mapped to the classifier's classes."""
    sheet = labeling.recode_labels(Inputs(spark, data_dir).table(DRAFT_LABELS))
    write_final_sheet(sheet, new_scratch_path(spark, "recoded-sheet"))
    return sheet


def label_sheet_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the draft sheet as CSV and read it back, preserving IDs and text."""
    path = new_scratch_path(spark, "sheet")
    write_sheet(Inputs(spark, data_dir).table(DRAFT_LABELS), path)
    return read_labels(spark, path)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per standardized and recoded label, to check class balance before training."""
    sheet = Inputs(spark, data_dir).table(DRAFT_LABELS)
    standardized = labeling.label_distribution(labeling.standardize_labels(sheet))
    recoded = labeling.label_distribution(labeling.recode_labels(sheet))
    return standardized.select(F.lit("standardized").alias("mapping"), "*").union(
        recoded.select(F.lit("recoded"), "*")
    )


def drop_unlabeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labeled rows of the final sheet, including those with unknown posting IDs."""
    return labeling.drop_unlabeled(Inputs(spark, data_dir).table(FINAL_LABELS))


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the final sheet for unknown IDs, blank labels and conflicting labels."""
    inputs = Inputs(spark, data_dir)
    return labeling.audit_labels(inputs.table(FINAL_LABELS), inputs.view())


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the final sheet's labels to the staged postings to get training texts and classes."""
    inputs = Inputs(spark, data_dir)
    return labeling.training_set(inputs.view(), inputs.table(FINAL_LABELS))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labeled rows 80/20 with exact sizes, preserving class proportions."""
    return splitting.stratified_split(_load_labeled_examples(Inputs(spark, data_dir)))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights so that each class contributes equally to training."""
    return splitting.compute_class_weights(
        _load_labeled_examples(Inputs(spark, data_dir))
    )


def training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the training data: labeled rows, classes, and train and test set sizes."""
    return splitting.training_summary(
        materialize(_load_labeled_examples(Inputs(spark, data_dir)))
    )


def title_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the title rules against the manual labels as a baseline for the classifier."""
    return evaluation.title_rule_report(_load_labeled_examples(Inputs(spark, data_dir)))
