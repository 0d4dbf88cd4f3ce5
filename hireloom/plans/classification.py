"""Role classification pipeline: label sheets, training, evaluation reports and scoring."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.ml.classifier import RoleClassifier, require_multiple_classes
from hireloom.operators import evaluation, labeling, splitting
from hireloom.operators.labeling import (
    SAMPLE_SIZE,
    SEED,
    STAGED_COLUMNS,
    PostingColumns,
)
from hireloom.operators.predictions import prediction_distribution
from hireloom.operators.splitting import MAX_CLASSES, TEST, TEST_FRACTION, TRAIN
from hireloom.plans.incremental import CurrentTables
from hireloom.plans.resume import compute_folder_fingerprint, run_if_stale
from hireloom.sources.csv_files import export_csv
from hireloom.sources.sheets import read_labels, write_sheet
from hireloom.sources.tables import (
    PREDICTIONS,
    STAGED_POSTINGS,
    Warehouse,
    replace_in_buckets,
    replace_table,
)
from hireloom.support.scratch import materialize, temporary_scratch
from hireloom.support.skew import collect_at_most, use_all_cores
from hireloom.support.threads import side_by_side

log = logging.getLogger(__name__)

# Output paths, relative to the warehouse root.
BLANK_SHEET_PATH = "labels/blank"
PREFILLED_SHEET_PATH = "labels/prefilled"
FINAL_SHEET_PATH = "labels/final"
QUEUE_SHEET_PATH = "labels/queue"
MODEL_PATH = "models/role_classifier"
SCORED_EXAMPLES_PATH = "reports/scored_examples"
CONFUSION_MATRIX_PATH = "reports/confusion_matrix"
CLASSIFICATION_REPORT_PATH = "reports/classification_report"
TRAINING_SUMMARY_PATH = "reports/training_summary"
MISCLASSIFIED_PATH = "reports/misclassified"


def write_blank_sheet(
    postings: DataFrame,
    path: str,
    columns: PostingColumns = STAGED_COLUMNS,
    size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Write and return a sheet of randomly sampled postings for manual labeling."""
    sheet = materialize(
        labeling.sample_for_labeling(
            labeling.posting_view(postings, columns), size, seed
        )
    )
    write_sheet(sheet.hint("rebalance"), path)
    return sheet


def write_prefilled_sheet(
    sheet: DataFrame,
    postings: DataFrame,
    path: str,
    id_column: str = "job_id",
    label_column: str = "role_family",
) -> DataFrame:
    """Write and return the sheet with its labels overwritten by those in ``postings``."""
    prefilled = labeling.prefill_labels(sheet, postings, id_column, label_column)
    write_sheet(prefilled.hint("rebalance"), path)
    return prefilled


def write_final_sheet(sheet: DataFrame, path: str) -> dict[str, int]:
    """Write a cleaned sheet, then log and return the row count per label."""
    write_sheet(sheet, path)
    counts = dict(
        collect_at_most(labeling.label_distribution(sheet), MAX_CLASSES, "labels")
    )
    log.info("Rows per label in %s: %s", path, counts)
    return counts


@dataclass(frozen=True)
class Training:
    """A fitted model with its train and test examples and the row count per class."""

    model: RoleClassifier
    examples: DataFrame
    sizes: Mapping[str, int]

    @property
    def classes(self) -> list[str]:
        """All class labels, including those with no training rows."""
        return list(self.sizes)

    def test_scores(self, path: str | None = None) -> DataFrame:
        """Score the test set and materialize the result so it is computed only once."""
        return materialize(
            self.model.score(self.examples.filter(F.col("side") == TEST)), path
        )


def fit_role_classifier(
    postings: DataFrame,
    sheet: DataFrame,
    stop_words: Collection[str],
    columns: PostingColumns = STAGED_COLUMNS,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    max_rows: int | None = None,
) -> Training:
    """Join a label sheet to the postings, split the examples and fit on the training set."""
    examples = labeling.build_validated_examples(
        labeling.posting_view(postings, columns), sheet
    )
    class_sizes = splitting.count_rows_per_class(examples)
    train_quotas = splitting.allocate_train_counts(class_sizes, test_share)
    train_sizes = {label: count for label, count in train_quotas.items() if count}
    require_multiple_classes(train_sizes)
    split_df = materialize(
        splitting.split_examples(examples, test_share, seed, class_sizes)
    )
    split_df = use_all_cores(split_df, "posting_id")
    train_df = split_df.filter(F.col("side") == TRAIN)
    return Training(
        RoleClassifier.fit(train_df, stop_words, max_rows, train_sizes),
        split_df,
        class_sizes,
    )


def write_error_set(test_scores: DataFrame, path: str) -> DataFrame:
    """Write the misclassified rows as CSV in descending order of confidence, and return them."""
    errors = materialize(evaluation.misclassified_postings(test_scores))
    export_csv(errors.orderBy("place").drop("place"), path)
    return errors


def train_role_classifier(
    warehouse: Warehouse,
    postings: DataFrame,
    sheet: DataFrame,
    stop_words: Collection[str],
    columns: PostingColumns = STAGED_COLUMNS,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    max_rows: int | None = None,
    model_path: str | None = None,
    errors_path: str | None = None,
) -> None:
    """Train and evaluate the classifier, then save the model and its reports.

    Outputs go to the warehouse by default. ``model_path`` and ``errors_path`` override the
    locations of the model and the misclassified rows.
    """
    with temporary_scratch(warehouse.spark):
        run = fit_role_classifier(
            postings, sheet, stop_words, columns, test_share, seed, max_rows
        )
        warehouse.replace(SCORED_EXAMPLES_PATH, run.model.score(run.examples))
        scored = warehouse.read(SCORED_EXAMPLES_PATH)
        test_df = scored.filter(F.col("side") == TEST)
        reports = {
            CONFUSION_MATRIX_PATH: evaluation.confusion_matrix(test_df, run.classes),
            CLASSIFICATION_REPORT_PATH: evaluation.classification_report(test_df),
            TRAINING_SUMMARY_PATH: splitting.training_summary(
                scored, test_share, run.sizes
            ),
        }
        writes = [
            partial(warehouse.replace, name, report) for name, report in reports.items()
        ]
        writes.append(
            partial(
                write_error_set,
                test_df,
                errors_path or warehouse.path(MISCLASSIFIED_PATH),
            )
        )
        side_by_side(warehouse.spark, writes)
        run.model.save(warehouse.spark, model_path or warehouse.path(MODEL_PATH))


def predict_roles(
    postings: DataFrame,
    model_path: str,
    output_path: str,
    columns: PostingColumns = STAGED_COLUMNS,
    bucketed: bool = False,
) -> int:
    """Score all postings with a saved model, write to ``output_path`` and return the row count.

    A ``bucketed`` output can be joined to the tables of a bucketed warehouse without a shuffle.
    """
    model = RoleClassifier.load(postings.sparkSession, model_path)
    predictions = model.predict(labeling.posting_view(postings, columns))
    if bucketed:
        return replace_in_buckets(predictions, output_path, "posting_id")
    return replace_table(predictions, output_path)


def label_train_score(
    warehouse: Warehouse,
    stop_words: Collection[str],
    sample_size: int = SAMPLE_SIZE,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> dict[str, int]:
    """Run the full pipeline on the staging table: sample, prefill, recode, train, evaluate, score.

    Each step reads the previous step's stored output and is skipped if that is unchanged, so
    rerunning after a manual sheet edit repeats only the downstream steps. Rebuilding or merging
    postings triggers retraining and rescoring but never overwrites a sheet. Returns the posting
    count per predicted role.
    """
    spark = warehouse.spark
    current_tables = CurrentTables(warehouse)
    staged = current_tables.read(STAGED_POSTINGS)
    staged_fingerprint = current_tables.fingerprint()
    blank_path, prefilled_path, final_path, model_path, predictions_path = map(
        warehouse.path,
        (
            BLANK_SHEET_PATH,
            PREFILLED_SHEET_PATH,
            FINAL_SHEET_PATH,
            MODEL_PATH,
            PREDICTIONS,
        ),
    )

    def sample() -> None:
        write_blank_sheet(staged, blank_path, size=sample_size, seed=seed)

    def prefill() -> None:
        write_prefilled_sheet(read_labels(spark, blank_path), staged, prefilled_path)

    def recode() -> None:
        write_final_sheet(
            labeling.recode_labels(read_labels(spark, prefilled_path)), final_path
        )

    def train() -> None:
        sheet = read_labels(spark, final_path)
        train_role_classifier(
            warehouse, staged, sheet, stop_words, test_share=test_share, seed=seed
        )

    def score() -> None:
        predict_roles(staged, model_path, predictions_path, bucketed=warehouse.bucketed)

    train_inputs = [staged_fingerprint, sorted(stop_words), test_share, seed]
    run_if_stale(spark, blank_path, [sample_size, seed], sample, adopt=True)
    run_if_stale(
        spark,
        prefilled_path,
        [compute_folder_fingerprint(spark, blank_path)],
        prefill,
        adopt=True,
    )
    run_if_stale(
        spark,
        final_path,
        [compute_folder_fingerprint(spark, prefilled_path)],
        recode,
        adopt=True,
    )
    run_if_stale(
        spark,
        model_path,
        [compute_folder_fingerprint(spark, final_path), *train_inputs],
        train,
    )
    run_if_stale(
        spark, predictions_path, [compute_folder_fingerprint(spark, model_path)], score
    )
    distribution = dict(prediction_distribution(warehouse.read(PREDICTIONS)).collect())
    log.info("Postings per predicted role: %s", distribution)
    return distribution
