"""Queries that train, evaluate and apply the role classifier. Each call trains its own model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.roles import recode_label
from hireloom.ml.classifier import RoleClassifier, cross_validate
from hireloom.operators import evaluation, labeling, predictions
from hireloom.plans import classification
from hireloom.plans.classification import QUEUE_SHEET_PATH, SCORED_EXAMPLES_PATH
from hireloom.queries.inputs import FINAL_LABELS, Inputs
from hireloom.sources.sheets import LABEL_COLUMN, write_sheet
from hireloom.sources.tables import JOB_SKILLS, PREDICTIONS, STAGED_POSTINGS, Warehouse
from hireloom.streaming.postings import PredictRoles
from hireloom.support.scratch import materialize, new_scratch_path, temporary_scratch
from hireloom.support.skew import repeat_rows


def _fit_classifier(
    inputs: Inputs, postings: DataFrame | None = None
) -> classification.Training:
    postings = inputs.staged() if postings is None else postings
    labels = inputs.table(FINAL_LABELS)
    return classification.fit_role_classifier(postings, labels, inputs.stop_words())


def _fit_and_save(
    inputs: Inputs, postings: DataFrame | None = None
) -> tuple[str, list[str]]:
    """Train and save a model, returning its path and classes. Intermediate data is deleted."""
    path = new_scratch_path(inputs.spark, "model")
    with temporary_scratch(inputs.spark):
        training = _fit_classifier(inputs, postings)
        training.model.save(inputs.spark, path)
    return path, training.classes


def _fit_and_score_holdout(inputs: Inputs) -> tuple[DataFrame, list[str]]:
    """Train a model and return its holdout scores and classes. Only the scores are persisted."""
    path = new_scratch_path(inputs.spark, "test-scores")
    with temporary_scratch(inputs.spark):
        training = _fit_classifier(inputs)
        return training.test_scores(path), training.classes


class _ScoringRun:
    """A new warehouse containing the staging table and predictions from a newly trained model.

    ``bucketed`` is only needed when the predictions are joined to all postings or skill mentions.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        with_skills: bool = False,
        bucketed: bool = True,
    ):
        inputs = Inputs(spark, data_dir)
        self.warehouse = inputs.warehouse(with_skills, bucketed)
        self.postings = self.warehouse.read(STAGED_POSTINGS)
        model_path, self.classes = _fit_and_save(inputs, self.postings)
        output_path = self.warehouse.path(PREDICTIONS)
        classification.predict_roles(
            self.postings, model_path, output_path, bucketed=bucketed
        )
        self.predictions = self.warehouse.read(PREDICTIONS)


def train_role_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the final labels, save the model and reports, and return the scored examples."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    classification.train_role_classifier(
        warehouse, inputs.staged(), inputs.table(FINAL_LABELS), inputs.stop_words()
    )
    columns = ("posting_id", LABEL_COLUMN, "side", "pred_label", "pred_confidence")
    return repeat_rows(
        warehouse.read(SCORED_EXAMPLES_PATH).select(*columns, "copies")
    ).drop("copy")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holdout rows by true and predicted class."""
    return evaluation.confusion_matrix(*_fit_and_score_holdout(Inputs(spark, data_dir)))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout precision, recall and F1 per class, plus accuracy and both averages."""
    scores, _ = _fit_and_score_holdout(Inputs(spark, data_dir))
    return evaluation.classification_report(scores)


def misclassified_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the misclassified holdout rows in descending order of confidence."""
    scores, _ = _fit_and_score_holdout(Inputs(spark, data_dir))
    return classification.write_error_set(scores, new_scratch_path(spark, "error-set"))


def top_terms_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most predictive terms for each class of the saved model."""
    model_path, _ = _fit_and_save(Inputs(spark, data_dir))
    return RoleClassifier.load(spark, model_path).top_terms(spark)


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold prediction for every labelled row, with folds grouped by posting."""
    inputs = Inputs(spark, data_dir)
    path = new_scratch_path(spark, "fold-scores")
    columns = (
        "posting_id",
        LABEL_COLUMN,
        "fold",
        "pred_label",
        "pred_confidence",
        "label_probability",
    )
    with temporary_scratch(spark):
        examples = labeling.build_validated_examples(
            inputs.view(), inputs.table(FINAL_LABELS)
        )
        scored = cross_validate(examples, inputs.stop_words()).select(
            *columns, "copies"
        )
        return repeat_rows(materialize(scored, path)).drop("copy")


def predict_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the predicted role and confidence for every staged posting."""
    return _ScoringRun(spark, data_dir, bucketed=False).predictions


def stream_predict_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the scrape stream with the saved role classifier."""
    inputs = Inputs(spark, data_dir)
    model_path, _ = _fit_and_save(inputs)
    job = PredictRoles(spark, new_scratch_path(spark, "stream"), model_path)
    return job.catch_up(inputs.scrape_stream()).drop("scrape_date")


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per predicted role as a sanity check on a scoring run."""
    run = _ScoringRun(spark, data_dir, bucketed=False)
    return predictions.prediction_distribution(run.predictions)


def postings_with_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged posting with both its predicted and rule-based roles."""
    run = _ScoringRun(spark, data_dir)
    return predictions.with_predictions(run.postings, run.predictions).drop(
        "posting_id"
    )


def predictions_with_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each skill mention to the predicted role of its posting."""
    run = _ScoringRun(spark, data_dir, with_skills=True)
    job_skills = run.warehouse.read(JOB_SKILLS)
    return predictions.with_predictions(job_skills, run.predictions).drop("posting_id")


def role_mix_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings by location and predicted role, limited to the first 50 rows."""
    run = _ScoringRun(spark, data_dir)
    return predictions.role_mix_by_location(run.postings, run.predictions)


def skill_demand_by_predicted_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions by predicted role and skill, limited to the first 50 rows."""
    run = _ScoringRun(spark, data_dir, with_skills=True)
    job_skills = run.warehouse.read(JOB_SKILLS)
    return predictions.skill_demand_by_predicted_role(job_skills, run.predictions)


def rule_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model predictions with title-rule labels, including the rules' ``other`` class."""
    run = _ScoringRun(spark, data_dir)
    return predictions.rule_model_agreement(run.postings, run.predictions, run.classes)


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 250 most uncertain unlabelled postings to a blank label sheet and return them."""
    run = _ScoringRun(spark, data_dir, bucketed=False)
    view = labeling.posting_view(run.postings)
    labels = Inputs(spark, data_dir).table(FINAL_LABELS)
    queue = materialize(predictions.review_queue(view, run.predictions, labels))
    sheet = queue.orderBy("place").withColumn(LABEL_COLUMN, F.lit(""))
    write_sheet(sheet, run.warehouse.path(QUEUE_SHEET_PATH))
    return queue


def label_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on a sample labelled only by the title rules, then score every posting."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(bucketed=True)
    with temporary_scratch(spark):
        classification.label_train_score(warehouse, inputs.stop_words())
    splits = warehouse.read(SCORED_EXAMPLES_PATH).select("posting_id", "side")
    return (
        predictions.with_predictions(
            warehouse.read(STAGED_POSTINGS), warehouse.read(PREDICTIONS)
        )
        .join(splits, "posting_id", "left")
        .select(
            "posting_id",
            recode_label("role_family").alias("rule_label"),
            F.coalesce("side", F.lit("unsampled")).alias("side"),
            "pred_role_family",
            "pred_confidence",
        )
    )
