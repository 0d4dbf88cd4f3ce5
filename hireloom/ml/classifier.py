"""Role classifier using TF-IDF features and class-balanced logistic regression."""

import heapq
import json
import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.errors import IncompleteOutputError, InputError
from hireloom.ml.features import TfidfModel, repartition_for_training
from hireloom.ml.regression import (
    MAX_ITERATIONS,
    TOLERANCE,
    class_coefficients,
    fit_logistic_regression,
)
from hireloom.operators.labeling import SEED, view_text
from hireloom.operators.splitting import (
    assign_folds,
    compute_balanced_weights,
    count_rows_per_class,
    sample_per_class,
)
from hireloom.sources.sheets import LABEL_COLUMN
from hireloom.sources.tables import local_table
from hireloom.support import files
from hireloom.support.scratch import materialize
from hireloom.support.skew import use_all_cores

log = logging.getLogger(__name__)

_SETTINGS_FILE = "settings.json"


def require_multiple_classes(classes: Collection[str]) -> None:
    """Raise ``InputError`` if there are fewer than two classes."""
    if len(classes) < 2:
        found = ", ".join(classes) or "none"
        raise InputError(
            f"Training needs rows of at least two classes, but found: {found}"
        )


@dataclass(frozen=True)
class RoleClassifier:
    """Predicts a posting's role from the ``title`` and ``description`` of a posting view."""

    classes: Sequence[str]
    tfidf: TfidfModel
    regression: LogisticRegressionModel

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        stop_words: Collection[str],
        max_rows: int | None = None,
        sizes: Mapping[str, int] | None = None,
        max_iterations: int = MAX_ITERATIONS,
        tolerance: float = TOLERANCE,
    ) -> "RoleClassifier":
        """Fit the vocabulary, class weights and coefficients on materialized examples.

        The model has a coefficient for every vocabulary term, so it grows with the labelled rows.
        If ``max_rows`` is exceeded, about that many rows are sampled evenly across the classes.
        ``sizes`` is an optional precomputed :func:`count_rows_per_class` result for the examples.
        """
        sizes = sizes or count_rows_per_class(examples)
        if max_rows is not None and sum(sizes.values()) > max_rows:
            examples = sample_per_class(examples, sizes, max_rows / len(sizes))
            sizes = count_rows_per_class(examples)
            log.warning("Fitting on a sample of %d labelled rows", sum(sizes.values()))
        num_rows = sum(sizes.values())
        tfidf = TfidfModel.fit(examples, view_text(), stop_words, num_rows)
        class_weights = local_table(
            examples.sparkSession,
            [
                (float(i), *entry)
                for i, entry in enumerate(compute_balanced_weights(sizes).items())
            ],
            f"label double, {LABEL_COLUMN} string, weight double",
        )
        partitioned_df = repartition_for_training(
            examples, num_rows, ["posting_id", LABEL_COLUMN]
        )
        features_df = tfidf.transform(
            partitioned_df.join(F.broadcast(class_weights), LABEL_COLUMN), view_text()
        )
        weighted_df = features_df.withColumn(
            "weight", F.col("weight") * F.col("copies")
        )
        regression = fit_logistic_regression(
            weighted_df, len(sizes), tfidf.width, num_rows, max_iterations, tolerance
        )
        return cls(list(sizes), tfidf, regression)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model with its vocabulary, stop words and classes, replacing any saved model."""
        files.require_replaceable(spark, path)
        PipelineModel(
            [*self.tfidf.stages.stages, self.regression]
        ).write().overwrite().save(path)
        settings = {"classes": self.classes, "stop_words": self.tfidf.stop_words}
        files.write_text(spark, f"{path}/{_SETTINGS_FILE}", json.dumps(settings))
        files.mark_complete(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RoleClassifier":
        """Load a model written by :meth:`save`."""
        if not files.is_complete(spark, path):
            raise IncompleteOutputError(f"No complete model at {path}; train one first")
        settings = json.loads(files.read_text(spark, f"{path}/{_SETTINGS_FILE}"))
        *stages, regression = PipelineModel.load(path).stages
        tfidf = TfidfModel(settings["stop_words"], PipelineModel(stages))
        return cls(settings["classes"], tfidf, regression)

    def score(self, view: DataFrame) -> DataFrame:
        """Add class ``probabilities``, the most likely ``pred_label`` and its ``pred_confidence``.

        Rows are scored independently, without a shuffle.
        """
        scored_df = self.regression.transform(self.tfidf.transform(view, view_text()))
        top_class_position = F.array_position(
            "probabilities", F.col("pred_confidence")
        ).cast("int")
        return (
            scored_df.select(
                *view.columns, vector_to_array("probability").alias("probabilities")
            )
            .withColumn("pred_confidence", F.array_max("probabilities"))
            .withColumn(
                "pred_label",
                F.element_at(F.lit(list(self.classes)), top_class_position),
            )
        )

    def predict(
        self, view: DataFrame, keep_cols: Sequence[str] = ("posting_id",)
    ) -> DataFrame:
        """Return ``keep_cols`` with ``pred_role_family`` and ``pred_confidence``."""
        predicted_role = F.col("pred_label").alias("pred_role_family")
        return self.score(view).select(*keep_cols, predicted_role, "pred_confidence")

    def top_terms(self, spark: SparkSession, limit: int = 20) -> DataFrame:
        """Return the terms with the largest coefficients per class, ranked in ``place``."""
        terms = self.tfidf.vocabulary
        rows = []
        for label, coefficients in zip(
            self.classes, class_coefficients(self.regression), strict=True
        ):
            ranked_terms = heapq.nsmallest(
                limit, zip((-coefficients).tolist(), terms, strict=True)
            )
            rows += [
                (label, rank, term, -neg_coef)
                for rank, (neg_coef, term) in enumerate(ranked_terms, 1)
            ]
        return local_table(
            spark,
            rows,
            f"{LABEL_COLUMN} string, place int, term string, coefficient double",
        )


def cross_validate(
    examples: DataFrame,
    stop_words: Collection[str],
    num_folds: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Score each ``fold`` of materialized examples with a model fitted on the other folds only.

    ``label_probability`` is the out-of-fold probability of the example's label; a low value flags
    the label for review. Each fold's scores are materialized before the next fit begins, so the
    driver handles one model at a time.
    """
    require_multiple_classes(count_rows_per_class(examples))
    folds_df = use_all_cores(
        materialize(assign_folds(examples, num_folds, seed)), "posting_id"
    )

    def score_fold(fold: int) -> DataFrame:
        model = RoleClassifier.fit(folds_df.filter(F.col("fold") != fold), stop_words)
        label_idx = (
            F.array_position(F.lit(list(model.classes)), F.col(LABEL_COLUMN)).cast(
                "int"
            )
            - 1
        )
        scored_df = model.score(folds_df.filter(F.col("fold") == fold))
        probability = F.zeroifnull(F.get("probabilities", label_idx))
        return materialize(scored_df.withColumn("label_probability", probability))

    return reduce(DataFrame.unionByName, map(score_fold, range(1, num_folds + 1)))
