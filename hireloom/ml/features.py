"""TF-IDF vectors for the role classifier."""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.errors import InputError
from hireloom.operators.terms import select_vocabulary, with_terms

# Every partition adds aggregation overhead to each iteration, so use one partition per core as long
# as partition sizes stay roughly within these bounds.
_MIN_PARTITION_ROWS = 5_000
_MAX_PARTITION_ROWS = 250_000


def _build_count_vectorizer(
    spark: SparkSession, terms: Sequence[str]
) -> CountVectorizerModel:
    """Build a model like ``CountVectorizerModel.from_vocabulary``, without a JVM call per term."""
    vocabulary = spark._jvm.java.util.regex.Pattern.compile("\n").split(
        "\n".join(terms)
    )
    java_model = spark._jvm.org.apache.spark.ml.feature.CountVectorizerModel(vocabulary)
    return CountVectorizerModel(java_model).setInputCol("terms").setOutputCol("counts")


def repartition_for_training(
    df: DataFrame, num_rows: int, key_cols: Sequence[str]
) -> DataFrame:
    """Repartition and sort rows for an iterative fit, independently of the input order."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    max_partitions = num_cores * math.ceil(num_rows / num_cores / _MAX_PARTITION_ROWS)
    num_partitions = max(min(num_rows // _MIN_PARTITION_ROWS, max_partitions), 1)
    return df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)


@dataclass(frozen=True)
class TfidfModel:
    """Converts text to unit vectors, weighted as in ``operators.terms.compute_tfidf_features``."""

    stop_words: Sequence[str]
    stages: PipelineModel

    @classmethod
    def fit(
        cls, df: DataFrame, text: Column, stop_words: Collection[str], num_docs: int
    ) -> "TfidfModel":
        """Fit the vocabulary and IDF on rows weighted by ``copies``, totalling ``num_docs``."""
        doc_frequencies = (
            with_terms(df, stop_words, text)
            .select("copies", F.explode(F.array_distinct("terms")).alias("term"))
            .groupBy("term")
            .agg(F.sum("copies").alias("postings"))
        )
        vocabulary = (
            select_vocabulary(doc_frequencies, num_docs).toArrow().sort_by("term")
        )
        if not len(vocabulary):
            raise InputError(
                "The vocabulary is empty: every term is too rare or too common"
            )
        idf_weights = Vectors.dense(vocabulary["idf"].to_numpy())
        stages = [
            _build_count_vectorizer(df.sparkSession, vocabulary["term"].to_pylist()),
            ElementwiseProduct(
                scalingVec=idf_weights, inputCol="counts", outputCol="scaled"
            ),
            Normalizer(inputCol="scaled", outputCol="features"),
        ]
        return cls(sorted(stop_words), PipelineModel(stages))

    @property
    def vocabulary(self) -> list[str]:
        """The vocabulary terms, ordered by feature index."""
        return self.stages.stages[0].vocabulary

    @property
    def width(self) -> int:
        """The number of features in each vector."""
        return len(self.stages.stages[1].getScalingVec())

    def transform(self, df: DataFrame, text: Column) -> DataFrame:
        """Add the text's TF-IDF vector as ``features``, ignoring out-of-vocabulary terms."""
        terms_df = with_terms(df, self.stop_words, text)
        return self.stages.transform(terms_df).drop("terms", "counts", "scaled")
