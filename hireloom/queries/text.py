"""Text mining queries over postings, complementing taxonomy-based skill matching."""

from pyspark.sql import DataFrame, SparkSession

from hireloom.ml import clustering, topics
from hireloom.operators import sketches, synonyms, terms
from hireloom.operators.labeling import view_text
from hireloom.queries.inputs import Inputs
from hireloom.support.scratch import materialize


def posting_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's input text for each posting: its title and full description."""
    return (
        Inputs(spark, data_dir).view().select("posting_id", view_text().alias("text"))
    )


def text_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigrams and bigrams in each posting."""
    inputs = Inputs(spark, data_dir)
    return terms.compute_term_frequencies(inputs.staged(), inputs.stop_words())


def term_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms within the document frequency thresholds, with their IDF weights."""
    inputs = Inputs(spark, data_dir)
    return terms.term_vocabulary(inputs.staged(), inputs.stop_words())


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for the vocabulary terms in each posting."""
    inputs = Inputs(spark, data_dir)
    return terms.compute_tfidf_features(inputs.staged(), inputs.stop_words())


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent terms per role, with approximate counts."""
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_frequent_terms(inputs.staged(), inputs.stop_words())


def skill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown terms listed next to known skills, which are likely taxonomy gaps."""
    inputs = Inputs(spark, data_dir)
    return terms.find_skill_candidates(inputs.tagged(), inputs.stop_words())


def suggest_skill_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest likely synonyms for each skill from other skills and unknown terms."""
    inputs = Inputs(spark, data_dir)
    return synonyms.suggest_skill_synonyms(inputs.tagged(), inputs.stop_words())


def cluster_unmatched_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postings that match no title rule to find candidates for new role families."""
    inputs = Inputs(spark, data_dir)
    columns = ("job_id", "role_family", "title", "description_full")
    postings = materialize(inputs.staged().select(*columns))
    return clustering.cluster_unmatched_postings(postings, inputs.stop_words())


def description_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from the full descriptions, along with each posting's topic distribution."""
    inputs = Inputs(spark, data_dir)
    return topics.description_topics(inputs.staged(), inputs.stop_words())
