"""Topic modeling of full descriptions with probabilistic latent semantic analysis (PLSA).

Each expectation-maximization (EM) iteration distributes every word occurrence across the topics
and sums the expected counts per word and per posting (Hofmann, 1999). Both aggregates remain
DataFrames. The word counts stay in their blocks, so an iteration shuffles only the aggregates.
"""

from collections.abc import Collection, Mapping
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.text import words
from hireloom.ml.clustering import init_cluster_assignments
from hireloom.operators.labeling import SEED
from hireloom.operators.ranking import top_rows
from hireloom.operators.terms import build_tfidf_vectors
from hireloom.support.blocks import Block, sum_by_term
from hireloom.support.scratch import stores_only_result
from hireloom.support.sparse import send_with_tasks

send_with_tasks(__name__)

# Maximum document frequency: words in a larger fraction of descriptions count as boilerplate.
BOILERPLATE_SHARE = 0.3

# Pseudo-count added for every word and topic so that no probability is ever zero.
_SMOOTHING = 0.01

_E_STEP_SCHEMA = "mix array<array<double>>, sums array<array<double>>"


def _start(
    block: Block, starters: Mapping[str, int], topics: int
) -> dict[str, np.ndarray]:
    """Initialize a uniform ``mix`` per posting and word ``sums`` from each topic's seed postings."""
    assignments = np.array(
        [starters.get(job_id, -1) for job_id in block.ids.to_pylist()]
    )
    membership = assignments == np.arange(topics)[:, None]
    return {
        "mix": np.ones(membership.shape),
        "sums": block.counts.column_sums(membership),
    }


def _expectation_step(block: Block, totals: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the expected topic counts per posting (``mix``) and per word (``sums``)."""
    counts, mixes = block.counts, block["mix"]
    probs = (block["sums"] + _SMOOTHING) / totals[:, None]
    normalizer = sum(
        mix.repeat(counts.sizes) * topic_probs.take(counts.columns)
        for mix, topic_probs in zip(mixes, probs, strict=True)
    )
    scaled = replace(counts, values=counts.values / normalizer)
    return {
        "mix": mixes * scaled.row_sums(probs),
        "sums": probs * scaled.column_sums(mixes),
    }


def _top_words_by_topic(word_sums: DataFrame, num_top_words: int) -> DataFrame:
    """Return each topic's most frequent words as ``topic_words``, ignoring counts below 1."""
    counts = word_sums.select(
        "term", F.posexplode("sums").alias("topic", "uses")
    ).filter("uses >= 1")
    top_words = top_rows(
        counts, [F.round("uses", 6).desc(), "term"], num_top_words, ["topic"]
    )
    ranked_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    return top_words.groupBy("topic").agg(
        F.array_join(ranked_terms, ", ").alias("topic_words")
    )


@stores_only_result
def description_topics(
    postings: DataFrame,
    stop_words: Collection[str],
    topics: int = 8,
    num_top_words: int = 8,
    num_iterations: int = 8,
    seed: int = SEED,
) -> DataFrame:
    """Return each posting's ``share`` of every ``topic``, along with its top ``topic_words``.

    Every iteration uses all postings. The vocabulary is all non-boilerplate words that occur in at
    least two descriptions. A posting's shares sum to 1; a posting with no vocabulary words gets a
    single row of nulls.
    """
    documents = postings.select(
        "job_id", words("description_full", stop_words).alias("terms")
    )
    topic_ids = range(topics)
    smoothed = [F.col("sums")[n] + _SMOOTHING for n in topic_ids]
    with build_tfidf_vectors(
        documents, max_share=BOILERPLATE_SHARE
    ).cached() as vectors:
        seeds = init_cluster_assignments(vectors.entries(), topics, seed)
        state = vectors.run_pass(
            partial(_start, starters=seeds, topics=topics), _E_STEP_SCHEMA
        )
        for _ in range(max(num_iterations, 1)):
            word_sums = sum_by_term(state, topics)
            totals = np.array(word_sums.agg(*map(F.sum, smoothed)).first(), float)
            inputs = (state.select("block", "mix"), vectors.hand_out(state, word_sums))
            state = vectors.run_pass(
                partial(_expectation_step, totals=totals), _E_STEP_SCHEMA, *inputs
            )

    mixes = state.select(F.inline(F.arrays_zip("ids", "mix")).alias("job_id", "mix"))
    words_by_topic = dict(_top_words_by_topic(word_sums, num_top_words).collect())
    label = F.get(F.lit([words_by_topic.get(n, "") for n in topic_ids]), F.col("topic"))
    mix_sum = sum(F.col("mix")[n] for n in topic_ids)
    return (
        vectors.postings.join(mixes, "job_id", "left")
        .select("job_id", "mix", F.posexplode_outer("mix").alias("topic", "uses"))
        .select(
            "job_id",
            "topic",
            label.alias("topic_words"),
            (F.col("uses") / mix_sum).alias("share"),
        )
    )
