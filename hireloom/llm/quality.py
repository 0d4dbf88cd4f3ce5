"""A document quality classifier trained with positive-unlabelled (PU) learning.

Trusted documents are the positives. Unlabelled text is a mixture with a fraction ``prior`` of
positives, so the loss on negatives can be estimated as the unlabelled loss minus ``prior`` times
the trusted loss. The model minimises the resulting risk with that estimate clamped at zero (Kiryo
et al., 2017). The prior comes from best bin estimation (Garg et al., 2021) on an initial
trusted-versus-unlabelled classifier. Every pass scans all documents; tasks return only sums.
"""

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.llm.batches import TokenizedBatch, map_column, rolling_hashes
from hireloom.llm.tables import join_by_id, pack_rows, unpack_rows
from hireloom.support.scratch import materialize, temporary_scratch
from hireloom.support.skew import use_all_cores

# Character classes whose relative frequency in a text is used as a feature.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "quotes": "'\"()-",
    "markup": "|/\\<>[]{}=_~^`",
    "symbols": "#$%&*+@",
    "spaces": " \t",
    "line_ends": "\n",
}
WORD_FEATURES = (
    "letterless_words",
    "shouted_words",
    "long_words",
    "doubled_words",
    "echoed_phrases",
)
FEATURES = (*CHARACTER_CLASSES, *WORD_FEATURES)

# Smooth ratios as if each text were padded with plain words, so short texts aren't outliers.
_SPARE_BYTES, _SPARE_WORDS = 100, 15
_LONG_WORD_BYTES = 30
# Added to each feature's standard deviation so that scaling doesn't amplify near-constant features.
_MIN_SCALE = 0.05
_SCORE_BINS = 2_000
_TOLERANCE = 1e-4

# A function's value, gradient and flattened Hessian at one point, concatenated into one vector.
Expansion = np.ndarray


def _features(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text. They are language-agnostic surface statistics."""
    words = TokenizedBatch(texts)
    class_membership = np.array(
        [
            [chr(byte) in chars for chars in CHARACTER_CLASSES.values()]
            for byte in range(256)
        ],
        float,
    )
    byte_counts = [
        np.bincount(words.data[a:b], minlength=256) for a, b in pairwise(words.offsets)
    ]
    class_counts = np.reshape(byte_counts, (-1, 256)) @ class_membership
    class_counts[:, FEATURES.index("spaces")] += _SPARE_WORDS

    uppercase_bit, other_letter_bit = 1, 2
    case_lookup = np.zeros(256, np.uint8)
    case_lookup[list(string.ascii_uppercase.encode())] = uppercase_bit
    case_lookup[[*string.ascii_lowercase.encode(), *range(128, 256)]] = other_letter_bit
    case_flags = np.bitwise_or.reduceat(case_lookup.take(words.data), words.starts)
    hashes = words.hashes()
    text_idx = words.owners()
    bigram_starts = words.run_starts(2)
    word_selectors = (
        case_flags == 0,
        case_flags == uppercase_bit,
        words.ends - words.starts > _LONG_WORD_BYTES,
        bigram_starts[hashes[bigram_starts] == hashes[bigram_starts + 1]],
    )
    counts = [
        np.bincount(text_idx[selector], minlength=len(texts))
        for selector in word_selectors
    ]
    trigrams = rolling_hashes(hashes, 3)
    sorted_trigrams = (
        np.sort(trigrams[a : max(a, b - 2)]) for a, b in pairwise(words.bounds)
    )
    counts.append(
        [np.count_nonzero(values[1:] == values[:-1]) for values in sorted_trigrams]
    )
    return np.column_stack(
        [
            class_counts / (np.diff(words.offsets)[:, None] + _SPARE_BYTES),
            np.transpose(counts) / (words.counts[:, None] + _SPARE_WORDS),
        ]
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over ``FEATURES``; ``prior`` is the estimated fraction of good documents."""

    weights: tuple[float, ...]
    intercept: float
    prior: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if the score is at least 0.5.

        Only ``text`` is read, without truncation. Null text is scored as empty text, duplicate rows
        get the same score, and empty input gives an empty result.
        """

        def score_batch(texts: pa.Array) -> np.ndarray:
            return _sigmoid(
                (_features(texts) * self.weights).sum(axis=1) + self.intercept
            )

        scored = pack_rows(
            docs, map_column(F.col("text"), score_batch, "double").alias("score")
        )
        score = F.col("score")
        return unpack_rows(scored, score=score, predicted=(score >= 0.5).cast("int"))


class _TrainingSet:
    """The materialized features of all documents, standardized on the fly."""

    def __init__(self, docs: DataFrame, trusted: DataFrame):
        features = map_column(
            F.col("text"), lambda texts: list(_features(texts)), "array<double>"
        )
        trusted_ids = trusted.select("doc_id", F.lit(True).alias("mark")).distinct()
        featurized = use_all_cores(docs, "doc_id").select("doc_id", features.alias("x"))
        labelled = join_by_id(featurized, trusted_ids, "left")
        self.table = materialize(
            labelled.select(F.col("mark").isNotNull().alias("trusted"), "x")
        )
        columns = [F.col("x")[index] for index in range(len(FEATURES))]
        self.count, self.trusted_count, self.centre, self.spread = self.table.agg(
            F.count("*"),
            F.count_if("trusted"),
            F.array(*map(F.avg, columns)),
            F.array(*(F.stddev_pop(column) + _MIN_SCALE for column in columns)),
        ).first()

    def model(self, weights: np.ndarray, prior: float) -> QualityModel:
        """Convert weights on standardized features to the equivalent model on raw features."""
        raw_weights = weights[:-1] / self.spread
        return QualityModel(
            tuple(raw_weights.tolist()),
            float(weights[-1] - raw_weights @ self.centre),
            prior,
        )

    def losses(self, weights: np.ndarray) -> list[Expansion]:
        """Return mean logistic losses: trusted as positive, trusted as negative, all as negative."""
        mean, scale = self.centre, self.spread

        def sum_loss(x: np.ndarray) -> Expansion:
            margins = x @ weights
            probs = _sigmoid(margins)
            hessian = (x.T * (probs * (1 - probs))) @ x
            return np.r_[np.logaddexp(0, margins).sum(), probs @ x, hessian.ravel()]

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(3 * (1 + len(weights) + len(weights) ** 2))
            for batch in batches:
                raw_features = (
                    batch["x"].flatten().to_numpy().reshape(len(batch), len(mean))
                )
                x = np.column_stack(
                    [(raw_features - mean) / scale, np.ones(len(batch))]
                )
                x_trusted = x[batch["trusted"].to_numpy(zero_copy_only=False)]
                total += np.r_[sum_loss(-x_trusted), sum_loss(x_trusted), sum_loss(x)]
            yield pa.record_batch({"index": np.arange(len(total)), "part": total})

        partial_sums = self.table.mapInArrow(
            aggregate_partition, "index long, part double"
        )
        totals = [
            total
            for _, total in sorted(partial_sums.groupBy("index").sum("part").collect())
        ]
        row_counts = [[self.trusted_count], [self.trusted_count], [self.count]]
        return list(np.reshape(totals, (3, -1)) / row_counts)

    def estimate_prior(self, weights: np.ndarray) -> float:
        """Estimate the fraction of positives from the initial model's top-scoring bins.

        Nearly all documents above a high score threshold are positive, so the prior is the fraction
        of all documents above it divided by the fraction of trusted ones above it. The threshold is
        chosen to minimise the upper confidence bound.
        """
        model = self.model(weights, math.nan)
        margin = sum(
            (F.col("x")[i] * w for i, w in enumerate(model.weights)), model.intercept
        )
        bins = self.table.groupBy(F.floor(-F.tanh(margin / 2) * (_SCORE_BINS / 2))).agg(
            F.count_if("trusted") / self.trusted_count, F.count("*") / self.count
        )
        _, trusted_tail, overall_tail = np.cumsum(sorted(bins.collect()), axis=0).T
        trusted_tail, overall_tail = (
            trusted_tail[trusted_tail > 0],
            overall_tail[trusted_tail > 0],
        )
        error_bound = sum(
            math.sqrt(math.log(40) / (2 * n)) for n in (self.trusted_count, self.count)
        )
        best_bin = np.argmin((overall_tail + error_bound) / trusted_tail)
        return min(1.0, float(overall_tail[best_bin] / trusted_tail[best_bin]))


def _minimise_max_risk(
    risk_fn: Callable[[np.ndarray], tuple[Expansion, Expansion]], l2_penalty: float
) -> np.ndarray:
    """Return the weights that minimise the maximum of two convex risks plus an L2 penalty.

    Each iteration takes a Newton step, with backtracking line search, on the convex combination of
    the risks whose quadratic model has the highest minimum. This converges in about ten passes,
    whereas gradient descent takes hundreds.
    """
    n_params = len(FEATURES) + 1
    ridge = l2_penalty * np.append(np.ones(n_params - 1), 0.01)

    def penalised_risks(weights: np.ndarray) -> np.ndarray:
        l2_term = np.r_[ridge @ weights**2 / 2, ridge * weights, np.diag(ridge).ravel()]
        return np.array(risk_fn(weights)) + l2_term

    mixtures = np.linspace([0, 1], [1, 0], 2_001)
    weights = np.zeros(n_params)
    current = penalised_risks(weights)
    while True:
        values, gradients, hessians = np.split(
            mixtures @ current, [1, 1 + n_params], axis=1
        )
        steps = -np.linalg.solve(
            hessians.reshape(-1, n_params, n_params), gradients[..., None]
        )[..., 0]
        minima = values[:, 0] + (gradients * steps).sum(axis=1) / 2
        risk = current[:, 0].max()
        step = steps[minima.argmax()]
        expected_decrease = risk - minima.max()
        while expected_decrease > _TOLERANCE:
            trial = penalised_risks(weights + step)
            if trial[:, 0].max() < risk - expected_decrease / 100:
                break
            step = step / 2
            expected_decrease = expected_decrease / 2
        else:
            return weights
        weights, current = weights + step, trial


def fit_quality_model(
    docs: DataFrame, trusted: DataFrame, prior: float | None = None
) -> QualityModel:
    """Train on the ``text`` of all ``docs``; those with a ``doc_id`` in ``trusted`` are positives.

    The trusted rows should be a random sample of the good documents; a null id is never trusted.
    Every row is used, including duplicates. ``prior`` is estimated unless given. If there are no
    trusted rows, as with empty input, the model scores every text 0.5.
    """
    if prior is not None and not 0 < prior <= 1:
        raise ValueError("prior must be within (0, 1]")
    with temporary_scratch(docs.sparkSession):
        training_set = _TrainingSet(docs, trusted)
        if not training_set.trusted_count:
            return QualityModel((0.0,) * len(FEATURES), 0.0, 1.0)
        l2_penalty = 1e-4 + 2 / training_set.trusted_count

        def trusted_vs_unlabelled_risk(
            weights: np.ndarray,
        ) -> tuple[Expansion, Expansion]:
            trusted_pos_loss, _, unlabelled_neg_loss = training_set.losses(weights)
            return (trusted_pos_loss + unlabelled_neg_loss,) * 2

        if prior is None:
            prior = training_set.estimate_prior(
                _minimise_max_risk(trusted_vs_unlabelled_risk, max(l2_penalty, 0.01))
            )

        def non_negative_risk(weights: np.ndarray) -> tuple[Expansion, Expansion]:
            trusted_pos_loss, trusted_neg_loss, unlabelled_neg_loss = (
                training_set.losses(weights)
            )
            positive_risk = prior * trusted_pos_loss
            return (
                positive_risk,
                positive_risk + unlabelled_neg_loss - prior * trusted_neg_loss,
            )

        return training_set.model(
            _minimise_max_risk(non_negative_risk, l2_penalty), prior
        )
