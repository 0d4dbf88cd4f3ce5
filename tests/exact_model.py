"""Reference classifier for small inputs, solved exactly with Newton's method on dense arrays."""

import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd


def count_terms(text, stop_words):
    words = [
        word for word in re.findall(r"\w\w+", text.lower()) if word not in stop_words
    ]
    return Counter(words + [" ".join(bigram) for bigram in pairwise(words)])


def _softmax(logits):
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _solve_conjugate_gradient(matvec, rhs):
    """Solve a positive semi-definite linear system with the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = rhs.copy()
    while (squared_norm := np.vdot(residual, residual)) > 1e-22:
        product = matvec(direction)
        step_size = squared_norm / np.vdot(direction, product)
        solution += step_size * direction
        residual -= step_size * product
        direction = residual + np.vdot(residual, residual) / squared_norm * direction
    return solution


class ReferenceModel:
    def __init__(self, texts, labels, stop_words):
        self._stop_words = set(stop_words)
        doc_freq = pd.Series(
            Counter(t for text in texts for t in count_terms(text, stop_words))
        )
        doc_freq = doc_freq[doc_freq.between(2, 0.95 * len(texts))].sort_index()
        self._idf = np.log((1 + len(texts)) / (1 + doc_freq)) + 1
        self.classes = sorted(set(labels))

        features = self._features(texts)
        one_hot = np.array(labels)[:, None] == np.array(self.classes)
        sample_weights = (
            one_hot @ (len(texts) / len(self.classes) / one_hot.sum(axis=0))
        )[:, None]
        # A binary model is the difference of the two weight columns, which doubles the L2 penalty.
        scale = 2 if len(self.classes) == 2 else 1
        penalty = np.append(np.full(len(self._idf), scale), 0)[:, None]
        self._weights = np.zeros((features.shape[1], len(self.classes)))
        for _ in range(12):
            probs = _softmax(features @ self._weights)
            gradient = (
                features.T @ (sample_weights * (probs - one_hot))
                + penalty * self._weights
            )

            def hessian_vector_product(direction, probs=probs):
                delta = probs * (features @ direction)
                delta -= probs * delta.sum(axis=1, keepdims=True)
                return features.T @ (sample_weights * delta) + penalty * direction

            self._weights -= _solve_conjugate_gradient(hessian_vector_product, gradient)
        assert np.abs(gradient).max() < 1e-9
        self.coefficients = pd.DataFrame(
            scale * self._weights[:-1], self._idf.index, self.classes
        )

    def _features(self, texts):
        term_to_index = {term: index for index, term in enumerate(self._idf.index)}
        matrix = np.zeros((len(texts), len(term_to_index)))
        for row, text in zip(matrix, texts, strict=True):
            for term, count in count_terms(text, self._stop_words).items():
                if term in term_to_index:
                    row[term_to_index[term]] = count
        matrix *= self._idf.to_numpy()
        matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
        return np.hstack([matrix, np.ones((len(texts), 1))])

    def probabilities(self, texts):
        return pd.DataFrame(
            _softmax(self._features(texts) @ self._weights), columns=self.classes
        )

    def assert_predicts(self, texts, labels, confidences):
        expected = self.probabilities(texts)
        label_probs = [expected.at[row, label] for row, label in enumerate(labels)]
        np.testing.assert_allclose(confidences, expected.max(axis=1), rtol=1e-4)
        np.testing.assert_allclose(confidences, label_probs, rtol=1e-4)
