"""Logistic regression classifier trained on soft labels."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from peakpay.llm.batches import to_list_array, segment_sums
from peakpay.llm.toxicity.label_model import sigmoid
from peakpay.llm.toxicity.terms import TermBatch

FEATURES_TYPE = (
    "struct<terms: array<long>, uses: array<double>, hits: double, length: double>"
)

#: L2 penalties for the term weights and the shared weights. The latter is small and only keeps them finite.
_TERM_PENALTY, _SHARED_PENALTY = 1.0, 0.01
_ITERATIONS = 60
_SOLVER_ITERATIONS = 30
_TOLERANCE = 1e-6


def features(texts: pa.Array, vocabulary: Sequence[str]) -> pa.StructArray:
    """Return each text's vocabulary ``terms`` and log-scaled term counts (``uses``), total ``hits`` and ``length``."""
    terms = TermBatch(texts)
    rows, term_ids, counts, hits = terms.count(vocabulary)
    terms_per_text = np.bincount(rows, minlength=len(texts))
    columns = {
        "terms": to_list_array(term_ids, terms_per_text),
        "uses": to_list_array(np.log1p(counts), terms_per_text),
        "hits": np.log1p(hits),
        # Length normalizes the hit count, but carries no signal for texts with no hits.
        "length": np.log1p(terms.word_counts) * (hits > 0),
    }
    return pa.record_batch(columns).to_struct_array()


@dataclass(frozen=True)
class LinearClassifier:
    vocabulary: Sequence[str]
    #: Coefficients in order: intercept, hits, length, then one per term.
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        vocabulary: Sequence[str],
        examples: pa.StructArray,
        targets: np.ndarray,
        weights: np.ndarray,
    ) -> Self:
        """Minimize the weighted cross-entropy against the soft labels ``targets`` using damped Newton steps."""
        design = _DesignMatrix(examples, len(vocabulary))
        penalties = np.concatenate(
            [
                np.full(_DesignMatrix.SHARED, _SHARED_PENALTY),
                np.full(len(vocabulary), _TERM_PENALTY),
            ]
        )

        def compute_loss(candidate: np.ndarray) -> float:
            logits = design.times(candidate)
            return (
                weights @ (np.logaddexp(0, logits) - targets * logits)
                + penalties @ candidate**2 / 2
            )

        coefficients = np.zeros(len(penalties))
        for _ in range(_ITERATIONS):
            scores = sigmoid(design.times(coefficients))
            current_loss = compute_loss(coefficients)
            gradient = (
                design.transposed_times(weights * (scores - targets))
                + penalties * coefficients
            )
            step = design.solve(weights * scores * (1 - scores), penalties, gradient)
            if gradient @ step <= _TOLERANCE * (1 + current_loss):
                break
            while compute_loss(coefficients - step) > current_loss:
                step /= 2
            coefficients -= step
        return cls(vocabulary, coefficients)

    def score(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                _DesignMatrix(
                    features(texts, self.vocabulary), len(self.vocabulary)
                ).times(self.weights)
            )
        )


class _DesignMatrix:
    """Design matrix built from :func:`features`, with three dense columns and one sparse column per term."""

    SHARED = 3

    def __init__(self, examples: pa.StructArray, n_terms: int):
        terms, term_freqs, hits, length = examples.flatten()
        self._dense = np.column_stack(
            [np.ones(len(examples)), hits.to_numpy(), length.to_numpy()]
        )
        self._terms = terms.flatten().to_numpy()
        self._uses = term_freqs.flatten().to_numpy()
        self._per_text = terms.value_lengths().to_numpy()
        self._n_terms = n_terms

    def times(self, weights: np.ndarray) -> np.ndarray:
        shared_weights, term_weights = np.split(weights, [self.SHARED])
        return self._dense @ shared_weights + segment_sums(
            term_weights[self._terms] * self._uses, self._per_text
        )

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        term_sums = np.bincount(
            self._terms, np.repeat(values, self._per_text) * self._uses, self._n_terms
        )
        return np.concatenate([values @ self._dense, term_sums])

    def solve(
        self, curvatures: np.ndarray, penalties: np.ndarray, residual: np.ndarray
    ) -> np.ndarray:
        """Approximate the inverse Hessian-vector product using the conjugate gradient method."""
        solution = np.zeros(len(residual))
        direction = residual
        error = residual @ residual
        for _ in range(_SOLVER_ITERATIONS):
            if error <= _TOLERANCE**2:
                break
            hessian_product = (
                self.transposed_times(curvatures * self.times(direction))
                + penalties * direction
            )
            step_size = error / (direction @ hessian_product)
            solution = solution + step_size * direction
            residual = residual - step_size * hessian_product
            prev_error, error = error, residual @ residual
            direction = residual + error / prev_error * direction
        return solution
