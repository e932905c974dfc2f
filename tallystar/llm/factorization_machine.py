"""A second-order factorization machine for sets of terms (Rendle, 2010), with a logistic loss."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallystar.llm.arrays import lengths_to_offsets, expand_runs

_TRAINING_STEPS = 1000
_BATCH_SIZE = 256
_WEIGHT_LEARNING_RATE = 1.0
_FACTOR_LEARNING_RATE = 0.1
_INIT_STD_DEV = 0.05

# Fraction of each example's terms to drop, so a term learns a weight even if it mostly co-occurs with a stronger one.
_DROPOUT = 0.3

# L2 penalty on half the squared norm of each factor, in units of one example's loss.
_FACTOR_PENALTY = 3.0


@dataclass(frozen=True)
class TermSets:
    """A ragged array of term id sets, stored as set sizes and concatenated term ids."""

    sizes: np.ndarray
    terms: np.ndarray

    def take(self, row_indices: np.ndarray, offsets: np.ndarray) -> TermSets:
        set_indices, positions = expand_runs(self.sizes[row_indices])
        return TermSets(
            self.sizes[row_indices],
            self.terms[offsets[row_indices][set_indices] + positions],
        )

    def only(self, mask: np.ndarray) -> TermSets:
        return TermSets(
            np.diff(lengths_to_offsets(mask)[lengths_to_offsets(self.sizes)]),
            self.terms[mask],
        )

    def sum_per_set(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` within each set along the last axis, which is aligned with `terms`."""
        sums = np.zeros((*values.shape[:-1], len(self.sizes)))
        is_nonempty = self.sizes > 0
        sums[..., is_nonempty] = np.add.reduceat(
            values, lengths_to_offsets(self.sizes)[:-1][is_nonempty], axis=-1
        )
        return sums


@dataclass(frozen=True)
class FactorizationMachine:
    """Models a set's log-odds as the sum of a bias, its term weights and the pairwise inner products of its factors.

    A set of n terms has about n² pairs, so their sum is divided by √n to keep long documents in range.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, term_sets: TermSets) -> np.ndarray:
        return self._forward(term_sets)[0]

    def _forward(self, term_sets: TermSets) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's probability and, per entry, the scaled sum of the factors of the set's other terms."""
        term_factors = self.factors[:, term_sets.terms]
        context_factors = (
            np.repeat(term_sets.sum_per_set(term_factors), term_sets.sizes, axis=1)
            - term_factors
        )
        context_factors /= np.repeat(np.sqrt(term_sets.sizes), term_sets.sizes)
        log_odds = self.bias + term_sets.sum_per_set(
            self.weights[term_sets.terms]
            + (term_factors * context_factors).sum(axis=0) / 2
        )
        return np.exp(-np.logaddexp(0, -log_odds)), context_factors

    def _gradients(self, term_sets: TermSets, labels: np.ndarray) -> list[np.ndarray]:
        probabilities, context_factors = self._forward(term_sets)
        errors = (probabilities - labels) / len(labels)
        entry_errors = np.repeat(errors, term_sets.sizes)
        term_gradients = [
            np.bincount(term_sets.terms, row, len(self.weights))
            for row in [entry_errors, *(context_factors * entry_errors)]
        ]
        return [
            errors.sum(keepdims=True),
            term_gradients[0],
            np.reshape(term_gradients[1:], self.factors.shape),
        ]


def fit_factorization_machine(
    term_sets: TermSets,
    labels: np.ndarray,
    l1_penalties: np.ndarray,
    rank: int,
    seed: int,
) -> FactorizationMachine:
    """Minimise the regularised log loss with mini-batch proximal AdaGrad. With `rank` 0 the model is linear.

    `l1_penalties` holds the L1 penalty on each term's weight, in units of one example's loss.
    """
    rng = np.random.default_rng(seed)
    n_positives = labels.sum()
    n_terms = len(l1_penalties)
    model = FactorizationMachine(
        np.log([(n_positives + 0.1) / (len(labels) - n_positives + 0.9)]),
        np.zeros(n_terms),
        rng.normal(0, _INIT_STD_DEV, (rank, n_terms)),
    )
    offsets, squared_gradient_sums = lengths_to_offsets(term_sets.sizes), [
        1e-8,
        1e-8,
        1e-8,
    ]
    for _ in range(_TRAINING_STEPS if len(labels) else 0):
        batch_indices = rng.choice(
            len(labels), min(_BATCH_SIZE, len(labels)), replace=False
        )
        batch = term_sets.take(batch_indices, offsets)
        gradients = model._gradients(
            batch.only(rng.random(len(batch.terms)) >= _DROPOUT), labels[batch_indices]
        )
        squared_gradient_sums = [
            total + gradient**2
            for total, gradient in zip(squared_gradient_sums, gradients)
        ]
        step_sizes = [
            rate / np.sqrt(total)
            for rate, total in zip(
                (_WEIGHT_LEARNING_RATE, _WEIGHT_LEARNING_RATE, _FACTOR_LEARNING_RATE),
                squared_gradient_sums,
            )
        ]
        params = (model.bias, model.weights, model.factors)
        bias, weights, factors = (
            param - step_size * gradient
            for param, step_size, gradient in zip(params, step_sizes, gradients)
        )
        weights = np.sign(weights) * np.maximum(
            np.abs(weights) - step_sizes[1] * l1_penalties / len(labels), 0
        )
        model = FactorizationMachine(
            bias, weights, factors / (1 + step_sizes[2] * _FACTOR_PENALTY / len(labels))
        )
    # Rescale for inference: without dropout, sets have more terms and many more pairs, so long ones would score too high.
    keep_prob = 1 - _DROPOUT
    return FactorizationMachine(
        model.bias, model.weights * keep_prob, model.factors * keep_prob**0.75
    )
