"""A multiple-instance classifier: a document is toxic if any of its sentences is.

A sentence is toxic with probability ``sigmoid(bias + sum of its feature weights)``. A document is clean only if no
sentence is toxic and no unobserved cause (the *leak*) applies. In terms of hazards, ``-log(1 - probability)``, this
noisy-or is a plain sum. Each sentence contributes only its hazard in excess of a featureless baseline, and weights
are sparse and non-negative. Benign text therefore neither accumulates into a false positive in a long document nor
masks toxic content.
"""

from typing import NamedTuple

import numpy as np

_TRAINING_STEPS = 400
_PRUNING_INTERVAL = 20
_LEARNING_RATE = 0.15
_INITIAL_WEIGHT = 6.0
# With a higher bias, weak features would accumulate over a long document.
_MAX_BIAS = -7.0
_INITIAL_LEAK = -4.0


class Bags(NamedTuple):
    """Sparse training data: document labels, the sentences that have features, and those features (``cues``)."""

    labels: np.ndarray
    document_of_sentence: np.ndarray
    sentence_of_cue: np.ndarray
    cues: np.ndarray

    def only(self, feature_mask: np.ndarray) -> "Bags":
        """Filter to the features selected by ``feature_mask``, dropping sentences that have none left."""
        selected = feature_mask[self.cues]
        sentences, sentence_indices = np.unique(
            self.sentence_of_cue[selected], return_inverse=True
        )
        return Bags(
            self.labels,
            self.document_of_sentence[sentences],
            sentence_indices,
            self.cues[selected],
        )


def hazard(logits: np.ndarray | float) -> np.ndarray:
    """Compute ``-log(1 - sigmoid(logits))``, i.e. softplus."""
    return np.logaddexp(0, logits)


def sentence_hazards(weight_sums: np.ndarray, bias: float) -> np.ndarray:
    """Compute each sentence's hazard above the baseline from the sum of its feature weights."""
    return hazard(bias + weight_sums) - hazard(bias)


def hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    """Convert summed hazards to the probability that at least one of their causes applies."""
    return -np.expm1(-hazards)


def fit(
    bags: Bags, associations: np.ndarray, penalty: float
) -> tuple[np.ndarray, float, float]:
    """Fit the feature weights, bias and leak logit by regularised maximum likelihood, using Adam.

    Each feature adds ``penalty * log(1 + weight)`` to the loss, which favours a few strong features over many weak
    ones. The gradient nearly vanishes at a weight of 0, so weights are initialised from ``associations`` (each
    feature's association with toxic documents, from 0 to 1), and features whose weight falls to 0 are pruned.
    """
    params = np.append(_INITIAL_WEIGHT * associations, [_MAX_BIAS, _INITIAL_LEAK])
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        grad = _gradient(bags, params[:-2], *params[-2:])
        grad[:-2] += penalty / (1 + params[:-2])
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / _TRAINING_STEPS))
        params -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        params[:-2] = np.maximum(params[:-2], 0)
        params[-2] = min(params[-2], _MAX_BIAS)
        if step % _PRUNING_INTERVAL == 0:
            bags = bags.only(params[:-2] > 0)
    return params[:-2], float(params[-2]), float(params[-1])


def _gradient(bags: Bags, weights: np.ndarray, bias: float, leak: float) -> np.ndarray:
    """Compute the gradient of the negative log-likelihood with respect to the weights, bias and leak."""
    sums = np.bincount(
        bags.sentence_of_cue, weights[bags.cues], len(bags.document_of_sentence)
    )
    doc_hazards = np.bincount(
        bags.document_of_sentence, sentence_hazards(sums, bias), len(bags.labels)
    ) + hazard(leak)
    grad_doc = 1 - bags.labels / hazard_to_probability(doc_hazards)
    grad_sentence = grad_doc[bags.document_of_sentence]
    grad_sums = grad_sentence * hazard_to_probability(hazard(bias + sums))
    grad_bias = grad_sums.sum() - grad_sentence.sum() * hazard_to_probability(
        hazard(bias)
    )
    grad_leak = grad_doc.sum() * hazard_to_probability(hazard(leak))
    return np.append(
        np.bincount(bags.cues, grad_sums[bags.sentence_of_cue], len(weights)),
        [grad_bias, grad_leak],
    )
