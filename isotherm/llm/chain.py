"""A linear-chain conditional random field (CRF) with two tags: inside and outside a span.

The score of a tag sequence is the sum of the unary potentials of its inside tokens, plus a
*coupling* weight for each inside-to-inside transition. With two tags, any transition matrix can be
reduced to this form. Texts are concatenated into one chain, with no coupling across boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_MAX_POTENTIAL = 30.0
_STEPS = 160
_LEARNING_RATE = 0.7

# The precision of the Gaussian prior (L2 regularization) on the feature weights and the coupling.
_PRIOR = 0.02


class Tokens(NamedTuple):
    """Concatenated texts: a row of feature IDs per token, and a mask of each text's first token.

    Feature ID -1 denotes an out-of-vocabulary feature.
    """

    features: np.ndarray
    is_first: np.ndarray


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: feature weights (plus a final zero for unknown ones), bias and coupling."""

    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(
        cls, batches: Sequence[tuple[Tokens, np.ndarray]], feature_count: int
    ) -> "ChainModel":
        """Fit on ``(tokens, tags)`` batches by maximizing conditional likelihood with AdaGrad."""
        inside_count = sum(tags.sum() for _, tags in batches)
        outside_count = sum(len(tags) for _, tags in batches) - inside_count
        parameters = np.zeros(feature_count + 3)
        parameters[-2] = (
            np.log(inside_count / (outside_count + 1))
            if inside_count
            else -_MAX_POTENTIAL
        )
        squared_gradient_sum = np.ones_like(parameters)
        for step in range(max(_STEPS, len(batches)) if inside_count else 0):
            model = cls(parameters[:-2], *parameters[-2:])
            gradient = model.gradient(*batches[step % len(batches)])
            gradient -= _PRIOR / len(batches) * parameters
            squared_gradient_sum += gradient**2
            parameters += _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
        return cls(parameters[:-2], *parameters[-2:])

    def marginals(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return per-token marginals: P(inside) and P(inside and previous token inside)."""
        potentials = self.weights[tokens.features].sum(axis=1) + self.bias
        odds = np.exp(potentials.clip(-_MAX_POTENTIAL, _MAX_POTENTIAL))
        transitions = np.where(tokens.is_first, 1.0, np.exp(self.coupling))
        ones = np.ones_like(odds)
        forward = _forward_messages(odds * transitions, odds, ones)
        backward = _forward_messages(
            (odds * np.roll(transitions, -1))[::-1], odds[::-1], ones
        )[::-1]
        inside_probs = 1 / (1 + odds / (forward * backward))
        prev_odds = np.where(tokens.is_first, 0.0, np.roll(forward, 1) * transitions)
        return inside_probs, inside_probs * prev_odds / (1 + prev_odds)

    def gradient(self, tokens: Tokens, tags: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient with respect to the weights, bias and coupling."""
        inside_probs, pair_probs = self.marginals(tokens)
        residuals = tags - inside_probs
        token_idx, column_idx = np.nonzero(tokens.features >= 0)
        weight_gradient = np.bincount(
            tokens.features[token_idx, column_idx],
            residuals[token_idx],
            len(self.weights),
        )
        observed_pairs = np.count_nonzero(tags & np.roll(tags, 1) & ~tokens.is_first)
        return np.append(
            weight_gradient, [residuals.sum(), observed_pairs - pair_probs.sum()]
        )


def _forward_messages(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return all values of the recurrence ``x = (a * x + b) / (c * x + 1)``, starting from zero.

    This is the forward pass expressed in odds. Two consecutive steps compose into one of the same
    form, so a parallel prefix scan solves it exactly in O(log n) array operations.
    """
    if len(b) <= 1:
        return b
    even = slice(0, len(b) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    messages = b.copy()
    messages[odd] = _forward_messages(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    previous = messages[1:-1:2]
    messages[2::2] = (a[2::2] * previous + b[2::2]) / (c[2::2] * previous + 1)
    return messages
