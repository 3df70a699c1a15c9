"""A binary linear-chain conditional random field (CRF), vectorized over all tokens in a batch of texts.

The score of a label sequence is the sum of the feature weights of its positive tokens, plus a transition weight
for each adjacent pair of positive tokens. With two labels, this is as expressive within a sequence as a full
transition matrix.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobmill.llm import arrays

# Size of the hashed feature space. The bias and transition weight are stored after the feature weights.
_NUM_HASHED_WEIGHTS = 1 << 20
_PREFIX_BYTES = (3, 4, 5, 6, 7, 8)
_SUFFIX_BYTES = (4,)


class Tokens(NamedTuple):
    """A batch of token sequences: sequence offsets, each token's vocabulary index, and each word's feature indices.

    The last two features are context features, which a word contributes to the next and previous token.
    """

    offsets: np.ndarray
    words: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, offsets: np.ndarray, tokens: pa.Array) -> "Tokens":
        """Extract hashed lowercase word, prefix, suffix and context features from non-empty tokens."""
        encoded = tokens.dictionary_encode()
        byte_offsets, data = arrays.unpack_string_array(
            pc.utf8_lower(encoded.dictionary.cast(pa.string()))
        )
        starts, ends = byte_offsets[:-1], byte_offsets[1:]
        word_hashes = arrays.hash_spans(data, starts, ends)
        prefixes = (
            arrays.hash_spans(data, starts, np.minimum(starts + size, ends))
            for size in _PREFIX_BYTES
        )
        suffixes = (
            arrays.hash_spans(data, np.maximum(ends - size, starts), ends)
            for size in _SUFFIX_BYTES
        )
        templates = enumerate(
            [word_hashes, *prefixes, *suffixes, word_hashes, word_hashes]
        )
        features = np.array(
            [
                arrays.mix64(hashes + salt) & (_NUM_HASHED_WEIGHTS - 1)
                for salt, hashes in templates
            ],
            np.int32,
        )
        return cls(offsets, encoded.indices.to_numpy(), features)

    def links(self) -> np.ndarray:
        """Return a mask of the tokens that have a predecessor in the same sequence, plus a trailing False."""
        has_previous = np.ones(len(self.words) + 1, bool)
        has_previous[self.offsets] = False
        return has_previous


def _linear_fractional_scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Evaluate the recurrence ``x[t] = (a[t] * x[t-1] + b[t]) / (c[t] * x[t-1] + 1)``, starting from zero.

    Two consecutive steps compose into one, so the scan recursively halves the sequence instead of looping over it.
    """
    if len(a) < 2:
        return b
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    composed = (
        a[odd] * a[even] + b[odd] * c[even],
        a[odd] * b[even] + b[odd],
        c[odd] * a[even] + c[even],
    )
    x = np.empty_like(b)
    x[0], x[odd] = b[0], _linear_fractional_scan(*(coef * scale for coef in composed))
    x[2::2] = (a[2::2] * x[1:-1:2] + b[2::2]) / (c[2::2] * x[1:-1:2] + 1)
    return x


def _forward_messages(
    odds: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's label odds given the tokens up to it, and the incoming message from the preceding tokens."""
    forward_odds = _linear_fractional_scan(odds * transitions, odds, np.ones_like(odds))
    return forward_odds, forward_odds / odds


class Posterior(NamedTuple):
    """Forward-backward output: the unary score, forward odds and marginal probability of each token."""

    scores: np.ndarray
    forward: np.ndarray
    marginals: np.ndarray


def forward_backward(weights: np.ndarray, tokens: Tokens) -> Posterior:
    """Compute the probability that each token has a positive label, given its full sequence."""
    word_weights = weights[tokens.features]
    has_previous = tokens.links()
    scores = (word_weights[:-2].sum(axis=0) + weights[-2])[tokens.words]
    scores[1:] += word_weights[-2][tokens.words[:-1]] * has_previous[1:-1]
    scores[:-1] += word_weights[-1][tokens.words[1:]] * has_previous[1:-1]
    odds = np.exp(scores.clip(-40, 40, out=scores))
    transitions = np.where(has_previous, np.exp(weights[-1]), 1.0)
    forward, _ = _forward_messages(odds, transitions[:-1])
    _, backward = _forward_messages(odds[::-1], transitions[:0:-1])
    posterior_odds = forward * backward[::-1]
    return Posterior(scores, forward, posterior_odds / (1 + posterior_odds))


def loss_and_gradient(
    weights: np.ndarray, tokens: Tokens, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood of the true labels and its gradient."""
    scores, forward, marginals = forward_backward(weights, tokens)
    same_sequence = tokens.links()[1:-1]
    n_positive_pairs = (labels[:-1] & labels[1:] & same_sequence).sum()
    loss = (
        np.log1p(forward).sum() - scores[labels].sum() - weights[-1] * n_positive_pairs
    )

    residuals = marginals - labels
    n_words = tokens.features.shape[1]
    word_grad = np.bincount(tokens.words, residuals, n_words)
    prev_word_grad = np.bincount(
        tokens.words[:-1], residuals[1:] * same_sequence, n_words
    )
    next_word_grad = np.bincount(
        tokens.words[1:], residuals[:-1] * same_sequence, n_words
    )
    feature_grads = np.concatenate(
        [*[word_grad] * (len(tokens.features) - 2), prev_word_grad, next_word_grad]
    )
    gradient = np.bincount(tokens.features.ravel(), feature_grads, len(weights))
    pair_odds = forward[:-1] * np.exp(weights[-1])
    gradient[-2:] = (
        residuals.sum(),
        (marginals[1:] * same_sequence * pair_odds / (1 + pair_odds)).sum()
        - n_positive_pairs,
    )
    return loss, gradient


def _minimize_lbfgs(
    objective: Callable,
    params: np.ndarray,
    preconditioner: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search; ``preconditioner`` estimates the inverse Hessian's diagonal."""
    loss, gradient = objective(params)
    history: list[tuple[np.ndarray, np.ndarray, float]] = []
    for _ in range(max_iterations):
        direction, alphas = -gradient, []
        for step, grad_diff, curvature in reversed(history):
            alphas.append(step @ direction / curvature)
            direction = direction - alphas[-1] * grad_diff
        direction = direction * preconditioner
        if history:
            direction *= history[-1][2] / (history[-1][1] ** 2 @ preconditioner)
        for step, grad_diff, curvature in history:
            direction += (alphas.pop() - grad_diff @ direction / curvature) * step
        step = direction / max(np.abs(direction).max(), 1)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        grad_diff = trial[1] - gradient
        if loss - trial[0] <= 1e-4 * loss or step @ grad_diff <= 0:
            break
        history = [*history[-4:], (step, grad_diff, step @ grad_diff)]
        params, (loss, gradient) = params + step, trial
    return params


def fit(
    tokens: Tokens,
    labels: np.ndarray,
    l2_penalty: float = 0.3,
    max_iterations: int = 40,
) -> np.ndarray:
    """Fit the weights by maximum likelihood, with L2 regularization on all weights except the bias."""
    weights = np.zeros(_NUM_HASHED_WEIGHTS + 2)
    if not labels.any():
        weights[-2] = -np.inf
        return weights
    active_features, compact_indices = np.unique(tokens.features, return_inverse=True)
    tokens = tokens._replace(features=compact_indices.reshape(tokens.features.shape))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = loss_and_gradient(params, tokens, labels)
        penalized = np.concatenate([params[:-2], [0, params[-1]]])
        return (
            loss + l2_penalty / 2 * (penalized @ penalized),
            gradient + l2_penalty * penalized,
        )

    initial = np.zeros(len(active_features) + 2)
    initial[-2] = np.log(labels.sum() / (1 + (~labels).sum()))
    # With all-negative labels, the gradient is each feature's expected count, which approximates its curvature.
    expected = loss_and_gradient(initial, tokens, np.zeros_like(labels))[1]
    observed = expected - objective(initial)[1]
    weights[[*active_features, -2, -1]] = _minimize_lbfgs(
        objective,
        initial,
        1 / (l2_penalty + (expected + observed) / 20),
        max_iterations,
    )
    return weights
