"""A binary linear-chain conditional random field (CRF), vectorized over many sequences.

Sequences are concatenated and delimited by ``offsets``. The score of a labelling is the sum of ``emissions`` at the
positions labelled 1, plus ``transitions[i, j]`` for each transition from label i to label j.
"""

import numpy as np

from tallyhall.llm.arrays import offsets_to_segment_ids, sigmoid
from tallyhall.llm.optimise import minimise

# Clip emissions to this magnitude: larger log-odds do not change any probability and would overflow in products.
MAX_EMISSION_LOG_ODDS = 100.0


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of label 1 at each position, using the forward-backward algorithm."""
    emissions = np.clip(emissions, -MAX_EMISSION_LOG_ODDS, MAX_EMISSION_LOG_ODDS)
    forward, backward = _forward_backward(emissions, transitions, offsets)
    return sigmoid(forward + backward - emissions)


def fit(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature weights and transitions that maximize the L2-regularized conditional likelihood."""
    non_start_indices = np.setdiff1d(np.arange(len(labels)), offsets)
    observed_counts = np.bincount(
        2 * labels[non_start_indices - 1] + labels[non_start_indices], minlength=4
    )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:-4]
        transitions = parameters[-4:].reshape(2, 2)
        emissions = np.clip(
            features @ weights, -MAX_EMISSION_LOG_ODDS, MAX_EMISSION_LOG_ODDS
        )
        forward, backward = _forward_backward(emissions, transitions, offsets)
        log_alpha = _to_log_probs(forward[non_start_indices - 1])
        log_beta = _to_log_probs(backward[non_start_indices])
        incoming_scores = np.zeros((2, len(labels)))
        incoming_scores[:, non_start_indices] = np.logaddexp(
            *(log_alpha[:, None] + transitions[:, :, None])
        )
        log_partition = np.logaddexp(
            incoming_scores[0], incoming_scores[1] + emissions
        ).sum()
        pairwise_scores = np.exp(
            log_alpha[:, None] + transitions[:, :, None] + log_beta
        ).reshape(4, -1)
        expected_counts = (pairwise_scores / pairwise_scores.sum(axis=0)).sum(axis=1)
        residuals = sigmoid(forward + backward - emissions) - labels
        loss = (
            log_partition - emissions @ labels - observed_counts @ transitions.ravel()
        )
        gradient = np.concatenate(
            (residuals @ features, expected_counts - observed_counts)
        )
        return (
            loss + penalty / 2 * parameters @ parameters,
            gradient + penalty * parameters,
        )

    best_parameters = minimise(
        objective, np.zeros(features.shape[1] + 4), tolerance=1e-4
    )
    return best_parameters[:-4], best_parameters[-4:].reshape(2, 2)


def _to_log_probs(log_odds: np.ndarray) -> np.ndarray:
    log_normalizer = np.logaddexp(0, log_odds)
    return np.stack((-log_normalizer, log_odds - log_normalizer))


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    backward = _forward_pass(
        emissions[::-1], transitions.T, offsets[-1] - offsets[::-1]
    )
    return _forward_pass(emissions, transitions, offsets), backward[::-1]


def _forward_pass(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the log-odds of label 1 at each position, given the sequence up to and including that position.

    The recursion is a cumulative product of 2 x 2 matrices. It is computed as a parallel prefix scan, so a sequence of
    a million lines takes twenty vectorized steps instead of a million Python iterations.
    """
    positions = np.arange(len(emissions)) - offsets[offsets_to_segment_ids(offsets)]
    products = np.where(positions > 0, np.exp(transitions).reshape(4, 1), 1.0)
    products[1::2] *= np.exp(emissions)
    stride, active = 1, np.flatnonzero(positions)
    while len(active):
        a, b, c, d = products.take(active - stride, axis=1)
        e, f, g, h = products.take(active, axis=1)
        combined = np.stack(
            (a * e + b * g, a * f + b * h, c * e + d * g, c * f + d * h)
        )
        products[:, active] = combined / combined.sum(axis=0)
        stride *= 2
        active = active[positions[active] >= stride]
    return np.log(products[1] / products[0])
