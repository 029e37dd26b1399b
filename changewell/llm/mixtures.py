"""Estimate mixture proportions for a batch of documents using expectation-maximisation.

Likelihood matrices have one row per component and one column per observation. The observations of all documents are
concatenated, and ``counts`` gives the number per document, which must be at least one.
"""

import numpy as np

from changewell.llm.arrays import lengths_to_offsets

# A document's fit has converged when no proportion changes by more than this in one iteration.
_TOLERANCE = 1e-3


def select_mixtures(
    log_likelihoods: np.ndarray, counts: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's proportions over the subset of components with the best penalised likelihood.

    The candidates are the best single component and the top two, three and so on from the fit over all components.
    Each component after the first incurs the document's penalty. The second return value is the probability of the
    dominant component relative to the components that were not selected.
    """
    n_components = len(log_likelihoods)
    likelihoods = np.exp(log_likelihoods)
    component_scores = np.add.reduceat(
        log_likelihoods, lengths_to_offsets(counts)[:-1], axis=1, dtype=float
    ).T
    best_proportions = np.eye(n_components)[component_scores.argmax(axis=1)]
    best_scores = component_scores.max(axis=1)

    full_proportions, upper_bound = fit_mixtures(
        likelihoods, counts, np.ones(component_scores.shape, bool)
    )
    ranks = np.argsort(np.argsort(-full_proportions, axis=1, kind="stable"), axis=1)
    for subset_size in range(2, n_components + 1):
        total_penalty = (subset_size - 1) * penalties
        # The fit over all components bounds the likelihood of any subset, so most documents need no further fit.
        can_improve = upper_bound - total_penalty > best_scores
        if not can_improve.any():
            break
        candidate_likelihoods = likelihoods.compress(
            np.repeat(can_improve, counts), axis=1
        )
        proportions, scores = fit_mixtures(
            candidate_likelihoods, counts[can_improve], ranks[can_improve] < subset_size
        )
        scores -= total_penalty[can_improve]
        is_better = scores > best_scores[can_improve]
        improved_idx = np.flatnonzero(can_improve)[is_better]
        best_proportions[improved_idx], best_scores[improved_idx] = (
            proportions[is_better],
            scores[is_better],
        )

    is_dominant = np.eye(n_components, dtype=bool)[best_proportions.argmax(axis=1)]
    masked_scores = np.where(
        is_dominant | (best_proportions == 0), component_scores, -np.inf
    )
    return best_proportions, np.exp(
        component_scores[is_dominant] - np.logaddexp.reduce(masked_scores, axis=1)
    )


def fit_mixtures(
    likelihoods: np.ndarray, counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's maximum-likelihood proportions over its ``allowed`` components, and its log-likelihood.

    Convergence is checked per document, so a document's result does not depend on the others in the batch.
    """
    proportions = allowed / allowed.sum(axis=1, keepdims=True)
    scores = np.zeros(len(counts))
    active_idx = np.arange(len(counts))
    while len(active_idx):
        starts = lengths_to_offsets(counts)[:-1]
        responsibilities = np.repeat(
            proportions[active_idx].T.astype(likelihoods.dtype), counts, axis=1
        )
        responsibilities *= likelihoods
        mixture = responsibilities.sum(axis=0)
        responsibilities /= mixture
        expected_counts = np.add.reduceat(responsibilities, starts, axis=1).T.astype(
            float
        )
        updated = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        not_converged = (
            np.abs(updated - proportions[active_idx]).max(axis=1) > _TOLERANCE
        )
        proportions[active_idx], scores[active_idx] = updated, np.add.reduceat(
            np.log(mixture), starts
        )
        if not not_converged.all():
            likelihoods = likelihoods.compress(np.repeat(not_converged, counts), axis=1)
            active_idx = active_idx[not_converged]
            counts = counts[not_converged]
    return proportions, scores
