"""Labels from several unreliable labelers that vote on every item or abstain.

Votes are 1 (positive), 0 (negative) or ABSTAIN. Expectation-maximisation finds how often each
labeler gives each vote on positive and on negative items, without any true label. It only needs
how often each combination of votes occurs, so counts over any amount of data fit in memory.
"""

from __future__ import annotations

import numpy as np

ABSTAIN = 2


def label_posteriors(votes: np.ndarray, counts: np.ndarray, prior: np.ndarray,
                     turns: int = 50, smoothing: float = 1.0) -> np.ndarray:
    """Probability that items with each combination of votes are positive.

    `votes` has one row per distinct combination and one column per labeler, `counts` how many
    items have it, and `prior` a first guess of each row's probability.
    """
    one_hot = np.stack([votes == v for v in (0, 1, ABSTAIN)], axis=2).astype(float)
    positive = np.asarray(prior, float)
    for _ in range(turns if len(votes) else 0):
        log = []
        for weight in (counts * (1 - positive), counts * positive):
            given = np.einsum("r,rlv->lv", weight, one_hot) + smoothing
            given /= given.sum(axis=1, keepdims=True)
            share = (weight.sum() + smoothing) / (counts.sum() + 2 * smoothing)
            log.append(np.log(share) + np.einsum("rlv,lv->r", one_hot, np.log(given)))
        positive = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return positive


def first_guess(votes: np.ndarray) -> np.ndarray:
    """Share of positive votes among those given, drawn towards one half."""
    yes, no = (votes == 1).sum(axis=1), (votes == 0).sum(axis=1)
    return (yes + 0.5) / (yes + no + 1)
