"""Distance-weighted neighbour voting, calibrated to a toxicity probability."""

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np

from podiumprep.llm.toxicity.block_max import BlockMaxIndex, Vector
from podiumprep.llm.toxicity.terms import TfIdf

PREDICTION_SCHEMA = """struct<
    score:double,
    terms:array<string>,
    neighbours:array<struct<doc_id:bigint,toxic:int,cosine:double>>
>"""

# Added to the cosine distance before inverting it, so an exact duplicate cannot dominate the vote.
_DISTANCE_OFFSET = 0.1
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model of indexed (``doc_id``, label) examples, with Platt scaling coefficients."""

    weighting: TfIdf
    index: BlockMaxIndex
    examples: list[tuple[int, int]]
    neighbours: int
    base_rate: float
    slope: float = 1.0
    intercept: float = 0.0

    def verdict(
        self, text: bytes
    ) -> tuple[float, list[str], list[tuple[int, int, float]]]:
        vector = self.weighting.vector(text)
        hits = self.index.nearest(vector, self.neighbours)
        score = _logistic(self.slope * self._vote(hits) + self.intercept)
        neighbours = [(*self.examples[vector_id], cosine) for vector_id, cosine in hits]
        return score, sort_terms_by_weight(vector), neighbours

    def vote_of_others(self, text: bytes, doc_id: int) -> float:
        """Return the leave-one-out vote for a training example, as log odds."""
        hits = self.index.nearest(self.weighting.vector(text), self.neighbours + 1)
        other_hits = [hit for hit in hits if self.examples[hit[0]][0] != doc_id]
        return self._vote(other_hits[: self.neighbours])

    def calibrated(
        self, labelled_votes: Iterable[tuple[float, int]]
    ) -> "ToxicityModel":
        """Return a copy calibrated on (vote, label) pairs with Platt scaling (Platt, 1999).

        The coefficients are weakly L2-regularized toward the identity (slope 1, intercept 0).
        """
        votes, labels = np.array(sorted(labelled_votes), float).reshape(-1, 2).T
        features = np.column_stack([votes, np.ones_like(votes)])
        prior = np.array([1.0, 0.0])
        coefficients = prior.copy()
        for _ in range(_NEWTON_STEPS):
            probabilities = _logistic(features @ coefficients)
            gradient = features.T @ (probabilities - labels) + coefficients - prior
            hessian = (
                features.T * (probabilities * (1 - probabilities))
            ) @ features + np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            # A full Newton step can overshoot far from the optimum, so cap the log-odds change at 1.
            coefficients -= step / np.abs(features @ step).max(initial=1.0)
        return replace(
            self, slope=float(coefficients[0]), intercept=float(coefficients[1])
        )

    def _vote(self, hits: list[tuple[int, float]]) -> float:
        """Return the log odds of inverse-distance-weighted votes, with a unit-weight base rate prior."""
        votes = [1 - self.base_rate, self.base_rate]
        for vector_id, cosine in hits:
            votes[self.examples[vector_id][1]] += 1 / (1 - cosine + _DISTANCE_OFFSET)
        return math.log(votes[1] / votes[0])


def sort_terms_by_weight(vector: Vector) -> list[str]:
    return sorted(vector, key=lambda term: (-vector[term], term))


def _logistic(log_odds: float | np.ndarray) -> float | np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
