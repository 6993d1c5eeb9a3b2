"""Toxicity scoring by k-nearest-neighbour voting over labelled examples."""

from podiumprep.llm.toxicity.classifier import (
    ToxicityOptions,
    fit_toxicity,
    score_toxicity,
)
from podiumprep.llm.toxicity.votes import ToxicityModel

__all__ = ["ToxicityModel", "ToxicityOptions", "fit_toxicity", "score_toxicity"]
