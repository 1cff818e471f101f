"""Toxicity scoring with weak supervision (Ratner et al., NeurIPS 2016).

Cheap labeling functions (voters), based on lexicons and patterns, are applied to every document. A generative label
model estimates their accuracies and correlations from the votes. Its posterior labels then train a linear classifier.
"""

from peakpay.llm.toxicity.training import (
    ToxicityModel,
    ToxicitySettings,
    score_toxicity,
    train_toxicity_model,
)
from peakpay.llm.toxicity.voters import STANDARD_VOTERS, Lexicon, Pattern

__all__ = [
    "STANDARD_VOTERS",
    "Lexicon",
    "Pattern",
    "ToxicityModel",
    "ToxicitySettings",
    "score_toxicity",
    "train_toxicity_model",
]
