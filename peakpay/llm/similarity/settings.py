"""Similarity join settings and recall estimation."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

#: Fraction of the false-negative budget allocated to sketch-based filtering.
_SCREENING_SHARE = 0.25


@dataclass(frozen=True)
class JoinSettings:
    #: Minimum Jaccard similarity between shingle sets for two documents to match.
    threshold: float = 0.8
    shingle_words: int = 5
    #: Minimum probability of finding a pair exactly at the threshold. More similar pairs are missed far less often.
    recall: float = 0.999
    #: Number of MinHash tokens that represent a set during candidate generation.
    sketch_size: int = 96
    #: Buckets with more sets than this are split again.
    bucket_sets: int = 512
    #: Target sets per block for exact verification. Blocks are smaller if they would exceed ``block_shingles``.
    block_sets: int = 256
    block_shingles: int = 1_000_000
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        if self.min_shared_tokens < 1:
            raise ValueError(
                f"Sketches of {self.sketch_size} tokens are too small for this threshold and recall"
            )

    @property
    def min_shared_tokens(self) -> int:
        """Minimum number of matching sketch positions for a pair to qualify for exact verification."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_odds()), _SCREENING_SHARE * (1 - self.recall)
            )
        )

    def allows(self, symmetric_diff_size, combined_size):
        """Check whether two shingle sets meet the Jaccard threshold, using exact integer arithmetic.

        The arguments may be scalars, arrays or columns.
        """
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()
        )
        return symmetric_diff_size * (denominator + numerator) <= combined_size * (
            denominator - numerator
        )

    def recall_of(self, depths: Iterable[int]) -> float:
        """Return the probability that runs with the given maximum depths find a pair at the threshold.

        The buckets containing both sets form a branching process. A run misses the pair if the process goes extinct.
        """
        agreement = np.linspace(0, 1, self.sketch_size + 1)
        p_extra_branch, n_branches = math.modf(1 / self.threshold)
        p_miss = np.ones_like(agreement)
        for depth in depths:
            p_extinct = np.zeros_like(agreement)
            for _ in range(depth):
                p_branch_miss = 1 - agreement * (1 - p_extinct)
                p_extinct = p_branch_miss**n_branches * (
                    1 - p_extra_branch * (1 - p_branch_miss)
                )
            p_miss *= p_extinct
        return float(
            (self._agreement_odds() * (1 - p_miss))[self.min_shared_tokens :].sum()
        )

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching sketch positions for a pair at the threshold."""
        pmf = np.ones(1)
        for _ in range(self.sketch_size):
            pmf = np.convolve(pmf, [1 - self.threshold, self.threshold])
        return pmf
