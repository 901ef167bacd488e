"""MinHash signatures, and how much of them two similar texts can be relied on to share."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa

from watchtally.llm.arrays import Ragged, mix64
from watchtally.llm.words import Words

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.75

_PRODUCTS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class Scheme:
    """When two texts are similar, and which pairs are compared to find that out.

    Texts are similar if their sets of shingles have a Jaccard index of ``similarity`` or more.
    A signature has ``coordinates`` values, each made of ``minima`` MinHashes. Texts are compared
    if they agree in ``min_matches`` coordinates.
    """

    similarity: Fraction
    shingle_words: int
    coordinates: int
    minima: int
    min_matches: int

    @classmethod
    def counting(
        cls,
        similarity: float = SIMILARITY_THRESHOLD,
        shingle_words: int = SHINGLE_WORDS,
        coordinates: int = 96,
        miss_rate: float = 1e-6,
    ) -> "Scheme":
        """Single MinHashes, with the highest match threshold that keeps to the ``miss_rate``.

        That is the chance of missing a pair that is just similar; its matches are binomial.
        """
        exact = _as_fraction(similarity)
        chances = (
            math.comb(coordinates, k) * exact**k * (1 - exact) ** (coordinates - k)
            for k in range(coordinates)
        )
        min_matches = sum(missed <= miss_rate for missed in accumulate(chances))
        if not min_matches:
            raise ValueError(
                f"{coordinates} coordinates cannot keep a miss rate of {miss_rate}"
            )
        return cls(exact, shingle_words, coordinates, 1, min_matches)

    @classmethod
    def banded(
        cls,
        similarity: float = SIMILARITY_THRESHOLD,
        shingle_words: int = SHINGLE_WORDS,
        max_hashes: int = 64,
        recall: float = 0.995,
    ) -> "Scheme":
        """Bands of which one must agree, tuned to find a just similar pair with that ``recall``.

        They are the longest, and so the most selective, that need no more than ``max_hashes``.
        """
        exact = _as_fraction(similarity)
        for minima in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // minima + 1):
                if 1 - (1 - similarity**minima) ** bands >= recall:
                    return cls(exact, shingle_words, bands, minima, 1)
        raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}")

    @property
    def prefix(self) -> int:
        """Two texts with enough matches have one among any this many coordinates."""
        return self.coordinates - self.min_matches + 1

    def sets(self, texts: pa.Array) -> Ragged:
        """Each text's shingles as 64-bit hashes, with A to Z in lower case."""
        return Words(texts).shingle_sets(self.shingle_words)

    def signatures(self, sets: Ragged) -> np.ndarray:
        """One row per set that is not empty. A value is a hash of its coordinate and its minima."""
        starts = sets.offsets[:-1][sets.sizes > 0]
        # The shingles are hashes already, so a product with an odd number is a fair permutation.
        factors = (
            mix64(np.arange(1, self.coordinates * self.minima + 1, dtype=np.uint64)) | 1
        )
        step = max(_PRODUCTS_PER_BATCH // max(len(sets.values), 1), 1)
        minima = [
            np.minimum.reduceat(
                factors[first : first + step, None] * sets.values, starts, axis=1
            )
            for first in range(0, len(factors), step)
        ]
        values = mix64(np.concatenate(minima).T + factors)
        return values.reshape(len(starts), self.coordinates, self.minima).sum(axis=2)

    def is_enough(self, overlap, size, other_size):
        """Whether sets of these sizes are similar with this overlap; for arrays or columns."""
        union = size + other_size - overlap
        return (
            overlap * self.similarity.denominator >= union * self.similarity.numerator
        )


def _as_fraction(similarity: float) -> Fraction:
    if not 0 < similarity <= 1:
        raise ValueError(
            f"the similarity must be above 0 and at most 1, not {similarity}"
        )
    return Fraction(similarity).limit_denominator(10_000)
