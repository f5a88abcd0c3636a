"""Word shingles, bottom-k sketches and the Jaccard similarity check for near-duplicate detection."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import xxhash


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A sketch holds the ``sketch_size`` smallest values of a single hash function. ``miss_probability`` bounds the
    false negative rate of the sketches for a pair exactly at the threshold. There are no false positive links.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 64
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.sketch_size) < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and shingles and sketches must not be empty"
            )

    @cached_property
    def exact_threshold(self) -> Fraction:
        return Fraction(str(self.threshold))

    @cached_property
    def least_matches(self) -> int:
        """Minimum number of hashes a linked pair shares in a full union sketch, except with ``miss_probability``."""
        size, p = self.sketch_size, self.threshold
        binomial_cdf = accumulate(
            math.comb(size, n) * p**n * (1 - p) ** (size - n) for n in range(size)
        )
        return max(
            1, sum(probability <= self.miss_probability for probability in binomial_cdf)
        )

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the set of word shingles, splitting on ASCII whitespace and lowercasing only A-Z.

        A non-blank text with fewer than ``shingle_words`` words produces a single shingle.
        """
        words = text.lower().split()
        shifted_words = [
            words[start:] for start in range(min(self.shingle_words, len(words)))
        ]
        return set(map(b" ".join, zip(*shifted_words, strict=False)))

    def sorted_hashes(self, text: bytes) -> np.ndarray:
        return np.sort(
            np.fromiter(
                map(xxhash.xxh3_64_intdigest, self.shingles(text)), np.uint64
            ).view(np.int64)
        )


class Document:
    """A document's sketch and text. Shingles are computed lazily, only when the sketch indicates a possible match."""

    def __init__(self, similarity: SimilaritySettings, sketch: list[int], text: bytes):
        self._similarity = similarity
        self._sketch = set(sketch)
        self._text = text

    @cached_property
    def _shingles(self) -> set[bytes]:
        return self._similarity.shingles(self._text)

    def estimate(self, other: Document) -> float:
        """Estimate Jaccard similarity as the fraction of the union sketch present in both sketches.

        The smallest hashes across the two sketches form the sketch of the union, which is a uniform sample of it.
        """
        union_sketch = sorted(self._sketch | other._sketch)[
            : self._similarity.sketch_size
        ]
        return len((self._sketch & other._sketch).intersection(union_sketch)) / len(
            union_sketch
        )

    def is_linked(self, other: Document) -> bool:
        similarity = self._similarity
        if self.estimate(other) < similarity.least_matches / similarity.sketch_size:
            return False
        num_shared = len(self._shingles & other._shingles)
        numerator, denominator = similarity.exact_threshold.as_integer_ratio()
        return denominator * num_shared >= numerator * (
            len(self._shingles) + len(other._shingles) - num_shared
        )
