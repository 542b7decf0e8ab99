"""Represent texts as weighted sets of word shingles and compute their exact weighted Jaccard similarity."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from homestand.llm.arrays import expand_runs, combine_hashes
from homestand.llm.words import Bags, to_bags, split_unicode_words

# Shingle weight as a function of its count. Log weighting keeps one repeated line from dominating a match.
WEIGHTINGS = {
    "log": lambda counts: np.log2(1.0 + counts),
    "count": lambda counts: 1.0 * counts,
    "binary": lambda counts: 1.0 * (counts > 0),
}

_MATRIX_COLUMNS = 1024


@dataclass(frozen=True)
class Shingling:
    """Splits text into shingles of ``n_words`` words, ignoring case and punctuation. A shorter text is one shingle."""

    n_words: int = 5
    weighting: str = "log"

    def __post_init__(self):
        if self.weighting not in WEIGHTINGS:
            raise ValueError(f"weighting must be one of {sorted(WEIGHTINGS)}")

    def bags(self, texts: pa.Array) -> Bags:
        return to_bags(*split_unicode_words(texts).shingles(self.n_words))

    def weigh(self, counts: np.ndarray) -> np.ndarray:
        return WEIGHTINGS[self.weighting](counts)

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, hash and weight of every feature, in text order.

        The n-th occurrence of a shingle is a separate feature, weighted by its marginal contribution to the
        shingle's weight. The weighted intersection of two texts is then the total weight of their shared features.
        """
        bags = self.bags(texts)
        entry, rank = expand_runs(bags.times)
        return (
            bags.text[entry],
            combine_hashes(bags.element[entry], rank),
            self.weigh(rank + 1) - self.weigh(rank),
        )

    def similarities(
        self, texts: pa.Array, n_left: int, right_start: int
    ) -> np.ndarray:
        """Return the weighted Jaccard similarity matrix between ``texts[:n_left]`` and ``texts[right_start:]``."""
        text_idx, hashes, weights = self.features(texts)
        totals = np.bincount(text_idx, weights, len(texts))
        _, feature_idx, doc_freq = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_shared = (doc_freq > 1) & (np.bincount(feature_idx, text_idx < n_left) > 0)
        entries = np.flatnonzero(is_shared[feature_idx])
        entries = entries[np.argsort(feature_idx[entries])]
        column_idx = (np.cumsum(is_shared) - 1)[feature_idx[entries]]

        intersection = np.zeros((n_left, len(texts) - right_start))
        for start in range(0, int(is_shared.sum()), _MATRIX_COLUMNS):
            chunk = slice(
                *np.searchsorted(column_idx, [start, start + _MATRIX_COLUMNS])
            )
            matrix = np.zeros((len(texts), column_idx[chunk][-1] - start + 1))
            matrix[text_idx[entries[chunk]], column_idx[chunk] - start] = weights[
                entries[chunk]
            ]
            intersection += np.sign(matrix[:n_left]) @ matrix[right_start:].T
        return intersection / (
            totals[:n_left, None] + totals[right_start:] - intersection
        )
