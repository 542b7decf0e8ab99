"""Score words by their toxicity log-odds and find the maximal-scoring segments of each text."""

import itertools
import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from homestand.llm.arrays import to_list_array, to_struct_array
from homestand.llm.words import Words, split_unicode_words

# Stem lengths in bytes (None is the whole word). Stems let unseen inflections of a toxic word score too.
_STEM_BYTES = (None, 4, 6, 8)
_FILTER_BITS = 20
_MIN_DRIFT = 0.005

SEGMENTS_TYPE = "struct<n_words: bigint, segments: array<struct<start: bigint, stop: bigint, log_odds: double>>>"


def word_features(words: Words) -> list[np.ndarray]:
    """Return arrays of per-word hashes: one for whole words and one for each stem length."""
    return [
        words.hashes(stem_bytes) + np.uint64(stem_idx)
        for stem_idx, stem_bytes in enumerate(_STEM_BYTES)
    ]


class Segment(NamedTuple):
    """A span that starts and ends on a positive score, with the cumulative score before and after it."""

    first: int
    last: int
    before: float
    after: float
    lower: int


def maximal_segments(
    totals_before: Sequence[float], totals_after: Sequence[float]
) -> list[Segment]:
    """Find all maximal-scoring segments in linear time (Ruzzo and Tompa, 1999).

    The arguments are the running totals before and after each positive score of a sequence. A new segment is merged
    with the nearest earlier segment that starts at a lower total, if that segment also ends at a lower total. Each
    segment stores this predecessor's index in ``lower``, so searches never scan past the same segment twice.
    """
    segments: list[Segment] = []
    for last, (start_total, end_total) in enumerate(zip(totals_before, totals_after)):
        first, prev_idx = last, len(segments) - 1
        while prev_idx >= 0:
            prev = segments[prev_idx]
            if prev.before < start_total:
                if prev.after >= end_total:
                    break
                first, start_total = prev.first, prev.before
                del segments[prev_idx:]
            prev_idx = prev.lower
        segments.append(Segment(first, last, start_total, end_total, prev_idx))
    return segments


class Lexicon:
    """Toxic and clean example counts for selected features, relative to the class ``totals`` over all features.

    A Dirichlet prior adds ``prior`` pseudocounts to each feature, split between the classes in proportion to their
    totals, which shrinks the log-odds of rare features towards zero. Features whose toxicity z-score is below
    ``min_z`` are pooled as neutral words with slightly negative log-odds.
    """

    def __init__(
        self,
        features: np.ndarray,
        counts: np.ndarray,
        totals: np.ndarray,
        prior: float,
        min_z: float,
    ):
        order = np.argsort(features)
        self._features = features[order]
        self._counts = counts[order]
        self._shares = totals / totals.sum()
        self._prior = prior
        self._min_z = min_z
        self._may_hold = np.zeros(2**_FILTER_BITS, bool)
        self._may_hold[features >> np.uint64(64 - _FILTER_BITS)] = True
        neutral_rate_toxic, neutral_rate_clean = (
            1 - counts[self._log_odds(counts) > 0].sum(axis=0) / totals
        )
        self._drift = max(math.log(neutral_rate_clean / neutral_rate_toxic), _MIN_DRIFT)

    def find_segments(
        self, texts: pa.Array, labels: pa.Array | None = None
    ) -> pa.StructArray:
        """Return each text's word count and maximal segments, with offsets in code points.

        Pass ``labels`` for texts that the lexicon was trained on to get leave-one-out scores.
        """
        words = split_unicode_words(texts)
        scores = self._score(words, labels)
        positive_idx = np.flatnonzero(scores)
        rows = []
        for text_idx, (low, high) in enumerate(
            itertools.pairwise(np.searchsorted(positive_idx, words.first).tolist())
        ):
            if low < high:
                hits = positive_idx[low:high]
                running_totals = np.cumsum(scores[hits]) - self._drift * (
                    hits - hits[0] - np.arange(len(hits))
                )
                for segment in maximal_segments(
                    (running_totals - scores[hits]).tolist(), running_totals.tolist()
                ):
                    rows.append(
                        (
                            text_idx,
                            hits[segment.first],
                            hits[segment.last] + 1,
                            segment.after - segment.before,
                        )
                    )
        rows = np.array(rows).reshape(-1, 4)
        text_idx, first_word, stop_word = rows[:, :3].astype(np.int64).T
        start, stop = words.character_span(first_word, stop_word)
        segments = to_list_array(
            text_idx,
            len(texts),
            to_struct_array(start=start, stop=stop, log_odds=rows[:, 3]),
        )
        return to_struct_array(n_words=words.counts, segments=segments)

    def _score(self, words: Words, labels: pa.Array | None) -> np.ndarray:
        """Return the log-odds of each word's most toxic feature, or zero for a neutral word."""
        scores = np.zeros(words.first[-1])
        for features in word_features(words):
            word_idx = np.flatnonzero(
                self._may_hold[
                    (features >> np.uint64(64 - _FILTER_BITS)).view(np.int64)
                ]
            )
            entry_idx = np.searchsorted(self._features, features[word_idx], "right") - 1
            is_known = self._features[entry_idx] == features[word_idx]
            word_idx = word_idx[is_known]
            counts = self._counts[entry_idx[is_known]]
            if labels is not None:
                is_toxic = labels.to_numpy(zero_copy_only=False)[
                    words.text_of(word_idx)
                ]
                counts = (counts - np.stack([is_toxic, ~is_toxic], axis=1)).clip(min=0)
            scores[word_idx] = np.maximum(scores[word_idx], self._log_odds(counts))
        return scores

    def _log_odds(self, counts: np.ndarray) -> np.ndarray:
        log_toxic, log_clean = np.log(counts / self._shares + self._prior).T
        observed = counts + 1e-12
        deviance = 2 * (
            observed
            * np.log(observed / (observed.sum(axis=1, keepdims=True) * self._shares))
        ).sum(axis=1)
        return np.where(
            deviance >= self._min_z**2, (log_toxic - log_clean).clip(min=0), 0
        )
