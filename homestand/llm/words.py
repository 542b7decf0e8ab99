"""Vectorized word tokenization for batches of texts, without allocating a Python object per word."""

import itertools
import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from homestand.llm.arrays import (
    GOLDEN_GAMMA,
    expand_runs,
    mix64,
    combine_hashes,
    counts_to_offsets,
)

# Maps A-Z to a-z and non-alphanumeric ASCII bytes to zero.
_CASE_FOLD_TABLE = bytes(
    code if code > 127 or chr(code) in string.ascii_letters + string.digits else 0
    for code in range(256)
).lower()
_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pM\pN]"
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Tokenized texts with batch-wide word indices. Text ``i`` spans words ``first[i]:first[i + 1]``."""

    folded: bytes
    edges: np.ndarray
    text_starts: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, word_idx, "right") - 1

    def to_arrow(self) -> pa.Array:
        if not len(self.edges):
            return pa.array([], pa.large_binary())
        buffers = [None, pa.py_buffer(self.edges), pa.py_buffer(self.folded)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self.edges) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(self.edges), 2))

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, using only its first ``max_bytes`` bytes if set."""
        starts = self.edges[0::2]
        lengths = (self.edges[1::2] - starts).clip(max=max_bytes)
        uint64_view = np.ndarray(len(self.folded) - 7, "<u8", self.folded, strides=1)
        hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[lengths.clip(max=8)])
        long_word_idx = np.flatnonzero(lengths > 8)
        word_idx, chunk_idx = expand_runs((lengths[long_word_idx] - 1) // 8)
        word_idx = long_word_idx[word_idx]
        offsets = 8 * (chunk_idx + 1)
        chunks = (
            uint64_view[starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[(lengths[word_idx] - offsets).clip(max=8)]
        )
        np.add.at(hashes, word_idx, combine_hashes(chunks, chunk_idx))
        return hashes

    def shingles(self, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every shingle of ``shingle_size`` words, and each text's offset into the hashes.

        A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
        """
        counts = self.counts
        # Zero-pad each text so that shingles do not cross text boundaries.
        padded = np.insert(self.hashes(), np.repeat(self.first[1:], shingle_size), 0)
        rolling_hashes = padded[: len(padded) - shingle_size + 1].copy()
        for shift in range(1, shingle_size):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        n_shingles = np.maximum(counts - shingle_size + 1, counts > 0)
        text_idx, shingle_idx = expand_runs(n_shingles)
        return mix64(
            rolling_hashes[
                counts_to_offsets(counts + shingle_size)[text_idx] + shingle_idx
            ]
        ), counts_to_offsets(n_shingles)

    def character_span(
        self, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word index ranges to start and stop code point offsets within their text."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.folded, np.uint8) >> 6 == 2
        )
        byte_offsets = np.stack(
            [
                self.text_starts[self.text_of(start)],
                self.edges[2 * start],
                self.edges[2 * stop - 1],
            ]
        )
        text_start, span_start, span_stop = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return span_start - text_start, span_stop - text_start


def split_ascii_words(texts: pa.Array) -> Words:
    """Lowercase A-Z and split on non-alphanumeric ASCII characters. Null texts produce no words."""
    texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    case_folded = b"\0".join([b"", *texts, bytes(8)]).translate(_CASE_FOLD_TABLE)
    is_word_byte = np.frombuffer(case_folded, np.uint8) != 0
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    text_starts = (
        counts_to_offsets(np.array([len(text) + 1 for text in texts], np.int64)) + 1
    )
    return Words(
        case_folded,
        boundaries,
        text_starts,
        np.searchsorted(boundaries, text_starts) // 2,
    )


def split_unicode_words(texts: pa.Array) -> Words:
    """Lowercase Unicode text and split on anything but letters, marks and numbers. Null texts produce no words."""
    return split_ascii_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " ")
    )


class Bags(NamedTuple):
    """Sparse term counts with one entry per distinct (text, element) pair, ordered by text."""

    text: np.ndarray
    element: np.ndarray
    times: np.ndarray


def to_bags(hashes: np.ndarray, offsets: np.ndarray) -> Bags:
    """Count occurrences of each hash per text, where text ``i`` spans ``hashes[offsets[i]:offsets[i + 1]]``."""
    hashes = hashes.copy()
    for start, stop in itertools.pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_run_start = np.ones(len(hashes) + 1, bool)
    is_run_start[1:-1] = hashes[1:] != hashes[:-1]
    is_run_start[offsets] = True
    boundaries = np.flatnonzero(is_run_start)
    text_idx = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(boundaries, offsets))
    )
    return Bags(text_idx, hashes[boundaries[:-1]], np.diff(boundaries))
