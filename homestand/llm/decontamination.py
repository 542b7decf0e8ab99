"""Detect benchmark contamination in documents using Wu-Manber multi-pattern matching (1994).

The alphabet is the benchmark vocabulary and the patterns are its word n-grams. A shift table, keyed by the block
of words ending at the cursor, gives how far the cursor can advance without missing a match. When the shift is
zero, the block's hash selects the candidate patterns with that suffix, which are verified word by word. Words are
dictionary-encoded rather than hashed, so matching is exact.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homestand.frames import aggregate, union_tables
from homestand.llm.arrays import (
    bounded_slices,
    expand_runs,
    to_list_array,
    map_texts,
    combine_hashes,
    counts_to_offsets,
    to_struct_array,
)
from homestand.llm.shared import PortableBroadcast
from homestand.llm.words import split_ascii_words
from homestand.sources.storage import materialize

_BLOCK_WORDS = 3
_LANE_WORDS = 128
_MAX_COMPARISONS = 2**20
_SLICE_BYTES = 2**22

_SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"
_MATCHES_TYPE = (
    f"struct<n_words: bigint, spans: {_SPANS_TYPE}, item_ids: array<string>>"
)
_MERGED_SPANS_SQL = f"""aggregate(
    array_sort(flatten(collect_list(found.spans))),
    CAST(array() AS {_SPANS_TYPE}),
    (merged, span) -> if(
        span.start <= try_element_at(merged, -1).stop,
        array_append(
            slice(merged, 1, size(merged) - 1),
            struct(element_at(merged, -1).start AS start, greatest(element_at(merged, -1).stop, span.stop) AS stop)),
        array_append(merged, span))
)"""


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if benchmark n-gram matches cover at least ``1 / one_in`` of its words.

    An n-gram is ``window`` consecutive words of an item; a shorter, non-empty item counts as a single n-gram.
    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased.

    Executors hold the patterns for about ``shard_bytes`` of benchmark text at a time. A larger benchmark requires
    one pass over the documents per shard and produces the same result.
    """

    window: int = 13
    one_in: int = 20
    shard_bytes: int = 2**23


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Match each ``(doc_id, text)`` document against the benchmark's ``(item_id, text)`` rows.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (number of matched words), ``spans`` (maximal runs of matched words,
    zero-based, ``stop`` exclusive), ``item_ids`` (sorted strings, with null ids as empty strings) and
    ``contaminated``. Null texts have no words, so they never match and are never contaminated. Duplicate documents
    are preserved, duplicate items count once, and an empty benchmark produces no matches.
    """
    matches = _with_matches(docs.select("doc_id", "text"), benchmark, rule)
    return matches.select(
        "doc.doc_id",
        "found.n_words",
        _count_matched_words().alias("n_hit"),
        "found.spans",
        F.array_sort(F.array_distinct("found.item_ids")).alias("item_ids"),
        _is_contaminated(rule).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    return (
        _with_matches(docs, benchmark, rule)
        .filter(~_is_contaminated(rule))
        .select("doc.*")
    )


def _count_matched_words() -> Column:
    return F.expr(
        "aggregate(found.spans, 0L, (total, span) -> total + span.stop - span.start)"
    )


def _is_contaminated(rule: ContaminationRule) -> Column:
    return _count_matched_words() * rule.one_in >= F.greatest("found.n_words", F.lit(1))


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return each row as a ``doc`` struct, with its benchmark matches in ``found``."""
    doc_structs = docs.select(F.struct("*").alias("doc"))
    items = benchmark.selectExpr(
        "coalesce(string(item_id), '') AS item_id", "text"
    ).filter("text IS NOT NULL")
    n_bytes = items.selectExpr(
        "coalesce(sum(octet_length(item_id) + octet_length(text)), 0)"
    ).first()[0]
    n_shards = math.ceil(n_bytes / rule.shard_bytes)
    if n_shards <= 1:
        return doc_structs.withColumn(
            "found", _search_index(_broadcast_index(items, rule.window))
        )

    doc_structs = doc_structs.withColumn(
        "key", F.expr("struct(doc.doc_id, md5(doc.text))")
    )
    results = []
    for shard in range(n_shards):
        index = _broadcast_index(
            items.filter(f"pmod(xxhash64(item_id, text), {n_shards}) = {shard}"),
            rule.window,
        )
        results.append(
            materialize(
                doc_structs.select("key", _search_index(index).alias("found")),
                "contamination",
            )
        )
        index.destroy()
    merged = aggregate(
        union_tables(results).distinct(),
        ["key"],
        f"struct(max(found.n_words) AS n_words, {_MERGED_SPANS_SQL} AS spans, "
        "flatten(collect_list(found.item_ids)) AS item_ids) AS found",
    )
    return doc_structs.join(merged, "key")


def _broadcast_index(
    items: DataFrame, window: int
) -> PortableBroadcast["BenchmarkIndex"]:
    return PortableBroadcast(
        items.sparkSession, BenchmarkIndex(items.distinct().toArrow(), window)
    )


def _search_index(index: PortableBroadcast["BenchmarkIndex"]) -> Column:
    return map_texts(
        lambda texts: index.value.search(texts),
        _MATCHES_TYPE,
        "doc.text",
        slice_bytes=_SLICE_BYTES,
    )


class WuManber:
    """Wu-Manber matcher for distinct, equal-length patterns, given as start offsets into ``symbols``."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, length: int):
        self.length = length
        self._symbols, self._starts = symbols, starts
        self._block = min(_BLOCK_WORDS, length)
        max_shift = length - self._block + 1
        self._bits = int(np.clip(math.log2(len(starts) * max_shift) + 3, 12, 24))
        self._shifts = np.full(2**self._bits, min(max_shift, 255), np.uint8)
        for shift in reversed(range(min(max_shift, 255))):
            self._shifts[self._block_hashes(symbols, starts + length - 1 - shift)] = (
                shift
            )
        suffixes = self._block_hashes(symbols, starts + length - 1)
        self._bucketed = np.argsort(suffixes).astype(np.int32)
        self._suffixes = suffixes[self._bucketed]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping matches."""
        ends = self.stops(text)
        suffixes = self._block_hashes(text, ends)
        bucket_starts = np.searchsorted(self._suffixes, suffixes)
        bucket_sizes = (
            np.searchsorted(self._suffixes, suffixes, "right") - bucket_starts
        )
        matches = [np.empty((2, 0), np.int64)]
        for chunk in bounded_slices(bucket_sizes, _MAX_COMPARISONS):
            idx, offset = expand_runs(bucket_sizes[chunk])
            start = ends[chunk][idx] - self.length + 1
            pattern = self._bucketed[bucket_starts[chunk][idx] + offset]
            for word_idx in range(self.length):
                is_match = (
                    text[start + word_idx]
                    == self._symbols[self._starts[pattern] + word_idx]
                )
                start = start[is_match]
                pattern = pattern[is_match]
            matches.append(np.stack([start, pattern]))
        return tuple(np.concatenate(matches, axis=1))

    def stops(self, text: np.ndarray) -> np.ndarray:
        """Return candidate end positions, where the shift is zero. The scan is vectorized across lanes of the text."""
        cursors = np.arange(self.length - 1, len(text), _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(text))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._block_hashes(text, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidate_ends)

    def _block_hashes(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self._block):
            hashes = combine_hashes(hashes, symbols[ends - offset])
        return (hashes >> np.uint64(64 - self._bits)).astype(np.int32)


class _WindowIndex:
    """Inverted index from the distinct n-grams of one length to the items that contain them."""

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, item_idx: np.ndarray, length: int
    ):
        order = np.lexsort([symbols[starts + word_idx] for word_idx in range(length)])
        starts = starts[order].astype(np.int32)
        is_new = np.arange(len(starts)) == 0
        for word_idx in range(length):
            is_new[1:] |= np.diff(symbols[starts + word_idx]) != 0
        self.patterns = WuManber(symbols, starts[is_new], length)
        self._items = item_idx[order].astype(np.int32)
        self._first_item = np.append(np.flatnonzero(is_new), len(starts)).astype(
            np.int32
        )

    def items_found(self, text_idx: np.ndarray, pattern_idx: np.ndarray) -> np.ndarray:
        """Expand (text, pattern) index pairs into (text, item) index pairs."""
        text_idx, pattern_idx = _distinct_pairs(text_idx, pattern_idx)
        pair_idx, offset = expand_runs(
            self._first_item[pattern_idx + 1] - self._first_item[pattern_idx]
        )
        return np.stack(
            [
                text_idx[pair_idx],
                self._items[self._first_item[pattern_idx[pair_idx]] + offset],
            ]
        )


class BenchmarkIndex:
    """N-gram index of benchmark items. Each length has its own tables, so short items do not reduce all shifts."""

    def __init__(self, items: pa.Table, window: int):
        words = split_ascii_words(items["text"].combine_chunks())
        encoded = words.to_arrow().dictionary_encode()
        symbols = encoded.indices.to_numpy()
        self._vocabulary = encoded.dictionary
        self._item_ids = items["item_id"].combine_chunks()
        self._windows = []
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_idx, offset = expand_runs(
                np.where(lengths == length, words.counts - length + 1, 0)
            )
            self._windows.append(
                _WindowIndex(symbols, words.first[item_idx] + offset, item_idx, length)
            )

    def search(self, texts: pa.Array) -> pa.StructArray:
        words = split_ascii_words(texts)
        word_ids = (
            pc.index_in(words.to_arrow(), self._vocabulary).fill_null(-1).to_numpy()
        )
        # An out-of-vocabulary sentinel after each text stops matches and spans from crossing text boundaries.
        symbols = np.insert(word_ids, words.first[1:], -1)
        offsets = counts_to_offsets(words.counts + 1)
        coverage_deltas = np.zeros(len(symbols) + 1, np.int32)
        pairs = [np.empty((2, 0), np.int64)]
        for window_index in self._windows:
            starts, pattern_idx = window_index.patterns.search(symbols)
            coverage_deltas[starts] += 1
            coverage_deltas[starts + window_index.patterns.length] -= 1
            pairs.append(
                window_index.items_found(
                    np.searchsorted(offsets, starts, "right") - 1, pattern_idx
                )
            )
        text_idx, item_idx = _distinct_pairs(*np.concatenate(pairs, axis=1))
        start, stop = (
            np.flatnonzero(np.diff(np.cumsum(coverage_deltas) > 0, prepend=False))
            .reshape(-1, 2)
            .T
        )
        row = np.searchsorted(offsets, start, "right") - 1
        return to_struct_array(
            n_words=words.counts,
            spans=to_list_array(
                row,
                len(texts),
                to_struct_array(start=start - offsets[row], stop=stop - offsets[row]),
            ),
            item_ids=to_list_array(text_idx, len(texts), self._item_ids.take(item_idx)),
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left * 2**32 + right), 2**32)
