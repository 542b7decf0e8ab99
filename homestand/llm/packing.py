"""Length-bucketed batching of token sequences to minimize padding.

Every sequence is padded to the length of its bucket. The bucket lengths are exactly optimal for the length
histogram of the whole corpus, and each bucket is split into batches that fill a token budget.
"""

import itertools
import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homestand.frames import collect_bounded, create_literal_df
from homestand.llm.arrays import map_texts
from homestand.llm.grouping import shuffle_partitions
from homestand.llm.shared import PortableBroadcast
from homestand.llm.tokenizer import encode_document
from homestand.sources.storage import materialize

_BUCKET_SCHEMA = (
    "bucket int, shorter int, padded_length int, batch_size int, first_batch bigint"
)


@dataclass(frozen=True)
class PackingSettings:
    """Batching settings: at most ``max_length`` tokens per sequence and ``batch_tokens`` per padded batch."""

    max_length: int = 2048
    n_buckets: int = 16
    batch_tokens: int = 65_536
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.max_length <= self.batch_tokens or self.n_buckets < 1:
            raise ValueError(
                "there must be a bucket, and a batch must have room for the longest sequence"
            )


def pack_documents(
    docs: DataFrame,
    tokenizer: tiktoken.Encoding,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Plan batches for ``(doc_id, text)`` rows; see ``plan_batches``.

    Each document is tokenized in full with an end-of-text token appended, so null or empty text has length 1.
    """
    tokenizer_bc = PortableBroadcast(docs.sparkSession, tokenizer)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                len(encode_document(tokenizer_bc.value, text))
                for text in texts.to_pylist()
            ],
            pa.int64(),
        )

    return plan_batches(
        docs.select(
            "doc_id", map_texts(count_tokens, "bigint", "text").alias("n_tokens")
        ),
        settings,
    )


def plan_batches(
    doc_lengths: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Split ``(doc_id, n_tokens)`` documents into sequences and assign each sequence a batch and slot.

    Long documents are split into consecutive sequences of ``max_length``; nothing is truncated. Returns one row
    per sequence: ``doc_id``, ``first_token``, ``n_tokens``, ``bucket``, ``padded_length``, ``batch_id`` and
    ``slot``. The last two are contiguous from 0. Only the last batch in a bucket may be partial. Ordering within
    a bucket is seeded and independent of partitioning. Duplicate rows are packed separately, and rows with a
    null or non-positive length are dropped.
    """
    max_length = settings.max_length
    sequences = (
        materialize(
            doc_lengths.selectExpr("doc_id", "bigint(n_tokens) AS total"), "lengths"
        )
        .filter("total > 0")
        .selectExpr(
            "*", f"explode(sequence(0L, total - 1, {max_length}L)) AS first_token"
        )
        .selectExpr(
            "doc_id",
            "first_token",
            f"int(least(total - first_token, {max_length})) AS n_tokens",
        )
    )
    histogram = dict(
        collect_bounded(
            sequences.groupBy("n_tokens").count(), max_length, "sequence lengths"
        )
    )
    buckets = create_literal_df(
        doc_lengths.sparkSession, _describe_buckets(histogram, settings), _BUCKET_SCHEMA
    )
    bucket_lookup = buckets.withColumn(
        "n_tokens", F.expr("explode(sequence(shorter + 1, padded_length))")
    )
    return _rank_within_buckets(
        sequences.join(F.broadcast(bucket_lookup), "n_tokens"), settings.seed
    ).selectExpr(
        "doc_id",
        "first_token",
        "n_tokens",
        "bucket",
        "padded_length",
        "first_batch + rank DIV batch_size AS batch_id",
        "int(rank % batch_size) AS slot",
    )


def collate_batches(
    plan: DataFrame, docs: DataFrame, tokenizer: tiktoken.Encoding
) -> DataFrame:
    """Build one row per planned batch with its ``lengths`` and ``token_ids``, padded with the end-of-text token.

    Rows of ``docs`` that share a ``doc_id`` are assumed to be duplicates. Group size is bounded by the batch size.
    """
    tokenizer_bc = PortableBroadcast(docs.sparkSession, tokenizer)

    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(
            [encode_document(tokenizer_bc.value, text) for text in texts.to_pylist()],
            pa.list_(pa.int32()),
        )

    # Wrap the ID in a struct to make the join null-safe.
    join_key = F.struct("doc_id").alias("key")
    assignments = plan.groupBy(join_key).agg(
        F.collect_list(F.struct("*")).alias("places")
    )
    assigned_docs = (
        docs.select(join_key, "text").dropDuplicates(["key"]).join(assignments, "key")
    )
    padded_sequences = assigned_docs.withColumn(
        "tokens", map_texts(encode, "array<int>", "text")
    ).selectExpr(
        f"""inline(transform(places, place -> struct(
            place.batch_id, place.padded_length, place.slot, place.n_tokens,
            concat(
                slice(tokens, place.first_token + 1, place.n_tokens),
                array_repeat({tokenizer.eot_token}, place.padded_length - place.n_tokens)) AS token_ids)))"""
    )
    batches = padded_sequences.groupBy("batch_id", "padded_length").agg(
        F.sort_array(F.collect_list(F.struct("slot", "n_tokens", "token_ids"))).alias(
            "rows"
        )
    )
    return batches.selectExpr(
        "batch_id", "padded_length", "rows.n_tokens AS lengths", "rows.token_ids"
    )


def optimal_bucket_lengths(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return the bucket lengths, in ascending order, that minimize padding for a sequence length histogram.

    Uses dynamic programming: the optimum for the ``j`` shortest lengths with one more bucket extends the optimum
    for some ``i < j``. That ``i`` is non-decreasing in ``j``, so divide and conquer solves each layer in
    ``O(n log n)``.
    """
    lengths = np.array([0, *sorted(histogram)], np.int64)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths[1:].tolist())])
    n = len(histogram)
    cost, backpointers = lengths * cum_counts, []
    for buckets_used in range(1, min(n_buckets, n)):
        next_cost, splits = cost.copy(), np.zeros(n + 1, np.int64)
        stack = [(buckets_used + 1, n, buckets_used, n - 1)]
        while stack:
            low, high, min_split, max_split = stack.pop()
            if low <= high:
                j = (low + high) // 2
                split_range = slice(min_split, min(max_split, j - 1) + 1)
                split_costs = cost[split_range] + lengths[j] * (
                    cum_counts[j] - cum_counts[split_range]
                )
                best_split = min_split + int(split_costs.argmin())
                next_cost[j], splits[j] = (
                    split_costs[best_split - min_split],
                    best_split,
                )
                stack += [
                    (low, j - 1, min_split, best_split),
                    (j + 1, high, best_split, max_split),
                ]
        cost = next_cost
        backpointers.append(splits)
    bucket_ends = itertools.accumulate(
        reversed(backpointers), lambda end, splits: splits[end], initial=n
    )
    return sorted(int(lengths[end]) for end in bucket_ends if end)


def _describe_buckets(
    histogram: Mapping[int, int], settings: PackingSettings
) -> list[dict]:
    buckets, first_batch = [], 0
    boundaries = [0, *optimal_bucket_lengths(histogram, settings.n_buckets)]
    for bucket, (lower_bound, padded_length) in enumerate(
        itertools.pairwise(boundaries)
    ):
        batch_size = settings.batch_tokens // padded_length
        buckets.append(
            {
                "bucket": bucket,
                "shorter": lower_bound,
                "padded_length": padded_length,
                "batch_size": batch_size,
                "first_batch": first_batch,
            }
        )
        n_sequences = sum(
            n
            for length, n in histogram.items()
            if lower_bound < length <= padded_length
        )
        first_batch += math.ceil(n_sequences / batch_size)
    return buckets


def _rank_within_buckets(sequences: DataFrame, seed: int) -> DataFrame:
    """Rank each bucket's sequences from 0 in hash order, handling skewed bucket sizes.

    The top bits of the hash split each bucket into a few hash ranges (``lane``) per partition. Ranges are ranked
    in parallel, and their offsets come from a table of counts with one row per bucket and range.
    """
    range_bits = shuffle_partitions(sequences).bit_length() + 2
    hashed = sequences.withColumn(
        "draw", F.xxhash64("doc_id", "first_token", F.lit(seed))
    )
    with_range = hashed.withColumn("lane", F.shiftright("draw", 64 - range_bits))
    running_count = F.sum("count").over(Window.partitionBy("bucket").orderBy("lane"))
    offsets = (
        with_range.groupBy("bucket", "lane")
        .count()
        .withColumn("lane_start", running_count - F.col("count"))
    )
    rank_window = Window.partitionBy("bucket", "lane").orderBy(
        "draw", "doc_id", "first_token", "n_tokens"
    )
    return with_range.join(F.broadcast(offsets), ["bucket", "lane"]).withColumn(
        "rank", F.col("lane_start") + F.row_number().over(rank_window) - 1
    )
