import base64
import itertools
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homestand.llm.packing import (
    PackingSettings,
    collate_batches,
    optimal_bucket_lengths,
    pack_documents,
    plan_batches,
)
from homestand.llm.tokenizer import encode_document, load_tokenizer
from tests.llm.support import generate_text, table
from tests.support import assert_rows_equal, session_settings

_SMALL_SETTINGS = PackingSettings(max_length=64, n_buckets=4, batch_tokens=256)


@pytest.fixture(scope="module")
def tokenizer(tmp_path_factory):
    """Return a tokenizer with a synthetic vocabulary of all 256 bytes and two BPE merges."""
    tokens = [bytes([code]) for code in range(256)] + [b"ba", b" ba"]
    path = tmp_path_factory.mktemp("tokenizer") / "bytes.tiktoken"
    path.write_text(
        "".join(
            f"{base64.b64encode(token).decode()} {rank}\n"
            for rank, token in enumerate(tokens)
        )
    )
    return load_tokenizer(str(path))


def _count_padded_tokens(histogram, bucket_lengths):
    return sum(
        n * min(bucket for bucket in bucket_lengths if bucket >= length)
        for length, n in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 1000), min_size=1, max_size=12),
    st.integers(1, 6),
)
@settings(deadline=None)
def test_bucket_lengths_minimize_padding(histogram, n_buckets):
    *shorter, longest = sorted(histogram)
    candidates = itertools.combinations(shorter, min(n_buckets - 1, len(shorter)))
    bucket_lengths = optimal_bucket_lengths(histogram, n_buckets)
    assert len(bucket_lengths) <= n_buckets
    assert _count_padded_tokens(histogram, bucket_lengths) == min(
        _count_padded_tokens(histogram, [*lengths, longest]) for lengths in candidates
    )


def test_batches_are_full_contiguous_and_independent_of_partitioning(spark):
    rows = [(n, 7 if n % 2 else n % 150) for n in range(600)] + [
        (1, 7),
        (None, 5),
        (700, None),
        (701, -1),
    ]
    lengths_df = table(spark, rows, "doc_id bigint, n_tokens bigint").selectExpr(
        "*", "0 AS bucket", "0 AS total"
    )
    plan = plan_batches(lengths_df, _SMALL_SETTINGS).collect()
    assert sum(row.n_tokens for row in plan) == sum(n for _, n in rows if n and n > 0)
    batches = defaultdict(list)
    for row in plan:
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    for batch_id, batch_rows in batches.items():
        [padded_length] = {row.padded_length for row in batch_rows}
        assert sorted(row.slot for row in batch_rows) == list(range(len(batch_rows)))
        assert (
            max(row.n_tokens for row in batch_rows)
            <= padded_length
            <= 256 // len(batch_rows)
        )
        is_last_in_bucket = (
            batch_id + 1 not in batches
            or batches[batch_id + 1][0].bucket != batch_rows[0].bucket
        )
        assert is_last_in_bucket or len(batch_rows) == 256 // padded_length

    with session_settings(spark, {"spark.sql.shuffle.partitions": 9}):
        assert_rows_equal(
            plan_batches(lengths_df.repartition(5), _SMALL_SETTINGS), plan
        )


def test_collated_batches_preserve_all_document_tokens(spark, tokenizer):
    texts = {
        1: None,
        2: "",
        3: generate_text(3, 2000),
        4: "naïve 😀 <|endoftext|>",
        5: "x" * 63,
        None: "no id",
    }
    docs_df = table(spark, texts.items())
    plan_df = pack_documents(docs_df, tokenizer, _SMALL_SETTINGS)
    batches = {
        row.batch_id: row
        for row in collate_batches(plan_df, docs_df, tokenizer).collect()
    }
    tokens_by_doc = defaultdict(list)
    for plan_row in sorted(plan_df.collect(), key=lambda row: row.first_token):
        batch = batches[plan_row.batch_id]
        row, length = batch.token_ids[plan_row.slot], batch.lengths[plan_row.slot]
        assert row[length:] == [tokenizer.eot_token] * (batch.padded_length - length)
        tokens_by_doc[plan_row.doc_id] += row[:length]
    assert tokens_by_doc == {
        n: [*tokenizer.encode_ordinary(text or ""), tokenizer.eot_token]
        for n, text in texts.items()
    }


@pytest.mark.parametrize("piece", ["ba", " ", "\n", "😀"])
def test_encodes_long_repeated_runs_without_truncation(tokenizer, piece):
    text = f"start {piece * 1_100_000} end"
    assert tokenizer.decode(encode_document(tokenizer, text)) == f"{text}<|endoftext|>"


def test_empty_input_returns_no_batches(spark, tokenizer):
    assert pack_documents(table(spark, []), tokenizer).collect() == []


def test_rejects_batch_tokens_below_max_length():
    with pytest.raises(ValueError, match="room"):
        PackingSettings(max_length=100, batch_tokens=99)
