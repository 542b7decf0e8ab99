"""The benchmark items here are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homestand.llm.decontamination import (
    BenchmarkIndex,
    ContaminationRule,
    WuManber,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import get_executed_plan, generate_text, table
from tests.support import assert_rows_equal

_ITEMS_SCHEMA = "item_id bigint, text string"
_TEXTS = st.lists(
    st.lists(st.sampled_from(["a", "B", "é"]), max_size=300).map(" ".join),
    min_size=1,
    max_size=4,
)


def _words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def _brute_force_overlap(text, items, window):
    words = _words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = _words(item)
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if width
        }
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in ngrams:
                hit_positions.update(range(i, i + width))
                matched_ids.add("" if item_id is None else str(item_id))
    return len(words), hit_positions, sorted(matched_ids)


@given(_TEXTS, _TEXTS, st.integers(1, 9))
@settings(deadline=None)
def test_index_search_matches_brute_force(texts, items, window):
    index = BenchmarkIndex(
        pa.table({"item_id": list(map(str, range(len(items)))), "text": items}), window
    )
    for text, result in zip(texts, index.search(pa.array(texts)).to_pylist()):
        hit_positions = {
            pos
            for span in result["spans"]
            for pos in range(span["start"], span["stop"])
        }
        assert (
            result["n_words"],
            hit_positions,
            result["item_ids"],
        ) == _brute_force_overlap(text, enumerate(items), window)


def test_wu_manber_skips_most_positions_in_clean_text(monkeypatch):
    matcher = WuManber(np.arange(1000), np.arange(900), 13)
    inspected = []
    block_hashes = matcher._block_hashes
    monkeypatch.setattr(
        matcher,
        "_block_hashes",
        lambda text, positions: inspected.extend(positions)
        or block_hashes(text, positions),
    )
    matcher.stops(np.random.default_rng(0).integers(0, 1000, 100_000))
    assert len(inspected) < 100_000 / 8


@pytest.mark.parametrize(
    "shard_bytes", [2**20, 250], ids=["one pass", "several shards"]
)
def test_flags_documents_by_word_overlap_ratio(spark, shard_bytes):
    item_words = generate_text(1, 40).split()
    item_text = generate_text(2, 13)
    items = [
        (10, " ".join(item_words[:30])),
        (11, " ".join(item_words[20:])),
        (9, item_text),
        (9, item_text),
        (2, item_text),
    ]
    items += [(None, "Short Ünique item"), (4, None), (5, "?!")]
    docs = [
        (1, None),
        (2, ""),
        (3, " ".join(item_words[:12])),
        (4, ", ".join(item_words).upper()),
        (None, "short Ünique ITEM"),
    ]
    docs += [
        (5, f"{generate_text(5, 247)} {item_text}"),
        (6, f"{item_text} {generate_text(6, 248)}"),
        (7, "short ünique item"),
    ]
    docs += [
        (8, f"{generate_text(8, 100_000)} {item_text}"),
        (4, ", ".join(item_words).upper()),
    ]
    random.Random(0).shuffle(docs)
    expected = []
    for doc_id, text in docs:
        n_words, hit_positions, matched_ids = _brute_force_overlap(text, items, 13)
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                matched_ids,
                bool(hit_positions) and 20 * len(hit_positions) >= n_words,
            )
        )
    assert {row[0] for row in expected if row[-1]} == {4, 5, None}

    input_dfs = table(spark, docs).selectExpr(
        "*", "1 AS found", "2 AS doc", "3 AS key"
    ), table(spark, items, _ITEMS_SCHEMA)
    rule = ContaminationRule(shard_bytes=shard_bytes)
    assert_rows_equal(find_contamination(*input_dfs, rule).drop("spans"), expected)
    assert_rows_equal(
        drop_contaminated(*input_dfs, rule),
        [(*doc, 1, 2, 3) for doc in docs if doc[0] not in (4, 5, None)],
    )


def test_empty_inputs_have_no_matches_and_filter_avoids_shuffle(spark):
    clean_df = drop_contaminated(
        table(spark, [(1, "some text")]), table(spark, [], _ITEMS_SCHEMA)
    )
    assert_rows_equal(clean_df, [(1, "some text")])
    assert (
        "Exchange" not in get_executed_plan(clean_df)
        and get_executed_plan(clean_df).count("apply(") == 1
    )
    assert (
        find_contamination(
            table(spark, []), table(spark, [(1, "item")], _ITEMS_SCHEMA)
        ).collect()
        == []
    )
