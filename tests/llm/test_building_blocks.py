import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from homestand.llm import grouping
from homestand.llm.components import connected_components
from homestand.llm.grouping import lookup, seeded_sample, with_group_aggregates
from homestand.llm.tiles import compare_in_tiles
from homestand.llm.words import split_ascii_words, to_bags, split_unicode_words
from homestand.sources.storage import temporary_tables
from tests.llm.support import find_connected_components, table
from tests.support import assert_rows_equal, session_settings

_TEXTS = st.lists(
    st.none() | st.text("abZ9 _.\n\0éÉ語😀", max_size=40), min_size=1, max_size=5
)


@given(_TEXTS)
@settings(deadline=None)
def test_tokenization_matches_regex_and_hashes_consistently(texts):
    words = split_ascii_words(pa.array(texts, pa.string()))
    expected = [
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
        for text in texts
    ]
    flat_words = [word for text_words in expected for word in text_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.to_arrow().to_pylist() == flat_words
    assert (
        len(set(zip(flat_words, words.hashes())))
        == len(set(flat_words))
        == len(set(words.hashes()))
    )


def test_shingles_are_counted_within_text_boundaries():
    texts = ["a b c a b c", None, "A, b!", "“a” b", "b a", ""]
    bags = to_bags(*split_unicode_words(pa.array(texts)).shingles(3))
    assert sorted(zip(bags.text, bags.times)) == [
        (0, 1),
        (0, 1),
        (0, 2),
        (2, 1),
        (3, 1),
        (4, 1),
    ]
    assert bags.element[3] == bags.element[4] != bags.element[5]


def test_spans_use_code_point_offsets_in_original_text():
    texts = ["é", "«Élan» 😀 vital, ok"]
    [start], [stop] = split_unicode_words(pa.array(texts)).character_span(
        np.array([1]), np.array([3])
    )
    assert texts[1][start:stop] == "Élan» 😀 vital"


def test_group_aggregates_handle_hot_key_without_skew(spark):
    df = spark.range(6000).selectExpr(
        "id", "CASE WHEN id < 4000 THEN NULL ELSE id DIV 2 END AS key"
    )
    aggregated_df = with_group_aggregates(
        df, "key", ["id"], least=(F.min, "id"), n=(F.count, "id")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        actual = aggregated_df.withColumn("task", F.spark_partition_id()).collect()
    assert len(actual) == 6000
    assert all(
        (row.least, row.n) == ((0, 4000) if row.id < 4000 else (row.id // 2 * 2, 2))
        for row in actual
    )
    assert max(Counter(row.task for row in actual).values()) < 2400


@pytest.mark.parametrize("limit", [0, 100])
def test_lookup_matches_left_join_above_and_below_broadcast_limit(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(grouping, "MAX_BROADCAST_ROWS", limit)
    rows = [(1, n) for n in range(40)] + [(2, 0), (2, 0), (3, 0), (None, 0)]
    lookup_df = table(
        spark, [(1, 10), (2, 20), (4, 40), (None, 50)], "key bigint, value bigint"
    )
    actual = lookup(table(spark, rows, "key bigint, n bigint"), lookup_df, "key")
    assert_rows_equal(actual, [(key, n, {1: 10, 2: 20}.get(key)) for key, n in rows])


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample = seeded_sample(spark.range(10_000), 400).collect()
    assert (
        340 < len(sample) <= 400
        and seeded_sample(spark.range(10_000).repartition(7), 400).collect() == sample
    )
    assert seeded_sample(spark.range(400), 400).count() == 400


def test_connected_components_on_shuffled_chain_star_and_random_graph(spark):
    rng = random.Random(1)
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((199, leaf) for leaf in range(100, 199))]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    with temporary_tables(spark) as store:
        actual = connected_components(
            table(spark, [*edges, *edges, (5, None)], "a bigint, b bigint"), store
        ).collect()
    assert_rows_equal(
        actual,
        [
            (node, root)
            for node, root in find_connected_components(range(300), edges).items()
            if root < node
        ],
    )


def test_each_pair_with_a_host_is_compared_in_exactly_one_bounded_tile(spark):
    members = [(0, n, n % 3 == 0, 1) for n in range(90)] + [
        (1, 0, True, 1),
        (1, 1, False, 1),
        (2, 5, False, 1),
    ]

    def enumerate_pairs(tile):
        ids = tile.members["id"].to_pylist()
        pairs = [
            (a, b)
            for a in range(tile.n_left)
            for b in range(max(a + 1, tile.first_partner), len(ids))
        ]
        rows = [
            dict(
                group=tile.group,
                low=min(ids[a], ids[b]),
                high=max(ids[a], ids[b]),
                n=len(ids),
            )
            for a, b in pairs
        ]
        return pa.Table.from_pylist(
            rows, pa.schema(dict.fromkeys(["group", "low", "high", "n"], pa.int64()))
        )

    actual = compare_in_tiles(
        table(spark, members, "group bigint, id bigint, is_host boolean, load int"),
        spark.range(90),
        10,
        enumerate_pairs,
        "group bigint, low bigint, high bigint, n bigint",
    ).collect()
    expected = [
        (0, a, b) for b in range(90) for a in range(b) if a % 3 == 0 or b % 3 == 0
    ] + [(1, 0, 1)]
    assert_rows_equal([row[:3] for row in actual], expected)
    assert max(row.n for row in actual) < 40
