import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from homestand.llm import grouping, near_dedup
from homestand.llm.arrays import mix64
from homestand.llm.darts import dart_minhash
from homestand.llm.near_dedup import (
    NearDuplicateSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from homestand.llm.prefix_filter import prefix_groups
from homestand.llm.shingles import WEIGHTINGS, Shingling
from homestand.sources.storage import temporary_tables
from tests.llm.support import generate_text, find_connected_components, table
from tests.support import assert_rows_equal


def _apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words = text.split()
    for pos in random.Random(seed).sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


def _brute_force_clusters(texts: list[str], weighting: str) -> list[tuple]:
    multisets = []
    for text in texts:
        words = re.findall(r"\w+", text.lower())
        counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        multisets.append(
            Counter(
                {shingle: WEIGHTINGS[weighting](n) for shingle, n in counts.items()}
            )
        )
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (multisets[a] & multisets[b]).total()
        >= 0.8 * (multisets[a] | multisets[b]).total() - 1e-9
    ]
    return [
        (n, root, n == root)
        for n, root in find_connected_components(range(len(texts)), edges).items()
    ]


@pytest.mark.parametrize(
    ("n_elements", "scale"), [(3, 0.01), (3, 50), (40, 1), (30_000, 2)]
)
def test_minhash_collision_rate_approximates_weighted_jaccard(n_elements, scale):
    weights = scale * np.random.default_rng(n_elements).exponential(
        size=(2, n_elements)
    )
    elements = np.tile(mix64(np.arange(1, n_elements + 1, dtype=np.uint64)), 2)
    set_ids = np.repeat([0, 2], n_elements)
    sig_a, empty_sig, sig_b = dart_minhash(
        set_ids, elements, weights.reshape(-1), 3, 4000
    )
    assert np.mean(sig_a == sig_b) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )
    assert np.isinf(empty_sig).all() and np.isfinite(sig_a).all()
    assert np.array_equal(
        dart_minhash(set_ids[:n_elements], elements[:n_elements], weights[0], 1, 4000)[
            0
        ],
        sig_a,
    )


@pytest.mark.parametrize(
    ("settings", "broadcast_limit"),
    [
        (NearDuplicateSettings(), 1000),
        (NearDuplicateSettings(0.8, Shingling(5, "count"), tile_shingles=4000), 0),
    ],
    ids=["standard", "crowded buckets and no broadcasts"],
)
def test_clusters_match_brute_force(spark, monkeypatch, settings, broadcast_limit):
    monkeypatch.setattr(grouping, "MAX_BROADCAST_ROWS", broadcast_limit)
    base = generate_text(1, 200)
    passage = generate_text(2, 70)
    line = generate_text(3, 8)
    texts = [_apply_random_edits(base, seed, seed % 7) for seed in range(50)]
    texts += [f"{passage} {generate_text(100 + n, 4 + n)}" for n in range(30)]
    texts += list(
        itertools.accumulate(
            range(6),
            lambda text, seed: _apply_random_edits(text, seed, 3),
            initial=generate_text(4, 200),
        )
    )
    texts += [f"{generate_text(seed, 30)} {f'{line} ' * 200}" for seed in (5, 6)]
    texts += [" ".join(generate_text(7, 104).split()[:n]) for n in (104, 84)] + [
        generate_text(seed, 60) for seed in range(200, 220)
    ]
    random.Random(0).shuffle(texts)
    clusters_df = find_near_duplicates(table(spark, enumerate(texts)), settings)
    assert_rows_equal(
        clusters_df, _brute_force_clusters(texts, settings.shingling.weighting)
    )


@pytest.mark.parametrize(
    "tile_shingles", [100, 2], ids=["small bucket", "crowded bucket"]
)
def test_finds_duplicate_pairs_that_do_not_match_first_document_in_bucket(
    spark, monkeypatch, tile_shingles
):
    def sketch_into_single_bucket(texts_df, settings):
        return texts_df.selectExpr(
            "id", "binary(text) AS digest", "1L AS load", "array(0L) AS bands"
        )

    monkeypatch.setattr(near_dedup, "_sketch", sketch_into_single_bucket)
    texts = [
        generate_text(0, 100),
        *(_apply_random_edits(generate_text(1 + n % 3, 100), n, 1) for n in range(7)),
    ]
    texts += [" ".join(generate_text(7, 104).split()[:n]) for n in (104, 84, 67)]
    clusters_df = find_near_duplicates(
        table(spark, enumerate(texts)),
        NearDuplicateSettings(tile_shingles=tile_shingles),
    )
    assert_rows_equal(clusters_df, _brute_force_clusters(texts, "log"))


def test_prefix_filter_prunes_dissimilar_variants_and_shared_passages(spark):
    base = generate_text(1, 200)
    passage = generate_text(2, 70)
    docs = [(n, 0, _apply_random_edits(base, n, 1)) for n in range(300)] + [
        (n, n, _apply_random_edits(base, n, 8)) for n in range(300, 600)
    ]
    docs += [(n, n, f"{passage} {generate_text(n, 15)}") for n in range(600, 900)] + [
        (900, 900, f"{docs[300][2]} more")
    ]
    with temporary_tables(spark) as store:
        groups_df = prefix_groups(
            table(spark, docs, "id bigint, root bigint, text string"),
            Shingling(),
            0.8,
            store,
        )
        assert_rows_equal(groups_df, [(300, 300), (300, 900)])


def test_keeps_one_row_per_cluster_for_edge_case_texts(spark):
    long_text = generate_text(1, 150_000)
    retained_rows = [
        (1, None),
        (3, "!!!"),
        (5, "???"),
        (6, "Two words"),
        (8, "words two"),
        (9, long_text),
        (None, "x"),
        (None, "x"),
    ]
    duplicate_rows = [
        (2, ""),
        (4, "!!!"),
        (7, "two, WORDS."),
        (10, _apply_random_edits(long_text, 0, 100)),
        (6, "Two words"),
        (4, "!!!"),
    ]
    docs_df = table(spark, retained_rows + duplicate_rows).selectExpr(
        "*", "1 AS id", "2 AS root", "3 AS doc"
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df), [(*row, 1, 2, 3) for row in retained_rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []
