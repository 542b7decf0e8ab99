import math

import numpy as np
import pytest

from homestand.llm.embedding_dedup import (
    SubspaceSettings,
    _range_join,
    find_similar_vectors,
)
from homestand.llm.tiles import Tile
from tests.llm.support import find_connected_components, table
from tests.support import assert_rows_equal

_EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def _generate_vectors(dimensions: int) -> np.ndarray:
    """Generate singletons, pairs just above and below 0.95 cosine similarity, a chain, a dense cluster and duplicates."""
    rng = np.random.default_rng(dimensions)
    vectors = list(rng.standard_normal((150, dimensions)))
    for cosine in [0.95001, 0.94999] * 60:
        base, orthogonal = np.linalg.qr(rng.standard_normal((dimensions, 2))).Q.T
        vectors += [base, 3 * (cosine * base + math.sqrt(1 - cosine**2) * orthogonal)]
    vectors += [
        math.cos(step / 4) * base + math.sin(step / 4) * orthogonal
        for step in range(12)
    ]
    vectors += list(vectors[0] + 0.23 * rng.standard_normal((200, dimensions)))
    vectors += [vectors[0]] * 30 + [vectors[150]] * 2
    return rng.permutation(np.array(vectors, np.float32))


@pytest.mark.parametrize(
    ("dimensions", "settings"),
    [(64, SubspaceSettings()), (20, SubspaceSettings(tile_values=24 * 100))],
    ids=["one cell", "a grid of tiled cells"],
)
def test_neighbor_counts_and_components_match_brute_force(spark, dimensions, settings):
    vectors = _generate_vectors(dimensions)
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    result_df = find_similar_vectors(
        table(spark, enumerate(vectors.tolist()), _EMBEDDINGS_SCHEMA), settings
    )
    assert_rows_equal(
        result_df,
        [(n, int(adjacency[n].sum()), root, root == n) for n, root in roots.items()],
    )


@pytest.mark.parametrize(
    ("n_left", "is_diagonal"), [(2500, True), (2500, False), (3000, True), (0, True)]
)
def test_range_join_returns_each_matching_pair_once(n_left, is_diagonal):
    points = np.random.default_rng(0).integers(-40, 40, (3000, 3))
    in_range = sum((axis[:, None] - axis) ** 2 for axis in points.T) <= 25
    tile = Tile(0, None, n_left, is_diagonal)
    expected = [
        (a, b)
        for a, b in np.argwhere(in_range[:n_left]).tolist()
        if b >= max(a + 1, tile.first_partner)
    ]
    matches = _range_join(points.astype(np.float32), tile, 25)
    assert (
        sorted(
            tuple(sorted((a[i], b[j])))
            for a, b, mask in matches
            for i, j in np.argwhere(mask)
        )
        == expected
    )


def test_invalid_vectors_never_match_even_when_identical(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e-200]),
        (20, [1e-200]),
        (21, [1e200, -0.0]),
        (None, [1.0]),
        (22, [-1.0]),
    ]
    embeddings_df = table(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).selectExpr("*", "1 AS id", "1 AS vector")
    expected = [(n, 0, n, True) for n in [*range(12), 22, None]] + [
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]
    assert_rows_equal(find_similar_vectors(embeddings_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(table(spark, [], _EMBEDDINGS_SCHEMA)).collect() == []
