"""Cluster near-duplicate embeddings with an exact cosine similarity join over subspaces.

Unit vectors with cosine similarity ``t`` have a squared distance of ``2 - 2t``. If their coordinates are split into
``m`` blocks, at least one block contributes at most ``1 / m`` of that distance (pigeonhole principle). Each block
is therefore range-joined on its share of the distance threshold, using a coarse grid across tasks and a fine grid
within each task, and candidate pairs are verified against the full vectors. A random rotation is applied first to
balance the variance, so that all blocks are equally selective.

Each pair is assigned to the first block in which it is a candidate, so tasks can count links without materializing
an edge list.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestand.frames import aggregate, collect_bounded
from homestand.llm.arrays import expand_runs
from homestand.llm.components import connected_components, merge_roots
from homestand.llm.grouping import lookup, with_group_aggregates
from homestand.llm.shared import PortableBroadcast
from homestand.llm.tiles import Tile, compare_in_tiles
from homestand.sources.storage import Store, materialize, temporary_tables

# Rotated coordinates are quantized to integer multiples of 1 / _SCALE. Squared distances then stay below 2**24 and
# are exact in single precision, so all tasks agree on the blocks in which a pair is a candidate.
_SCALE = 2000
# Vectors and the rotation matrix are quantized to this step, so their product is exact in any summation order.
_QUANTIZATION_STEP = 2.0**-24
_FINE_CELL_SIZE = 256
_PAIRS_PER_CHUNK = 2**20
_ASSIGNMENT_BATCH_SIZE = 1024

# Left and right indices into a tile's members, and a boolean mask over their pairs.
_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]

_IS_VALID_VECTOR = """exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) != double('infinity'))"""


@dataclass(frozen=True)
class SubspaceSettings:
    """Vectors are linked if their cosine similarity is at least ``threshold``. Other settings only affect performance.

    A task compares about ``tile_values`` vector components per side at a time, and the coarse grid is sized so that
    an average cell holds about that many.
    """

    threshold: float = 0.95
    block_dimensions: int = 8
    tile_values: int = 2**20
    seed: int = 0


def find_similar_vectors(
    embeddings: DataFrame, settings: SubspaceSettings = SubspaceSettings()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (minimum id in the connected component) and ``kept`` per ``vec_id``.

    Cosine similarity is computed on the ``embedding`` column in double precision. A vector that is null, empty or
    zero, or has a null or non-finite component, is invalid and has no links. Shorter vectors are zero-padded. Rows
    are deduplicated by id, keeping the minimum valid vector. Rows with a null id collapse into one row with no links.
    """
    raw = embeddings.selectExpr("bigint(vec_id) AS id", "embedding AS vector")
    cleaned = raw.selectExpr(
        "id", f"if(id IS NOT NULL AND {_IS_VALID_VECTOR}, vector, NULL) AS vector"
    )
    with temporary_tables(embeddings.sparkSession) as store:
        vectors = store(aggregate(cleaned, ["id"], "min(vector) AS vector"))
        grouped = with_group_aggregates(
            vectors,
            "vector",
            ["id"],
            original=(F.min, "id"),
            n_copies=(F.count, "vector"),
        )
        grouped = store(
            grouped.selectExpr(
                "id",
                "original",
                "n_copies",
                "if(id = original, vector, NULL) AS vector",
            )
        )
        matches = store(
            _join_subspaces(
                grouped.filter("vector IS NOT NULL").drop("original"), settings, store
            )
        )
        roots = connected_components(matches.select("id", "root"), store)
        linked = aggregate(matches, ["id"], "sum(n_links) AS n_others").join(
            roots, "id", "left"
        )
        joined = lookup(
            grouped.drop("vector"),
            store(linked.withColumnRenamed("id", "original")),
            "original",
        )
        result = joined.selectExpr(
            "id AS vec_id",
            "coalesce(n_others, 0) + greatest(n_copies - 1, 0) AS n_links",
            "if(n_copies = 0, id, coalesce(root, original)) AS component_id",
            "id <=> component_id AS kept",
        )
        return materialize(result, "similar-vectors")


def _join_subspaces(
    vectors: DataFrame, settings: SubspaceSettings, store: Store
) -> DataFrame:
    """Return one row per tile and linked vector, with its link count and component root within that tile."""
    n_vectors, max_dimensions = vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()
    width = settings.block_dimensions
    n_blocks = math.ceil(max_dimensions / width)
    rotation = PortableBroadcast(
        vectors.sparkSession, _random_rotation(n_blocks * width, settings.seed)
    )
    index = _SubspaceIndex(n_blocks, width, settings.threshold, rotation)

    def encode_batch(batch: pa.Array) -> pa.Array:
        codes = index.encode(_normalize_vectors(batch, index.dimensions)).astype(
            np.int16
        )
        return pa.FixedSizeListArray.from_arrays(
            codes.reshape(-1), index.dimensions
        ).cast(pa.list_(pa.int16()))

    encoded = store(
        vectors.select(
            "id", F.arrow_udf(encode_batch, "array<smallint>")("vector").alias("code")
        )
    )
    part_size = max(settings.tile_values // index.dimensions, 1)
    boundaries = _grid_boundaries(
        encoded, _slices_per_axis(n_vectors, part_size, index.width) * index.n_blocks
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ASSIGNMENT_BATCH_SIZE):
                yield from index.place(
                    batch.slice(start, _ASSIGNMENT_BATCH_SIZE), boundaries
                )

    assignments = encoded.mapInArrow(
        assign_cells, "group bigint, id bigint, is_host boolean"
    )
    members = store(assignments.withColumn("load", F.lit(1)))
    return compare_in_tiles(
        members,
        vectors,
        part_size,
        index.link,
        "id bigint, root bigint, n_links bigint",
    )


def _random_rotation(dimensions: int, seed: int) -> np.ndarray:
    gaussian = np.random.default_rng(seed).standard_normal((dimensions, dimensions))
    return _quantize(np.linalg.qr(gaussian).Q)


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


def _grid_boundaries(encoded: DataFrame, slices: list[int]) -> list[np.ndarray]:
    """Estimate equal-frequency bin boundaries per coordinate. Rotated coordinates are approximately normal."""
    moments = aggregate(
        encoded.selectExpr("posexplode(code)"), ["pos"], "avg(col)", "stddev_pop(col)"
    )
    boundaries = []
    for (_, mean, stddev), n_slices in zip(
        sorted(collect_bounded(moments, len(slices), "coordinates")), slices
    ):
        distribution = NormalDist(mean, max(stddev, 1))
        boundaries.append(
            np.array(
                [distribution.inv_cdf(i / n_slices) for i in range(1, n_slices)]
            ).round()
        )
    return boundaries


@dataclass(frozen=True)
class _SubspaceIndex:
    n_blocks: int
    width: int
    threshold: float
    rotation: PortableBroadcast[np.ndarray]

    @property
    def dimensions(self) -> int:
        return self.n_blocks * self.width

    @property
    def budget(self) -> int:
        """The per-block squared distance threshold, padded by the worst-case rounding error."""
        max_error = 1 + 2 * _SCALE * _QUANTIZATION_STEP * math.sqrt(self.dimensions)
        radius = _SCALE * math.sqrt(
            (2 - 2 * self.threshold) / self.n_blocks
        ) + max_error * math.sqrt(self.width)
        return math.floor(radius**2) + 1

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Rotate and quantize unit vectors into blocks. The codes are deterministic, so they need not be shuffled."""
        codes = np.rint(_SCALE * (_quantize(unit_vectors) @ self.rotation.value))
        return codes.astype(np.float32).reshape(-1, self.n_blocks, self.width)

    def place(
        self, batch: pa.RecordBatch, boundaries: list[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        """Per block, assign each vector to its own cell (``is_host``) and replicate it to earlier cells in range."""
        ids = batch["id"].to_numpy()
        codes = (
            batch["code"]
            .flatten()
            .to_numpy()
            .astype(np.float32)
            .reshape(-1, self.n_blocks, self.width)
        )
        for block in range(self.n_blocks):
            primary_cell, row, cell = _cells_in_range(
                codes[:, block], boundaries[block * self.width :], self.budget
            )
            members = {
                "group": cell * self.n_blocks + block,
                "id": ids[row],
                "is_host": cell == primary_cell[row],
            }
            yield pa.record_batch(members).filter(cell <= primary_cell[row])

    def link(self, tile: Tile) -> pa.Table:
        ids = tile.members["id"].to_numpy()
        n_copies = tile.members["n_copies"].to_numpy()
        roots = np.arange(len(ids))
        n_links = np.zeros(len(ids), np.int64)
        for left, right, is_linked in self._links(tile):
            n_links[left] += is_linked @ n_copies[right]
            n_links[right] += n_copies[left] @ is_linked
            rows, columns = np.nonzero(is_linked & (roots[left, None] != roots[right]))
            merge_roots(roots, left[rows], right[columns])
        return pa.table({"id": ids, "root": ids[roots], "n_links": n_links}).filter(
            n_links > 0
        )

    def _links(self, tile: Tile) -> Iterator[_Pairs]:
        """Yield the tile's candidate pairs that meet the threshold and are not candidates in an earlier block."""
        block = tile.group % self.n_blocks
        unit_vectors = _normalize_vectors(
            tile.members["vector"].combine_chunks(), self.dimensions
        )
        codes = self.encode(unit_vectors)
        for left, right, mask in _range_join(codes[:, block], tile, self.budget):
            mask &= unit_vectors[left] @ unit_vectors[right].T >= self.threshold
            for prev_block in range(block):
                if not mask.any():
                    break
                left, right, mask = _compact_pairs(left, right, mask)
                mask &= (
                    _squared_distances(
                        codes[left, prev_block], codes[right, prev_block]
                    )
                    > self.budget
                )
            if mask.any():
                yield _compact_pairs(left, right, mask)


def _slices_per_axis(n_points: int, cell_size: int, n_axes: int) -> list[int]:
    """Bisect the axes round-robin until an average cell holds at most ``cell_size`` points."""
    n_splits = (max(n_points - 1, 0) // cell_size).bit_length()
    return [2 ** len(range(axis, n_splits, n_axes)) for axis in range(n_axes)]


def _cells_in_range(
    points: np.ndarray, boundaries: list[np.ndarray], max_sq_dist: int
) -> tuple[np.ndarray, ...]:
    """Return the grid cell containing each point, and all (point, cell) pairs within ``max_sq_dist``."""
    radius = math.sqrt(max_sq_dist) + 1
    row = np.arange(len(points))
    primary_cell = np.zeros(len(points), np.int64)
    cell = primary_cell
    sq_dist = np.zeros(len(points))
    for values, splits in zip(points.T, boundaries):
        if not len(splits):
            continue
        bin_edges = np.concatenate([[-np.inf], splits, [np.inf]])
        low, primary_bin, high = (
            np.searchsorted(splits, values + delta, "right")
            for delta in (-radius, 0, radius)
        )
        source, offset = expand_runs((high - low + 1)[row])
        row = row[source]
        bin_idx = low[row] + offset
        axis_dist = np.maximum(
            bin_edges[bin_idx] - values[row], values[row] - bin_edges[bin_idx + 1]
        ).clip(min=0)
        sq_dist = sq_dist[source] + axis_dist**2
        in_range = sq_dist <= max_sq_dist
        row = row[in_range]
        cell = (cell[source] * (len(splits) + 1) + bin_idx)[in_range]
        sq_dist = sq_dist[in_range]
        primary_cell = primary_cell * (len(splits) + 1) + primary_bin
    return primary_cell, row, cell


def _range_join(points: np.ndarray, tile: Tile, max_sq_dist: int) -> Iterator[_Pairs]:
    """Yield each of a tile's pairs within ``max_sq_dist`` once, using a fine grid that splits the last axes first."""
    n_points = len(points)
    left_points = points[: tile.n_left]
    slices = reversed(_slices_per_axis(tile.n_left, _FINE_CELL_SIZE, points.shape[1]))
    boundaries = [
        np.sort(values)[np.arange(1, n) * tile.n_left // n]
        for values, n in zip(left_points.T, slices)
    ]
    primary_cell, row, cell = _cells_in_range(points, boundaries, max_sq_dist)
    # Emit pairs only from lower to higher rank to avoid duplicates. Right-side members rank above all left-side ones.
    rank = primary_cell * n_points + np.arange(n_points)
    rank[tile.n_left :] = np.iinfo(np.int64).max
    probe_idx = np.flatnonzero(
        (row >= tile.first_partner) & (rank[row] >= cell * n_points)
    )
    probe_idx = probe_idx[np.argsort(cell[probe_idx])]
    row, cell = row[probe_idx], cell[probe_idx]
    for cell_id in np.unique(primary_cell[: tile.n_left]):
        build_rows = np.flatnonzero(primary_cell[: tile.n_left] == cell_id)
        probe_rows = row[slice(*np.searchsorted(cell, [cell_id, cell_id + 1]))]
        for chunk in np.array_split(
            build_rows, len(build_rows) * len(probe_rows) // _PAIRS_PER_CHUNK + 1
        ):
            in_range = (
                _squared_distances(points[chunk], points[probe_rows]) <= max_sq_dist
            )
            left, right, mask = _compact_pairs(chunk, probe_rows, in_range)
            yield _compact_pairs(left, right, mask & (rank[left, None] < rank[right]))


def _normalize_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions))
    matrix[
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = vectors.flatten().to_numpy()
    # Scaling by a power of two is exact, and avoids overflow and underflow when squaring the components.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances in one matrix product by augmenting the points with their squared norms."""
    rows = np.column_stack(
        [-2 * left, (left**2).sum(axis=1), np.ones(len(left), left.dtype)]
    )
    columns = np.column_stack(
        [right, np.ones(len(right), right.dtype), (right**2).sum(axis=1)]
    )
    return rows @ columns.T


def _compact_pairs(left: np.ndarray, right: np.ndarray, mask: np.ndarray) -> _Pairs:
    """Drop the all-false rows and columns of a pair mask, along with their indices."""
    rows = np.flatnonzero(mask.any(axis=1))
    columns = np.flatnonzero(mask.any(axis=0))
    return left[rows], right[columns], mask[:, columns][rows]
