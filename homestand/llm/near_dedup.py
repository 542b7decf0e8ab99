"""Near-duplicate document clustering using LSH over DartMinHash signatures and exact similarity checks.

Documents whose signatures match in a band share a bucket. No match within a bucket is missed, but matching runs
in stages so that the cost of a large group of duplicates is linear in its size:

1. Match exact duplicates by digest and pass only one representative to the next stage.
2. Compare each document with the first document in its bucket. This resolves nearly all buckets.
3. In buckets that still span multiple clusters, compare documents outside the largest cluster with all members.
   Oversized buckets are first regrouped with an exact prefix filter.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestand.frames import aggregate
from homestand.llm.arrays import to_list_array, map_texts, to_struct_array
from homestand.llm.components import connected_components, merge_roots
from homestand.llm.darts import band_keys, dart_minhash
from homestand.llm.grouping import broadcast_if_small, lookup, with_group_aggregates
from homestand.llm.prefix_filter import prefix_groups
from homestand.llm.shingles import Shingling
from homestand.llm.tiles import Tile, compare_in_tiles
from homestand.sources.storage import Store, materialize, temporary_tables

_LOAD_PER_DOCUMENT = 512
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Deduplication settings. Texts match if their weighted word-shingle Jaccard similarity is at least ``threshold``.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s ** rows_per_band) ** n_bands``: 1 in
    20,000 at 0.8, and 1 in 2 million at 0.85. A task compares about ``tile_shingles`` shingles per side at a time.
    """

    threshold: float = 0.8
    shingling: Shingling = Shingling()
    n_bands: int = 25
    rows_per_band: int = 5
    tile_shingles: int = 2**18


def find_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return the cluster ID (``class_id``) and a ``kept`` flag for each ``(doc_id, text)`` row.

    A cluster is a connected component of matching documents. Its ID is its smallest ``doc_id``, and that document
    is kept. Texts are never truncated. A text with no words matches only identical texts, with null treated as
    empty. Rows that share an ID count as one document, which can match through any of their texts. Rows with a
    null ID never match and are always kept.
    """
    duplicates = _find_duplicate_roots(docs, settings).toDF("doc_id", "root")
    return (
        docs.select("doc_id")
        .join(broadcast_if_small(duplicates), "doc_id", "left")
        .selectExpr(
            "doc_id", "coalesce(root, doc_id) AS class_id", "root IS NULL AS kept"
        )
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` cluster, plus rows with a null ID, preserving all columns."""
    keyed_docs = docs.select(F.col("doc_id").alias("id"), F.struct("*").alias("doc"))
    deduped = keyed_docs.join(
        broadcast_if_small(_find_duplicate_roots(docs, settings)), "id", "left_anti"
    )
    duplicate_ids = materialize(
        keyed_docs.groupBy("id").count().filter("count > 1"), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return deduped.select("doc.*")
    duplicate_ids = broadcast_if_small(duplicate_ids)
    canonical = aggregate(
        deduped.join(duplicate_ids, "id", "left_semi"),
        ["id"],
        "min_by(doc, to_json(doc)) AS doc",
    )
    return (
        deduped.join(duplicate_ids, "id", "left_anti").union(canonical).select("doc.*")
    )


def _find_duplicate_roots(
    docs: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return ``(id, root)`` for every document that is not the root of its cluster."""
    texts = docs.selectExpr(
        "bigint(doc_id) AS id", "make_valid_utf8(coalesce(text, '')) AS text"
    ).dropna(subset="id")
    with temporary_tables(docs.sparkSession) as store:
        sketches = store(_sketch(texts, settings))
        digest_roots = with_group_aggregates(
            sketches.select("id", "digest"), "digest", ["id"], root=(F.min, "id")
        )
        exact_dups = store(digest_roots.filter("root < id"))
        buckets = store(
            _find_candidate_buckets(
                sketches.join(
                    broadcast_if_small(exact_dups), ["id", "digest"], "left_anti"
                )
            )
        )
        candidate_ids = broadcast_if_small(store(buckets.select("id").distinct()))
        candidates = store(texts.join(candidate_ids, "id", "left_semi").distinct())

        initial_groups = store(
            buckets.selectExpr(
                "first AS group", "id", "id = first AS is_host", "load"
            ).distinct()
        )
        clusters = connected_components(
            _links(initial_groups, candidates, settings), store
        )
        extra_edges = _links(
            _find_unresolved_groups(buckets, clusters, candidates, settings, store),
            candidates,
            settings,
        )
        all_edges = clusters.union(extra_edges).union(exact_dups.select("id", "root"))
        return materialize(connected_components(all_edges, store), "duplicates")


def _sketch(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    def compute_sketches(batch: pa.Array) -> pa.Array:
        bags = settings.shingling.bags(batch)
        weights = settings.shingling.weigh(bags.times)
        n_hashes = settings.n_bands * settings.rows_per_band
        keys = band_keys(
            dart_minhash(bags.text, bags.element, weights, len(batch), n_hashes),
            settings.rows_per_band,
        )
        n_shingles = np.bincount(bags.text, bags.times, len(batch)).astype(np.int64)
        non_empty_idx = np.flatnonzero(n_shingles)
        bands = to_list_array(
            np.repeat(non_empty_idx, settings.n_bands),
            len(batch),
            keys[non_empty_idx].reshape(-1),
        )
        return to_struct_array(load=n_shingles + _LOAD_PER_DOCUMENT, bands=bands)

    sketches = texts.withColumn(
        "sketch",
        map_texts(
            compute_sketches, "struct<load: bigint, bands: array<bigint>>", "text"
        ),
    )
    return sketches.selectExpr("id", "unhex(sha2(text, 256)) AS digest", "sketch.*")


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of LSH buckets with multiple documents, deduplicating identical buckets across bands."""
    members = with_group_aggregates(
        sketches.selectExpr("id", "load", "explode(bands) AS band"),
        "band",
        ["id"],
        first=(F.min, "id"),
        last=(F.max, "id"),
        checksum=(F.sum, F.hash("id")),
    )
    candidates = members.filter("first < last").selectExpr(
        "xxhash64(first, last, checksum) AS group", "first", "id", "load"
    )
    return candidates.distinct()


def _find_unresolved_groups(
    buckets: DataFrame,
    clusters: DataFrame,
    texts: DataFrame,
    settings: NearDuplicateSettings,
    store: Store,
) -> DataFrame:
    """Return groups covering all cross-cluster matches, skipping each bucket's first document (already compared)."""
    members = buckets.filter("id > first").join(
        broadcast_if_small(clusters), "id", "left"
    )
    unresolved = store(
        _find_multi_cluster_groups(
            members.selectExpr("group", "id", "load", "coalesce(root, id) AS root"),
            store,
        )
    )
    is_oversized = F.col("group_load") > settings.tile_shingles
    if unresolved.filter(is_oversized).isEmpty():
        return unresolved
    to_regroup = broadcast_if_small(
        store(
            aggregate(
                unresolved.filter(is_oversized), ["id", "root"], "max(load) AS load"
            )
        )
    )
    regrouped = store(
        prefix_groups(
            texts.join(to_regroup, "id"), settings.shingling, settings.threshold, store
        )
    )
    return store(
        unresolved.filter(~is_oversized).unionByName(
            _find_multi_cluster_groups(regrouped.join(to_regroup, "id"), store)
        )
    )


def _find_multi_cluster_groups(members: DataFrame, store: Store) -> DataFrame:
    """Return the members of multi-cluster groups. ``is_host`` flags those outside their group's largest cluster."""
    group_stats = aggregate(
        aggregate(members, ["group", "root"], "sum(load) AS load"),
        ["group"],
        "max(struct(load, root)).root AS largest",
        "sum(load) AS group_load",
        "count(*) AS n_classes",
    )
    return (
        lookup(members, store(group_stats.filter("n_classes > 1")), "group")
        .filter("largest IS NOT NULL")
        .selectExpr(
            "group", "id", "root", "root != largest AS is_host", "load", "group_load"
        )
    )


def _links(
    members: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    def find_tile_edges(tile: Tile) -> pa.Table:
        ids = tile.members["id"].to_numpy()
        tile_texts = tile.members["text"].combine_chunks()
        similarities = settings.shingling.similarities(
            tile_texts, tile.n_left, tile.first_partner
        )
        left_idx, right_idx = np.nonzero(
            similarities >= settings.threshold - _TOLERANCE
        )
        roots = np.arange(len(ids))
        merge_roots(roots, left_idx, right_idx + tile.first_partner)
        return pa.table({"id": ids, "root": ids[roots]}).filter(ids != ids[roots])

    return compare_in_tiles(
        members,
        texts,
        settings.tile_shingles,
        find_tile_edges,
        "id bigint, root bigint",
    )
