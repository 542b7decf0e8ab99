"""Prefix filtering that regroups oversized buckets by their documents' rarest shingles, with no false negatives.

Shared boilerplate, or many edited copies just below the similarity threshold, produces large buckets that would
need all-pairs comparison. Prefix and positional filtering (Xiao et al., 2008) avoids that. Features are sorted by
ascending frequency. Two texts with total weights ``a`` and ``b`` reach similarity ``t`` only if their shared
features weigh at least ``(a + b) t / (1 + t)``, so in both texts the suffix starting at the first shared feature
must weigh at least that much. A text whose prefix has enough unique features therefore needs no comparisons.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homestand.llm.arrays import to_list_array, map_texts, to_struct_array
from homestand.llm.grouping import with_group_aggregates
from homestand.llm.shingles import Shingling
from homestand.sources.storage import Store

_FEATURES_TYPE = "array<struct<feature: bigint, weight: double, total: double>>"
_TOLERANCE = 1e-6
_CLUSTER_RANGE_AGGS = {"first_class": (F.min, "root"), "last_class": (F.max, "root")}


def prefix_groups(
    docs: DataFrame, shingling: Shingling, threshold: float, store: Store
) -> DataFrame:
    """Return ``(group, id)`` rows such that any two similar texts from different clusters share a group.

    ``docs`` has columns ``id``, ``text`` and ``root`` (the cluster ID). Texts in the same cluster need no
    comparison, so features that occur in only one cluster are skipped.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        text_idx, features, weights = shingling.features(texts)
        totals = np.bincount(text_idx, weights, len(texts)).astype(float)[text_idx]
        return to_list_array(
            text_idx,
            len(texts),
            to_struct_array(
                feature=features.view(np.int64), weight=weights, total=totals
            ),
        )

    feature_cols = F.inline(map_texts(extract_features, _FEATURES_TYPE, "text"))
    postings = docs.select("id", "root", F.hash("text").alias("version"), feature_cols)
    with_doc_freq = with_group_aggregates(
        store(postings),
        "feature",
        ["id"],
        n_holders=(F.count, "id"),
        **_CLUSTER_RANGE_AGGS
    )
    freq_desc_window = Window.partitionBy("id", "version").orderBy(
        F.desc("n_holders"), F.desc("feature")
    )
    suffix_weight = (
        F.sum("weight").over(freq_desc_window.rowsBetween(Window.unboundedPreceding, 0))
        + _TOLERANCE
    )
    # "reach" is the maximum total weight a matching text can have if this is the pair's first shared feature.
    prefixes = (
        with_doc_freq.filter("first_class < last_class")
        .select(
            "feature",
            "id",
            "root",
            "total",
            (suffix_weight * (1 + 1 / threshold) - F.col("total")).alias("reach"),
        )
        .filter(F.col("reach") >= threshold * F.col("total"))
    )
    bounds = with_group_aggregates(
        store(prefixes),
        "feature",
        ["id"],
        lightest=(F.min, "total"),
        furthest=(F.max, "reach"),
    )
    candidates = store(
        bounds.filter("lightest <= reach AND total <= furthest").select(
            "feature", "id", "root"
        )
    )
    # Adjacent shingles occur in mostly the same documents. Keying groups by minimum document ID merges them.
    groups = with_group_aggregates(
        candidates, "feature", ["id"], group=(F.min, "id"), **_CLUSTER_RANGE_AGGS
    )
    return groups.filter("first_class < last_class").select("group", "id").distinct()
