"""Score documents for toxicity based on their highest-scoring passages.

Word log-odds are learned from labelled examples, and a scan finds every maximal segment of a text. High scores in
clean text follow an extreme value distribution (Karlin and Altschul, 1990 and 1993), which gives each passage a
p-value adjusted for document length and combines multiple passages into one evidence score. As a result, a short
insult is not diluted by a long text, and a long clean text is not flagged because of accumulated random matches.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homestand.frames import aggregate, collect_bounded, persisted
from homestand.llm.arrays import to_list_array, map_texts, combine_hashes, text_slices
from homestand.llm.grouping import (
    broadcast_if_small,
    seeded_sample,
    with_group_aggregates,
)
from homestand.llm.segments import SEGMENTS_TYPE, Lexicon, word_features
from homestand.llm.shared import PortableBroadcast
from homestand.llm.words import to_bags, split_unicode_words
from homestand.sources.storage import Store, temporary_tables

# Documents scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.3

_FAMILY_HASHES = 5
_FAMILY_SHINGLE_WORDS = 5
_COUNT_BATCH_SIZE = 2**22
# Minimum log-odds of the tail segments used to fit the extreme value distribution.
_TAIL_START = 2.0
_BINS_PER_UNIT = 50
_MAX_BINS = 2000


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. ``max_examples`` limits the seeded sample of labelled documents.

    The lexicon keeps up to ``max_features`` of the most significant features; see ``Lexicon`` for ``prior``. Small
    training sets need a low z-score threshold and large ones a high threshold, so the best of ``z_scores`` is
    selected by leave-one-out cross-validation.
    """

    max_examples: int = 500_000
    max_features: int = 200_000
    prior: float = 2.0
    z_scores: tuple[float, ...] = (3.0, 4.0, 5.0)


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null model: a clean text of ``n`` words averages ``rate * n * exp(-decay * s)`` segments scoring >= ``s``."""

    rate: float
    decay: float

    def normalized(self, log_odds: Column, n_words: Column) -> Column:
        return self.decay * log_odds - F.ln(self.rate * n_words)

    def p_value(self, normalized: Column) -> Column:
        return -F.expm1(-F.exp(-normalized))

    def evidence(self, scan: Column) -> Column:
        """Return the negative log p-value of the top ``r`` segments under the null model, maximized over ``r``.

        The top ``r`` normalized scores sum to at least ``t`` with probability about ``exp(-t) t^(r-1) / r! (r-1)!``.
        """
        scores = F.transform(
            scan.segments,
            lambda segment: self.normalized(segment.log_odds, scan.n_words),
        )
        best_single = -F.ln(self.p_value(F.least(F.array_max(scores), F.lit(30.0))))

        def merge(acc: Column, score: Column) -> Column:
            r, total = acc.r + 1, acc.total + score
            log_divisor = acc.log_divisor + F.ln(r * F.greatest(acc.r, F.lit(1)))
            best = F.greatest(acc.best, total - acc.r * F.ln(total) + log_divisor)
            return F.struct(
                r.alias("r"),
                total.alias("total"),
                log_divisor.alias("log_divisor"),
                best.alias("best"),
            )

        initial = F.expr("struct(0D AS r, 0D AS total, 0D AS log_divisor, 0D AS best)")
        best_combined = F.aggregate(
            F.sort_array(F.filter(scores, lambda x: x > 1), asc=False), initial, merge
        ).best
        return F.when(
            F.size(scan.segments) > 0, F.greatest(best_single, best_combined)
        ).otherwise(0.0)


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated model. The logit of a document's score is ``intercept + slope * log(1 + evidence)``."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a model on the documents in ``(doc_id, text)`` that have a label in ``(doc_id, toxic)``.

    Labels other than 0 and 1 are ignored, and conflicting labels resolve to toxic. Each group of near-duplicates
    is weighted as one example; otherwise every word of a heavily duplicated toxic text would appear toxic. Unless
    both classes are present, all texts get the same score, which is near zero if no example was toxic.
    """
    doc_labels = aggregate(
        labels.filter("int(toxic) IN (0, 1)"),
        ["doc_id"],
        "max(int(toxic)) = 1 AS toxic",
    )
    with temporary_tables(docs.sparkSession) as store:
        sample = broadcast_if_small(
            store(seeded_sample(doc_labels, settings.max_examples))
        )
        labelled = docs.selectExpr("doc_id", "make_valid_utf8(text) AS text").join(
            sample, "doc_id"
        )
        examples = _downweight_near_duplicates(labelled, store)
        lexicons = _build_lexicons(examples, settings)
        segments = F.array(
            *(
                _find_segments(examples, lexicon, "text", "toxic")
                for lexicon in lexicons
            )
        )
        held_out = store(
            examples.select("toxic", "weight", segments.alias("by_lexicon"))
        )
        trials = [
            _calibrate(
                lexicon, held_out.withColumn("found", F.col("by_lexicon")[index])
            )
            for index, lexicon in enumerate(lexicons)
        ]
    model, _ = min(trials, key=lambda trial: round(trial[1], 6))
    return model


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    output: str = "toxicity",
    significance: float = 0.01,
) -> DataFrame:
    """Add or replace column ``output``, a struct of ``score``, ``n_words`` and ``passages``. Requires no shuffle.

    The score is the probability of a toxic label, based only on the full ``text``. Passages are all maximal
    segments with a ``p_value`` of at most ``significance``, spanning code points ``[start, stop)``. Null and empty
    texts have no passages and get the minimum score. Duplicate rows are preserved.
    """

    def build_result(scan: Column) -> Column:
        def with_p_value(segment: Column) -> Column:
            normalized = model.law.normalized(segment.log_odds, scan.n_words)
            return segment.withField("p_value", model.law.p_value(normalized))

        score = 1 / (
            1
            + F.exp(-model.intercept - model.slope * F.log1p(model.law.evidence(scan)))
        )
        passages = F.filter(
            F.transform(scan.segments, with_p_value),
            lambda passage: passage.p_value <= significance,
        )
        return F.struct(
            score.alias("score"),
            scan.n_words.alias("n_words"),
            passages.alias("passages"),
        )

    return docs.withColumn(
        output, _find_segments(docs, model.lexicon, "text")
    ).withColumn(output, build_result(F.col(output)))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    scored = score_toxicity(docs.select("text", F.struct("*").alias("doc")), model)
    return scored.filter(F.col("toxicity.score") < threshold).select("doc.*")


def _find_segments(docs: DataFrame, lexicon: Lexicon, *columns: str) -> Column:
    broadcast_lexicon = PortableBroadcast(docs.sparkSession, lexicon)
    return map_texts(
        lambda *arrays: broadcast_lexicon.value.find_segments(*arrays),
        SEGMENTS_TYPE,
        *columns,
    )


def _downweight_near_duplicates(labelled: DataFrame, store: Store) -> DataFrame:
    """Weight each example by the inverse of the median size of its (MinHash value, label) buckets."""

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        shingles, offsets = split_unicode_words(texts).shingles(_FAMILY_SHINGLE_WORDS)
        nonempty = np.flatnonzero(np.diff(offsets))
        minhashes = np.minimum.reduceat(
            combine_hashes(shingles, np.arange(_FAMILY_HASHES)[:, None]),
            offsets[nonempty],
            axis=1,
        )
        return to_list_array(
            np.repeat(nonempty, _FAMILY_HASHES),
            len(texts),
            minhashes.T.reshape(-1).view(np.int64),
        )

    examples = store(
        labelled.withColumn(
            "hashes", map_texts(compute_minhashes, "array<bigint>", "text")
        )
    )
    members = examples.selectExpr(
        "doc_id",
        "explode(transform(hashes, value -> xxhash64(value, toxic))) AS family",
    )
    bucket_sizes = with_group_aggregates(
        members, "family", ["doc_id"], size=(F.count, "family")
    )
    weights = store(aggregate(bucket_sizes, ["doc_id"], "1 / median(size) AS weight"))
    weighted = examples.join(broadcast_if_small(weights), "doc_id", "left")
    return weighted.selectExpr("text", "toxic", "coalesce(weight, 1D) AS weight")


def _build_lexicons(examples: DataFrame, settings: ToxicitySettings) -> list[Lexicon]:
    """Build one lexicon per z-score. Features count once per example, so repetition within a text has no effect."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"], _COUNT_BATCH_SIZE):
                words = split_unicode_words(batch["text"][rows])
                weight = batch["weight"][rows].to_numpy()
                is_toxic = batch["toxic"][rows].to_numpy(zero_copy_only=False)
                for features in word_features(words):
                    text_idx, feature, _ = to_bags(features, words.first)
                    entries = [
                        feature.view(np.int64),
                        (weight * is_toxic)[text_idx],
                        (weight * ~is_toxic)[text_idx],
                    ]
                    grouped = pa.table(entries, ["feature", "toxic", "clean"]).group_by(
                        "feature", use_threads=False
                    )
                    yield from grouped.aggregate(
                        [("toxic", "sum"), ("clean", "sum")]
                    ).to_batches()

    partial = examples.mapInArrow(
        count_features, "feature bigint, toxic_sum double, clean_sum double"
    )
    summed = aggregate(
        partial,
        ["feature"],
        "round(sum(toxic_sum), 6) AS toxic",
        "round(sum(clean_sum), 6) AS clean",
    )
    with persisted(summed) as counts:
        totals = 1 + np.array(
            counts.selectExpr(
                "coalesce(sum(toxic), 0)", "coalesce(sum(clean), 0)"
            ).first()
        )
        base_rate = totals[0] / totals.sum()
        # Subtract one clean example to include features that are only significant under leave-one-out scoring.
        toxic = F.col("toxic")
        clean = F.greatest(F.col("clean") - 1, F.lit(1e-12))
        toxic_rate = toxic / (toxic + clean)
        deviance = 2 * (
            toxic * F.ln(toxic_rate / base_rate)
            + clean * F.ln(clean / (toxic + clean) / (1 - base_rate))
        )
        significant = counts.filter(
            (toxic_rate > base_rate) & (deviance >= min(settings.z_scores) ** 2)
        )
        table = (
            significant.orderBy(deviance.desc(), "feature")
            .limit(settings.max_features)
            .toArrow()
        )
    features, *class_counts = (column.to_numpy() for column in table.columns)
    feature_stats = features.view(np.uint64), np.stack(class_counts, axis=1), totals
    return [
        Lexicon(*feature_stats, settings.prior, min_z) for min_z in settings.z_scores
    ]


def _calibrate(lexicon: Lexicon, examples: DataFrame) -> tuple[ToxicityModel, float]:
    """Calibrate a model on the leave-one-out segments in column ``found`` and return it with its log loss."""
    distribution = _fit_tail_distribution(examples.filter("NOT toxic"))
    intercept, slope, loss = _fit_logistic(
        examples.withColumn("evidence", distribution.evidence(F.col("found")))
    )
    return ToxicityModel(lexicon, distribution, intercept, slope), loss


def _fit_tail_distribution(clean_examples: DataFrame) -> ExtremeValueDistribution:
    """Fit the tail of the clean segment scores. A pseudocount of one keeps the fit defined if the tail is empty."""
    tail = f"filter(found.segments.log_odds, score -> score >= {_TAIL_START})"
    n_words, n_segments, excess = clean_examples.selectExpr(
        "1 + coalesce(sum(weight * found.n_words), 0)",
        f"1 + coalesce(sum(weight * size({tail})), 0)",
        f"1 + coalesce(sum(weight * aggregate({tail}, 0D, (total, score) -> total + score - {_TAIL_START})), 0)",
    ).first()
    # Log-odds of independent words decay at rate 1, and dependence can only make the tail heavier.
    decay = min(n_segments / excess, 1.0)
    return ExtremeValueDistribution(
        n_segments / n_words * math.exp(decay * _TAIL_START), decay
    )


def _fit_logistic(examples: DataFrame) -> tuple[float, float, float]:
    """Fit a logistic regression to the binned evidence, using Newton's method with a weak prior.

    Returns the intercept, slope and log loss.
    """
    binned = examples.withColumn(
        "x", F.round(F.log1p("evidence") * _BINS_PER_UNIT) / _BINS_PER_UNIT
    )
    histogram = aggregate(binned, ["x"], "sum(if(toxic, weight, 0))", "sum(weight)")
    x, toxic, total = (
        np.array(sorted(collect_bounded(histogram, _MAX_BINS, "bins of evidence")))
        .reshape(-1, 3)
        .T
    )
    inputs = np.stack([np.ones_like(x), x], axis=1)
    prior_mean = np.array([-3.0, 2.0])
    prior_precision = 0.25
    coefficients = prior_mean.copy()
    for _ in range(200):
        probability = (1 + np.tanh(inputs @ coefficients / 2)) / 2
        gradient = inputs.T @ (total * probability - toxic) + prior_precision * (
            coefficients - prior_mean
        )
        hessian = (
            inputs.T * total * probability * (1 - probability)
        ) @ inputs + prior_precision * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, 4 * np.abs(step).max())
    coefficients[1] = max(coefficients[1], 0)
    logits = inputs @ coefficients
    return *coefficients.tolist(), float(
        (total * np.logaddexp(0, logits) - toxic * logits).sum()
    )
