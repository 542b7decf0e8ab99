"""The insults here are made-up words."""

import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homestand.llm.segments import maximal_segments
from homestand.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import get_executed_plan, generate_text, table
from tests.support import assert_rows_equal

_LABELS_SCHEMA = "doc_id bigint, toxic int"
_INSULTS = ["grumpkin", "snarlwit", "snarlwits", "snarlwitted", "blörg"]
_DUPLICATED_TEXT = " ".join(f"rare{n}word" for n in range(80))


def _generate_toxic_text(seed: int, n_words: int = 120) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for pos in rng.sample(range(n_words), 3):
        words[pos] = rng.choice(_INSULTS)
    return " ".join(words)


def _brute_force_maximal_segments(scores, low, high):
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse to its left and right."""
    spans = itertools.combinations(range(low, high + 1), 2)
    total, _, start, stop = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=(0, 0, 0, 0)
    )
    if total <= 0:
        return []
    return [
        *_brute_force_maximal_segments(scores, low, start),
        (start, stop),
        *_brute_force_maximal_segments(scores, stop, high),
    ]


@pytest.fixture(scope="module")
def model(spark):
    examples = [(generate_text(seed, 120), 0) for seed in range(600)] + [
        (_generate_toxic_text(seed), 1) for seed in range(600, 680)
    ]
    examples += [(f"{_DUPLICATED_TEXT} grumpkin blörg copy{n}", 1) for n in range(100)]
    examples += [
        (None, 1),
        ("", 0),
        ("unlabelled grumpkin", None),
        ("mislabelled grumpkin", 7),
    ]
    texts, labels = zip(*examples)
    docs_df = table(spark, enumerate(texts)).selectExpr(
        "*", "1 AS toxic", "1 AS weight"
    )
    return fit_toxicity(docs_df, table(spark, [*enumerate(labels)] * 2, _LABELS_SCHEMA))


def _score_texts(spark, model, texts):
    return [
        row.toxicity
        for row in score_toxicity(table(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    ]


@given(st.lists(st.integers(-4, 4), max_size=25))
@settings(deadline=None, max_examples=300)
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = list(itertools.accumulate(scores, initial=0))
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    assert [
        (positive_indices[segment.first], positive_indices[segment.last] + 1)
        for segment in segments
    ] == _brute_force_maximal_segments(scores, 0, len(scores))


def test_classifies_held_out_texts_correctly(spark, model):
    texts = [
        (
            _generate_toxic_text(seed)
            if seed % 2
            else generate_text(seed, 20 * (seed - 999))
        )
        for seed in range(1000, 1200)
    ]
    assert [result.score >= 0.3 for result in _score_texts(spark, model, texts)] == [
        False,
        True,
    ] * 100


def test_locates_all_toxic_passages_in_long_text_without_diluting_score(spark, model):
    passages = ["Blörg, you «grumpkin", "snarlwitting and snarlwitless grumpkin"]
    text = f"é😀 {generate_text(1, 50_000)} {passages[0]}» {generate_text(2, 50_000)} {passages[1]}."
    [result] = _score_texts(spark, model, [text])
    unfiltered = (
        score_toxicity(table(spark, [(1, text)]), model, significance=1)
        .first()
        .toxicity
    )
    assert [
        text[passage.start : passage.stop] for passage in unfiltered.passages
    ] == passages
    assert result.score >= 0.3 and result.passages == [
        candidate for candidate in unfiltered.passages if candidate.p_value <= 0.01
    ]


def test_score_increases_with_more_toxic_passages_and_shorter_text(spark, model):
    insult = "blörg blörg"
    filler = generate_text(1, 3000)
    texts = [
        f"{insult} {filler} {insult}",
        f"{insult} {filler}",
        f"{insult} {filler} {filler}",
        filler,
    ]
    scores = [result.score for result in _score_texts(spark, model, texts)]
    assert all(higher > lower for higher, lower in itertools.pairwise(scores))


def test_duplicated_toxic_examples_do_not_bias_benign_words(spark, model):
    assert _score_texts(spark, model, [_DUPLICATED_TEXT])[0].score < 0.1


def test_filter_keeps_clean_and_empty_rows_without_shuffle(spark, model):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, generate_text(3, 50)),
        (3, generate_text(3, 50)),
        (None, "..."),
    ]
    docs_df = table(spark, [*clean_rows, (4, _generate_toxic_text(4))]).selectExpr(
        "*", "1 AS toxicity", "2 AS doc"
    )
    assert_rows_equal(drop_toxic(docs_df, model), [(*row, 1, 2) for row in clean_rows])
    assert "Exchange" not in get_executed_plan(drop_toxic(docs_df, model))
    assert drop_toxic(docs_df.limit(0), model).collect() == []


def test_model_trained_without_labels_drops_no_rows(spark):
    docs_df = table(spark, [(1, _generate_toxic_text(1))])
    assert (
        drop_toxic(
            docs_df, fit_toxicity(docs_df, table(spark, [], _LABELS_SCHEMA))
        ).count()
        == 1
    )
