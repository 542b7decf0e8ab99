"""Brute-force, single-machine reference implementations used to verify the library's results."""

import re
from collections import Counter
from collections.abc import Collection, Sequence
from fractions import Fraction

from homestand.layout import GAME_LOG
from homestand.models.training import TreeSettings
from homestand.models.tree import ROOT, Tree

Example = tuple[int, Sequence[str]]


def split_line(line: str) -> list[str] | None:
    """Parse a CSV line into fields one character at a time. Return None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "inside":
            fields.append("")
            state = "start"
        elif character == '"':
            if state == "bare":
                return None
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "inside" else "inside"
        elif state == "closed":
            return None
        else:
            fields[-1] += character
            state = "inside" if state == "inside" else "bare"
    return None if state == "inside" else fields


def to_example(game: dict) -> Example | None:
    if not all(
        re.fullmatch("[0-9]{1,9}", game[column] or "")
        for column in ("vis_score", "home_score")
    ):
        return None
    suffixes = {"vis": "V", "home": "H"}
    tokens = [
        game[name] + suffixes.get(name.split("_")[0], "")
        for name in GAME_LOG.attribute_names
        if game[name]
    ]
    return int(int(game["home_score"]) > int(game["vis_score"])), tokens


def vocabulary(examples: Sequence[Example], size: int | None = None) -> list[str]:
    counts = Counter(token for _, tokens in examples for token in tokens)
    return sorted(counts, key=lambda token: (-counts[token], token))[:size]


def get_decision_path(tree: Tree, tokens: Sequence[str]) -> list[int]:
    nodes = [ROOT]
    while split := tree.splits.get(nodes[-1]):
        nodes.append(
            split.left if tokens.count(split.token) <= split.threshold else split.right
        )
    return nodes


def compute_confusion_counts(
    tree: Tree, examples: Sequence[Example]
) -> tuple[int, int, int, int]:
    """Return the tree's confusion matrix on the examples as (tn, fp, fn, tp)."""
    counts = Counter(
        (label, tree.values[get_decision_path(tree, tokens)[-1]].prediction)
        for label, tokens in examples
    )
    return counts[0, 0], counts[0, 1], counts[1, 0], counts[1, 1]


def assert_is_greedy_tree(
    tree: Tree,
    examples: Sequence[Example],
    settings: TreeSettings,
    allowed_tokens: Collection[str] | None = None,
) -> None:
    """Assert that each node has correct counts and prediction, and uses a best split iff one reduces impurity."""
    priors = {
        label: Fraction(n, len(examples))
        for label, n in Counter(label for label, _ in examples).items()
    }
    class_weights = {
        label: {"prevalence": prior, "balanced": 1 / (2 * prior), "none": Fraction(1)}[
            settings.weighting
        ]
        for label, prior in priors.items()
    }

    def get_weighted_counts(rows):
        label_counts = Counter(label for label, _ in rows)
        return [class_weights.get(label, 0) * label_counts[label] for label in (0, 1)]

    def compute_gini(*subsets):
        return sum(
            2 * vis * home / (vis + home)
            for vis, home in map(get_weighted_counts, subsets)
        )

    def split_rows(rows, token, threshold):
        return [
            [row for row in rows if (row[1].count(token) > threshold) == is_above]
            for is_above in (False, True)
        ]

    def check_node(node, rows, depth):
        node_stats, (vis, home) = tree.values[node], get_weighted_counts(rows)
        assert (node_stats.n_games, node_stats.n_home_wins) == (
            len(rows),
            sum(label for label, _ in rows),
        )
        assert node_stats.prediction == (home > vis)
        rules = {
            (token, tokens.count(token) - 0.5) for _, tokens in rows for token in tokens
        }
        candidates = [
            split_rows(rows, *rule)
            for rule in rules
            if allowed_tokens is None or rule[0] in allowed_tokens
        ]
        valid_splits = [
            subsets
            for subsets in candidates
            if min(map(len, subsets)) >= settings.min_games
        ]
        best_gini = min(
            (compute_gini(*subsets) for subsets in valid_splits),
            default=compute_gini(rows),
        )
        assert (node in tree.splits) == (
            depth < settings.max_depth and best_gini < compute_gini(rows)
        )
        if split := tree.splits.get(node):
            left, right = split_rows(rows, split.token, split.threshold)
            assert allowed_tokens is None or split.token in allowed_tokens
            assert [left, right] in valid_splits and compute_gini(
                left, right
            ) == best_gini
            check_node(split.left, left, depth + 1)
            check_node(split.right, right, depth + 1)

    check_node(ROOT, list(examples), 0)
