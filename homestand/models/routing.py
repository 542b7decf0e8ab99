"""SQL expressions that route token bags through decision trees without a join or shuffle."""

from collections.abc import Callable, Sequence
from typing import Any

from homestand.functions.sql import array_literal, string_literal
from homestand.functions.tokens import hash_tokens, token_count
from homestand.models.tree import ROOT, Tree


class TreeRouter:
    """Assigns each tree node a *slot*, its index in SQL array literals. The root of tree ``i`` has slot ``i``."""

    def __init__(self, trees: Sequence[Tree]):
        self._trees = trees
        roots = [(tree_idx, ROOT) for tree_idx in range(len(trees))]
        non_roots = [
            (tree_idx, node)
            for tree_idx, tree in enumerate(trees)
            for node in tree.values
            if node != ROOT
        ]
        self.nodes: list[tuple[int, int]] = roots + non_roots
        self.tokens = sorted(
            {split.token for tree in trees for split in tree.splits.values()}
        )
        self.by_text = all(isinstance(token, str) for token in self.tokens)

    def lookup(
        self, slot_expr: str, sql_type: str, value_fn: Callable[[int, int], Any]
    ) -> str:
        """Build a SQL expression that looks up ``value_fn(tree_idx, node)`` for the node at ``slot_expr``."""
        return f"{array_literal((value_fn(tree_idx, node) for tree_idx, node in self.nodes), sql_type)}[{slot_expr}]"

    def read_bag(self, bag_expr: str) -> str:
        """Apply ``relevant_tokens`` to a bag of token strings, hashing them first if the trees split on hashes."""
        return self.relevant_tokens(bag_expr if self.by_text else hash_tokens(bag_expr))

    def relevant_tokens(self, bag_expr: str) -> str:
        """Build a SQL expression that filters a token bag to the tokens used in splits."""
        token_literals = ", ".join(
            string_literal(token) if self.by_text else f"{token}L"
            for token in self.tokens
        )
        is_relevant = f"token IN ({token_literals})" if token_literals else "false"
        return f"filter({bag_expr}, token -> {is_relevant})"

    def descend(self, root_expr: str, bag_expr: str) -> str:
        """Build a SQL expression for the leaf slot that ``bag_expr`` reaches in the tree at index ``root_expr``."""
        depths = [tree.depth for tree in self._trees]
        if not any(depths):
            return root_expr
        slots = {node_key: slot for slot, node_key in enumerate(self.nodes)}
        transitions = []
        for slot, (tree_idx, node) in enumerate(self.nodes):
            if split := self._trees[tree_idx].splits.get(node):
                transitions.append(
                    (
                        split.token,
                        split.threshold,
                        slots[tree_idx, split.left],
                        slots[tree_idx, split.right],
                    )
                )
            else:
                transitions.append((None, None, slot, slot))
        sql_types = "string" if self.by_text else "bigint", "double", "int", "int"
        token, threshold, left, right = (
            f"{array_literal(column, sql_type)}[at]"
            for column, sql_type in zip(zip(*transitions), sql_types)
        )
        exceeds_threshold = f"array_contains({bag_expr}, {token}) AND ({threshold} < 1 OR {token_count(bag_expr, token)} > {threshold})"
        levels_expr = f"array_repeat(0, {array_literal(depths, 'int')}[{root_expr}])"
        return f"aggregate({levels_expr}, {root_expr}, (at, level) -> IF({exceeds_threshold}, {right}, {left}))"
