"""A binary decision tree that splits on token counts and stores a generic value at each node."""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from typing import Generic, TypeVar

Value = TypeVar("Value")
Other = TypeVar("Other")

ROOT = 0


@dataclass(frozen=True)
class Split:
    """Routes games with at most ``threshold`` occurrences of ``token`` to node ``left``, and the rest to ``right``.

    The token is either a string or, during training, its hash.
    """

    token: str | int
    threshold: float
    left: int
    right: int


@dataclass(frozen=True)
class Tree(Generic[Value]):
    """A binary tree in which every node has an entry in ``values``, and internal nodes also have one in ``splits``."""

    values: Mapping[int, Value]
    splits: Mapping[int, Split] = field(default_factory=dict)

    def walk(self) -> Iterator[tuple[int, tuple[str, ...]]]:
        """Yield each node in pre-order, with the split conditions on its path from the root."""
        stack = [(ROOT, ())]
        while stack:
            node, conditions = stack.pop()
            yield node, conditions
            if split := self.splits.get(node):
                count = math.floor(split.threshold)
                stack.append((split.right, (*conditions, f"{split.token} > {count}")))
                stack.append((split.left, (*conditions, f"{split.token} <= {count}")))

    @property
    def depth(self) -> int:
        return max(len(conditions) for _, conditions in self.walk())

    def map(self, func: Callable[[Value], Other]) -> "Tree[Other]":
        return Tree(
            {node: func(value) for node, value in self.values.items()}, self.splits
        )

    def rename_tokens(self, token_map: Mapping[int, str]) -> "Tree[Value]":
        splits = {
            node: replace(split, token=token_map[split.token])
            for node, split in self.splits.items()
        }
        return Tree(self.values, splits)

    def cut_at(self, new_leaves: set[int]) -> "Tree[Value]":
        """Return a pruned copy of the tree with all descendants of ``new_leaves`` removed."""
        splits = {
            node: split for node, split in self.splits.items() if node not in new_leaves
        }
        reachable = [node for node, _ in Tree(self.values, splits).walk()]
        return Tree(
            {node: self.values[node] for node in reachable},
            {node: splits[node] for node in reachable if node in splits},
        )

    def cut_to_depth(self, depth: int) -> "Tree[Value]":
        return self.cut_at(
            {node for node, conditions in self.walk() if len(conditions) == depth}
        )
