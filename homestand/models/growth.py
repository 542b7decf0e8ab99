"""Level-wise decision tree training on sparse bags of tokens, with one aggregation per level across all trees.

MLlib's trees convert each row to a dense feature vector. With 262,144 tokens, that is a megabyte for a game
containing only 33 of them. Here each level needs one group-by over the tokens actually present: it aggregates
the games containing each token at each node, and derives the other side of the split by subtracting from the
node's totals. Every candidate split is evaluated without sampling and the statistics are integers, so the trees
do not depend on how the rows are partitioned. Only the best split for each node is collected to the driver.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession

from homestand.frames import aggregate
from homestand.functions.sql import array_literal
from homestand.models.routing import TreeRouter
from homestand.models.tallies import Tally, TokenFilter, aggregate_token_stats
from homestand.models.tree import ROOT, Split, Tree
from homestand.operators.vocabulary import explode_occurrences
from homestand.sources.storage import temporary_folder, write_table

# Below this many games, recomputing the statistics is faster than writing them out for each level.
MIN_GAMES_TO_STORE_LEVELS = 500_000

_FRONTIER_NODE_TYPE = (
    "struct<n double, total double, min_games int, weight_0 double, weight_1 double>"
)


@dataclass(frozen=True)
class TreeSpec:
    """Training specification for a single tree.

    Trees with equal ``rows_key`` must have the same rows and the same candidate tokens. ``weights`` are the class
    weights for targets 0 and 1, and must be equal if the target takes any other value.
    """

    rows_key: Hashable
    root: Tally
    max_depth: int
    min_games: int
    weights: tuple[float, float] = (1.0, 1.0)


@dataclass(frozen=True)
class _Bud:
    """A frontier node (current leaf) of a tree. ``turns`` lists its ancestor splits and the branch taken at each."""

    seedling: TreeSpec
    tree: int
    node: int
    tally: Tally
    turns: tuple[tuple[int, int, bool], ...] = ()

    @property
    def depth(self) -> int:
        return len(self.turns)

    @property
    def path(self) -> tuple:
        """Key that determines which games reach this node."""
        return self.seedling.rows_key, *self.turns

    @property
    def may_split(self) -> bool:
        return (
            self.depth < self.seedling.max_depth
            and self.tally.n >= 2 * self.seedling.min_games
        )

    def children(self, token: int, occurrence: int, right_stats: Tally) -> list["_Bud"]:
        return [
            replace(
                self,
                node=2 * self.node + 1 + is_right,
                tally=stats,
                turns=(*self.turns, (token, occurrence, is_right)),
            )
            for is_right, stats in (
                (False, self.tally - right_stats),
                (True, right_stats),
            )
        ]


# Frontier nodes from different trees that contain the same games. A level is a list of these groups, indexed by ``grp``.
_NodeGroup = list[_Bud]
Level = list[_NodeGroup]


def grow_trees(
    rows: DataFrame, specs: Sequence[TreeSpec], token_filter: TokenFilter
) -> list[Tree[Tally]]:
    """Train all trees together on ``build_training_rows`` output. Node ``k`` has children ``2k + 1`` and ``2k + 2``."""
    with level_scratch_dir(rows.sparkSession, specs) as scratch_dir:
        aggregator = _LevelAggregator(rows, token_filter, scratch_dir)
        return grow_by_level(
            specs,
            lambda level, trees: _best_splits(
                aggregator.tally(level, TreeRouter(trees)), level
            ),
        )


def level_scratch_dir(
    spark: SparkSession, specs: Sequence[TreeSpec]
) -> AbstractContextManager[str | None]:
    """Provide a temporary directory for per-level statistics, or None if there are too few games to justify the I/O."""
    roots = _init_root_nodes(specs)
    return (
        temporary_folder(spark)
        if sum(root.tally.n for root in roots) >= MIN_GAMES_TO_STORE_LEVELS
        else nullcontext()
    )


def grow_by_level(
    specs: Sequence[TreeSpec],
    find_best_splits: Callable[[Level, list[Tree[Tally]]], list[Row]],
) -> list[Tree[Tally]]:
    """Grow trees level by level, calling ``find_best_splits`` with each level and the trees built so far.

    Each split row identifies its node by ``grp`` (group index) and ``twin`` (position within the group), and has
    a ``token``, an ``occurrence``, and their ``n`` and ``total``.
    """
    node_stats = [{ROOT: spec.root} for spec in specs]
    splits: list[dict[int, Split]] = [{} for _ in specs]
    frontier = _init_root_nodes(specs)
    while level := _group_equivalent_nodes(frontier):
        frontier = []
        for best in find_best_splits(level, list(map(Tree, node_stats, splits))):
            parent = level[best.grp][best.twin]
            left, right = parent.children(
                best.token, best.occurrence, Tally(best.n, best.total)
            )
            splits[parent.tree][parent.node] = Split(
                best.token, best.occurrence - 0.5, left.node, right.node
            )
            node_stats[parent.tree] |= {left.node: left.tally, right.node: right.tally}
            if left.may_split or right.may_split:
                frontier += sorted((left, right), key=lambda child: child.tally.n)
    return list(map(Tree, node_stats, splits))


def find_larger_children(parent_level: Level, level: Level) -> list[list[int]]:
    """For each group in ``parent_level``, return the group indices in ``level`` of its larger children."""
    children_by_path = {group[0].path: [] for group in parent_level}
    for larger_grp in range(1, len(level), 2):
        children_by_path[level[larger_grp][0].path[:-1]].append(larger_grp)
    return list(children_by_path.values())


def resolve_token_hashes(trees: Sequence[Tree], vocabulary: DataFrame) -> list[Tree]:
    """Replace the token hashes in trained trees with text from the ``token`` column of ``vocabulary``."""
    hash_literals = ", ".join(
        f"{token_hash}L" for token_hash in TreeRouter(trees).tokens
    )
    if not hash_literals:
        return list(trees)
    matches = vocabulary.selectExpr("xxhash64(token) AS fingerprint", "token").filter(
        f"fingerprint IN ({hash_literals})"
    )
    token_by_hash = dict(matches.distinct().collect())
    return [tree.rename_tokens(token_by_hash) for tree in trees]


def _init_root_nodes(specs: Sequence[TreeSpec]) -> list[_Bud]:
    roots = (_Bud(spec, index, ROOT, spec.root) for index, spec in enumerate(specs))
    return [root for root in roots if root.may_split]


def _group_equivalent_nodes(nodes: Sequence[_Bud]) -> Level:
    """Group nodes by path so that their statistics are computed only once.

    Trees trained on the same rows often start with the same splits, so their nodes contain the same games.
    Below the roots, nodes come in sibling pairs with the smaller first, and the groups preserve that order.
    """
    nodes_by_path = defaultdict(list)
    for node in nodes:
        nodes_by_path[node.path].append(node)
    return list(nodes_by_path.values())


class _LevelAggregator:
    """Aggregates statistics over the games containing each token, one level at a time.

    If ``scratch_dir`` is set, each level's statistics are written there. The next level then aggregates only the
    smaller of two siblings, which for a rare token is a small fraction of the games, and derives the larger one
    by subtracting from their parent.
    """

    def __init__(
        self, rows: DataFrame, token_filter: TokenFilter, scratch_dir: str | None
    ):
        self._rows = rows
        self._token_filter = token_filter
        self._folder = scratch_dir
        self._above: tuple[DataFrame, Level] | None = None

    def tally(self, level: Level, router: TreeRouter) -> DataFrame:
        group_indices = range(0, len(level), 2 if self._above else 1)
        grp_by_node = {
            (level[grp][0].tree, level[grp][0].node): grp for grp in group_indices
        }
        tree_expr = f"{array_literal((group[0].tree for group in level), 'int')}[grp]"
        occurrences = explode_occurrences(
            _route_rows_to_nodes(self._rows, router, grp_by_node)
        )
        token_stats = self._token_filter.tally_holders(occurrences, tree_expr)
        if self._above:
            token_stats = _with_larger_siblings(token_stats, level, *self._above)

        nodes = [node for group in level for node in group]
        if self._folder and any(
            node.depth + 1 < node.seedling.max_depth for node in nodes
        ):
            # A token that occurs in too few games at this level cannot give a valid split at deeper levels either.
            frequent_stats = token_stats.filter(
                f"n >= {min(node.seedling.min_games for node in nodes)}"
            )
            token_stats = write_table(
                frequent_stats, f"{self._folder}/level-{nodes[0].depth}"
            )
            self._above = token_stats, level
        return token_stats


def _route_rows_to_nodes(
    rows: DataFrame, router: TreeRouter, grp_by_node: dict[tuple[int, int], int]
) -> DataFrame:
    """Return each row once per tree in which it reaches a node in ``grp_by_node``, with that node's ``grp``."""
    grp_expr = router.lookup(
        router.descend("tree", "relevant"),
        "int",
        lambda tree, node: grp_by_node.get((tree, node)),
    )
    # Route each row through all its trees before exploding to avoid copying the token array for each tree.
    reached = f"transform(array({router.relevant_tokens('tokens')}), relevant -> transform(trees, tree -> {grp_expr}))[0]"
    return (
        rows.selectExpr("tokens", "n", "total", f"{reached} AS reached")
        .selectExpr("* EXCEPT (reached)", "explode_outer(reached) AS grp")
        .filter("grp IS NOT NULL")
    )


def _with_larger_siblings(
    smaller_stats: DataFrame, level: Level, parents: DataFrame, parent_level: Level
) -> DataFrame:
    """Return statistics for both siblings, deriving the larger one's by subtracting the smaller from the parent."""
    larger_children = array_literal(
        find_larger_children(parent_level, level), "array<int>"
    )
    parent_stats = parents.selectExpr(
        "token", "occurrence", f"explode({larger_children}[grp]) AS grp", "n", "total"
    )
    deltas = smaller_stats.selectExpr(
        "token",
        "occurrence",
        "stack(2, grp, n, total, grp + 1, -n, -total) AS (grp, n, total)",
    )
    return aggregate_token_stats(parent_stats.unionByName(deltas))


def _best_splits(token_stats: DataFrame, level: Level) -> list[Row]:
    """Return each node's split with the largest reduction in weighted target variance, breaking ties by token hash.

    For binary labels, variance is half the Gini impurity. Up to a factor that is constant across a node's
    splits, the gain is ``contrast ** 2`` divided by the product of the two children's weights. The contrast is
    exactly zero when both children have the same mean, so floating-point error is never mistaken for a gain.
    """

    def to_struct_fields(node: _Bud) -> dict[str, float]:
        weight_0, weight_1 = node.seedling.weights
        return asdict(node.tally) | dict(
            min_games=node.seedling.min_games, weight_0=weight_0, weight_1=weight_1
        )

    def weight_expr(n: str, total: str) -> str:
        return f"(bud.weight_0 * ({n}) + (bud.weight_1 - bud.weight_0) * ({total}))"

    nodes_literal = array_literal(
        ([to_struct_fields(node) for node in group] for group in level),
        f"array<{_FRONTIER_NODE_TYPE}>",
    )
    contrast = "(total * bud.n - bud.total * n)"
    gain = f"{contrast} * {contrast} / ({weight_expr('n', 'total')} * {weight_expr('bud.n - n', 'bud.total - total')})"
    candidates = token_stats.selectExpr(
        "*", f"posexplode({nodes_literal}[grp]) AS (twin, bud)"
    ).filter(f"n >= bud.min_games AND bud.n - n >= bud.min_games AND {contrast} <> 0")
    best_split_expr = (
        f"min(struct(-{gain}, token, occurrence, n, total, grp, twin)) AS split"
    )
    return [
        row.split
        for row in aggregate(candidates, ["grp", "twin"], best_split_expr).collect()
    ]
