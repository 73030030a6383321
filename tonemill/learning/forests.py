"""Train and cross-validate random forests whose trees are too large to collect on the driver.

The node count of a deep tree grows with the row count, and tuning only needs its predictions. So
only the few large nodes (the "top tree") are split using full passes over the data. Rows in small
nodes are then shuffled to tasks that grow those subtrees to full depth and score the validation
rows shuffled with them. As in MLlib, each tree uses Poisson bootstrap weights, each node splits by
Gini impurity on a random subset of sqrt(buckets) features, and leaves vote with their class
probabilities. Trees are not pruned.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tonemill.learning.counts import (
    Counts,
    count_blocks,
    distinct_pairs,
    listed_counts,
    narrowed,
)
from tonemill.learning.trees import (
    Histogram,
    Router,
    Tree,
    confusion_matrix,
    grow,
    weighted_f,
)

if TYPE_CHECKING:
    from tonemill.learning.classifier import TrainingData

# Forests trained on up to this many rows are small enough to fit individually.
SMALL_FOREST_ROWS = 50_000
# Nodes with up to this many rows are grown within one task, in groups of about this many rows.
BRANCH_ROWS = 20_000

_BLOCKS_PER_TASK = 16
_NO_FOLD = -1

# (held-out fold, index of the tree in that fold's forest)
TreeKey = tuple[int, int]


class Block(NamedTuple):
    """The rows of one fold in one partition. ``weights`` has one row per tree."""

    partition: int
    fold: int
    counts: Counts
    labels: np.ndarray
    weights: np.ndarray


def validate_forests(
    training: TrainingData,
    candidates: Sequence[tuple[int, RandomForestClassifier]],
    folds: Sequence[int],
) -> dict[tuple[int, int], float]:
    """Return weighted F1 keyed by (candidate index, fold), or an empty dict for small datasets.

    Forests that differ only in depth are trained once, then evaluated truncated to each depth.
    """
    if training.count <= SMALL_FOREST_ROWS:
        return {}
    depths_by_config, scores = defaultdict(dict), {}
    for candidate_idx, (buckets, forest) in enumerate(candidates):
        params = forest.getNumTrees(), forest.getSeed(), forest.getBootstrap()
        depths_by_config[buckets, forest.getLabelCol(), params][
            candidate_idx
        ] = forest.getMaxDepth()
    for (buckets, label_col, params), depths in depths_by_config.items():
        forests = CrossValidationForests(
            buckets, len(training.label_counts), [*depths.values()], *params
        )
        matrices_by_fold = forests.confusions(
            training.for_estimator(buckets), label_col, folds
        )
        for fold, matrices in matrices_by_fold.items():
            scores |= {
                (candidate_idx, fold): weighted_f(matrix)
                for candidate_idx, matrix in zip(depths, matrices)
            }
    return scores


@dataclass(frozen=True)
class CrossValidationForests:
    """One forest per fold, trained on the other folds and evaluated at each of ``depths``."""

    buckets: int
    classes: int
    depths: Sequence[int]
    trees: int
    seed: int
    bootstrap: bool = True
    branch_rows: int = BRANCH_ROWS

    def confusions(self, df: DataFrame, label_col: str, folds: Sequence[int]) -> dict:
        """Return a confusion matrix per fold and depth. ``df`` needs ``fold`` and ``features``."""
        with self._tops(df, label_col, folds) as (blocks, top_trees, pairs):
            return self._finish_and_test(blocks, top_trees, pairs)

    @contextmanager
    def on_all_rows(self, df: DataFrame, label_col: str) -> Iterator[RDD]:
        """Train a forest with no held-out fold and yield an RDD with one tree per partition."""
        single_fold_df = df.withColumn("fold", lit(0))
        with self._tops(single_fold_df, label_col, [_NO_FOLD]) as (
            blocks,
            top_trees,
            pairs,
        ):
            plan_bc, groups = self._dealt(blocks, top_trees)

            def grow_subtrees(group: tuple) -> tuple:
                (_, tree_idx, group_id), _ = group
                top_tree, tree = self._finished(*group, plan_bc.value, pairs)
                return tree_idx, (group_id, tree.beyond(top_tree))

            def assemble_tree(tree_idx: int, parts: Iterable[tuple]) -> Iterator[Tree]:
                top_tree, _ = plan_bc.value[_NO_FOLD, tree_idx]
                subtrees = dict(part for _, part in parts)
                yield top_tree.grafted(
                    [subtrees[group_id] for group_id in sorted(subtrees)]
                )

            subtrees_by_tree = groups.map(grow_subtrees).partitionBy(self.trees, int)
            trees = subtrees_by_tree.mapPartitionsWithIndex(assemble_tree)
            yield trees
            trees.cleanShuffleDependencies()
            plan_bc.destroy()

    @contextmanager
    def _tops(
        self, df: DataFrame, label_col: str, folds: Sequence[int]
    ) -> Iterator[tuple]:
        """Split the large nodes, then yield the cached blocks, top trees and distinct pairs."""
        feature_counts = listed_counts(df, label_col, "fold")
        pairs = distinct_pairs(feature_counts)
        blocks = count_blocks(
            feature_counts, pairs, [label_col, "fold"]
        ).mapPartitionsWithIndex(self._bagged)
        tree_keys = [
            (fold, tree_idx) for fold in folds for tree_idx in range(self.trees)
        ]
        blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            top_trees = grow(
                blocks,
                dict.fromkeys(tree_keys, Tree.root(self.classes)),
                dict.fromkeys(tree_keys, pairs),
                self._tally,
                lambda _, tree: self._splittable(tree)
                & (tree.sums[0] > self.branch_rows),
            )
            yield blocks, top_trees, pairs
        finally:
            blocks.unpersist()

    def _dealt(self, blocks: RDD, top_trees: Mapping) -> tuple[Broadcast, RDD]:
        """Broadcast the top trees with their leaf group ids, and shuffle the rows by leaf group."""
        plan = {
            key: (top_tree, self._parcels(top_tree))
            for key, top_tree in top_trees.items()
        }
        num_groups = sum(
            int(group_by_node.max()) + 1 for _, group_by_node in plan.values()
        )
        num_partitions = max(
            blocks.context.defaultParallelism, num_groups // _BLOCKS_PER_TASK
        )
        plan_bc = blocks.context.broadcast(plan)
        chunks = blocks.flatMap(lambda block: self._deal(block, plan_bc.value))
        return plan_bc, chunks.groupByKey(num_partitions)

    def _finish_and_test(
        self, blocks: RDD, top_trees: Mapping, pairs: np.ndarray
    ) -> dict:
        plan_bc, groups = self._dealt(blocks, top_trees)
        subtree_votes = groups.flatMap(
            lambda group: self._branch_votes(*group, plan_bc.value, pairs)
        )
        matrices_rdd = (
            blocks.map(lambda block: self._top_votes(block, plan_bc.value))
            .cogroup(subtree_votes, blocks.getNumPartitions())
            .map(lambda kv: (kv[0][1], self._count_votes(*kv[1])))
            .reduceByKey(np.add, len(top_trees) // self.trees)
        )
        matrices_by_fold = matrices_rdd.collectAsMap()
        matrices_rdd.cleanShuffleDependencies()
        plan_bc.destroy()
        return matrices_by_fold

    def _random(self, *seed_parts: int) -> np.random.Generator:
        return np.random.default_rng(
            [n % 2**64 for n in (self.seed, len(seed_parts), *seed_parts)]
        )

    def _bagged(self, partition_id: int, blocks: Iterable[tuple]) -> Iterator[Block]:
        for counts, labels, folds in blocks:
            draws = self._random(partition_id).poisson(size=(self.trees, len(labels)))
            weights = narrowed(draws if self.bootstrap else np.ones_like(draws))
            for fold in np.unique(folds).tolist():
                row_indices = np.flatnonzero(folds == fold)
                yield Block(
                    partition_id,
                    fold,
                    counts.take(row_indices),
                    labels[row_indices],
                    weights.take(row_indices, 1),
                )

    def _offered(self, tree: Tree, rng: np.random.Generator) -> np.ndarray:
        subset_size = (
            math.ceil(math.sqrt(self.buckets)) if self.trees > 1 else self.buckets
        )
        draws = rng.random((len(tree.open), self.buckets))
        return (
            draws
            <= np.partition(draws, subset_size - 1)[:, subset_size - 1 : subset_size]
        )

    def _values(self, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
        one_hot = labels == np.arange(self.classes)[:, None]
        return np.vstack([weights, one_hot * weights]).astype(float)

    def _splittable(self, tree: Tree) -> np.ndarray:
        return (tree.depth < max(self.depths)) & (
            tree.sums[1:].max(axis=0) < tree.sums[0]
        )

    def _tally(self, block: Block, trees: Mapping[TreeKey, Tree]) -> Iterator[tuple]:
        trees_to_train = {
            key: tree for key, tree in trees.items() if key[0] != block.fold
        }
        router = Router.through(block.counts, trees_to_train.values())
        for key, tree in trees_to_train.items():
            values = self._values(block.labels, block.weights[key[1]])
            feature_mask = self._offered(tree, self._random(*key, len(tree.left)))
            yield key, Histogram.of(
                block.counts, tree, router.leaves(tree), values, feature_mask
            )

    def _parcels(self, top_tree: Tree) -> np.ndarray:
        """Return the group id of each small, splittable leaf, and -1 for all other nodes."""
        is_non_root_leaf = (top_tree.left == np.arange(len(top_tree.left))) & (
            top_tree.depth > 0
        )
        needs_subtree = (
            is_non_root_leaf
            & self._splittable(top_tree)
            & (top_tree.sums[0] <= self.branch_rows)
        )
        cumulative_rows = np.cumsum(top_tree.sums[0] * needs_subtree).astype(np.int64)
        return np.where(needs_subtree, cumulative_rows // self.branch_rows, -1)

    def _deal(self, block: Block, plan: Mapping) -> Iterator[tuple]:
        """Yield the block's rows in chunks keyed by leaf group.

        Training chunks include labels and weights. Validation chunks include their partition and
        row indices, so that votes can be joined back to the source rows.
        """
        router = Router.through(
            block.counts, (top_tree for top_tree, _ in plan.values())
        )
        for (fold, tree_idx), (top_tree, group_by_node) in plan.items():
            is_validation = fold == block.fold
            weights = block.weights[tree_idx]
            leaves = router.leaves(top_tree)
            group_ids = group_by_node.take(leaves)
            leaves = narrowed(leaves)
            selected = np.flatnonzero(
                (group_ids >= 0) & (is_validation | (weights > 0))
            )
            selected = narrowed(
                selected[np.argsort(narrowed(group_ids[selected]), kind="stable")]
            )
            group_starts = np.flatnonzero(np.diff(group_ids[selected], prepend=-1))
            for row_indices in np.split(selected, group_starts)[1:]:
                counts = block.counts.take(row_indices)
                extra_fields = (
                    (block.partition, row_indices)
                    if is_validation
                    else (block.labels[row_indices], weights[row_indices])
                )
                chunk = (
                    counts.lengths,
                    counts.entries,
                    leaves[row_indices],
                    *extra_fields,
                )
                yield (fold, tree_idx, int(group_ids[row_indices[0]])), (
                    is_validation,
                    chunk,
                )

    def _finished(
        self, key: tuple, chunks: Iterable[tuple], plan: Mapping, pairs: np.ndarray
    ) -> tuple[Tree, Tree]:
        """Return the top tree with one group's leaves open, and a copy with them fully grown."""
        fold, tree_idx, group_id = key
        top_tree, group_by_node = plan[fold, tree_idx]
        top_tree = replace(top_tree, open=np.flatnonzero(group_by_node == group_id))
        train_chunks = (chunk for is_validation, chunk in chunks if not is_validation)
        lengths, entries, nodes, labels, weights = map(
            np.concatenate, zip(*train_chunks)
        )
        return top_tree, self._grown_on(
            top_tree,
            Counts(lengths, entries, pairs),
            nodes,
            self._values(labels, weights),
            self._random(fold, tree_idx, len(top_tree.left), group_id),
        )

    def _branch_votes(
        self, key: tuple, chunks: Iterable[tuple], plan: Mapping, pairs: np.ndarray
    ) -> Iterator[tuple]:
        fold, *_ = key
        _, tree = self._finished(key, chunks, plan, pairs)
        if validation_chunks := [
            chunk for is_validation, chunk in chunks if is_validation
        ]:
            *columns, partition_ids, row_indices = zip(*validation_chunks)
            lengths, entries, nodes = map(np.concatenate, columns)
            router = Router.through(Counts(lengths, entries, pairs), [tree])
            num_levels = tree.depth.max() - tree.depth[nodes].min()
            leaves = router.descend(tree, np.arange(len(nodes)), nodes, num_levels)
            votes = np.split(
                self._votes(tree).take(leaves, 0), np.cumsum([*map(len, row_indices)])
            )
            for partition_id, *indexed_votes in zip(partition_ids, row_indices, votes):
                yield (partition_id, fold), indexed_votes

    def _grown_on(
        self, tree: Tree, counts: Counts, nodes: np.ndarray, values: np.ndarray, rng
    ) -> Tree:
        router = Router(counts, np.arange(self.buckets))
        row_indices = np.arange(len(counts))
        while len(tree.open):
            histogram = Histogram.of(
                counts, tree, nodes, values, self._offered(tree, rng)
            )
            tree = tree.split(histogram.totals, histogram.best_splits(counts.pairs))
            tree = tree.open_only(self._splittable(tree))
            nodes = router.descend(tree, row_indices, nodes, 1)
            active = np.flatnonzero(tree.slots(nodes) < len(tree.open))
            if 2 * len(active) < len(row_indices):
                counts = counts.take(active)
                values = values.take(active, 1)
                row_indices = row_indices[active]
                nodes = nodes[active]
        return tree

    def _votes(self, tree: Tree) -> np.ndarray:
        """Return probabilities indexed by (node, depth, class), truncating the tree per depth."""
        nodes = np.arange(len(tree.left))
        internal_nodes = nodes[tree.left != nodes]
        parent = np.zeros_like(nodes)
        parent[tree.left[internal_nodes]] = parent[tree.left[internal_nodes] + 1] = (
            internal_nodes
        )
        terminal_nodes = np.tile(nodes[:, None], len(self.depths))
        while (too_deep := tree.depth[terminal_nodes] > self.depths).any():
            terminal_nodes = np.where(too_deep, parent[terminal_nodes], terminal_nodes)
        return tree.means().T.astype(np.float32)[terminal_nodes]

    def _top_votes(self, block: Block, plan: Mapping) -> tuple:
        forest = [plan[block.fold, tree_idx] for tree_idx in range(self.trees)]
        router = Router.through(block.counts, (top_tree for top_tree, _ in forest))
        votes = np.zeros((len(block.labels), len(self.depths), self.classes))
        for top_tree, group_by_node in forest:
            votes += (self._votes(top_tree) * (group_by_node < 0)[:, None, None]).take(
                router.leaves(top_tree), 0
            )
        return (block.partition, block.fold), (block.labels, votes)

    def _count_votes(
        self, top_tree_votes: Iterable, subtree_votes: Iterable
    ) -> np.ndarray:
        ((labels, votes),) = top_tree_votes
        votes = votes.copy()
        for row_indices, probabilities in subtree_votes:
            votes[row_indices] += probabilities
        predictions_by_depth = votes.argmax(axis=2).T
        return np.array(
            [
                confusion_matrix(labels, predictions, self.classes)
                for predictions in predictions_by_depth
            ]
        )
