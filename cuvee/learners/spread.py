"""Distributed training of many trees at once.

Follows PLANET (Panda et al., 2009). The top of a tree, its *trunk*, is split using histograms that
Spark aggregates over all partitions, with one aggregation per level for all trees. At deeper
levels, the histograms would be larger than the rows they summarise, so each node with few enough
rows becomes a *branch*: a subtree whose rows are co-located by one shuffle. Tasks then grow the
branches in parallel. Both phases choose splits with the same criterion and the same sums, so where
the trunk ends has no effect on the resulting tree.
"""

import itertools
import math
import pickle
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import from_arrow_schema

from cuvee.learners.bins import N_BINS
from cuvee.learners.blocks import iter_records
from cuvee.learners.growth import (
    NODE,
    BinnedTree,
    TreeGrowthParams,
    grow_branch,
    grow_trees,
    build_histograms,
)
from cuvee.models.stored import read_batches
from cuvee.models.trees import check_size, pick
from cuvee.session import Scratch
from cuvee.sources.folders import Folder

# Maximum number of rows in a branch.
BRANCH_ROWS = 250_000

_NODES_PER_PASS = 1024
_MAX_CLOSURE_BYTES = 2**16
_MAX_DIRECT_COLLECT_TASKS = 64

# Whole trees with few rows are grown in batches, flushed at this many trees or rows.
_TREES_PER_BATCH = 64
_ROWS_PER_BATCH = 20_000

# Trees up to this depth can skip the row shuffle: if one level below the root needs an aggregation
# pass, all levels use one.
_SHALLOW_DEPTH = 6

# Up to this many histograms (blocks * nodes) are collected to the driver without pre-aggregation.
_MAX_DIRECT_COLLECT_HISTOGRAMS = 64

# Messages emitted by tasks. `content` holds a node's rows, its finished branch, or evaluation sums.
_MESSAGE_SCHEMA = pa.schema(
    {
        "owner": pa.string(),
        "tree_no": pa.int32(),
        "node": pa.int32(),
        "task": pa.int32(),
        "content": pa.binary(),
    }
)
_MESSAGE_KEY_COLUMNS = ("owner", "tree_no", "node")
_EVAL_NODE_ID = -1

# Identifies a tree by its owning model and its index within that model.
TreeKey = tuple[str, int]


class Trunk:
    """The top levels of a tree, grown from distributed histograms.

    `crowded` lists the leaves awaiting histograms, and `branches` maps branch roots to row counts.

    A trunk whose leaves are all branches can be shared by up to `max_trees` consecutive trees. Its
    tasks then grow successive branches from the rows they already hold.
    """

    def __init__(
        self,
        params: TreeGrowthParams,
        lot: int = 0,
        is_crowded: bool = True,
        max_trees: int = 1,
    ):
        self.rule = params
        self.tree = BinnedTree.leaf(lot)
        self._max_trees = max_trees
        self.crowded: list[int] = [0] if is_crowded else []
        self.branches: dict[int, float] = {} if is_crowded else {0: 0}
        self._is_whole_tree = False
        # Maps a pending leaf to its larger sibling and parent histogram, for histogram subtraction.
        self._siblings: dict[int, tuple[int, np.ndarray]] = {}

    def keys_from(self, first_key: TreeKey) -> list[TreeKey]:
        """Return the keys of the trees that share this finished trunk."""
        has_only_branches = len(self.tree.nodes) == 2 * len(self.branches) - 1
        n_trees = self._max_trees if has_only_branches else 1
        return [(first_key[0], first_key[1] + offset) for offset in range(n_trees)]

    def split(self, histograms: np.ndarray, branch_rows: int) -> None:
        """Split the first pending leaves using their gradient, hessian and row count histograms."""
        n_nodes = histograms.shape[1]
        nodes, self.crowded = self.crowded[:n_nodes], self.crowded[n_nodes:]
        nodes, histograms = self._with_siblings(nodes, histograms)
        split_idx, children, sums = self.tree.split(
            nodes, histograms.cumsum(axis=3), self.rule
        )
        can_split = self.rule.may_split(sums, self.tree.nodes["depth"][children])
        is_large = sums[2] > branch_rows
        if (
            nodes[0] == 0
            and self._max_trees == 1
            and self.rule.max_depth <= _SHALLOW_DEPTH
        ):
            self._is_whole_tree = (can_split & is_large).any()
        is_pending = can_split & (is_large | self._is_whole_tree)
        both_pending = is_pending.all(axis=1)
        self.crowded += children[is_pending & ~both_pending[:, None]].tolist()
        for i in np.flatnonzero(both_pending):
            smaller, larger = children[i, sums[2, i].argsort()].tolist()
            self.crowded.append(smaller)
            self._siblings[smaller] = larger, histograms[:, split_idx[i]].copy()
        is_branch = ~is_pending & ~is_large & (can_split | (self._max_trees > 1))
        self.branches |= zip(children[is_branch].tolist(), sums[2][is_branch].tolist())

    def _with_siblings(
        self, nodes: list[int], histograms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        hist_by_node = dict(zip(nodes, histograms.swapaxes(0, 1)))
        for node in nodes:
            if node in self._siblings:
                sibling, parent_hist = self._siblings.pop(node)
                hist_by_node[sibling] = parent_hist - hist_by_node[node]
        return np.array(list(hist_by_node)), np.stack(
            list(hist_by_node.values()), axis=1
        )


@dataclass(eq=False)
class PersistedTrees:
    """All trees that share a finished trunk, with their branches stored in Parquet `files`."""

    trunk: Trunk
    files: list[str]
    leaf_scale: float = 1.0

    def add_leaves(self, sums: np.ndarray, bins: np.ndarray) -> None:
        """Add each row's leaf values to `sums` in place, reading the branches in batches."""
        leaf_ids = self.trunk.tree.leaves_of(bins)
        bins = np.ascontiguousarray(bins)
        trunk_values = self.trunk.tree.nodes["value"] * self.leaf_scale
        trunk_values[list(self.trunk.branches)] = 0
        sums += trunk_values.take(leaf_ids)
        records = iter_records(read_batches(self.files, ["node", "content"]))
        for node, node_records in itertools.groupby(records, itemgetter("node")):
            rows = np.flatnonzero(leaf_ids == node)
            node_bins = bins.take(rows, axis=0)
            for record in node_records:
                branch = BinnedTree(np.frombuffer(record["content"], NODE))
                sums[rows] += (
                    branch.nodes["value"][branch.leaves_of(node_bins)] * self.leaf_scale
                )


def read_persisted_branches(folder: Folder) -> DataFrame:
    """Recursively read the branches that `TreeGrower.grow` wrote under a folder."""
    reader = folder.spark.read.schema(from_arrow_schema(_MESSAGE_SCHEMA))
    return reader.parquet(folder.path, recursiveFileLookup=True)


@dataclass(frozen=True)
class TreeGrower:
    """Grows trees over data blocks using learner-specific callbacks.

    `rows_of(block)` yields each tree's rows in a block, of type `dtype`, and `terms_of(rows)`
    returns their gradients and hessians. The optional evaluation callback
    `review(key, rows, leaf_values)` updates the rows for the next tree, and its results are summed
    over all rows in the job that finishes the tree.
    If `n_blocks` is known to be small, passes skip the shuffle that aggregates their results.
    `catch_up(key, rows)` brings rows up to date in place; a pass calls it only on rows it needs.
    """

    dtype: np.dtype
    rows_of: Callable[[dict], Iterable[tuple[TreeKey, np.ndarray]]]
    terms_of: Callable[[np.ndarray], np.ndarray]
    review: Callable[[TreeKey, np.ndarray, np.ndarray], np.ndarray] | None = None
    n_blocks: float = math.inf
    catch_up: Callable[[TreeKey, np.ndarray], None] | None = None

    def histograms(
        self, rows: np.ndarray, slots: np.ndarray, n_nodes: int
    ) -> np.ndarray:
        row_stats = np.vstack([self.terms_of(rows), np.ones(len(rows))])
        return build_histograms(rows["bins"], row_stats, slots, n_nodes)

    def grow_trunks(
        self, blocks: DataFrame, trunks: Mapping[TreeKey, Trunk], branch_rows: int
    ) -> None:
        """Split until no trunk has pending leaves, limiting the leaves per aggregation."""
        while pending := [
            (key, node) for key, trunk in trunks.items() for node in trunk.crowded
        ]:
            nodes_by_tree = defaultdict(list)
            for key, node in pending[:_NODES_PER_PASS]:
                nodes_by_tree[key].append(node)
            for key, sums in self._summed(blocks, trunks, dict(nodes_by_tree)).items():
                trunks[key].split(sums, branch_rows)

    def _summed(
        self,
        blocks: DataFrame,
        trunks: Mapping[TreeKey, Trunk],
        nodes_by_tree: dict[TreeKey, list[int]],
    ) -> dict[TreeKey, np.ndarray]:
        ends = np.cumsum([len(nodes) for nodes in nodes_by_tree.values()])
        shape = (3, ends[-1], *self.dtype["bins"].shape, N_BINS)
        trees = {key: trunks[key].tree for key in nodes_by_tree}

        def split_by_tree(sums: np.ndarray) -> dict[TreeKey, np.ndarray]:
            return dict(zip(nodes_by_tree, np.split(sums, ends[:-1], axis=1)))

        def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            sums = np.zeros(shape)
            sums_by_tree = split_by_tree(sums)
            for key, rows in itertools.chain.from_iterable(
                map(self.rows_of, iter_records(batches))
            ):
                if key in nodes_by_tree:
                    node_to_slot = np.full(len(trees[key].nodes), -1)
                    node_to_slot[nodes_by_tree[key]] = np.arange(
                        len(nodes_by_tree[key])
                    )
                    slots = pick(node_to_slot, trees[key].leaves_of(rows["bins"]))
                    selected = np.flatnonzero(slots >= 0)
                    rows = rows.take(selected)
                    if self.catch_up:
                        self.catch_up(key, rows)
                    sums_by_tree[key] += self.histograms(
                        rows, slots[selected], len(nodes_by_tree[key])
                    )
            return sums

        def emit_compressed_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {"sums": [_compress_sums(aggregate_partition(batches))]}
            )

        if self.n_blocks * ends[-1] <= _MAX_DIRECT_COLLECT_HISTOGRAMS:
            partials = blocks.mapInArrow(emit_compressed_sums, "sums binary").collect()
            return split_by_tree(
                sum(_decompress_sums(row.sums) for row in partials).reshape(shape)
            )

        def emit_sparse_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = aggregate_partition(batches)
            cells = np.flatnonzero(sums[2])
            columns = [cells, *sums.reshape(3, -1)[:, cells]]
            yield pa.record_batch(columns, ["cell", "gradient", "hessian", "n_rows"])

        schema = "cell bigint, gradient double, hessian double, n_rows double"
        grouped = blocks.mapInArrow(emit_sparse_sums, schema).groupBy("cell")
        cells, *columns = grouped.sum("gradient", "hessian", "n_rows").toArrow().columns
        sums = np.zeros(shape)
        sums.reshape(3, -1)[:, cells.to_numpy()] = [
            values.to_numpy() for values in columns
        ]
        return split_by_tree(sums)

    def grow_branches(
        self,
        blocks: DataFrame,
        trunks: Mapping[TreeKey, Trunk],
        n_tasks: int,
        trunk_factory: Callable[[TreeKey], Trunk] | None = None,
    ) -> DataFrame:
        """Return one row per branch: `owner`, `tree_no`, `node` and serialised nodes in `content`.

        Trees missing from `trunks` get a root-only trunk from `trunk_factory` on the executors.
        They must share the same growth parameters, and `review` is not called for them.
        """
        task_by_branch = _assign_branches_to_tasks(trunks, n_tasks)
        dtype = self.dtype
        get_grad_hess = self.terms_of
        evaluate = self.review

        def get_trunk(key: TreeKey) -> Trunk:
            return trunks.get(key) or trunk_factory(key)

        def make_message(key: TreeKey, node: int, content: np.ndarray) -> tuple:
            task = task_by_branch.get(
                (key, node), zlib.crc32(repr(key).encode()) % n_tasks
            )
            return (
                *key,
                node,
                task,
                _compress_sums(content) if node == _EVAL_NODE_ID else content.tobytes(),
            )

        def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            eval_sums = defaultdict(float)
            for key, rows in itertools.chain.from_iterable(
                map(self.rows_of, iter_records(batches))
            ):
                if self.catch_up:
                    self.catch_up(key, rows)
                trunk = get_trunk(key)
                leaf_ids = trunk.tree.leaves_of(rows["bins"])
                if evaluate and not trunk.branches:
                    eval_sums[key] += evaluate(
                        key, rows, trunk.tree.nodes["value"].take(leaf_ids)
                    )
                    continue
                leaf_ids = leaf_ids.astype(np.min_scalar_type(len(trunk.tree.nodes)))
                order = leaf_ids.argsort(kind="stable")
                nodes, starts = np.unique(leaf_ids.take(order), return_index=True)
                for node, node_rows in zip(
                    nodes.tolist(), np.split(rows.take(order), starts[1:])
                ):
                    if node in trunk.branches:
                        yield make_message(key, node, node_rows)
                    elif evaluate:
                        eval_sums[key] += evaluate(
                            key, node_rows, trunk.tree.nodes["value"][node]
                        )
            yield from (
                make_message(key, _EVAL_NODE_ID, sums)
                for key, sums in eval_sums.items()
            )

        def grow_tree_batch(
            tree_batch: Mapping[TreeKey, np.ndarray],
        ) -> Iterator[tuple]:
            batch_trunks = list(map(trunk_factory, tree_batch))
            row_counts = list(map(len, tree_batch.values()))
            rows = np.frombuffer(b"".join(tree_batch.values()), dtype)
            leaves = [trunk.tree for trunk in batch_trunks]
            params = batch_trunks[0].rule
            tree_nodes = grow_trees(
                leaves, row_counts, rows["bins"], get_grad_hess(rows), params
            )
            yield from (
                make_message(key, 0, nodes)
                for key, nodes in zip(tree_batch, tree_nodes)
            )

        def grow_partition_branches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple]:
            eval_sums, tree_batch = defaultdict(float), {}
            for message_key, messages in itertools.groupby(
                iter_records(batches), itemgetter(*_MESSAGE_KEY_COLUMNS)
            ):
                key, node, payloads = (
                    message_key[:2],
                    message_key[2],
                    map(itemgetter("content"), messages),
                )
                if node == _EVAL_NODE_ID:
                    eval_sums[key] += sum(map(_decompress_sums, payloads))
                    continue
                trunk = trunks.get(key)
                rows = np.frombuffer(bytearray().join(payloads), dtype)
                if not trunk:
                    tree_batch[key] = rows
                    if (
                        len(tree_batch) >= _TREES_PER_BATCH
                        or sum(map(len, tree_batch.values())) >= _ROWS_PER_BATCH
                    ):
                        yield from grow_tree_batch(tree_batch)
                        tree_batch = {}
                    continue
                for tree_key in trunk.keys_from(key):
                    branch = BinnedTree.leaf(*trunk.tree.nodes[["lot", "depth"]][node])
                    leaf_ids = grow_branch(
                        branch, rows["bins"], get_grad_hess(rows), trunk.rule
                    )
                    yield make_message(tree_key, node, branch.nodes)
                    if evaluate:
                        eval_sums[tree_key] += evaluate(
                            tree_key, rows, branch.nodes["value"][leaf_ids]
                        )
            if tree_batch:
                yield from grow_tree_batch(tree_batch)
            yield from (
                make_message(key, _EVAL_NODE_ID, sums)
                for key, sums in eval_sums.items()
            )

        routed = _map_to_messages(blocks, route_rows)
        if not task_by_branch and not trunk_factory:
            return routed
        shuffled = routed.repartitionById(n_tasks, "task").sortWithinPartitions(
            *_MESSAGE_KEY_COLUMNS
        )
        return _map_to_messages(shuffled, grow_partition_branches)

    def grow(
        self,
        blocks: DataFrame,
        trunks: Mapping[TreeKey, Trunk],
        branch_rows: int,
        output_folders: Mapping[str, Folder] | None = None,
    ) -> dict[TreeKey, tuple[BinnedTree | PersistedTrees, np.ndarray | None]]:
        """Grow the trees to completion and return each with its summed evaluation results.

        An owner with a single trunk may specify a new folder in `output_folders`; its branches are
        then written there instead of being collected to the driver.
        """
        self.grow_trunks(blocks, trunks, branch_rows)
        n_tasks = count_branch_tasks(blocks, trunks)
        messages = self.grow_branches(blocks, trunks, n_tasks)
        if not any(trunk.branches for trunk in trunks.values()):
            n_tasks = self.n_blocks
        if output_folders:
            with _persist_branches(messages, output_folders) as remaining:
                branches, eval_sums = _collect_results(remaining, n_tasks)
        else:
            branches, eval_sums = _collect_results(messages, n_tasks)
        results = {}
        for first_key, trunk in trunks.items():
            folder = (output_folders or {}).get(first_key[0])
            persisted = folder and PersistedTrees(
                trunk, read_persisted_branches(folder).inputFiles()
            )
            for key in trunk.keys_from(first_key):
                results[key] = persisted or trunk.tree.with_branches(
                    branches[key]
                ), eval_sums.get(key)
        return results


@contextmanager
def _persist_branches(
    parcels: DataFrame, folders: Mapping[str, Folder]
) -> Iterator[DataFrame]:
    """Write the given owners' branches to their `folders`.

    Yields the remaining messages, which can be read inside the `with` block.
    """
    should_persist = col("owner").isin(*folders) & (col("node") != _EVAL_NODE_ID)
    tagged = parcels.withColumn("keeper", when(should_persist, col("owner")))
    with Scratch(parcels.sparkSession) as scratch:
        staged = scratch.hold(
            tagged.sortWithinPartitions("keeper", "node", "tree_no"), ["keeper"]
        )
        yield staged.where(col("keeper").isNull()).drop("keeper")
        for owner, folder in folders.items():
            folder.create()
            if scratch.holds(partition_dir := f"keeper={owner}"):
                (scratch / partition_dir).move_into(folder)


def _collect_results(parcels: DataFrame, n_tasks: float) -> tuple[dict, dict]:
    """Collect each tree's branches, keyed by node, and its summed evaluation results."""
    if n_tasks > _MAX_DIRECT_COLLECT_TASKS:
        parcels = _map_to_messages(parcels.repartition("owner"), _combine_messages)
    branches, eval_sums = defaultdict(dict), {}
    for *key, node, _, content in _combine_messages(parcels.toArrow().to_batches()):
        if node == _EVAL_NODE_ID:
            eval_sums[tuple(key)] = _decompress_sums(content)
        else:
            branches[tuple(key)][node] = np.frombuffer(content, NODE)
    return branches, eval_sums


def count_branch_tasks(blocks: DataFrame, trunks: Mapping[TreeKey, Trunk]) -> int:
    """Return the number of tasks needed to grow the branches of `trunks`."""
    row_counts = [
        n_rows for trunk in trunks.values() for n_rows in trunk.branches.values()
    ]
    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    return max(
        min(len(row_counts), parallelism), int(sum(row_counts) // (8 * BRANCH_ROWS)), 1
    )


def _assign_branches_to_tasks(
    trunks: Mapping[TreeKey, Trunk], n_tasks: int
) -> dict[tuple[TreeKey, int], int]:
    """Assign branches to tasks in snake order, largest first, to balance the load."""
    row_counts = {
        (key, node): n
        for key, trunk in trunks.items()
        for node, n in trunk.branches.items()
    }
    task_ids = itertools.cycle([*range(n_tasks), *reversed(range(n_tasks))])
    return dict(zip(sorted(row_counts, key=row_counts.get, reverse=True), task_ids))


def _compress_sums(sums: np.ndarray) -> bytes:
    """Compress sums losslessly. Byte shuffling helps because they have few significant digits."""
    return zlib.compress(sums.ravel().view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _decompress_sums(content: bytes) -> np.ndarray:
    return (
        np.frombuffer(zlib.decompress(content), np.uint8)
        .reshape(8, -1)
        .T.ravel()
        .view(float)
    )


def _combine_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Forward branches, enforcing the model size limit, and sum evaluation results per tree."""
    eval_sums, n_nodes = defaultdict(float), Counter()
    for owner, tree_no, node, task, content in map(dict.values, iter_records(batches)):
        if node == _EVAL_NODE_ID:
            eval_sums[owner, tree_no] += _decompress_sums(content)
        else:
            n_nodes[owner] += len(content) // NODE.itemsize
            check_size(n_nodes[owner])
            yield owner, tree_no, node, task, content
    yield from (
        (*key, _EVAL_NODE_ID, 0, _compress_sums(sums))
        for key, sums in eval_sums.items()
    )


def _map_to_messages(
    df: DataFrame, partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]
) -> DataFrame:
    # `partition_fn` captures trees. Broadcasting large ones is faster than sending a closure.
    serialized_fn = cloudpickle.dumps(partition_fn)
    if len(serialized_fn) > _MAX_CLOSURE_BYTES:
        serialized_fn = df.sparkSession.sparkContext.broadcast(serialized_fn)

    def map_partition(batches):
        fn = pickle.loads(
            serialized_fn if isinstance(serialized_fn, bytes) else serialized_fn.value
        )
        for messages in itertools.batched(fn(batches), 32):
            yield pa.record_batch(list(map(list, zip(*messages))), _MESSAGE_SCHEMA)

    return df.mapInArrow(map_partition, from_arrow_schema(_MESSAGE_SCHEMA))
