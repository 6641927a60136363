"""Assemble a stored model from trunks and fitted branches without collecting the branches."""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from cuvee.learners.bins import N_BINS
from cuvee.learners.blocks import iter_records
from cuvee.learners.growth import NODE, BinnedTree
from cuvee.learners.spread import Trunk
from cuvee.models.signature import Signature
from cuvee.models.stored import (
    PACKED_SUBTREE_SCHEMA,
    StoredEnsemble,
    partition_by_tree,
    pack_subtree,
)
from cuvee.session import create_small_df

# Ensembles whose total leaf count could exceed this limit are not collected to the driver.
MAX_COLLECTED_LEAVES = 1_000_000


def can_collect(n_trees: int, max_depth: float, n_rows: int) -> bool:
    return n_trees * min(2 ** min(max_depth, 64), n_rows) <= MAX_COLLECTED_LEAVES


def assemble_ensemble(
    learner: str,
    signature: Signature,
    edges: np.ndarray,
    trunks: Sequence[Trunk],
    branches_df: DataFrame,
    leaf_scale: float = 1.0,
) -> StoredEnsemble:
    """Write an ensemble with one tree per trunk, matching branches to trunks by `tree_no`."""

    def pack_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in iter_records(batches):
            trunk = trunks[record["tree_no"]]
            if record["node"] is None:
                subtree = BinnedTree(trunk.tree.nodes.copy())
                subtree.nodes["value"][list(trunk.branches)] = 0
            else:
                subtree = _prepend_split_path(
                    trunk.tree, record["node"], np.frombuffer(record["content"], NODE)
                )
            subtree.nodes["value"] *= leaf_scale
            tree = subtree.to_tree(edges)
            if record["node"] is None or tree.value[tree.is_leaf()].any():
                yield pack_subtree(record["tree_no"], tree)

    trunk_rows = ({"tree_no": tree_no} for tree_no in range(len(trunks)))
    trunks_df = create_small_df(
        branches_df.sparkSession, trunk_rows, "tree_no int, node int, content binary"
    )
    subtrees_df = (
        branches_df.where(col("tree_no") < len(trunks))
        .select(*trunks_df.columns)
        .union(trunks_df)
    )
    partitioned_df = partition_by_tree(subtrees_df, length("content") / NODE.itemsize)
    packed_df = partitioned_df.mapInArrow(pack_subtrees, PACKED_SUBTREE_SCHEMA)
    return StoredEnsemble.write_packed(learner, signature, len(trunks), packed_df)


def _prepend_split_path(
    trunk_tree: BinnedTree, leaf: int, branch: np.ndarray
) -> BinnedTree:
    """Prepend the splits from the trunk's root to `leaf` to a branch. All other paths predict 0."""
    left = trunk_tree.nodes["left"]
    parent = np.zeros(len(trunk_tree.nodes), np.intp)
    internal_nodes = np.flatnonzero(left != np.arange(len(left)))
    parent[left[internal_nodes]] = parent[left[internal_nodes] + 1] = internal_nodes
    path = [leaf]
    while path[-1]:
        path.append(parent[path[-1]])

    nodes, idx = np.zeros(2 * len(path) - 1, NODE), 0
    nodes["left"], nodes["last_left_bin"] = np.arange(len(nodes)), N_BINS
    for first_child, (node, child) in zip(
        itertools.count(1, 2), itertools.pairwise(path[::-1])
    ):
        nodes[idx] = trunk_tree.nodes[node]
        nodes["left"][idx] = first_child
        idx = first_child + child - left[node]
    return BinnedTree(nodes).with_branches({idx: branch})
