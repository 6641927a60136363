"""Serialization and scoring of the tree ensembles stored in `model_trees`.

Scoring uses a vectorized Arrow UDF that receives only the packed features. Nested CASE expressions
would stay in the JVM, but a forest of a few thousand nodes already exceeds Spark's codegen limits.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from cuvee.models.signature import Signature

FOREST = "forest"
BOOSTED = "boosted"

# In-memory models are sent to every executor, so cap their size. This many nodes take about 400 MB.
MAX_MODEL_NODES = 10_000_000

# Up to this many nodes, evaluating each split on a whole column is faster than per-row lookups.
_SMALL_TREE_NODES = 64

# Number of tree levels to traverse before filtering out the rows that have reached a leaf.
LEVELS_PER_STEP = 4


def check_size(n_nodes: int) -> None:
    if n_nodes > MAX_MODEL_NODES:
        raise ValueError(
            f"A model may have at most {MAX_MODEL_NODES} nodes; ask for less depth or larger leaves"
        )


def pick(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `values[indices]`, skipping the bounds check for speed. Indices must be in range."""
    return values.take(indices, axis=0, mode="wrap")


@dataclass(frozen=True)
class Tree:
    """A decision tree with one array per node field. Node 0 is the root; a leaf is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def is_leaf(self) -> np.ndarray:
        return self.left == np.arange(len(self.left))

    def goes_left(self, node: int, values: np.ndarray) -> np.ndarray:
        threshold = self.threshold[node]
        if self.missing_left[node] and not math.isnan(threshold):
            return ~(values > threshold)
        return values <= threshold

    def depth(self) -> int:
        is_internal = ~self.is_leaf()
        level = np.zeros(1, np.intp)
        depth = 0
        while len(level := level[is_internal[level]]):
            level = np.concatenate([self.left[level], self.right[level]])
            depth = depth + 1
        return depth


def read_trees(
    stored: pa.Array | pa.ChunkedArray, features: Sequence[str]
) -> tuple[Tree, ...]:
    """Deserialize trees from node lists. `features` is the column order used for scoring."""
    nodes = pa.Table.from_struct_array(pc.list_flatten(stored))
    sizes = pc.list_value_length(stored).to_numpy()
    is_leaf = nodes["feature"].is_null().to_numpy()
    feature_indices = pc.index_in(nodes["feature"], pa.array(features, pa.string()))
    if feature_indices.null_count > is_leaf.sum():
        raise ValueError(
            "A tree splits on a feature that is not in its model's signature"
        )
    node_indices = np.concatenate([np.arange(size) for size in sizes])
    fields = (
        feature_indices.fill_null(0).to_numpy().astype(np.intp),
        nodes["threshold"].fill_null(0.0).to_numpy(),
        nodes["missing_left"].fill_null(False).to_numpy(),
        np.where(is_leaf, node_indices, nodes["left_child"].fill_null(0).to_numpy()),
        np.where(is_leaf, node_indices, nodes["right_child"].fill_null(0).to_numpy()),
        nodes["leaf_value"].fill_null(0.0).to_numpy(),
    )
    return tuple(
        map(Tree, *(np.split(values, sizes.cumsum()[:-1]) for values in fields))
    )


def nodes_column(trees: Sequence[Tree], features: Sequence[str]) -> pa.ListArray:
    """Serialize trees to an Arrow array with one list of nodes per tree."""

    def concat_field(field: str) -> np.ndarray:
        return np.concatenate([getattr(tree, field) for tree in trees])

    is_leaf = np.concatenate([tree.is_leaf() for tree in trees])
    fields = {
        "feature": pa.array(features, pa.string()).take(
            pa.array(concat_field("feature"), mask=is_leaf)
        ),
        "threshold": pa.array(concat_field("threshold"), pa.float64(), mask=is_leaf),
        "missing_left": pa.array(
            concat_field("missing_left"), pa.bool_(), mask=is_leaf
        ),
        "left_child": pa.array(concat_field("left"), pa.int32(), mask=is_leaf),
        "right_child": pa.array(concat_field("right"), pa.int32(), mask=is_leaf),
        "leaf_value": pa.array(concat_field("value"), pa.float64(), mask=~is_leaf),
    }
    nodes = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    offsets = np.cumsum([0, *(len(tree.value) for tree in trees)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, nodes)


def feature_matrix(packed: pa.Array | pa.ChunkedArray, n_features: int) -> np.ndarray:
    """Convert a `Signature.pack` column to an (n_rows, n_features) matrix, with NaN for null."""
    return (
        pc.list_flatten(packed)
        .to_numpy(zero_copy_only=False)
        .reshape(len(packed), n_features)
    )


def leaf_sums(trees: Sequence[Tree], matrix: np.ndarray) -> np.ndarray:
    """Sum each row's leaf values across all trees."""
    matrix, columns = np.ascontiguousarray(matrix), np.ascontiguousarray(matrix.T)
    sums = np.zeros(len(matrix))
    for tree in trees:
        is_small = len(tree.value) <= _SMALL_TREE_NODES
        sums += (
            _leaves_by_column(tree, columns)
            if is_small
            else predict_leaf_values(tree, 0, matrix)
        )
    return sums


def _leaves_by_column(tree: Tree, columns: np.ndarray) -> np.ndarray:
    left = tree.left.tolist()
    right = tree.right.tolist()

    def find_leaves(node: int) -> np.ndarray:
        if left[node] == node:
            return np.uint8(node)
        left_leaves = find_leaves(left[node])
        right_leaves = find_leaves(right[node])
        goes_left = tree.goes_left(node, columns[tree.feature[node]])
        return right_leaves ^ goes_left.view(np.uint8) * (left_leaves ^ right_leaves)

    return pick(tree.value, find_leaves(0))


def predict_leaf_values(tree: Tree, start: int, matrix: np.ndarray) -> np.ndarray:
    """Return each row's leaf value. Path lengths vary widely, so finished rows exit early."""
    values = matrix.ravel()
    has_missing = np.isnan(matrix).any()
    children = np.column_stack([tree.right, tree.left]).astype(np.intp).ravel()
    is_internal = ~tree.is_leaf()
    leaves = np.empty(len(matrix), np.intp)
    rows = np.arange(len(matrix))
    node = np.full(len(matrix), start, np.intp)
    while len(rows):
        row_offsets = rows * matrix.shape[1]
        for _ in range(LEVELS_PER_STEP):
            feature_values = pick(values, row_offsets + pick(tree.feature, node))
            goes_left = feature_values <= pick(tree.threshold, node)
            if has_missing:
                goes_left |= np.isnan(feature_values) & pick(tree.missing_left, node)
            node = pick(children, 2 * node + goes_left)
        leaves[rows] = node
        active = np.flatnonzero(pick(is_internal, node))
        rows = pick(rows, active)
        node = pick(node, active)
    return pick(tree.value, leaves)


def sigmoid(margin: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margin))


@dataclass(frozen=True)
class TreeEnsemble:
    """An in-memory ensemble. Forests average leaf values; boosted models sum them as log odds."""

    learner: str
    signature: Signature
    trees: tuple[Tree, ...]

    def __post_init__(self):
        if self.learner not in (FOREST, BOOSTED):
            raise ValueError(f"Unknown learner {self.learner!r}")
        check_size(sum(len(tree.value) for tree in self.trees))

    @classmethod
    def from_nodes(
        cls, learner: str, signature: Signature, nodes: pa.Array | pa.ChunkedArray
    ) -> "TreeEnsemble":
        """Load stored trees. If the signature is empty, infer it from the split features."""
        if not signature.names:
            features = (
                pc.struct_field(pc.list_flatten(nodes), "feature").drop_null().unique()
            )
            signature = Signature(
                tuple(features.to_pylist()), ("double",) * len(features)
            )
        return cls(learner, signature, read_trees(nodes, signature.names))

    @property
    def n_trees(self) -> int:
        return len(self.trees)

    def probabilities(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's probability of label 1. Columns must be in signature order."""
        sums = leaf_sums(self.trees, matrix)
        return sums / len(self.trees) if self.learner == FOREST else sigmoid(sums)

    def prediction(self) -> Column:
        """Return a column expression for the probability of label 1."""

        @arrow_udf("double")
        def predict(batch: pa.Array) -> pa.Array:
            return pa.array(
                self.probabilities(feature_matrix(batch, len(self.signature.names)))
            )

        return predict(self.signature.pack())
