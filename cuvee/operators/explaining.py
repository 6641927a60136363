"""SHAP feature attributions for tree ensembles, relative to a baseline row.

The value of a feature coalition is the model output when those features come from the input row
and the rest come from the baseline. Exact Shapley values can be computed without enumerating all
subsets (Lundberg et al., 2020): a leaf is reached if and only if certain features are in the
coalition and certain others are not, and each such feature's share of the leaf value depends only
on the sizes of those two sets.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, inline, lit, struct

from cuvee.models.stored import Ensemble
from cuvee.models.trees import FOREST, Tree, feature_matrix, leaf_sums, pick
from cuvee.operators.quantiles import cumulative_counts, unpivot_finite_features

# Contributions below this magnitude are treated as rounding error and set to 0.
EPSILON = 1e-12

_MAX_FEATURES = 63
_PATHS_AT_ONCE = 2**21


def median_baseline(rows: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Return the lower median of each feature's finite values, or NaN if it has none."""
    distribution = cumulative_counts(
        unpivot_finite_features(rows, features), ["feature"]
    )
    upper_half = distribution.where(2 * col("n_upto") >= col("n_upto_final"))
    medians = dict(upper_half.groupBy("feature").min("value").collect())
    return {name: medians.get(name, math.nan) for name in features}


class _Paths(NamedTuple):
    """Traversal state: each path's row index, current node and feature bitmasks.

    To reach the node, `own` features must come from the input row and `others` from the baseline.
    """

    rows: np.ndarray
    nodes: np.ndarray
    own: np.ndarray
    others: np.ndarray

    def where(self, condition: np.ndarray) -> "_Paths":
        (indices,) = condition.nonzero()
        return _Paths(*(pick(field, indices) for field in self))


def _concat_paths(batches: Iterable[_Paths]) -> _Paths:
    return _Paths(*map(np.concatenate, zip(*batches)))


class _TraversalTables:
    """Precomputed lookup tables for traversing a tree, shared by all rows."""

    def __init__(self, tree: Tree, baseline: np.ndarray):
        self.tree = tree
        baseline_goes_left = self._goes_left(
            np.arange(len(tree.value)), baseline[tree.feature]
        )
        self.typical_child = np.where(baseline_goes_left, tree.left, tree.right)
        self.bit = (1 << tree.feature).astype(
            np.min_scalar_type(2 ** len(baseline) - 1)
        )
        self.is_leaf = tree.is_leaf()
        self._children = np.column_stack([tree.right, tree.left]).ravel()

    def child(self, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        return pick(self._children, 2 * nodes + self._goes_left(nodes, values))

    def _goes_left(self, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        goes_left = values <= pick(self.tree.threshold, nodes)
        missing = np.isnan(values).nonzero()
        goes_left[missing] = self.tree.missing_left[nodes[missing]]
        return goes_left


def _reachable_leaves(tables: _TraversalTables, matrix: np.ndarray) -> Iterator[_Paths]:
    """Yield the paths to reachable leaves, forking only where the input and baseline diverge."""
    values = matrix.ravel()
    empty_masks = np.zeros(len(matrix), tables.bit.dtype)
    paths = _Paths(
        np.arange(len(matrix)), np.zeros(len(matrix), np.intp), empty_masks, empty_masks
    )
    while len(paths.rows):
        at_leaf = pick(tables.is_leaf, paths.nodes)
        if at_leaf.any():
            yield paths.where(at_leaf)
            paths = paths.where(~at_leaf)
        rows, nodes, included, excluded = paths
        flat_indices = rows * matrix.shape[1] + pick(tables.tree.feature, nodes)
        input_child = tables.child(nodes, pick(values, flat_indices))
        baseline_child = pick(tables.typical_child, nodes)
        bit = pick(tables.bit, nodes) * (input_child != baseline_child)
        input_paths = _Paths(rows, input_child, included | bit, excluded).where(
            excluded & bit == 0
        )
        baseline_paths = _Paths(rows, baseline_child, included, excluded | bit).where(
            bit & ~included != 0
        )
        paths = _concat_paths([input_paths, baseline_paths])


def shapley_values(
    trees: Sequence[Tree], matrix: np.ndarray, baseline: np.ndarray
) -> np.ndarray:
    """Compute exact Shapley values for each row's leaf sum relative to the baseline's."""
    n_features = len(baseline)
    # Shapley weight: the probability that a feature is last among a features and precedes b others.
    shapley_weights = np.array(
        [
            [a and 1 / (a * math.comb(a + b, a)) for b in range(n_features + 1)]
            for a in range(n_features + 1)
        ]
    )
    included_weights = shapley_weights.ravel()
    excluded_weights = shapley_weights.T.ravel()
    values = np.zeros((n_features, len(matrix)))

    def add_contributions(tree: Tree) -> None:
        features = np.unique(tree.feature).tolist()
        tables = _TraversalTables(tree, baseline)
        batch_size = max(_PATHS_AT_ONCE // min(len(tree.value), 2**n_features), 1)
        for start in range(0, len(matrix), batch_size):
            batch = matrix[start : start + batch_size]
            contributions = values[:, start : start + batch_size]
            rows, leaves, included, excluded = _concat_paths(
                _reachable_leaves(tables, batch)
            )
            weight_indices = np.bitwise_count(included) * np.intp(
                n_features + 1
            ) + np.bitwise_count(excluded)
            for masks, weights in (
                (included, included_weights),
                (excluded, -excluded_weights),
            ):
                weighted_values = pick(tree.value, leaves) * pick(
                    weights, weight_indices
                )
                for feature in features:
                    (matches,) = (masks & (1 << feature) != 0).nonzero()
                    contributions[feature] += np.bincount(
                        pick(rows, matches), pick(weighted_values, matches), len(batch)
                    )

    for tree in trees:
        add_contributions(tree)
    return values.T


def explain(
    rows: DataFrame,
    id_columns: Sequence[str],
    model: Ensemble,
    baseline: dict[str, float],
) -> DataFrame:
    """Return `id_columns`, `feature`, `base_value` and `contribution` per row and baseline feature.

    A row's contributions sum to its model output minus `base_value`, the baseline's output. The
    output is a probability for forests and log odds for boosted models. No shuffle is needed.
    """
    model.signature.check(rows)
    names, trees = model.signature.names, model.trees
    if len(names) > _MAX_FEATURES:
        raise ValueError(
            f"Only models of up to {_MAX_FEATURES} features can be explained"
        )
    baseline_row = np.array([baseline[name] for name in names])
    divisor = model.n_trees if model.learner == FOREST else 1

    @arrow_udf("array<double>")
    def compute_contributions(packed: pa.Array) -> pa.Array:
        values = (
            shapley_values(trees, feature_matrix(packed, len(names)), baseline_row)
            / divisor
        )
        values[np.abs(values) < EPSILON] = 0
        offsets = np.arange(len(packed) + 1, dtype=np.int32) * len(names)
        return pa.ListArray.from_arrays(offsets, values.ravel())

    def build_contribution_struct(name: str):
        value = col("contributions")[names.index(name)] if name in names else lit(0.0)
        return struct(lit(name).alias("feature"), value.alias("contribution"))

    base_value = lit(float(leaf_sums(trees, baseline_row[None])[0] / divisor)).alias(
        "base_value"
    )
    return (
        rows.select(
            *id_columns,
            compute_contributions(model.signature.pack()).alias("contributions"),
        )
        .select(*id_columns, inline(array(*map(build_contribution_struct, baseline))))
        .select(*id_columns, "feature", base_value, "contribution")
    )
