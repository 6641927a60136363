import math
import uuid
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, exp, lit, when

from cuvee.learners import growth
from cuvee.learners.bins import N_BINS, bin_edges, matrix_edges, to_bins
from cuvee.learners.growth import BinnedTree, TreeGrowthParams, grow_branch
from cuvee.models import trees
from cuvee.models.trees import Tree, TreeEnsemble
from cuvee.operators.scoring import evaluate_models, score
from cuvee.operators.splits import exact_split_per_group
from cuvee.session import checkpoint
from tests.support import LEARNABLE_FEATURES as FEATURES
from tests.support import generate_learnable_rows, collect_sorted_tuples


def get_tree_structure(model: TreeEnsemble) -> list:
    """Return each tree as nested splits and leaf values, independent of node numbering."""

    def get_subtree(tree: Tree, node: int):
        if tree.left[node] == node:
            return tree.value[node]
        children = (
            get_subtree(tree, child) for child in (tree.left[node], tree.right[node])
        )
        return tree.feature[node], tree.threshold[node], *children

    return [get_subtree(tree, 0) for tree in model.trees]


def brute_force_leaf_values(
    bins, gradients, params: TreeGrowthParams, depth: int = 0
) -> np.ndarray:
    """Return each row's leaf value, choosing splits by exhaustive search."""

    def soft_threshold(node_grads: np.ndarray) -> float:
        return math.copysign(
            max(abs(node_grads.real.sum()) - params.reg_alpha, 0), node_grads.real.sum()
        )

    def node_score(node_grads: np.ndarray) -> float:
        return soft_threshold(node_grads) ** 2 / (
            node_grads.imag.sum() + params.reg_lambda
        )

    best_gain, best_mask = 1e-6, None
    for left_mask in (
        values <= threshold for values in bins.T for threshold in range(N_BINS)
    ):
        child_grads = gradients[left_mask], gradients[~left_mask]
        if (
            depth < params.max_depth
            and min(g.imag.sum() for g in child_grads) >= params.min_child_weight
        ):
            gain = sum(map(node_score, child_grads)) - node_score(gradients)
            if gain > best_gain:
                best_gain, best_mask = gain, left_mask
    values = np.full(
        len(bins),
        -soft_threshold(gradients) / (gradients.imag.sum() + params.reg_lambda),
    )
    for mask in () if best_mask is None else (best_mask, ~best_mask):
        values[mask] = brute_force_leaf_values(
            bins[mask], gradients[mask], params, depth + 1
        )
    return values


@pytest.mark.parametrize(
    "rule",
    [
        TreeGrowthParams(max_depth=3, min_child_weight=0.4),
        TreeGrowthParams(
            max_depth=100, min_child_weight=1, reg_alpha=0.7, reg_lambda=0.3
        ),
        TreeGrowthParams(max_depth=100, min_child_weight=100, reg_lambda=1),
    ],
)
def test_histogram_splits_match_exhaustive_search(rule, monkeypatch):
    monkeypatch.setattr(growth, "_PAIRS_AT_ONCE", 2)
    rng = np.random.default_rng(2)
    bins = rng.integers(N_BINS, size=(200, 3), dtype=np.uint8)
    gradients = rng.normal(size=200) + 1j * rng.uniform(0.05, 0.25, 200)
    tree = BinnedTree.leaf()
    leaf_ids = grow_branch(tree, bins, np.array([gradients.real, gradients.imag]), rule)
    assert (leaf_ids == tree.leaves_of(bins)).all()
    expected = brute_force_leaf_values(bins, gradients, rule)
    assert tree.nodes["value"][leaf_ids] == pytest.approx(expected)


def test_bins_are_equal_frequency_with_outliers_and_missing_values(spark):
    x = when(col("id") < 640, exp(col("id"))).when(col("id") < 650, float("nan"))
    df = spark.range(660).select(x.alias("x"), lit(3).alias("flat"))
    bins = to_bins(df.toPandas().to_numpy(float), bin_edges(df, ["x", "flat"]))
    assert np.bincount(bins[:, 0]).tolist() == [30] + [10] * (N_BINS - 1)
    assert not bins[:, 1].any()


@pytest.fixture(scope="module")
def train(spark):
    return generate_learnable_rows(spark, 1500, seed=0)


@pytest.fixture(scope="module")
def val(spark):
    return generate_learnable_rows(spark, 500, seed=1)


def test_histograms_match_naive_sums_on_large_input():
    rng = np.random.default_rng(3)
    bins = rng.integers(N_BINS, size=(40_000, 3), dtype=np.uint8)
    grad_stats = rng.integers(-9, 9, (2, 40_000)) / 8
    node_ids = rng.integers(2, size=40_000)
    expected = np.zeros((2, 2, 3, N_BINS))
    for stat, feature in np.ndindex(2, 3):
        np.add.at(
            expected[stat, :, feature], (node_ids, bins[:, feature]), grad_stats[stat]
        )
    assert (growth.build_histograms(bins, grad_stats, node_ids, 2) == expected).all()


def test_in_memory_bin_edges_match_distributed_bin_edges(train):
    weak_with_null_and_inf = when(col("id") % 9 > 1, col("weak")).when(
        col("id") % 9 == 1, float("inf")
    )
    df = train.withColumns(
        {"weak": weak_with_null_and_inf, "flat": lit(None).cast("int")}
    )
    matrix = df.select(*FEATURES).toPandas().to_numpy(float)
    assert (matrix_edges(matrix) == bin_edges(df, FEATURES)).all()
