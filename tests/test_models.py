import itertools
import math
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from cuvee.models import python_model, trees
from cuvee.models.signature import Signature, SignatureError
from cuvee.models.trees import BOOSTED, FOREST, TreeEnsemble
from cuvee.operators import explaining, scoring
from cuvee.operators.explaining import explain, shapley_values, median_baseline
from cuvee.operators.labels import get_latest_reports
from cuvee.queries.preparation import preprocess_samples
from cuvee.queries.scoring import (
    load_champion_model,
    explain_predictions,
    permutation_importance,
)
from cuvee.sources.tables import NODES_TYPE, read_table
from cuvee.tracking.registry import StoredRegistry
from tests.support import INF, NAN, create_df, pairwise_auc, collect_sorted_tuples

SIGNATURE = Signature(("x", "y"), ("double", "int"))


def leaf(value: float) -> tuple:
    return (None, None, None, None, None, value)


@pytest.fixture
def nodes(spark):
    """Return nodes for two trees: one with children stored out of order, and a single leaf."""
    two_split_tree = [
        ("x", 1.0, True, 4, 2, None),
        leaf(0.5),
        ("y", 0.0, False, 1, 3, None),
        leaf(0.75),
        leaf(0.25),
    ]
    return create_df(
        spark, f"nodes {NODES_TYPE}", [(two_split_tree,), ([leaf(0.25)],)]
    ).toArrow()["nodes"]


@pytest.mark.parametrize(
    ("learner", "link"),
    [(FOREST, lambda s: s / 2), (BOOSTED, lambda s: 1 / (1 + math.exp(-s)))],
)
def test_scoring_follows_thresholds_and_missing_value_directions(
    spark, nodes, learner, link
):
    cases = [
        (5, 1.0, 0.5),
        (5, None, 0.5),
        (5, NAN, 0.5),
        (0, 1.1, 0.75),
        (None, INF, 1.0),
    ]
    df = create_df(spark, "Y int, x double, leaves double", cases)
    model = TreeEnsemble.from_nodes(learner, SIGNATURE, nodes)
    scored_df = scoring.score(scoring.score(df, model), model)
    assert scored_df.columns == [*df.columns, "prediction"]
    for row in scored_df.collect():
        assert row.prediction == pytest.approx(link(row.leaves))


def test_tree_serialization_round_trips(nodes):
    model = TreeEnsemble.from_nodes(FOREST, SIGNATURE, nodes)
    assert (
        trees.nodes_column(model.trees, SIGNATURE.names).to_pylist()
        == nodes.to_pylist()
    )


def test_missing_signature_is_inferred_from_split_features(nodes):
    model = TreeEnsemble.from_nodes(FOREST, Signature.from_records(None), nodes)
    assert model.signature.names == ("x", "y")


def test_scoring_fails_fast_on_signature_mismatch(spark, nodes):
    model = TreeEnsemble.from_nodes(FOREST, SIGNATURE, nodes)
    with pytest.raises(SignatureError, match="x is string, not numeric; y is absent"):
        scoring.score(create_df(spark, "x string", []), model)


def test_rejects_invalid_or_oversized_models(nodes, monkeypatch):
    with pytest.raises(ValueError, match="signature"):
        TreeEnsemble.from_nodes(FOREST, Signature(("x",), ("double",)), nodes)
    with pytest.raises(ValueError, match="learner"):
        TreeEnsemble.from_nodes("hedge", SIGNATURE, nodes)
    monkeypatch.setattr(trees, "MAX_MODEL_NODES", 5)
    with pytest.raises(ValueError, match="at most 5 nodes"):
        TreeEnsemble.from_nodes(FOREST, SIGNATURE, nodes)


def test_python_model_receives_only_signature_columns_in_order(
    spark, warehouse, monkeypatch
):
    class RatioClassifier:
        def predict_proba(self, features: pd.DataFrame) -> list:
            if list(features.columns) != ["x", "y"]:
                raise ValueError(features.columns)
            return [[1 - x / y, x / y] for x, y in features.to_numpy()]

    registry = StoredRegistry(warehouse)
    registry.register_classifier("ratio", RatioClassifier(), SIGNATURE, "x over y")
    df = create_df(
        spark, "note string, Y int, x double", [("a", 4, 1.0), ("b", 2, 1.0)]
    )
    scored_df = scoring.score(df, registry.load(registry.version("ratio", 1)))
    assert collect_sorted_tuples(scored_df.select("note", "prediction")) == [
        ("a", 0.25),
        ("b", 0.5),
    ]
    monkeypatch.setattr(python_model, "MAX_MODEL_BYTES", 10)
    with pytest.raises(ValueError, match="larger than 10 bytes"):
        registry.load(registry.version("ratio", 1))


def test_evaluates_all_models_across_multiple_passes(spark, nodes, monkeypatch):
    monkeypatch.setattr(scoring, "MODELS_PER_PASS", 2)
    predictive, constant = (
        TreeEnsemble.from_nodes(FOREST, SIGNATURE, model_nodes)
        for model_nodes in (nodes, nodes[1:])
    )
    df = create_df(spark, "x double, y int, label int", [(0, 0, 0), (2, 0, 1)])
    assert [
        result.auc
        for result in scoring.evaluate_models(df, [constant, predictive, constant])
    ] == [0.5, 1, 0.5]


def test_permuted_column_is_a_deterministic_global_permutation(spark):
    df = spark.range(5000).withColumn("x", col("id"))
    permuted_df = scoring.with_permuted_column(df, "id", "x", 123)
    permuted_pdf = permuted_df.toPandas()
    assert sorted(permuted_pdf.donated) == list(range(5000))
    assert abs(permuted_pdf.x.corr(permuted_pdf.donated)) < 0.05
    assert collect_sorted_tuples(
        scoring.with_permuted_column(df.repartition(3), "id", "x", 123)
    ) == collect_sorted_tuples(permuted_df)


def test_unused_feature_has_zero_importance(spark, nodes):
    model = TreeEnsemble.from_nodes(
        FOREST, Signature(("x", "y", "id"), ("double",) * 3), nodes
    )
    df = create_df(
        spark,
        "id int, x double, y int, label int",
        [(n, n % 3, 0, n % 3 // 2) for n in range(300)],
    )
    importances_df = scoring.permutation_importance(df, "id", model, 1)
    auc_drops = {row.feature: row.auc_drop for row in importances_df.collect()}
    assert auc_drops == {"x": pytest.approx(0.5, abs=0.1), "y": 0, "id": 0}


def test_permutation_importance_matches_in_memory_reference(spark, tiny_dir):
    model = load_champion_model(spark, tiny_dir)
    samples = preprocess_samples(spark, tiny_dir).toPandas()
    rng = np.random.default_rng(0)

    def compute_auc(pdf: pd.DataFrame) -> float:
        matrix = pdf[list(model.signature.names)].to_numpy(float)
        return pairwise_auc(pdf.label, model.probabilities(matrix))

    results = permutation_importance(spark, tiny_dir).collect()
    assert [row.feature for row in results] == list(model.signature.names)
    for row in results:
        permutations = [
            {row.feature: rng.permutation(samples[row.feature])} for _ in range(40)
        ]
        aucs = [
            compute_auc(samples.assign(**permutation)) for permutation in permutations
        ]
        assert (row.n, row.base_auc) == (
            len(samples),
            pytest.approx(compute_auc(samples)),
        )
        assert row.shuffled_auc == pytest.approx(
            np.mean(aucs), abs=4 * np.std(aucs) + 1e-9
        )


def test_small_forest_contributions_match_hand_computed_values(spark, nodes):
    model = TreeEnsemble.from_nodes(FOREST, SIGNATURE, nodes)
    background_df = create_df(
        spark, "x double, y int, z double", [(0, 0, NAN), (1, 9, None), (INF, 0, INF)]
    )
    baseline = median_baseline(background_df, ["x", "y", "z"])
    df = create_df(spark, "id int, x double, y int", [(1, 2, 1), (2, None, 1)])
    assert collect_sorted_tuples(explain(df, ["id"], model, baseline)) == [
        (1, "x", 0.25, 0.1875),
        (1, "y", 0.25, 0.0625),
        (1, "z", 0.25, 0),
        *((2, feature, 0.25, 0) for feature in "xyz"),
    ]


def test_explain_handles_duplicate_ids_null_ids_and_missing_values(spark, nodes):
    model = TreeEnsemble.from_nodes(FOREST, SIGNATURE, nodes)
    baseline = {"x": 0.0, "y": 0.0}
    df = create_df(
        spark, "id int, x double, y int", [(1, 2, 1), (1, 2, 1), (None, NAN, None)]
    )
    assert collect_sorted_tuples(explain(df, ["id"], model, baseline)) == [
        *((None, feature, 0.25, 0) for feature in "xy"),
        *[(1, "x", 0.25, 0.1875)] * 2,
        *[(1, "y", 0.25, 0.0625)] * 2,
    ]
    assert collect_sorted_tuples(explain(df.limit(0), ["id"], model, baseline)) == []


def random_tree(rng: np.random.Generator, features: list[int]) -> trees.Tree:
    """Build a full binary tree of depth six whose paths split on a feature more than once."""
    node_ids = np.arange(127)
    is_internal = node_ids < 63
    return trees.Tree(
        feature=rng.choice(features, len(node_ids)) * is_internal,
        threshold=rng.integers(-2, 3, len(node_ids)).astype(float),
        missing_left=rng.random(len(node_ids)) < 0.5,
        left=np.where(is_internal, 2 * node_ids + 1, node_ids),
        right=np.where(is_internal, 2 * node_ids + 2, node_ids),
        value=rng.normal(size=len(node_ids)) * ~is_internal,
    )


@pytest.mark.parametrize("width", [3, 8, 9, 16, 17, 33, 63])
def test_shapley_values_match_permutation_formula_for_any_feature_count(width):
    rng = np.random.default_rng(width)
    split_features = [0, width // 2, width - 1]
    forest = [random_tree(rng, split_features) for _ in range(2)]
    matrix = rng.choice([-INF, -2, -1, 0, 1, 2, INF, NAN], (200, width))
    baseline = np.append(NAN, np.zeros(width - 1))
    expected = np.zeros(matrix.shape)
    for order in itertools.permutations(split_features):
        masked = np.tile(baseline, (len(matrix), 1))
        for feature in order:
            before = trees.leaf_sums(forest, masked)
            masked[:, feature] = matrix[:, feature]
            expected[:, feature] += (trees.leaf_sums(forest, masked) - before) / 6
    assert np.allclose(
        shapley_values(forest, matrix, baseline), expected, rtol=0, atol=1e-12
    )
    assert shapley_values(forest, matrix[:0], baseline).shape == (0, width)


def test_shapley_values_preprocesses_each_tree_once_across_batches(monkeypatch):
    rng = np.random.default_rng(0)
    args = [random_tree(rng, [0, 1, 2])], rng.normal(size=(100, 3)), np.zeros(3)
    expected = shapley_values(*args)
    monkeypatch.setattr(explaining, "_PATHS_AT_ONCE", 64)
    is_leaf_spy = mock.create_autospec(
        trees.Tree.is_leaf, side_effect=trees.Tree.is_leaf
    )
    monkeypatch.setattr(trees.Tree, "is_leaf", is_leaf_spy)
    assert np.array_equal(shapley_values(*args), expected)
    assert is_leaf_spy.call_count == 1


@pytest.mark.parametrize("tables", ["tiny_dir", "awkward_dir"])
def test_contributions_match_shapley_subset_formula(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    model = load_champion_model(spark, data_dir)
    names = list(model.signature.names)
    background = (
        read_table(spark, data_dir, "wine_samples").toPandas()[names].astype(float)
    )
    baseline = (
        background.where(np.isfinite(background))
        .quantile(0.5, interpolation="lower")
        .to_numpy()
    )
    samples = get_latest_reports(
        read_table(spark, data_dir, "wine_arrivals")
    ).toPandas()
    samples = samples.set_index("sample_id")[names].astype(float)
    actual = (
        explain_predictions(spark, data_dir)
        .toPandas()
        .set_index(["sample_id", "feature"])
    )
    assert len(actual) == samples.size

    subsets = np.arange(2 ** len(names))
    membership = subsets[:, None] >> np.arange(len(names)) & 1
    weights = np.array(
        [1 / (len(names) * math.comb(len(names) - 1, k)) for k in range(len(names))]
    )
    incomplete = samples[samples.isna().any(axis=1)]
    for sample_id, sample in pd.concat([samples[:8], incomplete[:8]]).iterrows():
        subset_values = trees.leaf_sums(
            model.trees, np.where(membership, sample, baseline)
        )
        subset_values /= len(model.trees) if model.learner == FOREST else 1
        for i, name in enumerate(names):
            without_feature = subsets[membership[:, i] == 0]
            marginal_gains = (
                subset_values[without_feature | 1 << i] - subset_values[without_feature]
            )
            expected = [
                subset_values[0],
                weights[membership[without_feature].sum(axis=1)] @ marginal_gains,
            ]
            assert actual.loc[sample_id, name].tolist() == pytest.approx(
                expected, abs=1e-10
            )
