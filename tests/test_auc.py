import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from cuvee.operators import auc
from cuvee.operators.bootstrap import bootstrap_auc, resampled_counts
from cuvee.operators.prepare import union_sources
from cuvee.queries import evaluation
from cuvee.session import defaults
from tests.support import (
    INF,
    NAN,
    create_df,
    pairwise_auc,
    get_shuffle_row_counts,
    collect_sorted_tuples,
)

SCORED_SCHEMA = "model string, label int, prediction double"


def create_scored_df(spark, groups: dict[str, tuple]):
    rows = [(name, *row) for name, columns in groups.items() for row in zip(*columns)]
    return create_df(spark, SCORED_SCHEMA, rows)


def collect_auc_by_model(result) -> dict:
    return {row.model: row.auc for row in result.collect()}


def test_auc_matches_known_values(spark):
    scored_df = create_scored_df(
        spark,
        {
            "one swap": ([0, 0, 1, 1], [0.2, 0.6, 0.5, 0.9]),
            "one tie": ([0, 0, 1, 1], [0.2, 0.5, 0.5, 0.9]),
            "all tied": ([0, 1, 1], [0.0, -0.0, 0.0]),
            "one class": ([1, 1], [0.1, 0.2]),
            "unusable rows": ([0, 1, 0, 1, 2, None], [0.1, 0.2, NAN, None, 0.9, 0.9]),
        },
    )
    assert collect_auc_by_model(auc.roc_auc(scored_df, ["model"])) == {
        "one swap": 0.75,
        "one tie": 0.875,
        "all tied": 0.5,
        "one class": None,
        "unusable rows": 1.0,
    }


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from("ab"),
            st.sampled_from([0, 1]),
            st.floats(allow_nan=False) | st.sampled_from([0.25, 0.5]),
        ),
        max_size=60,
    )
)
def test_auc_matches_pairwise_reference(spark, rows):
    expected = {
        name: pairwise_auc(*zip(*(row[1:] for row in rows if row[0] == name)))
        for name in {row[0] for row in rows}
    }
    assert (
        collect_auc_by_model(
            auc.roc_auc(create_df(spark, SCORED_SCHEMA, rows), ["model"])
        )
        == expected
    )


def test_auc_aggregates_across_groups_and_batches_without_extra_shuffle(spark):
    rng = np.random.default_rng(5)
    groups = {
        name: (rng.integers(0, 2, n).tolist(), rng.random(n).round(3).tolist())
        for name, n in {None: 40, "a": 900, "b": 25, "c": 60}.items()
    }
    result = auc.roc_auc(create_scored_df(spark, groups), ["model"])
    assert result._jdf.queryExecution().executedPlan().toString().count("Exchange") == 3
    with defaults(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert collect_auc_by_model(result) == {
            name: pairwise_auc(*columns) for name, columns in groups.items()
        }


def test_auc_supports_nested_null_and_nan_group_keys(spark):
    groups = {None: ([0, 1, 1], [0.1, 0.1, 0.9]), "a": ([1, 0], [0.2, 0.8])}
    scored_df = create_scored_df(spark, groups).selectExpr(
        "array(model) AS names", "double('NaN') AS weight", "label", "prediction"
    )
    result = auc.roc_auc(scored_df, ["weight", "names"]).selectExpr(
        "names[0] AS model", "auc"
    )
    assert dict(result.collect()) == {None: 0.75, "a": 0.0}


def test_sliced_auc_shuffles_rare_scores_once_and_preaggregates_common_scores(
    spark, tmp_path
):
    n_rare, n_common = 150_000, 50_000
    spark.range(n_rare + n_common, numPartitions=1).selectExpr(
        "1L AS version_id",
        "id % 5 AS winery_id",
        "string(id % 3) AS lab",
        "int(id % 2) AS is_red",
        "int(id % 7 = 0) AS label",
        f"if(id < {n_rare}, sin(id), 0) AS prediction",
    ).write.parquet(str(tmp_path / "scored_rows.parquet"))
    assert (
        sum(get_shuffle_row_counts(evaluation.sliced_auc(spark, str(tmp_path))))
        < 1.1 * 3 * n_rare
    )


@pytest.mark.parametrize("n", [0, 1, 600])
def test_stored_flag_does_not_change_auc_on_edge_cases(spark, monkeypatch, n):
    monkeypatch.setattr(auc, "_SCORE_BUCKETS", 16)
    rng = np.random.default_rng(6)
    choices = (
        [None, 0.0, -0.0, NAN],
        [None, "", "a", "A"],
        [0, 0, 0, 1, 1, 2, None],
        [*[0.5] * 12, 0.0, -0.0, INF, -INF, NAN, None, *rng.random(12)],
    )
    rows = [[values[rng.integers(len(values))] for values in choices] for _ in range(n)]
    scored_df = create_df(
        spark, "key double, lab string, label int, prediction double", rows + rows[:50]
    )

    def collect_results(stored: bool) -> list[list[tuple]]:
        sliced_df = auc.sliced_auc(scored_df, ["key"], ["lab"], stored)
        auc_df = auc.roc_auc(scored_df, ["key"], {"n_blank": col("lab") == ""}, stored)
        return [
            collect_sorted_tuples(df.withColumn("key", expr("string(key)")))
            for df in (sliced_df, auc_df)
        ]

    with defaults(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert collect_results(stored=True) == collect_results(stored=False)


def test_trillions_of_rows_do_not_overflow(spark):
    n = 10**12
    counts_df = create_df(
        spark,
        "model string, prediction double, n_pos bigint, n_neg bigint",
        [("a", 0.2, 0, n), ("a", 0.5, n, n), ("a", 0.9, n, 0)],
    )
    assert collect_auc_by_model(auc.auc_from_counts(counts_df, ["model"])) == {
        "a": pytest.approx(0.875, rel=1e-15)
    }


@pytest.fixture(scope="module")
def hard_to_bin(spark):
    """Return score distributions that no fixed set of bins approximates well."""
    rng = np.random.default_rng(3)
    labels = (rng.random(30_000) < 0.2).astype(int)
    signal = labels + rng.normal(size=len(labels))
    imbalanced_labels = (np.arange(len(labels)) < 3).astype(int)
    groups = {
        "near zero": (labels, np.exp(20 * signal - 300)),
        "crowded": (labels, 0.5 + signal * 1e-12),
        "tied": (labels, signal.round()),
        "outside": (labels, signal * 1e9),
        "three positives": (imbalanced_labels, signal),
        "tiny": ([0, 1, 0, 1, 1], [0.1, 0.2, 0.3, 0.3, 0.4]),
    }
    return create_scored_df(spark, groups)


def test_approx_auc_is_within_error_bound_with_exact_counts(hard_to_bin):
    exact_df, approx_df = (
        f(hard_to_bin, ["model"]) for f in (auc.roc_auc, auc.approx_roc_auc)
    )
    assert collect_auc_by_model(approx_df) == pytest.approx(
        collect_auc_by_model(exact_df), abs=0.002
    )
    assert collect_sorted_tuples(approx_df.drop("auc")) == collect_sorted_tuples(
        exact_df.drop("auc")
    )


def test_merged_and_compressed_sketches_stay_within_error_bounds(hard_to_bin):
    bucket = pmod(F.hash("prediction"), lit(6))
    sketches = [
        auc.score_sketch(hard_to_bin.where(bucket == n), ["model"], 0.005)
        for n in range(6)
    ]
    merged_df = auc.merge_sketches(union_sources(sketches), ["model"])
    exact = collect_auc_by_model(auc.roc_auc(hard_to_bin, ["model"]))
    assert collect_auc_by_model(
        auc.auc_from_counts(merged_df, ["model"])
    ) == pytest.approx(exact, abs=0.005)

    compressed_df = auc.compress_sketches(merged_df, ["model"], 0.01).checkpoint()
    assert collect_auc_by_model(
        auc.auc_from_counts(auc.merge_sketches(compressed_df, ["model"]), ["model"])
    ) == (pytest.approx(exact, abs=0.015))
    assert (
        max(row["count"] for row in compressed_df.groupBy("model").count().collect())
        <= 200
    )
    assert collect_sorted_tuples(
        auc.compress_sketches(compressed_df, ["model"], 0.01)
    ) == collect_sorted_tuples(compressed_df)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_approx_auc_query_is_close_to_exact_auc(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = collect_sorted_tuples(evaluation.roc_auc(spark, data_dir))
    estimates = collect_sorted_tuples(evaluation.approx_roc_auc(spark, data_dir))
    assert estimates == [pytest.approx(row, abs=0.002) for row in exact]


@pytest.mark.parametrize("count", [1, 7, 10**7])
def test_resampled_counts_are_poisson(count):
    draws = resampled_counts(np.full(500, count), np.arange(500) * 7919, 200)[:, 1:]
    assert draws.mean() == pytest.approx(count, abs=0.02 * count**0.5)
    assert draws.var() == pytest.approx(count, rel=0.03)


def test_bootstrap_interval_matches_row_resampling(spark):
    rng = np.random.default_rng(4)
    labels = (rng.random(600) < 0.3).astype(int)
    signal = labels + rng.normal(size=600)
    groups = {"smooth": (labels, signal), "tied": (labels, signal.round())}
    scored_df = create_scored_df(spark, {**groups, "one class": ([1, 1], [0.1, 0.2])})
    result = bootstrap_auc(scored_df, "model", 123)
    assert set(collect_auc_by_model(result)) == set(groups)
    for row in result.collect():
        scores = groups[row.model][1]
        draws = rng.integers(0, 600, (2000, 600))
        resampled_aucs = [
            pairwise_auc(labels[indices], scores[indices]) for indices in draws
        ]
        assert row.auc == pytest.approx(pairwise_auc(labels, scores))
        bounds = np.quantile(resampled_aucs, [0.025, 0.975])
        assert [row.auc_low, row.auc_high] == pytest.approx(
            bounds, abs=0.6 * np.std(resampled_aucs)
        )
    assert collect_sorted_tuples(
        bootstrap_auc(scored_df.repartition(3), "model", 123)
    ) == collect_sorted_tuples(result)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_every_champion_with_both_classes_has_confidence_interval(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    champions_df = spark.read.parquet(f"{data_dir}/registered_models.parquet")
    exact_df = evaluation.roc_auc(spark, data_dir).join(
        champions_df, expr("version_id = champion_id")
    )
    intervals_df = evaluation.bootstrap_auc_interval(spark, data_dir)
    common_cols = ["model_name", "n_pos", "n_neg", "auc"]
    assert collect_sorted_tuples(
        intervals_df.select(common_cols)
    ) == collect_sorted_tuples(exact_df.select(common_cols).dropna())
    assert all(0 <= row.auc_low <= row.auc_high <= 1 for row in intervals_df.collect())


def brute_force_auc_comparison(pairs: np.ndarray) -> tuple:
    """Return class sizes, both AUCs and DeLong standard error for (label, champion, challenger)."""
    labels, *version_scores = pairs.T
    champion_wins, challenger_wins = (
        (scores[labels == 1, None] > scores[labels == 0])
        + (scores[labels == 1, None] == scores[labels == 0]) / 2
        for scores in version_scores
    )
    placement_diffs = [(challenger_wins - champion_wins).mean(axis) for axis in (0, 1)]
    variance = sum(diff.var(ddof=1) / len(diff) for diff in placement_diffs)
    return (
        *champion_wins.shape,
        champion_wins.mean(),
        challenger_wins.mean(),
        variance**0.5,
    )
