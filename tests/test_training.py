"""Tests for the return values and run logging of the training and tuning jobs."""

from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import expr, isnull, size
from cuvee.operators.runs import early_stopping, sweep_summary
from cuvee.operators.scoring import score
from cuvee.operators.splits import with_leaked
from cuvee.plans import training
from cuvee.plans.dataset import Dataset
from cuvee.queries.preparation import split_samples
from cuvee.tracking.registry import StoredRegistry
from cuvee.tracking.runlog import FAILED, FINISHED, RUNNING, Run, RunLog
from tests.support import LEARNABLE_FEATURES as FEATURES
from tests.support import create_df, generate_learnable_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def dataset(spark):
    return Dataset.split(generate_learnable_rows(spark, 1000), "id", FEATURES)


def flip_labels(df, condition: str):
    return df.withColumn("label", expr(f"if({condition}, 1 - label, label)"))


@pytest.mark.parametrize(
    ("fit", "unseen"),
    [
        (training.forest_run, "split != 'train'"),
        (training.single_boosted_run, "split = 'test'"),
    ],
)
def test_held_out_labels_do_not_affect_predictions(dataset, fit, unseen):
    flipped = Dataset(flip_labels(dataset.rows, unseen), "id", FEATURES)
    before, after = (
        collect_sorted_tuples(score(dataset.rows, fit(ds)[0].model))
        for ds in (dataset, flipped)
    )
    assert before == after


def test_cross_validation_predicts_out_of_fold_and_logs_child_runs(warehouse, dataset):
    run_log = RunLog(warehouse)
    df = dataset.rows.drop("split")
    scored_df = training.cross_validate(run_log, df, "id", FEATURES, n_folds=3)
    summary_df = sweep_summary(run_log.runs()).select("sweep_name", "n_scored")
    assert collect_sorted_tuples(summary_df) == [("cross_validation", 3)]
    flipped_df = flip_labels(scored_df, "fold = 2").select(*df.columns)
    rescored_df = training.cross_validate(
        run_log, flipped_df, "id", FEATURES, n_folds=3
    )
    before, after = (
        result_df.where("fold = 2").select("id", "prediction")
        for result_df in (scored_df, rescored_df)
    )
    assert collect_sorted_tuples(before) == collect_sorted_tuples(after)


def test_train_per_group_logs_run_and_model_for_groups_meeting_min_size(
    warehouse, dataset
):
    site_expr = "CASE WHEN id < 49 THEN 'few' WHEN id < 99 THEN 'one class' WHEN id < 900 THEN 'a' END"
    df = dataset.rows.drop("split").withColumn("site", expr(site_expr))
    df = df.withColumn("label", expr("if(site = 'one class', 0, label)"))
    run_log = RunLog(warehouse)
    scored_df = training.train_per_group(run_log, df, "site", "id", FEATURES)
    assert collect_sorted_tuples(scored_df.groupBy("site").count()) == [
        ("a", 801),
        ("one class", 50),
    ]
    auc_by_site = {
        run.params["site"]: run.metrics["auc"] for run in run_log.runs().collect()
    }
    assert auc_by_site == {"a": pytest.approx(0.93, abs=0.06), "one class": None}
    tree_counts_df = (
        run_log.models().join(run_log.runs(), "run_id").groupBy("run_id").count()
    )
    assert [row["count"] for row in tree_counts_df.collect()] == [10, 10]


def test_run_is_logged_while_in_progress(warehouse):
    run_log = RunLog(warehouse)

    def get_run_states() -> list[tuple]:
        return collect_sorted_tuples(
            run_log.runs().select("run_status", isnull("end_time"), size("metrics"))
        )

    _, states_during_run = run_log.track(
        Run("fit"), lambda: (Run("outcome", metrics={"auc": 0.9}), get_run_states())
    )
    assert (states_during_run, get_run_states()) == (
        [(RUNNING, True, 0)],
        [(FINISHED, False, 1)],
    )


def test_close_abandoned_kills_only_stale_runs_without_recent_child_activity(
    spark, warehouse
):
    now = datetime(2025, 3, 3)

    def make_run(
        run_id: str, hours_ago: float, status: str = RUNNING, **overrides
    ) -> Run:
        timestamps = {"start_time": now - timedelta(hours=hours_ago), "end_time": None}
        return Run(
            "fit",
            {"depth": 4},
            run_id=run_id,
            status=status,
            **{**timestamps, **overrides},
        )

    run_log = RunLog(warehouse, runs_table="own_log")
    run_log.record(
        make_run("old", 24.01),
        make_run("recent", 24),
        make_run("parent", 99),
        make_run("failed", 99, FAILED),
    )
    RunLog(warehouse, 2, "own_log").record(
        make_run("child", 0, FINISHED, parent_run_id="parent")
    )
    for _ in range(2):
        run_log.close_abandoned(24)
    killed_df = run_log.all_runs().where("run_status = 'KILLED'")
    assert collect_sorted_tuples(
        killed_df.select("run_id", "end_time", "params.depth")
    ) == [("old", now, "4")]
    assert (
        warehouse.table("own_log").read().count() == run_log.all_runs().count() + 1 == 6
    )


def test_forest_deeper_than_30_levels_is_saved_and_reloaded(spark, warehouse):
    noise_df = generate_learnable_rows(spark, 12_000).withColumn(
        "label", expr("pmod(hash(id), 2)")
    )
    dataset = Dataset.split(noise_df, "id", FEATURES)
    run_log = RunLog(warehouse)
    run, _ = training.forest_run(
        dataset, params=replace(training.UNTUNED_FOREST, min_leaf_rows=1)
    )
    run_log.record(run)
    registry = StoredRegistry(warehouse)
    reloaded_model = registry.load(registry.register("m", run.run_id, "Fully grown"))
    assert max(tree.depth() for tree in reloaded_model.trees) > 30
    assert reloaded_model.signature == run.model.signature
    assert noise_df.where(
        reloaded_model.prediction() != run.model.prediction()
    ).isEmpty()


def test_with_leaked_flags_only_test_rows_duplicated_in_train(spark):
    rows = [("train", 0.0, 1), ("train", 0.0, 1), ("val", 2.0, 2), ("val", 0.0, 1)]
    rows += [("test", -0.0, 1), ("test", 0.0, 2), ("test", 2.0, 2)]
    flagged_df = with_leaked(
        create_df(spark, "split string, x double, y int", rows), ["x", "y"]
    )
    assert flagged_df.count() == 7
    assert collect_sorted_tuples(flagged_df.where("leaked").select("split", "y")) == [
        ("test", 1)
    ]
