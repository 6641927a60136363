"""Training jobs. Each fit produces a run with its parameters, AUC and saved model."""

import itertools
import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, create_map, lit, md5, when

from cuvee.learners.boosting import (
    BoostedFit,
    BoostingData,
    BoostingParams,
    boosting_data,
)
from cuvee.learners.forest import ForestData, ForestFit, ForestParams, forest_data
from cuvee.learners.grouped import fit_forest_per_group, score_per_group
from cuvee.models.signature import Signature
from cuvee.models.trees import FOREST
from cuvee.operators.auc import roc_auc
from cuvee.operators.prepare import union_sources
from cuvee.operators.scoring import evaluate_models, score
from cuvee.operators.splits import exact_folds, exact_split_per_group
from cuvee.plans.dataset import Dataset
from cuvee.session import Scratch, checkpoint, map_concurrently, create_small_df
from cuvee.tracking.runlog import FINISHED, Run, RunLog, now
from cuvee.wine import SEED

FOREST_RUN = "untuned_random_forest"
COMPARED_FOREST_RUN = "compared_random_forest"
BOOSTED_RUN = "boosted_trees"

UNTUNED_FOREST = ForestParams(SEED)

# Default search grid of maximum depths and minimum leaf sizes. A depth of 0 means unlimited.
COMPARED_DEPTHS = (5, 10, 20, 0)
COMPARED_LEAF_SIZES = (1, 20)

# Allow smaller leaves because a group may have only a few dozen training rows.
GROUP_FOREST = ForestParams(SEED, min_leaf_rows=2)


def forest_run(
    dataset: Dataset, judged_on: str = "val", params: ForestParams = UNTUNED_FOREST
) -> tuple[Run, ForestFit]:
    """Fit a random forest on the train split and evaluate its AUC on the `judged_on` split."""
    with pack_train_split(dataset) as train_data:
        return train_packed_forest(dataset, train_data, params, judged_on)


def pack_train_split(dataset: Dataset) -> AbstractContextManager[ForestData]:
    """Pack the train split once for reuse by every forest fitted inside the `with` block."""
    return forest_data(dataset.part("train"), dataset.key, dataset.features)


def train_packed_forest(
    dataset: Dataset,
    train_data: ForestData,
    params: ForestParams,
    judged_on: str = "val",
) -> tuple[Run, ForestFit]:
    start_time = now()
    fit = train_data.fit(params)
    (evaluation,) = evaluate_models(dataset.part(judged_on), [fit.model])
    sizes = {
        "n_train": fit.n_train,
        f"n_{judged_on}": evaluation.n_pos + evaluation.n_neg,
    }
    run_params = {**asdict(params), **sizes}
    return (
        Run(
            FOREST_RUN,
            run_params,
            {"auc": evaluation.auc},
            fit.model,
            start_time=start_time,
        ),
        fit,
    )


def train_boosted_trees(
    data: BoostingData, params: BoostingParams
) -> tuple[Run, BoostedFit]:
    """Train boosted trees with early stopping and record the validation AUC on the run."""
    start_time = now()
    fit = data.fit(params)
    run_params = {**asdict(params), "n_train": data.n_train, "n_val": data.n_val}
    metrics = {
        "auc": fit.val_auc,
        "n_rounds": len(fit.val_losses),
        "best_round": fit.best_round,
    }
    return (
        Run(
            BOOSTED_RUN,
            run_params,
            metrics,
            fit.model,
            fit.val_losses,
            start_time=start_time,
        ),
        fit,
    )


def single_boosted_run(
    dataset: Dataset, judged_on: str = "val", params: BoostingParams = BoostingParams()
) -> tuple[Run, BoostedFit]:
    """Run `train_boosted_trees` once on a dataset and evaluate AUC on the `judged_on` split."""
    with boosting_data(
        dataset.part("train"), dataset.part("val"), dataset.features
    ) as data:
        run, fit = train_boosted_trees(data, params)
    if judged_on != "val":
        (evaluation,) = evaluate_models(dataset.part(judged_on), [fit.model])
        run = replace(run, metrics={**run.metrics, "auc": evaluation.auc})
    return run, fit


def compare_forests(
    run_log: RunLog, dataset: Dataset, depths: Sequence[int], leaf_sizes: Sequence[int]
) -> DataFrame:
    """Grid-search forest depth (0: unlimited) and leaf size, returning model sizes and AUCs.

    Every fit is logged. `is_best` marks the highest validation AUC, with ties broken by fewest leaves.
    """
    spark = dataset.rows.sparkSession
    with pack_train_split(dataset) as train_data:

        def run_trial(grid_point: tuple[int, int]) -> dict:
            params = replace(
                UNTUNED_FOREST, max_depth=grid_point[0], min_leaf_rows=grid_point[1]
            )
            pending_run = Run(COMPARED_FOREST_RUN, asdict(params))
            run, fit = run_log.track(
                pending_run, lambda: train_packed_forest(dataset, train_data, params)
            )
            return {
                **run.params,
                "depth_reached": fit.depth,
                "n_leaves": fit.n_leaves,
                "train_auc": evaluate_models(dataset.part("train"), [run.model])[0].auc,
                "val_auc": run.metrics["auc"],
            }

        results = map_concurrently(
            spark, run_trial, sorted(set(itertools.product(depths, leaf_sizes)))
        )
    best_result = min(
        results, key=lambda result: (-(result["val_auc"] or 0), result["n_leaves"])
    )
    return create_small_df(
        spark,
        ({**result, "is_best": result is best_result} for result in results),
        "max_depth int, min_leaf_rows int, n_train bigint, depth_reached int, n_leaves bigint, "
        "train_auc double, val_auc double, is_best boolean",
    )


def cross_validate(
    run_log: RunLog,
    df: DataFrame,
    key: str,
    features: Sequence[str],
    n_folds: int = 5,
    params: ForestParams = UNTUNED_FOREST,
) -> DataFrame:
    """Cross-validate a random forest, adding each row's `fold` and out-of-fold `prediction`."""
    parent_run = Run("cross_validation", {**asdict(params), "n_folds": n_folds})
    folds_df = exact_folds(df, key, params.seed, n_folds)
    materialized_df = Scratch(df.sparkSession).hold(folds_df, partition_by=["fold"])
    folds = range(1, n_folds + 1)

    def train_fold(fold: int) -> Run:
        split = when(col("fold") == fold, "val").otherwise("train")
        dataset = Dataset(
            materialized_df.withColumn("split", split), key, tuple(features)
        )
        pending_run = Run(
            f"fold_{fold}", asdict(params), parent_run_id=parent_run.run_id
        )
        return run_log.track(pending_run, lambda: forest_run(dataset, params=params))[0]

    _, runs = run_log.track(
        parent_run,
        lambda: (parent_run, map_concurrently(df.sparkSession, train_fold, folds)),
    )
    return union_sources(
        score(materialized_df.where(col("fold") == fold), run.model)
        for fold, run in zip(folds, runs)
    )


def train_per_group(
    run_log: RunLog,
    df: DataFrame,
    group_col: str,
    key: str,
    features: Sequence[str],
    min_rows: int = 50,
    params: ForestParams = GROUP_FOREST,
) -> DataFrame:
    """Split each group with at least `min_rows` rows, fit a forest per group and score its rows.

    The number of models and runs scales with the data, so both are logged as DataFrames.
    """
    start_time = now()
    input_df = df.where(col(group_col).isNotNull()).select(
        key, group_col, *features, "label"
    )
    split_df = exact_split_per_group(input_df, group_col, key, params.seed)
    signature = Signature.of(df, features)
    with Scratch(df.sparkSession) as scratch:
        eligible_df = scratch.hold(split_df.where(col("group_size") >= min_rows))
        forests = fit_forest_per_group(eligible_df, group_col, key, features, params)
        passthrough_cols = [key, group_col, "split", "label"]
        scored_df = checkpoint(
            score_per_group(
                eligible_df, forests, group_col, signature, passthrough_cols
            )
        )

    group_name = col(group_col).cast("string")
    run_id = md5(concat(lit(uuid.uuid4().hex), group_name))
    model_cols = {
        "run_id": run_id,
        "learner": lit(FOREST),
        "signature": signature.to_column(),
    }
    run_log.append_models(
        forests.withColumns({**model_cols, "output": lit(signature.output)})
    )
    param_literals = [
        lit(str(item)) for entry in asdict(params).items() for item in entry
    ]
    run_cols = {
        "run_id": run_id,
        "run_name": concat(lit(f"forest_{group_col}_"), group_name),
        "run_status": lit(FINISHED),
        "start_time": lit(start_time.isoformat()).cast("timestamp_ntz"),
        "end_time": lit(now().isoformat()).cast("timestamp_ntz"),
        "params": create_map(lit(group_col), group_name, *param_literals),
        "metrics": create_map(lit("auc"), "auc"),
    }
    run_log.append_runs(
        roc_auc(scored_df.where(col("split") == "val"), [group_col]).withColumns(
            run_cols
        )
    )
    return scored_df
