"""Batch scoring with the saved versions of the wine quality model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, desc, lit, trunc, when

from cuvee.functions.columns import week_start
from cuvee.models.python_model import EnsembleClassifier
from cuvee.models.trees import TreeEnsemble
from cuvee.operators import scoring
from cuvee.operators.auc import roc_auc
from cuvee.operators.explaining import explain, median_baseline
from cuvee.operators.labels import attach_grades, get_latest_reports
from cuvee.operators.ordered import top_per_group
from cuvee.operators.profiling import drift
from cuvee.plans.inference import CurrentPredictions
from cuvee.queries.preparation import preprocess_samples
from cuvee.session import map_concurrently, create_small_df
from cuvee.sources.tables import read_table
from cuvee.sources.warehouse import Warehouse
from cuvee.tracking.registry import CHALLENGER, CHAMPION, Registry, StoredRegistry
from cuvee.wine import FEATURES, MODEL_NAME, SEED, with_label


def _read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wine_arrivals")


def load_champion_model(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    return Registry.in_folder(spark, data_dir).load_alias(MODEL_NAME, CHAMPION)


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every lab report with the champion model without writing the results."""
    scored_df = scoring.score(
        _read_arrivals(spark, data_dir), load_champion_model(spark, data_dir)
    )
    return scored_df.select("arrival_id", "sample_id", "prediction")


def score_with_custom_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register version 1 as a pickled Python model and use it to score every report."""
    source_registry = Registry.in_folder(spark, data_dir)
    ensemble = source_registry.load(source_registry.version(MODEL_NAME, 1))
    target_registry = StoredRegistry(Warehouse.scratch(spark))
    target_registry.register_classifier(
        MODEL_NAME,
        EnsembleClassifier(ensemble),
        ensemble.signature,
        "Version 1 as a Python object",
    )
    model = target_registry.load(target_registry.version(MODEL_NAME, 1))
    scored_df = scoring.score(_read_arrivals(spark, data_dir), model)
    return scored_df.select("arrival_id", "sample_id", "prediction")


def score_two_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each report with the champion and challenger and flag differing predicted classes."""
    registry = Registry.in_folder(spark, data_dir)
    aliases = (CHAMPION, CHALLENGER)
    models = map_concurrently(
        spark, lambda alias: registry.load_alias(MODEL_NAME, alias), aliases
    )
    scored_df = _read_arrivals(spark, data_dir)
    for alias, model in zip(aliases, models):
        scored_df = scoring.score(scored_df, model, f"{alias}_prediction")
    champion_score, challenger_score = (col(f"{alias}_prediction") for alias in aliases)
    deduplicated_df = scored_df.select(
        "arrival_id", "sample_id", champion_score, challenger_score
    ).dropDuplicates(["arrival_id"])
    return deduplicated_df.withColumn(
        "disagree", (champion_score >= 0.5) != (challenger_score >= 0.5)
    )


def version_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all versions that have saved trees by their AUC on the same labelled samples."""
    registry = Registry.in_folder(spark, data_dir)
    saved_ids_df = registry.table("model_trees").select("version_id")
    versions = registry.versions_where(col("version_id").isin(saved_ids_df))
    results = scoring.evaluate_models(
        preprocess_samples(spark, data_dir), map(registry.load, versions)
    )
    aucs = [result.auc for result in results if result.auc is not None]
    records = (
        {
            "version_id": version.version_id,
            "version_no": version.version_no,
            "learner": version.learner,
            **result.asDict(),
            "auc_rank": (
                None
                if result.auc is None
                else 1 + sum(auc > result.auc for auc in aucs)
            ),
        }
        for version, result in zip(versions, results)
    )
    return create_small_df(
        spark,
        records,
        "version_id bigint, version_no int, learner string, n_pos bigint, n_neg bigint, "
        "auc double, auc_rank int",
    )


def upsert_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert monthly batches into the current predictions table, then replay the first batch."""
    arrivals_df = _read_arrivals(spark, data_dir)
    model = load_champion_model(spark, data_dir)
    received_month = trunc(col("received_at").cast("date"), "month")
    months = sorted(
        row[0] for row in arrivals_df.select(received_month).distinct().collect()
    )

    def get_monthly_batch(month_start) -> DataFrame:
        start, end = (
            add_months(lit(month_start), n).cast("timestamp_ntz") for n in (0, 1)
        )
        return arrivals_df.where(
            (col("received_at") >= start) & (col("received_at") < end)
        )

    predictions = CurrentPredictions(Warehouse.scratch(spark))
    for batch_df in [
        get_monthly_batch(month_start) for month_start in months + months[:1]
    ] or [arrivals_df]:
        predictions.apply(batch_df, model)
    return predictions.read()


def champion_weekly_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the champion's AUC per arrival week on new samples that have since been graded."""
    tastings_df = read_table(spark, data_dir, "tastings")
    samples_df = with_label(
        attach_grades(_read_arrivals(spark, data_dir), tastings_df, "left")
    )
    scored_df = scoring.score(samples_df, load_champion_model(spark, data_dir)).select(
        week_start("received_at").alias("week_start"),
        when(col("quality").isNotNull(), col("label")).alias("label"),
        "prediction",
    )
    return roc_auc(scored_df, ["week_start"], tallies={"n_samples": lit(True)})


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly drift of the champion's scores from its scores on the graded samples.

    Labels arrive weeks later, so drift gives a much earlier warning than the weekly AUC.
    """
    model = load_champion_model(spark, data_dir)
    reference_df = scoring.score(read_table(spark, data_dir, "wine_samples"), model)
    current_df = (
        scoring.score(_read_arrivals(spark, data_dir), model)
        .select(
            "arrival_id", week_start("measured_at").alias("week_start"), "prediction"
        )
        .dropDuplicates(["arrival_id"])
    )
    return drift(reference_df, current_df, ["prediction"], "week_start").drop("feature")


def top_samples_per_winery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten new samples per winery, ranked by the champion's score."""
    samples_df = get_latest_reports(_read_arrivals(spark, data_dir)).where(
        col("winery_id").isNotNull()
    )
    scored_df = scoring.score(samples_df, load_champion_model(spark, data_dir))
    top_df = top_per_group(
        scored_df, ["winery_id"], [desc("prediction"), "sample_id"], 10
    )
    return top_df.select("winery_id", "place", "sample_id", "prediction")


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in the champion's AUC on labelled samples when each feature is permuted."""
    samples_df = preprocess_samples(spark, data_dir)
    model = load_champion_model(spark, data_dir)
    return scoring.permutation_importance(samples_df, "sample_id", model, SEED)


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's contribution to the champion's output for each new sample.

    The baseline is the median of each feature across the graded samples.
    """
    baseline = median_baseline(read_table(spark, data_dir, "wine_samples"), FEATURES)
    samples_df = get_latest_reports(_read_arrivals(spark, data_dir))
    return explain(
        samples_df, ["sample_id"], load_champion_model(spark, data_dir), baseline
    )
