"""Backfill the streaming jobs from stored tables. Each query returns its job's output table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cuvee.plans.ingest import restore_files
from cuvee.queries.scoring import load_champion_model
from cuvee.sources.tables import read_table
from cuvee.sources.warehouse import Warehouse
from cuvee.streaming import ingest, labels, monitors, scoring
from cuvee.streaming.replay import Replay, backfill, assign_waves_by_time
from cuvee.tracking.registry import CHALLENGER, CHAMPION, Registry, StoredRegistry
from cuvee.wine import FEATURES, FILE_FEATURES, MODEL_NAME


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wine_arrivals").drop("note")


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files as they arrive in a landing folder and return the training rows."""
    warehouse = Warehouse.scratch(spark)
    archive_df = read_table(spark, data_dir, "wine_files")
    files = Replay(
        archive_df, assign_waves_by_time(archive_df, "delivered_at"), restore_files
    )
    backfill(ingest.ingest_files(warehouse, files.landing.path), files)
    training_df = warehouse.table(ingest.TRAINING_TABLE).read()
    return training_df.select("file_id", *FILE_FEATURES, "quality")


def stream_score_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming lab reports with the champion model, writing each prediction exactly once."""
    warehouse = Warehouse.scratch(spark)
    reports = Replay.by_time(_read_reports(spark, data_dir), "received_at")
    model = load_champion_model(spark, data_dir)
    backfill(scoring.score_reports(warehouse, reports.stream(), model), reports)
    return warehouse.table(scoring.REPORT_PREDICTIONS_TABLE).read()


def stream_score_across_promotion(
    spark: SparkSession, data_dir: str, promoted_on: date = date(2025, 4, 14)
) -> DataFrame:
    """Score the report stream, promoting the challenger to champion on `promoted_on`."""
    warehouse = Warehouse.scratch(spark)
    registry = StoredRegistry.imported(warehouse, Registry.in_folder(spark, data_dir))
    is_post_promotion = col("received_at").cast("date") >= promoted_on
    reports = Replay(_read_reports(spark, data_dir), is_post_promotion.cast("int"))
    job = scoring.score_with_champion(warehouse, reports.stream(), registry, MODEL_NAME)
    reports.release(0)
    job.catch_up()
    registry.set_alias(CHAMPION, registry.holder(MODEL_NAME, CHALLENGER))
    reports.release(1)
    job.catch_up()
    return warehouse.table(scoring.CHAMPION_PREDICTIONS_TABLE).read().drop("batch_id")


def stream_attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lab report to every grade given within 30 days, regardless of arrival order."""
    warehouse = Warehouse.scratch(spark)
    reports = Replay.by_time(_read_reports(spark, data_dir), "received_at")
    grades = Replay.by_time(read_table(spark, data_dir, "tastings"), "tasted_at")
    backfill(
        labels.attach_labels(warehouse, reports.stream(), grades.stream()),
        reports,
        grades,
    )
    labelled_df = warehouse.table(labels.LABELLED_REPORTS_TABLE).read()
    return labelled_df.select("arrival_id", "tasting_id", "sample_id", "label")


def stream_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per day and feature in incoming reports to detect outages."""
    warehouse = Warehouse.scratch(spark)
    reports = Replay.by_time(_read_reports(spark, data_dir), "received_at")
    backfill(
        monitors.monitor_missing_values(warehouse, reports.stream(), FEATURES), reports
    )
    counts_df = warehouse.table(monitors.DAILY_MISSING_TABLE).read()
    return counts_df.select("measured_on", "feature", "n_rows", "n_missing")


def stream_weekly_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly AUC per model version, to within 0.005, from a stream of labelled scores."""
    warehouse = Warehouse.scratch(spark)
    scored_df = read_table(spark, data_dir, "scored_rows")
    scores = Replay.by_time(
        scored_df.select("version_id", "label", "prediction", "scored_at"), "scored_at"
    )
    backfill(monitors.monitor_weekly_auc(warehouse, scores.stream()), scores)
    metrics_df = warehouse.table(monitors.WEEKLY_AUC_TABLE).read()
    return metrics_df.select("version_id", "week_start", "n_pos", "n_neg", "auc")


def stream_sweep_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the top three trials per sweep as runs are logged."""
    warehouse = Warehouse.scratch(spark)
    runs = Replay.by_time(read_table(spark, data_dir, "training_runs"), "start_time")
    backfill(monitors.monitor_sweep_leaders(warehouse, runs.stream()), runs)
    leaderboard_df = monitors.get_sweep_leaderboard(warehouse).read()
    return leaderboard_df.select("parent_run_id", "place", "run_id", "auc")
