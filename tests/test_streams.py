"""Streaming jobs must produce the same tables regardless of batching, input order or restarts."""

import os

import pytest
from pyspark.sql.functions import col, floor, rand

from cuvee.functions.columns import week_start
from cuvee.models.signature import SignatureError
from cuvee.operators.auc import is_probability, is_valid_scored_row, roc_auc
from cuvee.queries import streams, streams_sql
from cuvee.queries.scoring import load_champion_model
from cuvee.sources.tables import read_table
from cuvee.sources.warehouse import Table
from cuvee.streaming import ingest, labels, monitors, scoring
from cuvee.streaming.job import StreamJob
from cuvee.streaming.replay import N_WAVES, Replay, backfill
from cuvee.tracking.registry import CHALLENGER, CHAMPION, Registry, StoredRegistry
from cuvee.wine import FEATURES, MODEL_NAME
from tests.awkward import HEADER
from tests.support import (
    assert_same_table,
    run_duckdb_query,
    local_path,
    reopen_warehouse,
    collect_sorted_tuples,
)


@pytest.fixture
def scattered(spark, awkward_dir):
    """Replay a table in random batches to simulate late data and cross-batch duplicates."""

    def create_replay(table: str, *replay_args) -> Replay:
        return Replay(
            read_table(spark, awkward_dir, table),
            floor(rand(5) * N_WAVES),
            *replay_args,
        )

    return create_replay


def delete_batch_commit(job: StreamJob, batch_id: int) -> None:
    """Simulate a crash between writing a batch and committing it to the checkpoint."""
    commits_dir = local_path(job.checkpoint) / "commits"
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


def backfill_with_a_repeated_batch(job: StreamJob, *sources: Replay) -> None:
    for batch in range(N_WAVES):
        for source in sources:
            source.release(batch)
        job.catch_up()
        if batch == 1:
            delete_batch_commit(job, batch)


def assert_table_matches(warehouse, table: str, sql: str, data_dir: str) -> None:
    expected = run_duckdb_query(sql, data_dir)
    assert len(expected)
    actual_df = warehouse.table(table).read().select(expected.column_names)
    assert_same_table(actual_df.toArrow(), expected)


def test_ingests_files_with_old_modification_times(warehouse, tmp_path):
    text = ";".join(HEADER) + "\n" + ";".join(["7"] * len(HEADER))
    job = ingest.ingest_files(warehouse, str(tmp_path))
    (tmp_path / "new.csv").write_text(text)
    job.catch_up()
    (tmp_path / "old.csv").write_text(text)
    os.utime(tmp_path / "old.csv", (1e9, 1e9))
    job.catch_up()
    assert warehouse.table(ingest.TRAINING_TABLE).read().count() == 2


def test_duplicate_reports_are_scored_once(spark, warehouse, scattered, awkward_dir):
    reports = scattered("wine_arrivals")
    model = load_champion_model(spark, awkward_dir)
    with pytest.raises(SignatureError, match="alcohol is absent"):
        scoring.score_reports(warehouse, reports.stream().drop("alcohol"), model)
    job = scoring.score_reports(warehouse, reports.stream(), model)
    backfill_with_a_repeated_batch(job, reports)
    sql = streams_sql.REPORT_PREDICTIONS
    assert_table_matches(warehouse, scoring.REPORT_PREDICTIONS_TABLE, sql, awkward_dir)


def test_append_stream_resumes_after_application_restart(
    spark, warehouse, scattered, awkward_dir
):
    reports = scattered("wine_arrivals")
    model = load_champion_model(spark, awkward_dir)
    for batch in range(N_WAVES):
        warehouse = reopen_warehouse(warehouse)
        reports.release(batch)
        scoring.score_reports(warehouse, reports.stream(), model).catch_up()
    sql = streams_sql.REPORT_PREDICTIONS
    assert_table_matches(warehouse, scoring.REPORT_PREDICTIONS_TABLE, sql, awkward_dir)


def test_running_stream_uses_promoted_model_and_preserves_earlier_predictions(
    spark, warehouse, scattered, awkward_dir
):
    registry = StoredRegistry.imported(
        warehouse, Registry.in_folder(spark, awkward_dir)
    )
    champion, challenger = (
        registry.holder(MODEL_NAME, alias) for alias in (CHAMPION, CHALLENGER)
    )
    reports = scattered("wine_arrivals")
    job = scoring.score_with_champion(warehouse, reports.stream(), registry, MODEL_NAME)
    reports.release(0)
    job.catch_up()
    delete_batch_commit(job, 0)
    registry.set_alias(CHAMPION, challenger)

    query = job.start(processingTime="100 milliseconds")
    try:
        for batch in (1, 2):
            reports.release(batch)
            query.processAllAvailable()
            registry.set_alias(CHAMPION, champion)
    finally:
        query.stop()
    predictions_df = warehouse.table(scoring.CHAMPION_PREDICTIONS_TABLE).read()
    assert (
        predictions_df.count()
        == read_table(spark, awkward_dir, "wine_arrivals").count()
    )
    versions = collect_sorted_tuples(
        predictions_df.select("batch_id", "version_id").distinct()
    )
    assert versions == list(
        enumerate(version.version_id for version in (champion, challenger, champion))
    )


def test_reports_and_grades_join_in_either_arrival_order(
    warehouse, scattered, awkward_dir
):
    reports = scattered("wine_arrivals")
    grades = scattered("tastings")
    job = labels.attach_labels(warehouse, reports.stream(), grades.stream())
    backfill_with_a_repeated_batch(job, reports, grades)
    sql = streams_sql.LABELLED_REPORTS
    assert_table_matches(warehouse, labels.LABELLED_REPORTS_TABLE, sql, awkward_dir)
    assert set(FEATURES) < set(
        warehouse.table(labels.LABELLED_REPORTS_TABLE).read().columns
    )


def test_join_inputs_are_buffered_once_outside_the_state_store(warehouse, scattered):
    reports = scattered("wine_arrivals")
    grades = scattered("tastings")
    job = labels.attach_labels(warehouse, reports.stream(), grades.stream())
    backfill(job, reports, grades, n_waves=1)
    operators_df = warehouse.spark.read.format("state-metadata").load(
        job.checkpoint.path
    )
    assert set(collect_sorted_tuples(operators_df.select("operatorName"))) == {
        ("dedupe",)
    }
    buffer_df = (
        warehouse.table(labels.JOIN_BUFFER_TABLE)
        .read()
        .select("arrival_id", "tasting_id")
    )
    assert buffer_df.count() == buffer_df.distinct().count() > 0


def test_late_reports_are_aggregated_by_event_date(warehouse, scattered, awkward_dir):
    reports = scattered("wine_arrivals")
    job = monitors.monitor_missing_values(warehouse, reports.stream(), FEATURES)
    backfill_with_a_repeated_batch(job, reports)
    sql = streams_sql.DAILY_MISSING_VALUES
    assert_table_matches(warehouse, monitors.DAILY_MISSING_TABLE, sql, awkward_dir)


def test_late_trials_replace_lower_ranked_leaderboard_entries(
    warehouse, scattered, awkward_dir
):
    runs = scattered("training_runs")
    backfill_with_a_repeated_batch(
        monitors.monitor_sweep_leaders(warehouse, runs.stream()), runs
    )
    expected = run_duckdb_query(streams_sql.SWEEP_LEADERS, awkward_dir)
    leaderboard_df = (
        monitors.get_sweep_leaderboard(warehouse).read().select(expected.column_names)
    )
    assert_same_table(leaderboard_df.toArrow(), expected)


def test_small_trial_batch_does_not_rewrite_leaderboard_files(
    spark, warehouse, small_dir
):
    is_late = col("run_id").startswith("00").cast("int")
    runs = Replay(read_table(spark, small_dir, "training_runs"), is_late)
    job = monitors.monitor_sweep_leaders(warehouse, runs.stream())
    files = []
    for batch in (0, 1):
        runs.release(batch)
        job.catch_up()
        files.append(
            set(warehouse.table(monitors.SWEEP_LEADERS_TABLE).read().inputFiles())
        )
    assert files[0] < files[1]


def assert_close_to_exact_weekly_auc(metrics_df, data_dir: str) -> None:
    scored_df = read_table(metrics_df.sparkSession, data_dir, "scored_rows")
    weekly_df = scored_df.where(is_valid_scored_row() & is_probability()).withColumn(
        "week_start", week_start("scored_at")
    )
    exact_df = roc_auc(weekly_df, ["version_id", "week_start"])
    actual, expected = (
        {row[:4]: row.auc for row in df.select(exact_df.columns).collect()}
        for df in (metrics_df, exact_df)
    )
    assert metrics_df.count() == len(expected)
    assert actual == pytest.approx(expected, abs=0.005)


@pytest.mark.parametrize("spans", [monitors.SKETCH_SPANS, (1, 2)])
def test_late_scores_are_aggregated_by_event_week(
    warehouse, scattered, awkward_dir, monkeypatch, spans
):
    monkeypatch.setattr(monitors, "SKETCH_SPANS", spans)
    scores = scattered("scored_rows")
    backfill_with_a_repeated_batch(
        monitors.monitor_weekly_auc(warehouse, scores.stream()), scores
    )
    assert_close_to_exact_weekly_auc(
        warehouse.table(monitors.WEEKLY_AUC_TABLE).read(), awkward_dir
    )


@pytest.mark.parametrize("tables", ["small_dir", "empty_dir"])
def test_weekly_auc_query_is_close_to_exact_auc(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_close_to_exact_weekly_auc(
        streams.stream_weekly_auc(spark, data_dir), data_dir
    )
