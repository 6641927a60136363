"""Metrics tables that are updated incrementally from streaming input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, date_format, lit

from cuvee.functions.columns import is_missing, week_start
from cuvee.operators.auc import (
    auc_from_counts,
    is_probability,
    merge_sketches,
    score_sketch,
    compress_sketches,
)
from cuvee.operators.runs import scored_trials, top_trials_per_sweep
from cuvee.sources.changes import MergeOnReadTable
from cuvee.sources.warehouse import Warehouse
from cuvee.streaming.copies import deduplicate_stream
from cuvee.streaming.job import StreamJob

DAILY_MISSING_TABLE = "daily_missing_values"
WEEKLY_AUC_TABLE = "weekly_auc"
WEEKLY_SKETCHES_TABLE = "weekly_score_sketches"
SWEEP_LEADERS_TABLE = "sweep_leaders"

# Compaction intervals, in batches. When a span completes, its sketches are compacted into one.
SKETCH_SPANS = (32, 1024)


def monitor_missing_values(
    warehouse: Warehouse, arrivals: DataFrame, features: Sequence[str]
) -> StreamJob:
    """Count reports and missing values per measurement date and feature."""
    table = warehouse.table(DAILY_MISSING_TABLE, partition_by="month").create_if_absent(
        "measured_on date, feature string, n_rows bigint, n_missing bigint, month string"
    )
    daily_counts = (
        deduplicate_stream(
            arrivals.select("arrival_id", "measured_at", *features), "arrival_id"
        )
        .groupBy(col("measured_at").cast("date").alias("measured_on"))
        .agg(
            count("*").alias("n_rows"),
            *(count_if(is_missing(arrivals, name)).alias(name) for name in features),
        )
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        counts = batch_df.unpivot(
            ["measured_on", "n_rows"], features, "feature", "n_missing"
        )
        month = coalesce(date_format("measured_on", "yyyy-MM"), lit("undated"))
        table.upsert(counts.withColumn("month", month), ["measured_on", "feature"])

    return StreamJob.per_batch(
        warehouse, DAILY_MISSING_TABLE, daily_counts, write_batch
    )


def monitor_weekly_auc(
    warehouse: Warehouse, scored: DataFrame, max_error: float = 0.005
) -> StreamJob:
    """Track exact class counts and approximate AUC (within `max_error`) per version and week.

    Each batch stores a bounded-size sketch per version and week, and only the affected weeks are
    read and recomputed. A score is sketched once and compacted at most once per entry of
    `SKETCH_SPANS`, so the error budget is split equally across those steps.
    """
    keys = ["version_id", "week_start"]
    step_error = max_error / (1 + len(SKETCH_SPANS))
    sketch_table = warehouse.table(WEEKLY_SKETCHES_TABLE, partition_by="week_start")
    auc_table = warehouse.table(
        WEEKLY_AUC_TABLE, partition_by="week_start"
    ).create_if_absent(
        "version_id bigint, n_pos bigint, n_neg bigint, auc double, week_start date"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def combine(stored: DataFrame, incoming: DataFrame) -> DataFrame:
            return _compact_earlier_sketches(
                stored, keys, batch_id, step_error
            ).unionByName(incoming)

        sketch = merge_sketches(score_sketch(batch_df, keys, step_error), keys)
        weeks = sketch_table.merge(
            sketch.withColumn("batch_id", lit(batch_id).cast("long")), combine
        )
        counts = merge_sketches(
            sketch_table.read().where(col("week_start").isin(weeks)), keys
        )
        weekly_auc = auc_from_counts(counts, keys).select(
            *keys, "n_pos", "n_neg", "auc"
        )
        auc_table.replace_partitions(weekly_auc.hint("rebalance", "week_start"))

    probabilities = scored.where(is_probability()).select(
        "version_id", week_start("scored_at").alias("week_start"), "label", "prediction"
    )
    return StreamJob.per_batch(warehouse, WEEKLY_AUC_TABLE, probabilities, write_batch)


def _compact_earlier_sketches(
    stored: DataFrame, keys: Sequence[str], batch_id: int, max_error: float
) -> DataFrame:
    """Return the sketches before `batch_id`, compacting the longest span that just completed."""
    earlier = stored.where(col("batch_id") < batch_id)
    completed_spans = [
        span for span in SKETCH_SPANS if batch_id and batch_id % span == 0
    ]
    if not completed_spans:
        return earlier
    span_start = batch_id - max(completed_spans)
    compacted = compress_sketches(
        earlier.where(col("batch_id") >= span_start), keys, max_error
    )
    unchanged = earlier.where(col("batch_id") < span_start)
    return unchanged.unionByName(compacted.withColumn("batch_id", lit(span_start)))


def get_sweep_leaderboard(warehouse: Warehouse, k: int = 3) -> MergeOnReadTable:
    """Return the table of the top `k` trials per sweep, with their rank in `place`.

    The table is maintained by `monitor_sweep_leaders`.
    """
    ddl = "parent_run_id string, run_id string, start_time timestamp_ntz, auc double"
    return MergeOnReadTable(
        warehouse,
        SWEEP_LEADERS_TABLE,
        ddl,
        lambda df: top_trials_per_sweep(df.distinct(), k),
    )


def monitor_sweep_leaders(
    warehouse: Warehouse, runs: DataFrame, k: int = 3
) -> StreamJob:
    """Add each batch's top trials to the sweep leaderboard, which is the job's only state."""
    leaderboard = get_sweep_leaderboard(warehouse, k)
    trials = scored_trials(runs).select("parent_run_id", "run_id", "start_time", "auc")

    def write_batch(batch_df: DataFrame, _: int) -> None:
        leaderboard.add(top_trials_per_sweep(batch_df, k))

    return StreamJob.per_batch(warehouse, SWEEP_LEADERS_TABLE, trials, write_batch)
