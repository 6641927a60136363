"""Run log queries for model selection and hyperparameter tuning analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    floor,
    greatest,
    least,
    lit,
    log,
    make_dt_interval,
    struct,
    try_element_at,
    when,
)

from cuvee.functions.columns import is_finite
from cuvee.functions.fields import to_number
from cuvee.learners.search import Dimension
from cuvee.operators.ordered import (
    first_per_group,
    running_count,
    running_max,
    running_min,
    running_sum,
    top_per_group,
    with_running,
)
from cuvee.operators.quantiles import quantile


def with_run_auc(runs: DataFrame) -> DataFrame:
    """Add an `auc` column from the run's metrics, or null if it is missing or not finite."""
    auc = try_element_at("metrics", lit("auc"))
    return runs.withColumn("auc", when(is_finite(auc), auc))


def scored_trials(runs: DataFrame) -> DataFrame:
    """Return the runs that belong to a sweep and have a non-null `auc`."""
    return with_run_auc(runs).where(
        col("parent_run_id").isNotNull() & col("auc").isNotNull()
    )


def _newest_first() -> list[Column]:
    return [desc("start_time"), asc("run_id")]


def _best_first() -> list[Column]:
    return [desc_nulls_last("auc"), *_newest_first()]


def latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run for each experiment and run name."""
    named_runs = with_run_auc(runs).where(col("run_name").isNotNull())
    return first_per_group(named_runs, ["experiment_id", "run_name"], _newest_first())


def best_runs(runs: DataFrame) -> DataFrame:
    """Return the run with the highest AUC in each experiment; the latest run wins ties."""
    return first_per_group(with_run_auc(runs), ["experiment_id"], _best_first())


def top_trials_per_sweep(trials: DataFrame, k: int) -> DataFrame:
    """Return the top `k` of each sweep's `scored_trials`, with their rank in `place`."""
    return top_per_group(trials, ["parent_run_id"], _best_first(), k)


def sweep_summary(runs: DataFrame) -> DataFrame:
    """Summarize each sweep with its trial counts, min/median/max AUC and best run."""
    has_auc = col("auc").isNotNull()
    trials = with_run_auc(runs).where(col("parent_run_id").isNotNull())
    worst_first = [asc_nulls_first("auc"), asc("start_time"), desc("run_id")]
    ranked_trials = with_running(
        trials.select("parent_run_id", "run_id", "run_status", "start_time", "auc"),
        ["parent_run_id"],
        worst_first,
        rank=running_sum(has_auc.cast("int")),
    )
    is_best = has_auc & (col("rank") == col("rank_final"))
    sweep_stats = ranked_trials.groupBy("parent_run_id").agg(
        count("*").alias("n_trials"),
        count_if(col("run_status") == "FINISHED").alias("n_finished"),
        count("auc").alias("n_scored"),
        F.min("auc").alias("min_auc"),
        quantile(0.5, "auc", "rank").alias("median_auc"),
        F.max("auc").alias("max_auc"),
        F.max(when(is_best, col("run_id"))).alias("best_run_id"),
    )
    sweep_names = runs.select("run_id", "run_name").toDF("parent_run_id", "sweep_name")
    summary_df = sweep_stats.hint("shuffle_hash").join(
        sweep_names, "parent_run_id", "left"
    )
    return summary_df.select("parent_run_id", "sweep_name", *sweep_stats.columns[1:])


def hyperparameter_effects(
    runs: DataFrame, search_space: Sequence[Dimension], n_bins: int = 5
) -> DataFrame:
    """Aggregate trial AUC by equal-width bin of each parameter's search range, across all sweeps."""

    def assign_bin(dimension: Dimension) -> Column:
        value = col(dimension.name)
        scaled_value = log(value) if dimension.log_scale else value
        position = (
            n_bins * (scaled_value - dimension.low) / (dimension.high - dimension.low)
        )
        clamped_position = greatest(lit(0), least(position, lit(n_bins - 1)))
        return when(
            is_finite(value) & (value > 0), floor(clamped_position).cast("int") + 1
        )

    param_cols = [
        to_number(try_element_at("params", lit(d.name))).alias(d.name)
        for d in search_space
    ]
    return (
        scored_trials(runs)
        .select("auc", *param_cols)
        .select(
            "auc",
            *(assign_bin(dimension).alias(dimension.name) for dimension in search_space)
        )
        .unpivot("auc", [dimension.name for dimension in search_space], "param", "bin")
        .where(col("bin").isNotNull())
        .groupBy("param", "bin")
        .agg(
            count("*").alias("n_trials"),
            avg("auc").alias("mean_auc"),
            F.max("auc").alias("max_auc"),
        )
    )


def _get_sweep_baselines(scored_runs: DataFrame, baseline_name: str) -> DataFrame:
    """Return the experiment's latest `baseline` at or before each sweep's first trial.

    This as-of join is implemented as a running maximum over the time-ordered union of baselines
    and sweep starts.
    """
    baselines = first_per_group(
        scored_runs.where(col("run_name") == baseline_name),
        ["experiment_id", "start_time"],
        ["run_id"],
    ).select(
        "experiment_id",
        "start_time",
        struct("start_time", "run_id", "auc").alias("candidate"),
    )
    sweep_starts = (
        scored_runs.where(col("parent_run_id").isNotNull())
        .groupBy("experiment_id", "parent_run_id")
        .agg(F.min("start_time").alias("start_time"))
    )
    timeline = with_running(
        sweep_starts.unionByName(baselines, allowMissingColumns=True),
        ["experiment_id"],
        ["start_time", asc_nulls_first("parent_run_id")],
        baseline=running_max(col("candidate")),
    )
    return timeline.where(col("parent_run_id").isNotNull()).select(
        "experiment_id", "parent_run_id", "baseline"
    )


def tuning_gain(runs: DataFrame, baseline_name: str) -> DataFrame:
    """Return each sweep's best AUC, preceding baseline and number of trials needed to beat it.

    The baseline is unioned in as the sweep's first row and forward-filled across its trials. This
    avoids a join whose key would be skewed by one very large sweep.
    """
    sweep_keys = ["experiment_id", "parent_run_id"]
    scored_runs = with_run_auc(runs).where(col("auc").isNotNull())
    trials = scored_trials(runs).select(*sweep_keys, "start_time", "run_id", "auc")
    trials_with_baseline = with_running(
        trials.unionByName(
            _get_sweep_baselines(scored_runs, baseline_name), allowMissingColumns=True
        ),
        sweep_keys,
        [asc_nulls_first("start_time"), "run_id"],
        trial_no=running_sum(col("run_id").isNotNull().cast("int")),
        to_beat=running_max(col("baseline")),
    )
    improved_trial_no = when(col("auc") > col("to_beat.auc"), col("trial_no"))
    return trials_with_baseline.groupBy(*sweep_keys).agg(
        F.max("auc").alias("best_auc"),
        F.max("to_beat.run_id").alias("baseline_run_id"),
        F.max("to_beat.auc").alias("baseline_auc"),
        F.min(improved_trial_no).cast("int").alias("trials_to_beat"),
    )


def early_stopping(losses: DataFrame, patience: int) -> DataFrame:
    """Simulate early stopping on logged losses and return each run's best and stopping rounds."""
    loss_curves = (
        losses.where(is_finite(col("val_loss")))
        .groupBy("run_id", "round_no")
        .agg(F.min("val_loss").alias("loss"))
    )
    running_best_df = with_running(
        loss_curves,
        ["run_id"],
        ["round_no"],
        best=running_min(struct("loss", "round_no")),
        seen=running_count(),
    )
    rounds_since_best = col("round_no").cast("long") - col("best.round_no")
    state = struct(
        "round_no", "best", (col("seen_final") - col("seen")).alias("n_after")
    )
    summary_df = running_best_df.groupBy("run_id").agg(
        F.min(when(rounds_since_best >= patience, state)).alias("stop"),
        F.min("best").alias("overall"),
    )
    best = coalesce("stop.best", "overall")
    return summary_df.select(
        "run_id",
        best["round_no"].alias("best_round"),
        best["loss"].alias("best_loss"),
        col("stop.round_no").alias("stop_round"),
        coalesce("stop.n_after", lit(0)).alias("n_after_stop"),
    )


def abandoned_runs(runs: DataFrame, timeout_hours: float) -> DataFrame:
    """Return RUNNING runs where neither the run nor any child started within `timeout_hours`.

    The timeout is measured back from the latest `start_time` in the log, which is also used to fill
    a missing `end_time`.
    """
    (latest_start,) = runs.agg(F.max("start_time").cast("string")).first()
    reference_time = lit(latest_start).cast(runs.schema["start_time"].dataType)
    is_recent = col("start_time") >= reference_time - make_dt_interval(
        secs=lit(timeout_hours * 3600)
    )
    active_parents = (
        runs.where(is_recent).select(col("parent_run_id").alias("run_id")).distinct()
    )
    stale_df = runs.where((col("run_status") == "RUNNING") & ~is_recent)
    abandoned_df = stale_df.join(active_parents, "run_id", "left_anti")
    return abandoned_df.withColumn("end_time", coalesce("end_time", reference_time))


def with_orphaned(runs: DataFrame) -> DataFrame:
    """Add an `orphaned` flag for runs that reference a parent missing from the log."""
    parent_col = "parent_run_id"
    child_runs = runs.where(col(parent_col).isNotNull()).select("run_id", parent_col)
    known_ids = runs.select(col("run_id").alias(parent_col))
    missing_parents = (
        child_runs.select(parent_col)
        .distinct()
        .join(known_ids, parent_col, "left_anti")
    )
    flag = lit(True).alias("orphaned")
    orphans = child_runs.join(missing_parents, parent_col, "left_semi").select(
        "run_id", flag
    )
    return runs.join(orphans, "run_id", "left").fillna({"orphaned": False})
