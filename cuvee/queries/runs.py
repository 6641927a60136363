"""Reports on the run log in `training_runs` and the loss curves in `round_losses`."""

from pyspark.sql import DataFrame, SparkSession

from cuvee.learners.boosting import PATIENCE
from cuvee.learners.search import SEARCH_SPACE
from cuvee.operators import runs
from cuvee.plans.training import FOREST_RUN
from cuvee.sources.tables import read_table
from cuvee.sources.warehouse import Warehouse
from cuvee.tracking.runlog import RUNS_TABLE, RunLog


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_runs")


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run per experiment and run name, to identify the model to register."""
    latest_df = runs.latest_runs(_read_runs(spark, data_dir))
    return latest_df.select("experiment_id", "run_name", "run_id", "start_time", "auc")


def best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run with the highest AUC in each experiment."""
    best_df = runs.best_runs(_read_runs(spark, data_dir))
    return best_df.select("experiment_id", "run_id", "parent_run_id", "run_name", "auc")


def sweep_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each sweep's trial counts, AUC distribution and best trial."""
    return runs.sweep_summary(_read_runs(spark, data_dir))


def hyperparameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate AUC by binned hyperparameter value across sweeps, to narrow the search space."""
    return runs.hyperparameter_effects(_read_runs(spark, data_dir), SEARCH_SPACE)


def tuning_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each sweep beat the preceding untuned forest, and after how many trials."""
    return runs.tuning_gain(_read_runs(spark, data_dir), FOREST_RUN)


def early_stopping_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each logged loss curve's early stopping round and count the boosting rounds after it."""
    return runs.early_stopping(read_table(spark, data_dir, "round_losses"), PATIENCE)


def close_abandoned_runs(
    spark: SparkSession, data_dir: str, timeout_hours: float = 24
) -> DataFrame:
    """Write the run log, close abandoned runs and flag orphaned trials.

    The cleanup runs twice to simulate a recurring scheduled job.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.table(RUNS_TABLE).replace(_read_runs(spark, data_dir))
    run_log = RunLog(warehouse)
    for _ in range(2):
        run_log.close_abandoned(timeout_hours)
    return runs.with_orphaned(
        run_log.all_runs()["run_id", "parent_run_id", "run_status", "end_time"]
    )
