"""Roll back the champion model when its AUC degrades in production."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit

from cuvee.functions.columns import week_start
from cuvee.operators.auc import auc_from_counts, score_counts
from cuvee.operators.labels import get_latest_grades
from cuvee.plans.inference import predictions_by_version, score_table
from cuvee.session import cached
from cuvee.sources.warehouse import Table, Warehouse
from cuvee.tracking.registry import CHAMPION, StoredRegistry, Version
from cuvee.tracking.runlog import Run, RunLog
from cuvee.wine import with_label

ROLLBACK_RUN = "champion_rollback"

# Maximum allowed drop in a week's AUC from the pooled AUC of all earlier weeks.
MAX_AUC_DROP = 0.005

# A week is checked for a drop only if it has at least this many graded samples per class.
MIN_SAMPLES_PER_LABEL = 30


@dataclass(frozen=True)
class ChampionReview:
    """The reviewed model's weekly AUCs and first degraded week, and the champion after review."""

    week_aucs: dict[date, float | None]
    fall_week: date | None
    champion: Version


def find_first_auc_drop(
    labelled_df: DataFrame, max_drop: float
) -> tuple[dict[date, float | None], date | None]:
    """Return the exact AUC per `week_start` and the first degraded week, if any.

    A week is degraded if its AUC is more than `max_drop` below the pooled AUC of all earlier weeks.
    """
    week = col("week_start")
    with cached(score_counts(labelled_df, ["week_start"])) as counts:
        weekly_metrics = auc_from_counts(counts, ["week_start"]).collect()
        eligible_weeks = [
            row.week_start
            for row in weekly_metrics
            if min(row.n_pos, row.n_neg) >= MIN_SAMPLES_PER_LABEL
        ]
        later_weeks = F.filter(
            lit(eligible_weeks).cast("array<date>"), lambda start: start > week
        )
        pooled_counts = (
            counts.withColumn("week_start", explode(later_weeks))
            .groupBy("week_start", "prediction")
            .agg(*(F.sum(name).alias(name) for name in ("n_pos", "n_neg")))
        )
        baselines = (
            auc_from_counts(pooled_counts, ["week_start"])
            .where(col("auc").isNotNull())
            .collect()
        )
    auc_by_week = {row.week_start: row.auc for row in weekly_metrics}
    degraded_weeks = (
        row.week_start
        for row in baselines
        if row.auc - auc_by_week[row.week_start] > max_drop
    )
    return auc_by_week, min(degraded_weeks, default=None)


def review_champion(
    warehouse: Warehouse,
    model_name: str,
    table: Table,
    tastings: DataFrame,
    max_drop: float = MAX_AUC_DROP,
) -> ChampionReview:
    """Roll back to the previous model version and rescore if the champion's weekly AUC degrades.

    `table` has one lab report per sample, and is always left scored by the current champion.
    A version restored by a rollback is not itself rolled back, so this is idempotent: a rerun
    completes an interrupted rollback without reverting further.
    """
    registry = StoredRegistry(warehouse)
    run_log = RunLog(warehouse)
    champion = registry.holder(model_name, CHAMPION)
    if set(predictions_by_version(table)) != {champion.version_no}:
        score_table(table, registry, model_name, stamp_version=True)

    week = week_start("received_at").alias("week_start")
    predictions = table.read().select("sample_id", "prediction", week)
    labels = with_label(get_latest_grades(tastings)).select("sample_id", "label")
    auc_by_week, degraded_week = find_first_auc_drop(
        predictions.join(labels, "sample_id"), max_drop
    )
    older_versions = [
        v for v in registry.versions(model_name) if v.version_no < champion.version_no
    ]
    if (
        degraded_week
        and older_versions
        and _get_last_restored_version(run_log, model_name) != str(champion.version_no)
    ):
        rollback_params = {
            "from_version": champion.version_no,
            "to_version": older_versions[-1].version_no,
        }
        run_log.record(
            Run(
                ROLLBACK_RUN,
                {
                    "model_name": model_name,
                    "fall_week": degraded_week,
                    **rollback_params,
                },
            )
        )
        registry.set_alias(CHAMPION, older_versions[-1])
        champion = score_table(table, registry, model_name, stamp_version=True)
    return ChampionReview(auc_by_week, degraded_week, champion)


def _get_last_restored_version(run_log: RunLog, model_name: str) -> str | None:
    is_model_rollback = (col("run_name") == ROLLBACK_RUN) & (
        col("params")["model_name"] == model_name
    )
    latest_rollback = (
        run_log.finished_runs()
        .where(is_model_rollback)
        .orderBy(desc("start_time"))
        .first()
    )
    return latest_rollback and latest_rollback.params["to_version"]
