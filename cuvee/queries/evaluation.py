"""Evaluation of model versions from their logged scores in `scored_rows`."""

from pyspark.sql import DataFrame, SparkSession

from cuvee.operators import auc, comparison, decisions
from cuvee.operators.bootstrap import bootstrap_auc
from cuvee.sources.tables import read_table
from cuvee.wine import SEED

BY_VERSION = ("version_id",)


def _read_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_rows")


def _read_registered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registered_models")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each version."""
    return auc.roc_auc(
        _read_scored_rows(spark, data_dir).where(auc.is_valid_scored_row()), BY_VERSION
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each version's AUC to within 0.002 without sorting its scores."""
    return auc.approx_roc_auc(_read_scored_rows(spark, data_dir), BY_VERSION)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's full ROC curve, for choosing an operating threshold."""
    return auc.roc_curve(_read_scored_rows(spark, data_dir), BY_VERSION)


def operating_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises Youden's J (TPR - FPR) for each version."""
    return decisions.operating_thresholds(
        _read_scored_rows(spark, data_dir), BY_VERSION
    )


def sliced_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's AUC by colour, by lab and by winery."""
    slice_cols = ["is_red", "lab", "winery_id"]
    return auc.sliced_auc(
        _read_scored_rows(spark, data_dir), BY_VERSION, slice_cols, stored=True
    )


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's confusion matrix, precision and recall at thresholds 0.1 to 0.9."""
    return decisions.threshold_metrics(_read_scored_rows(spark, data_dir), BY_VERSION)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each version's predicted probabilities with the observed positive rate."""
    return decisions.calibration(_read_scored_rows(spark, data_dir), BY_VERSION)


def compare_challenger_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine from logged scores whether each challenger qualifies for promotion."""
    versions_df = read_table(spark, data_dir, "model_versions")
    scored_df = _read_scored_rows(spark, data_dir)
    models_df = _read_registered_models(spark, data_dir)
    return comparison.promotion_verdicts(scored_df, models_df, versions_df)


def slice_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find colour and lab slices where a challenger underperforms its champion on the same rows."""
    slice_cols = ["is_red", "lab"]
    paired_df = comparison.paired_scores(
        _read_scored_rows(spark, data_dir),
        _read_registered_models(spark, data_dir),
        slice_cols,
    )
    return comparison.slice_regressions(paired_df, slice_cols)


def paired_auc_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute paired champion and challenger AUCs and the standard error of their difference."""
    paired_df = comparison.paired_scores(
        _read_scored_rows(spark, data_dir), _read_registered_models(spark, data_dir)
    )
    return comparison.paired_auc_difference(paired_df)


def bootstrap_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each champion's AUC."""
    champions_df = comparison.role_holders(
        _read_registered_models(spark, data_dir), ["champion"]
    )
    return bootstrap_auc(
        _read_scored_rows(spark, data_dir).join(champions_df, "version_id"),
        "model_name",
        SEED,
    )
