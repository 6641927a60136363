"""Decision threshold and probability calibration metrics for binary classifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    least,
    lit,
    struct,
    try_divide,
)

from cuvee.operators.auc import is_probability, is_valid_scored_row, roc_curve
from cuvee.operators.ordered import first_per_group


def threshold_metrics(
    scored: DataFrame,
    keys: Sequence[str],
    threshold_pcts: Sequence[int] = range(10, 100, 10),
) -> DataFrame:
    """Compute confusion counts, precision and recall per group and threshold in one aggregation."""
    is_positive = col("label") == 1
    threshold_counts = [
        struct(
            lit(pct).alias("threshold_pct"),
            count_if(is_positive & (col("prediction") >= pct / 100)).alias("tp"),
            count_if(~is_positive & (col("prediction") >= pct / 100)).alias("fp"),
        )
        for pct in threshold_pcts
    ]
    totals = (
        scored.where(is_valid_scored_row())
        .groupBy(*keys)
        .agg(
            count_if(is_positive).alias("n_pos"),
            count_if(~is_positive).alias("n_neg"),
            array(*threshold_counts).alias("calls"),
        )
    )
    tp, fp = col("tp"), col("fp")
    return totals.select(*keys, "n_pos", "n_neg", inline("calls")).select(
        *keys,
        "threshold_pct",
        tp,
        fp,
        (col("n_pos") - tp).alias("fn"),
        (col("n_neg") - fp).alias("tn"),
        try_divide(tp, tp + fp).alias("ppv"),
        try_divide(tp, "n_pos").alias("recall"),
    )


def operating_thresholds(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `roc_curve` point maximizing Youden's J (`tpr - fpr`) per group with both classes.

    Ties go to the higher threshold, which classifies fewer rows as positive.
    """
    youden_j = col("tpr") - col("fpr")
    curve = roc_curve(scored, keys).where(youden_j.isNotNull())
    return first_per_group(curve, keys, [youden_j.desc(), desc("threshold")])


def calibration(scored: DataFrame, keys: Sequence[str], n_bins: int = 10) -> DataFrame:
    """Compute the mean score, observed positive rate and Brier score per group and score bin."""
    prediction = col("prediction")
    score_bin = least(floor(n_bins * prediction), lit(n_bins - 1)).cast("int")
    error = prediction - col("label")
    return (
        scored.where(is_valid_scored_row() & is_probability())
        .groupBy(*keys, score_bin.alias("bin"))
        .agg(
            count("*").alias("n"),
            avg(prediction).alias("mean_prediction"),
            avg("label").alias("positive_share"),
            avg(error * error).alias("brier"),
        )
    )
