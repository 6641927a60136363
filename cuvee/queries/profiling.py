"""Data profiling of the graded wine samples and drift monitoring of new arrivals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cuvee.functions.columns import week_start
from cuvee.operators import profiling
from cuvee.sources.tables import read_table
from cuvee.wine import FEATURES, MEASUREMENTS, with_label


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wine_samples")


def preview_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five samples ordered by `sample_id`."""
    return profiling.preview(_read_samples(spark, data_dir), "sample_id")


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and NaNs in each column of the samples."""
    return profiling.missing_profile(_read_samples(spark, data_dir))


def quality_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples per raw quality grade, to help choose the label threshold."""
    return profiling.value_histogram(_read_samples(spark, data_dir), "quality")


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 20 equal-width bins for each measurement."""
    return profiling.binned_histograms(_read_samples(spark, data_dir), MEASUREMENTS)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for each measurement, grouped by label."""
    return profiling.box_stats(with_label(_read_samples(spark, data_dir)), MEASUREMENTS)


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each measurement's quartiles per label, within a relative rank error of 0.001."""
    return profiling.approx_box_stats(
        with_label(_read_samples(spark, data_dir)), MEASUREMENTS
    )


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values outside the box plot whiskers, to trace unit errors to their samples."""
    return profiling.box_outliers(
        with_label(_read_samples(spark, data_dir)), "sample_id", MEASUREMENTS
    )


def univariate_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC of each feature as a standalone predictor of high quality."""
    return profiling.univariate_auc(
        with_label(_read_samples(spark, data_dir)), FEATURES
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the label."""
    return profiling.correlations(
        with_label(_read_samples(spark, data_dir)), [*FEATURES, "label"]
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly drift of new measurements from the training distribution."""
    reports_df = (
        read_table(spark, data_dir, "wine_arrivals")
        .where(col("measured_at").isNotNull())
        .select(
            "arrival_id", week_start("measured_at").alias("week_start"), *MEASUREMENTS
        )
        .dropDuplicates(["arrival_id"])
    )
    return profiling.drift(
        _read_samples(spark, data_dir), reports_df, MEASUREMENTS, "week_start"
    )
