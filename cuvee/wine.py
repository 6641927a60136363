"""Shared definitions for the wine-quality jobs: column names, the label and the random seed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cuvee.operators.prepare import binarize_label, drop_missing

MODEL_NAME = "wine_quality"

# Random seed for all splitting, training and resampling.
SEED = 123

# The lowest grade that counts as high quality.
HIGH_QUALITY = 7

# Lab measurement columns, in schema order.
MEASUREMENTS = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)
FEATURES = (*MEASUREMENTS, "is_red")

# Source files spell the `ph` column as `pH`.
FILE_MEASUREMENTS = tuple("pH" if name == "ph" else name for name in MEASUREMENTS)
FILE_FEATURES = (*FILE_MEASUREMENTS, "is_red")


def with_label(df: DataFrame) -> DataFrame:
    """Add a binary `label` column: 1 for high-quality wines, 0 for all others, even if ungraded."""
    return binarize_label(df, "quality", HIGH_QUALITY, into="label")


def select_training_rows(
    samples: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select `sample_id`, `extra_cols`, features and label for samples with no missing features."""
    complete_samples = drop_missing(with_label(samples), FEATURES)
    return complete_samples.select("sample_id", *extra_cols, *FEATURES, "label")
