"""Quantile binning: discretize features into bins of roughly equal count, one byte per value."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cuvee.functions.columns import column
from cuvee.operators.quantiles import cumulative_counts, unpivot_finite_features

N_BINS = 64


def bin_ranges(
    rows: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the `low` and `high` value per group, `feature` and `bin`, using exact quantiles."""
    if group_cols:
        cumulative_df = cumulative_counts(
            unpivot_finite_features(rows, features, group_cols),
            [*group_cols, "feature"],
        )
    else:
        cumulative_df = cumulative_counts(
            _count_feature_values(rows, features), ["feature"], weight="n"
        )
    bin_index = expr(f"(n_upto - n) * {N_BINS} div n_upto_final").alias("bin")
    return cumulative_df.groupBy(*group_cols, "feature", bin_index).agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )


def _count_feature_values(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot like `unpivot_finite_features`, pre-aggregating each batch into value counts `n`."""

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for feature, array in zip(features, batch.columns):
                raw_values = array.to_numpy(zero_copy_only=False)
                values, counts = np.unique(
                    raw_values[np.isfinite(raw_values)], return_counts=True
                )
                names = pa.repeat(feature, len(counts))
                yield pa.record_batch({"feature": names, "value": values, "n": counts})

    features_df = rows.select(*(column(name).cast("double") for name in features))
    renamed_df = features_df.toDF(*(f"_{i}" for i in range(len(features))))
    return renamed_df.mapInArrow(count_values, "feature string, value double, n bigint")


def edge_table(ranges: pa.Table, features: Sequence[str]) -> np.ndarray:
    """Return upper edges per feature: midpoints between `bin_ranges`, padded with infinity."""
    ranges = ranges.sort_by("bin")
    names, low, high = (ranges[name].to_numpy() for name in ("feature", "low", "high"))
    edges = np.full((len(features), N_BINS), np.inf)
    for upper_edges, feature in zip(edges, features):
        indices = np.flatnonzero(names == feature)
        upper_edges[: len(indices[1:])] = high[indices[:-1]] / 2 + low[indices[1:]] / 2
    return edges


def bin_edges(rows: DataFrame, features: Sequence[str]) -> np.ndarray:
    return edge_table(bin_ranges(rows, features).toArrow(), features)


def matrix_edges(matrix: np.ndarray) -> np.ndarray:
    """Compute `bin_edges` for an in-memory matrix with one column per feature."""
    edges = np.full((matrix.shape[1], N_BINS), np.inf)
    for upper_edges, raw_values in zip(edges, matrix.T):
        values, counts = np.unique(
            raw_values[np.isfinite(raw_values)], return_counts=True
        )
        bin_ends = np.flatnonzero(
            np.diff((counts.cumsum() - counts) * N_BINS // counts.sum())
        )
        upper_edges[: len(bin_ends)] = values[bin_ends] / 2 + values[bin_ends + 1] / 2
    return edges


def to_bins(matrix: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Map values to bins using one row of upper `edges` per feature. Missing values get bin 0."""
    bins = np.empty(matrix.shape, np.uint8)
    for feature_idx, upper_edges in enumerate(edges):
        bins[:, feature_idx] = upper_edges.searchsorted(matrix[:, feature_idx])
    bins[np.isnan(matrix)] = 0
    return bins
