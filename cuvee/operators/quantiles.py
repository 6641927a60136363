"""Exact quantiles that never hold a group's values in one task, unlike Spark's `percentile`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from cuvee.functions.columns import column, is_finite, quoted
from cuvee.operators.ordered import running_sum, with_running


def unpivot_features(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `features` to long format, with columns `id_cols`, `feature` and `value` (double)."""
    wide_df = df.select(
        *id_cols, *(column(name).cast("double").alias(name) for name in features)
    )
    return wide_df.unpivot(
        list(id_cols), [quoted(name) for name in features], "feature", "value"
    )


def unpivot_finite_features(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    return unpivot_features(df, features, id_cols).where(is_finite(col("value")))


def cumulative_counts(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute the cumulative frequency of each distinct `value` within each group.

    `n` is the value's count, `n_upto` the cumulative count and `n_upto_final` the group total.
    `weight` optionally names a column of frequency weights.
    """
    count_expr = F.sum(weight) if weight else count("*")
    counts = df.groupBy(*keys, "value").agg(count_expr.alias("n"))
    return with_running(counts, keys, ["value"], n_upto=running_sum(col("n")))


def quantile(
    p: float, value_col: str = "value", cumulative_col: str = "n_upto"
) -> Column:
    """Build an aggregate expression for quantile `p` over the output of `cumulative_counts`.

    The result is linearly interpolated at position p * (n - 1).
    """
    position = p * (col(f"{cumulative_col}_final") - 1)
    lower = F.min(when(col(cumulative_col) > floor(position), col(value_col)))
    upper = F.min(when(col(cumulative_col) > ceil(position), col(value_col)))
    return lower + F.max(position - floor(position)) * (upper - lower)
