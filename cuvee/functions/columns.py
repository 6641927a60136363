"""Expressions for missing values, calendar weeks, seeded hashes and null-safe joins."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, isnull, lit, trunc, xxhash64
from pyspark.sql.types import DoubleType, FloatType

INFINITY = float("inf")


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def is_nan(df: DataFrame, name: str) -> Column:
    """Check a column for NaN. Always false for types other than float and double."""
    is_floating_point = isinstance(df.schema[name].dataType, (FloatType, DoubleType))
    return isnan(quoted(name)) if is_floating_point else lit(False)


def is_missing(df: DataFrame, name: str) -> Column:
    """Check a column for null or NaN. Infinity does not count as missing."""
    return isnull(quoted(name)) | is_nan(df, name)


def is_finite(value: Column) -> Column:
    """Check that a number is not null, NaN or infinite.

    Spark orders NaN above infinity, so two comparisons are enough, and both can be pushed down
    to a Parquet scan.
    """
    return value.isNotNull() & (value > -INFINITY) & (value < INFINITY)


def week_start(timestamp_col: str) -> Column:
    """Return the Monday on or before a timestamp."""
    return trunc(column(timestamp_col).cast("date"), "week")


def lot(key_col: str, seed: int) -> Column:
    """Return a uniformly distributed 64-bit hash that depends only on the seed and row key."""
    return xxhash64(lit(seed).cast("long"), column(key_col))


def null_safe_join_condition(
    left_alias: str, right_alias: str, join_keys: Sequence[str]
) -> Column:
    """Build a join condition between two aliased DataFrames that treats null keys as equal."""
    return all_of(
        col(f"{left_alias}.{quoted(key)}").eqNullSafe(
            col(f"{right_alias}.{quoted(key)}")
        )
        for key in join_keys
    )
