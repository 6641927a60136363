"""Skew-resistant running aggregates and ranking within groups.

`Window.partitionBy(key)` sends a whole group to one task, which becomes a straggler when the key is
skewed. Here the rows are range-partitioned on both the grouping and sort keys, so a large group
spans consecutive partitions of similar size. Windows are evaluated within each partition, and only
partial aggregates are exchanged between partitions.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from cuvee.functions.columns import quoted, null_safe_join_condition
from cuvee.session import checkpoint

RANGE_COLUMN = "_range"


class RunningAggregate(NamedTuple):
    """An aggregate whose partial results from consecutive partitions can be merged with `join`."""

    value: Column
    aggregate: Callable[[Column], Column]
    join: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.sum, lambda acc, x: coalesce(acc + x, x, acc))


def running_count() -> RunningAggregate:
    return running_sum(lit(1))


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def with_range_id(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Range-partition `df` into roughly equal parts and add the partition ID as `RANGE_COLUMN`.

    Spark resamples the range boundaries on each execution, so a plan may read the result only once.
    """
    return df.repartitionByRange(*keys, *order_by).withColumn(
        RANGE_COLUMN, spark_partition_id()
    )


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates grouped by `keys`. `order_by` must be unique within a group.

    Each keyword adds two columns: `<name>` covers the group up to and including the current row,
    and `<name>_final` covers the whole group.
    """
    partitioned_df = checkpoint(with_range_id(df, keys, order_by))
    local_window = Window.partitionBy(RANGE_COLUMN, *keys).orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    local_aggs, result_cols = {}, []
    for name, (value, agg_fn, merge_fn) in aggregates.items():
        final_name = f"{name}_final"
        local_aggs[name] = agg_fn(value).over(running_window)
        local_aggs[final_name] = agg_fn(value).over(full_window)
        result_cols.append(
            merge_fn(col(f"carry.{name}"), col(f"own.{name}")).alias(name)
        )
        result_cols.append(
            coalesce(f"carry.{final_name}", f"own.{final_name}").alias(final_name)
        )

    # Safe to broadcast: only the first and last group of a partition can span other partitions, so
    # there are at most two offset rows per shuffle partition, regardless of row and group counts.
    offsets_df = broadcast(_compute_range_offsets(partitioned_df, keys, aggregates))
    return (
        partitioned_df.withColumns(local_aggs)
        .alias("own")
        .join(
            offsets_df.alias("carry"),
            null_safe_join_condition("own", "carry", [RANGE_COLUMN, *keys]),
            "left",
        )
        .select(*(col(f"own.{quoted(name)}") for name in df.columns), *result_cols)
    )


def _compute_range_offsets(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Aggregate the preceding partitions and all partitions of each multi-partition group."""
    partials_df = partitioned_df.groupBy(RANGE_COLUMN, *keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    group_window = Window.partitionBy(*keys).orderBy(RANGE_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = [count("*").over(full_window).alias("_n_pieces")]
    for name, agg in aggregates.items():
        columns.append(agg.aggregate(col(name)).over(preceding_window).alias(name))
        columns.append(
            agg.aggregate(col(name)).over(full_window).alias(f"{name}_final")
        )
    return partials_df.select(RANGE_COLUMN, *keys, *columns).where(col("_n_pieces") > 1)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    k: int,
    into: str = "place",
) -> DataFrame:
    """Return the top `k` rows of each group, with their 1-based rank in the column `into`.

    Spark also applies the rank limit before the shuffle, so each input partition shuffles at most
    `k` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(into, row_number).where(col(into) <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    return top_per_group(df, keys, order_by, 1, into="_place").drop("_place")
