"""Per-group ROC curves and AUC.

AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
counting half. Pairs are never materialized. Instead, each contiguous score range is reduced to a
partial aggregate: `n_pos`, `n_neg` and `points` (two per concordant pair in the range, one per
tie). Adjacent partials can be merged, so scores are aggregated per range and then per group.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType, StructField, StructType

from cuvee.functions.columns import column, quoted
from cuvee.operators.ordered import running_sum, with_running
from cuvee.session import checkpoint

# Number of hash buckets used to detect frequent scores, regardless of input size.
_SCORE_BUCKETS = 2**15


def is_valid_scored_row() -> Column:
    """Check that `label` is 0 or 1 and `prediction` is neither null nor NaN."""
    return expr("label IN (0, 1) AND prediction IS NOT NULL AND NOT isnan(prediction)")


def is_probability() -> Column:
    """Check that `prediction` is in [0, 1]. Evaluates to false for null and NaN."""
    return expr("prediction IS NOT NULL AND prediction BETWEEN 0 AND 1")


def score_counts(
    scored: DataFrame,
    keys: Sequence[str],
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute `n_pos`, `n_neg` and any `extra_aggs` per group and distinct prediction."""
    return scored.groupBy(*keys, "prediction").agg(
        count_if(is_valid_scored_row() & (col("label") == 1)).alias("n_pos"),
        count_if(is_valid_scored_row() & (col("label") == 0)).alias("n_neg"),
        *(aggregate.alias(name) for name, aggregate in (extra_aggs or {}).items()),
    )


def _split_by_score_frequency(scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those in hot score buckets (over twice the mean size) and the rest."""
    bucket = pmod(xxhash64("prediction"), lit(_SCORE_BUCKETS))
    sizes = checkpoint(scored.groupBy(bucket.alias("_bucket")).count())
    mean_size = sizes.agg(F.sum("count") / _SCORE_BUCKETS).scalar()
    hot_buckets = broadcast(sizes.where(col("count") > 2 * mean_size).select("_bucket"))
    in_bucket = bucket == col("_bucket")
    return scored.join(hot_buckets, in_bucket, "semi"), scored.join(
        hot_buckets, in_bucket, "anti"
    )


def _as_counts(
    scored: DataFrame, keys: Sequence[str], tallies: Mapping[str, Column]
) -> DataFrame:
    """Project each row to the columns of `score_counts` without aggregating."""
    conditions = {
        "n_pos": is_valid_scored_row() & (col("label") == 1),
        "n_neg": is_valid_scored_row() & (col("label") == 0),
        **tallies,
    }
    indicators = (
        when(cond, 1).otherwise(0).alias(name) for name, cond in conditions.items()
    )
    counts = scored.select(*keys, "prediction", *indicators)
    # Adding zero normalizes -0.0 to 0.0, matching groupBy.
    float_columns = [
        name for name, dtype in counts.dtypes if dtype in ("float", "double")
    ]
    return counts.withColumns({name: column(name) + 0 for name in float_columns})


def _pair_count(left: str, right: str) -> Column:
    """Multiply two counts as decimals, since a bigint would overflow at a few billion rows."""
    return expr(f"CAST({left} AS DECIMAL(18, 0)) * CAST({right} AS DECIMAL(18, 0))")


def _to_auc_partials(counts: DataFrame) -> DataFrame:
    return counts.withColumn("points", _pair_count("n_pos", "n_neg"))


def merge_auc_partials(
    partials: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Merge each group's partials in ascending `order_by` order, summing any extra columns."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sum_columns = [name for name in partials.columns if name not in (*keys, order_by)]
    return (
        partials.withColumn("neg_upto", F.sum("n_neg").over(window))
        .withColumn(
            "points", col("points") + _pair_count("n_pos", "2 * (neg_upto - n_neg)")
        )
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
    )


def with_auc(merged: DataFrame) -> DataFrame:
    """Add an `auc` column to fully merged partials. It is null if either class is missing."""
    max_points = _pair_count("n_pos", "2 * n_neg").cast("double")
    return merged.withColumn(
        "auc", try_divide(col("points").cast("double"), max_points)
    )


def auc_from_counts(
    counts: DataFrame, keys: Sequence[str], distinct: bool = True
) -> DataFrame:
    """Compute `n_pos`, `n_neg` and the exact `points` and `auc` per group from `score_counts`.

    Pass `distinct=False` if a group may have multiple rows for the same prediction.
    """
    return with_auc(
        merge_auc_partials(
            _aggregate_score_ranges(counts, keys, distinct), keys, "prediction"
        )
    )


def _aggregate_score_ranges(
    counts: DataFrame, keys: Sequence[str], distinct: bool
) -> DataFrame:
    """Compute one partial per group and score range, keyed by the range's lowest `prediction`.

    Each range is aggregated in the task that sorts it, since a window would add another shuffle.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = None
        for batch in filter(
            len, batches if distinct else _sum_tied_counts(batches, sort_keys)
        ):
            partials = _aggregate_sorted_counts(batch, keys, carryover)
            carryover = partials[-1:]
            yield partials[:-1]
        if carryover is not None:
            yield carryover

    sort_keys = [*keys, "prediction"]
    schema = StructType([*counts.schema, StructField("points", DecimalType(38, 0))])
    return (
        counts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(aggregate_partition, schema)
    )


def _sum_tied_counts(
    batches: Iterator[pa.RecordBatch], sort_keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Sum sorted counts into one row per run of equal `sort_keys`."""
    carryover = []
    for batch in filter(len, batches):
        counts = pa.concat_batches([*carryover, batch])
        is_boundary = np.zeros(len(counts) + 1, bool)
        for name in sort_keys:
            is_boundary[_run_ends(counts[name])] = True
        starts = np.append(0, np.flatnonzero(is_boundary[:-1]))
        columns = [
            (
                values.take(starts)
                if name in sort_keys
                else np.add.reduceat(values.to_numpy(), starts)
            )
            for name, values in zip(counts.column_names, counts.columns)
        ]
        totals = pa.record_batch(columns, counts.schema)
        carryover = [totals[-1:]]
        yield totals[:-1]
    yield from carryover


def _aggregate_sorted_counts(
    counts: pa.RecordBatch, keys: Sequence[str], carryover: pa.RecordBatch | None
) -> pa.RecordBatch:
    """Reduce sorted `counts` and the previous batch's last partial to one partial per group."""
    if carryover is not None:
        counts = pa.concat_batches([carryover.drop_columns("points"), counts])
    boundaries = np.unique(
        np.concatenate([[0, len(counts)], *(_run_ends(counts[key]) for key in keys)])
    )
    starts = boundaries[:-1]

    n_pos = counts["n_pos"].to_numpy()
    n_neg = counts["n_neg"].to_numpy()
    neg_before = n_neg.cumsum() - n_neg
    neg_before -= neg_before[starts].repeat(np.diff(boundaries))
    points = n_pos.astype(object) * (2 * neg_before + n_neg)
    if carryover is not None:
        points[0] = int(carryover["points"][0].as_py())

    def aggregate_column(name: str) -> pa.Array | np.ndarray:
        if name in (*keys, "prediction"):
            return counts[name].take(starts)
        return np.add.reduceat(counts[name].to_numpy(), starts)

    partials = pa.record_batch(
        list(map(aggregate_column, counts.column_names)), counts.schema
    )
    totals = pa.array(np.add.reduceat(points, starts), pa.decimal128(38, 0))
    return partials.append_column("points", totals)


def _run_ends(values: pa.Array) -> np.ndarray:
    """Return the end offset of each run of equal values, treating nulls as equal."""
    if pa.types.is_nested(values.type):
        values = pa.array(map(repr, values.to_pylist()))
    return pc.run_end_encode(values).run_ends.to_numpy()


def roc_auc(
    scored: DataFrame,
    keys: Sequence[str],
    tallies: Mapping[str, Column] | None = None,
    stored: bool = False,
) -> DataFrame:
    """Compute `n_pos`, `n_neg` and the exact `auc` of `prediction` against `label` per group.

    Invalid rows are excluded from these metrics, but their groups still appear in the result. Each
    entry in `tallies` adds a column counting the rows that match its condition, in the same pass.

    Set `stored` if the input is deterministic and cheap to rescan, such as a table. Only frequent
    scores are then pre-aggregated before the sort, since that shuffle would barely reduce the
    rest. This takes several scans instead of one and gives the same result.
    """
    tallies = tallies or {}
    extra_aggs = {name: count_if(condition) for name, condition in tallies.items()}
    if stored:
        frequent, rare = _split_by_score_frequency(scored)
        counts = score_counts(frequent, keys, extra_aggs).unionByName(
            _as_counts(rare, keys, tallies)
        )
    else:
        counts = score_counts(scored, keys, extra_aggs)
    auc_df = auc_from_counts(counts, keys, distinct=not stored)
    return auc_df.select(*keys, *extra_aggs, "n_pos", "n_neg", "auc")


def explode_slices(
    rows: DataFrame, slice_columns: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot `slice_columns` into `slice_column` and `slice_value`, casting values to string."""
    string_columns = [column(name).cast("string").alias(name) for name in slice_columns]
    return rows.select(*id_columns, *string_columns).unpivot(
        list(id_columns),
        list(map(quoted, slice_columns)),
        "slice_column",
        "slice_value",
    )


def sliced_auc(
    scored: DataFrame,
    keys: Sequence[str],
    slice_columns: Sequence[str],
    stored: bool = False,
) -> DataFrame:
    """Compute `roc_auc` for every value of each slice column, including null, in shared scans."""
    slices = explode_slices(
        scored.where(is_valid_scored_row()),
        slice_columns,
        [*keys, "label", "prediction"],
    )
    return roc_auc(slices, [*keys, "slice_column", "slice_value"], stored=stored)


def roc_curve(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's ROC curve, using every distinct prediction as a `threshold`."""
    curve = with_running(
        score_counts(scored.where(is_valid_scored_row()), keys),
        keys,
        [desc("prediction")],
        tp=running_sum(col("n_pos")),
        fp=running_sum(col("n_neg")),
    )
    return curve.select(
        *keys,
        col("prediction").alias("threshold"),
        "tp",
        "fp",
        try_divide("tp", "tp_final").alias("tpr"),
        try_divide("fp", "fp_final").alias("fpr"),
    )


def score_sketch(scored: DataFrame, keys: Sequence[str], max_error: float) -> DataFrame:
    """Approximate `score_counts` with at most 3 / `max_error` rows per group.

    Each class's scores are rounded up to the next of k evenly spaced quantiles. This shifts the
    class's CDF by at most 1/k plus the quantile sketch's rank error, regardless of the score
    distribution, and the two classes' shifts bias the AUC in opposite directions. Class counts
    remain exact, and a union of sketches has the same error bound.
    """
    k = math.ceil(1.5 / max_error)
    quantile_levels = expr(
        f"array({', '.join(f'{step / k!r}D' for step in range(1, k + 1))})"
    )
    quantiles = percentile_approx(
        "prediction", quantile_levels, math.ceil(10 / max_error)
    )
    quantiles_df = (
        scored.where(is_valid_scored_row())
        .groupBy(*keys, "label")
        .agg(count("*").alias("n"), quantiles.alias("quantiles"))
        .select(
            *keys, "label", "n", posexplode("quantiles").alias("step", "prediction")
        )
    )
    step, n = col("step"), col("n")
    weight = ceil((step + 1) / k * n) - ceil(step / k * n)
    return quantiles_df.where(weight > 0).select(
        *keys,
        "prediction",
        (weight * col("label")).alias("n_pos"),
        (weight * (1 - col("label"))).alias("n_neg"),
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum `score_sketch` counts into one row per group and prediction."""
    return sketches.groupBy(*keys, "prediction").agg(
        F.sum("n_pos").alias("n_pos"), F.sum("n_neg").alias("n_neg")
    )


def compress_sketches(
    sketches: DataFrame, keys: Sequence[str], max_error: float
) -> DataFrame:
    """Compress a bounded number of sketches per group into one, adding up to `max_error` of error.

    Compression is idempotent.
    """
    k = math.ceil(1 / max_error)
    by_class = merge_sketches(sketches, keys).unpivot(
        [*keys, "prediction"], ["n_pos", "n_neg"], "class", "n"
    )
    class_window = Window.partitionBy(*keys, "class")
    n_before = F.sum("n").over(class_window.orderBy("prediction")) - col("n")
    return (
        by_class.where(col("n") > 0)
        .withColumn("step", floor(k * n_before / F.sum("n").over(class_window)))
        .groupBy(*keys, "class", "step")
        .agg(
            F.max("prediction").alias("prediction"),
            *(
                F.sum(when(col("class") == name, col("n")).otherwise(0)).alias(name)
                for name in ("n_pos", "n_neg")
            ),
        )
        .drop("class", "step")
    )


def approx_roc_auc(
    scored: DataFrame, keys: Sequence[str], max_error: float = 0.002
) -> DataFrame:
    """Estimate AUC to within `max_error` in one scan, shuffling sketches instead of raw scores."""
    counts = merge_sketches(
        score_sketch(scored, keys, max_error).repartition(*keys), keys
    )
    merged = merge_auc_partials(_to_auc_partials(counts), keys, "prediction")
    return with_auc(merged).select(*keys, "n_pos", "n_neg", "auc")
