"""Bootstrap confidence intervals for AUC, computed without replicating rows.

In a Poisson bootstrap each row has a Poisson(1) weight in each resample, so c rows with the same
class and score have a combined Poisson(c) weight. Scores are therefore counted and sorted once,
and all resamples are drawn as weights on those counts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile, when, xxhash64

from cuvee.functions.columns import quoted
from cuvee.operators.auc import (
    merge_auc_partials,
    is_valid_scored_row,
    score_counts,
    with_auc,
)
from cuvee.session import get_shuffle_partitions

# Increment and multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_SPLITMIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

# Resample 0 keeps the original weights and so gives the exact AUC.
_ORIGINAL_SAMPLE_INDEX = 0


def _uniforms(seeds: np.ndarray, n: int) -> np.ndarray:
    """Draw `n` uniform values in [0, 1) per seed, deterministically across tasks."""
    increment, multiplier_1, multiplier_2 = _SPLITMIX
    bits = seeds.view(np.uint64)[:, None] + increment * np.arange(
        1, n + 1, dtype=np.uint64
    )
    bits = (bits ^ (bits >> 30)) * multiplier_1
    bits = (bits ^ (bits >> 27)) * multiplier_2
    return ((bits ^ (bits >> 31)) >> 11) / 2.0**53


def resampled_counts(
    counts: np.ndarray, seeds: np.ndarray, n_resamples: int
) -> np.ndarray:
    """Return one row per count: the original count, then one Poisson(count) draw per resample."""
    weights = np.zeros((len(counts), n_resamples + 1))
    weights[:, _ORIGINAL_SAMPLE_INDEX] = counts
    for mean in np.unique(counts[counts > 0]):
        half_width = int(10 * np.sqrt(mean)) + 10
        support = np.arange(max(0, mean - half_width), mean + half_width)
        log_mass = np.log(mean / np.maximum(support, 1)).cumsum()
        cumulative_mass = np.exp(log_mass - log_mass.max()).cumsum()
        mask = counts == mean
        draws = _uniforms(seeds[mask], n_resamples) * cumulative_mass[-1]
        weights[mask, 1:] = support[0] + cumulative_mass.searchsorted(draws)
    return weights


def _resample_auc_partials(
    counts: pa.RecordBatch, key: str, n_resamples: int
) -> pa.RecordBatch:
    """Compute one AUC partial per resample for a range of one group's scores, sorted ascending."""
    pos, neg = (
        resampled_counts(
            counts[name].to_numpy(), counts[f"{name}_seed"].to_numpy(), n_resamples
        )
        for name in ("n_pos", "n_neg")
    )
    return pa.record_batch(
        {
            key: pa.repeat(counts[key][0], n_resamples + 1),
            "prediction": pa.repeat(counts["prediction"][0], n_resamples + 1),
            "resample": np.arange(n_resamples + 1),
            "n_pos": pos.sum(axis=0).astype(np.int64),
            "n_neg": neg.sum(axis=0).astype(np.int64),
            "points": (pos * (2 * neg.cumsum(axis=0) - neg)).sum(axis=0),
        }
    )


def bootstrap_auc(
    scored: DataFrame,
    key: str,
    seed: int,
    n_resamples: int = 200,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute exact `auc` and its interval [`auc_low`, `auc_high`] per group with both classes."""

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ends = pc.run_end_encode(batch[key]).run_ends.to_pylist()
            for start, end in zip([0, *group_ends], group_ends):
                yield _resample_auc_partials(
                    batch.slice(start, end - start), key, n_resamples
                )

    seed_columns = {
        f"{name}_seed": xxhash64(lit(seed), lit(name), "prediction")
        for name in ("n_pos", "n_neg")
    }
    partials = (
        score_counts(scored.where(is_valid_scored_row()), [key])
        .repartitionByRange(
            get_shuffle_partitions(scored.sparkSession), key, "prediction"
        )
        .sortWithinPartitions(key, "prediction")
        .withColumns(seed_columns)
        .mapInArrow(
            resample_partition,
            f"{quoted(key)} {scored.schema[key].dataType.simpleString()}, prediction double, "
            "resample bigint, n_pos bigint, n_neg bigint, points double",
        )
    )
    auc_df = with_auc(merge_auc_partials(partials, [key, "resample"], "prediction"))
    is_original = col("resample") == _ORIGINAL_SAMPLE_INDEX
    resampled_auc = when(~is_original, col("auc"))
    tail_probability = (1 - confidence) / 2
    intervals = auc_df.groupBy(key).agg(
        *(
            F.max(when(is_original, col(name))).alias(name)
            for name in ("n_pos", "n_neg", "auc")
        ),
        percentile(resampled_auc, tail_probability).alias("auc_low"),
        percentile(resampled_auc, 1 - tail_probability).alias("auc_high"),
    )
    return intervals.where(col("auc").isNotNull())
