"""Reproducible random splits.

Rows are assigned by a seeded hash of their unique key (`lot`), so a split never depends on row
order, partitioning, features or labels.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    row_number,
    shiftright,
    when,
)

from cuvee.functions.columns import any_of, column, lot
from cuvee.operators.ordered import running_count, with_running

SPLITS = ("train", "val", "test")
TRAIN_PERCENT = 60

# Each radix selection pass extends the hash prefix by this many bits, until the bucket containing
# each split boundary is small enough to sort in a single task.
_BITS_PER_PASS = 10
MAX_ROWS_AROUND_CUT = 2_000_000


def _split_ends(n: int, train_percent: int) -> list[int]:
    n_train = n * train_percent // 100
    return [n_train, n_train + (n - n_train) // 2]


def exact_split(
    rows: DataFrame, key: str, seed: int, train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Add a `split` column with exact train, validation and test sizes.

    Train gets `train_percent` of the rows rounded down, test gets half the remainder rounded up,
    and val gets the rest.

    The input is neither sorted nor shuffled. A few counting passes find the hashes at the two split
    boundaries, and each row's hash is then compared with them.
    """
    split = _assign_splits(
        rows, key, seed, SPLITS, lambda n: _split_ends(n, train_percent)
    )
    return rows.withColumn("split", split)


def exact_folds(rows: DataFrame, key: str, seed: int, n_folds: int) -> DataFrame:
    """Add a `fold` column from 1 to `n_folds`, with fold sizes differing by at most one."""
    folds = range(1, n_folds + 1)
    fold = _assign_splits(
        rows, key, seed, folds, lambda n: [n * i // n_folds for i in folds[:-1]]
    )
    return rows.withColumn("fold", fold)


def stable_split(
    rows: DataFrame, key: str, seed: int, train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Add `split` with approximate sizes. Assignments are stable as rows are added or removed."""
    percentile = (lot(key, seed) / 2.0**64 + 0.5) * 100
    bounds = (train_percent, (100 + train_percent) / 2)
    return rows.withColumn(
        "split", _first_matching_split([percentile < bound for bound in bounds], SPLITS)
    )


def number_within_groups(
    rows: DataFrame, group_col: str, key: str, seed: int
) -> DataFrame:
    """Add `position`, a 1-based row number in random order within each group, and `group_size`."""
    numbered_df = with_running(
        rows, [group_col], [lot(key, seed), key], position=running_count()
    )
    return numbered_df.withColumnRenamed("position_final", "group_size")


def exact_split_per_group(
    rows: DataFrame,
    group_col: str,
    key: str,
    seed: int,
    train_percent: int = TRAIN_PERCENT,
) -> DataFrame:
    """Split like `exact_split`, stratified by `group_col`. Also adds `position` and `group_size`."""
    group_size = col("group_size")
    n_train = floor(group_size * train_percent / 100)
    bounds = (n_train, n_train + floor((group_size - n_train) / 2))
    split = _first_matching_split(
        [col("position") <= bound for bound in bounds], SPLITS
    )
    return number_within_groups(rows, group_col, key, seed).withColumn("split", split)


def with_leaked(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a `leaked` flag for test rows that match a training row on all `features`.

    Only the test rows and the distinct training feature values are shuffled.
    """
    split, join_keys = col("split"), list(features)
    train_features = (
        rows.where(split == "train")
        .select(join_keys)
        .distinct()
        .withColumn("leaked", lit(True))
    )
    test_df = rows.where(split == "test").join(train_features, join_keys, "left")
    non_test_df = rows.where(split != "test").withColumn("leaked", lit(False))
    return non_test_df.unionByName(test_df.fillna({"leaked": False}))


def _first_matching_split(conditions: Sequence[Column], splits: Sequence) -> Column:
    branches = [when(condition, split) for condition, split in zip(conditions, splits)]
    return coalesce(*branches, lit(splits[-1]))


def _assign_splits(
    rows: DataFrame,
    key: str,
    seed: int,
    splits: Sequence,
    get_end_ranks: Callable[[int], list[int]],
) -> Column:
    """Build an expression that assigns each row to one of `splits`.

    For `n` rows, `get_end_ranks(n)` gives the rank in hash order where each split but the last ends.
    """
    row_hash = lot(key, seed)
    boundaries = _rows_at_ranks(
        rows.select(row_hash.alias("lot"), column(key).alias("key")), get_end_ranks
    )
    conditions = [
        (
            lit(False)
            if boundary is None
            else (row_hash < boundary.lot)
            | ((row_hash == boundary.lot) & (column(key) <= boundary.key))
        )
        for boundary in boundaries
    ]
    return _first_matching_split(conditions, splits)


class _RankLocation(NamedTuple):
    """A rank's location: 1-based position `within` in the bucket of `size` hashes with `prefix`."""

    prefix: int
    within: int
    size: int


def _with_prefix(hashes: DataFrame, n_bits: int) -> DataFrame:
    return hashes.withColumn("prefix", shiftright("lot", 64 - n_bits))


def _count_prefixes(hashes: DataFrame) -> np.ndarray:
    counts = sorted(hashes.groupBy("prefix").count().collect())
    return np.array(counts, dtype=np.int64).reshape(-1, 2)


def _locate_rank(rank: int, counts: np.ndarray) -> _RankLocation:
    cumulative_counts = counts[:, 1].cumsum()
    bucket_idx = cumulative_counts.searchsorted(rank)
    prefix, size = counts[bucket_idx].tolist()
    return _RankLocation(prefix, rank - int(cumulative_counts[bucket_idx]) + size, size)


def _filter_by_prefixes(
    hashes: DataFrame, locations: Iterable[_RankLocation]
) -> DataFrame:
    return hashes.where(col("prefix").isin([loc.prefix for loc in locations]))


def _rows_at_ranks(
    hashes: DataFrame, get_ranks: Callable[[int], list[int]]
) -> list[Row | None]:
    """Find the rows at the given ranks in hash order by radix selection. Rank 0 yields None."""
    hashes = _with_prefix(hashes, _BITS_PER_PASS)
    counts = _count_prefixes(hashes)
    target_ranks = get_ranks(int(counts[:, 1].sum()))
    locations = {rank: _locate_rank(rank, counts) for rank in target_ranks if rank > 0}

    for n_bits in range(2 * _BITS_PER_PASS, 64, _BITS_PER_PASS):
        if all(loc.size <= MAX_ROWS_AROUND_CUT for loc in locations.values()):
            break
        hashes = _with_prefix(_filter_by_prefixes(hashes, locations.values()), n_bits)
        counts = _count_prefixes(hashes)
        locations = {
            rank: _locate_rank(
                loc.within, counts[counts[:, 0] >> _BITS_PER_PASS == loc.prefix]
            )
            for rank, loc in locations.items()
        }

    rank_in_bucket = row_number().over(
        Window.partitionBy("prefix").orderBy("lot", "key")
    )
    is_boundary = any_of(
        (col("prefix") == loc.prefix) & (col("within") == loc.within)
        for loc in locations.values()
    )
    boundaries = (
        _filter_by_prefixes(hashes, locations.values())
        .withColumn("within", rank_in_bucket)
        .where(is_boundary)
        .collect()
    )
    rows_by_location = {(row.prefix, row.within): row for row in boundaries}
    return [
        (
            rows_by_location[locations[rank].prefix, locations[rank].within]
            if rank
            else None
        )
        for rank in target_ranks
    ]
