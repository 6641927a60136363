import math
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, row_number, when

from cuvee.functions.columns import lot
from cuvee.operators import splits
from cuvee.operators.splits import SPLITS, exact_folds, exact_split, stable_split
from cuvee.queries import preparation
from tests.support import get_executed_plan, collect_sorted_tuples


def count_rows_per_split(df) -> list[int]:
    counts = Counter(row.split for row in df.collect())
    return [counts[split] for split in SPLITS]


@pytest.mark.parametrize(
    ("n", "expected"),
    [
        (0, [0, 0, 0]),
        (1, [0, 0, 1]),
        (2, [1, 0, 1]),
        (5, [3, 1, 1]),
        (11, [6, 2, 3]),
        (6497, [3898, 1299, 1300]),
    ],
)
def test_split_sizes_are_exact(spark, n, expected):
    assert count_rows_per_split(exact_split(spark.range(n), "id", 123)) == expected


def test_split_assignment_depends_only_on_seed_and_keys(spark):
    df = spark.range(500).select(col("id").cast("string"))
    baseline = collect_sorted_tuples(exact_split(df, "id", 123))
    assert (
        collect_sorted_tuples(
            exact_split(df.orderBy(desc("id")).repartition(3), "id", 123)
        )
        == baseline
    )
    assert collect_sorted_tuples(exact_split(df, "id", 124)) != baseline


def test_exact_split_does_not_shuffle(spark):
    assert "Exchange" not in get_executed_plan(exact_split(spark.range(100), "id", 123))


def test_multi_pass_boundary_search_matches_global_sort(spark, monkeypatch):
    monkeypatch.setattr(splits, "MAX_ROWS_AROUND_CUT", 0)
    df = exact_split(spark.range(20_000), "id", 5)
    rank = row_number().over(Window.orderBy(lot("id", 5)))
    expected = (
        when(rank <= 12_000, "train").when(rank <= 16_000, "val").otherwise("test")
    )
    assert df.withColumn("expected", expected).where("split != expected").isEmpty()


@pytest.mark.parametrize("n", [3, 1003])
def test_fold_sizes_differ_by_at_most_one(spark, n):
    counts = Counter(
        row.fold for row in exact_folds(spark.range(n), "id", 123, 5).collect()
    )
    assert {counts[fold] for fold in range(1, 6)} == {n // 5, n // 5 + 1}
    assert counts.total() == n


def test_groups_are_split_independently(spark):
    group = when(col("id") < 11, 0).when(col("id") < 60, 1).otherwise(2)
    df = spark.range(3000).withColumn("group", group)
    split_df = splits.exact_split_per_group(df, "group", "id", 123).select(
        "id", "group", "split"
    )
    for group_id in range(3):
        in_group = col("group") == group_id
        assert collect_sorted_tuples(split_df.where(in_group)) == collect_sorted_tuples(
            exact_split(df.where(in_group), "id", 123)
        )


def test_stable_split_preserves_assignments_when_rows_are_added(spark):
    before = set(collect_sorted_tuples(stable_split(spark.range(300), "id", 123)))
    assert before < set(
        collect_sorted_tuples(stable_split(spark.range(900), "id", 123))
    )


@pytest.mark.parametrize(
    "query", [preparation.train_val_test_split, preparation.approx_stable_split]
)
def test_split_proportions_hold_per_label_and_id_range(spark, small_dir, query):
    pdf = query(spark, small_dir).toPandas().sort_values("sample_id")
    assert len(pdf) == preparation.preprocess_samples(spark, small_dir).count()
    half = len(pdf) // 2
    for group in (
        pdf,
        pdf[pdf.label == 0],
        pdf[pdf.label == 1],
        pdf[:half],
        pdf[half:],
    ):
        proportions = [(group.split == split).mean() for split in SPLITS]
        assert proportions == pytest.approx(
            [0.6, 0.2, 0.2], abs=2.5 / math.sqrt(len(group))
        )


def test_stored_test_split_matches_computed_split(spark, tiny_dir):
    expected_df = preparation.split_samples(spark, tiny_dir).part("test").drop("split")
    assert collect_sorted_tuples(
        preparation.load_test_split(spark, tiny_dir)
    ) == collect_sorted_tuples(expected_df)
