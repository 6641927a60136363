import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from cuvee.llm.mixing import apply_mix, plan_mix, source_targets
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, split_words
from tests.support import create_df, collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def redistribute_targets(sizes, weights, volume, max_copies):
    """Compute source targets by iteratively redistributing the excess from capped sources."""
    targets, budget = {}, volume * sum(sizes.values())
    while uncapped := [name for name in sizes if name not in targets]:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[name] for name in uncapped
        )
        capped = [
            name
            for name in uncapped
            if weights[name] * budget_per_weight > max_copies * sizes[name]
        ]
        if not capped:
            return targets | {
                name: weights[name] * budget_per_weight for name in uncapped
            }
        targets |= {name: max_copies * sizes[name] for name in capped}
    return targets


@pytest.mark.parametrize("volume", [0.1, 1.5, 3])
def test_targets_redistribute_excess_from_capped_sources(spark, volume):
    names = ["", "B", "a", "src10", "src2", "\uffff", "🙂", None]
    sizes = dict(zip(names, [500, 0, 9000, 40, 700, 700, 3000, 2500]))
    weights = dict(zip(names, [5, 2, 1] * 3))
    sources_df = create_df(
        spark, "source string, source_size bigint", reversed(sizes.items())
    )
    targets_df = source_targets(sources_df, (5, 2, 1), volume, 2).select(
        "source", "target"
    )
    assert dict(targets_df.collect()) == pytest.approx(
        redistribute_targets(sizes, weights, volume, 2)
    )


def test_sampling_meets_source_targets_without_length_bias(spark):
    rng = random.Random(0)
    sources = ["hot"] * 4 + ["b", None]
    rows = [
        (n, "w " * rng.choice([1, 1, 7, 60]), rng.choice(sources)) for n in range(9000)
    ]
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, rows)
    settings = {"weights": {"hot": 1, "b": 1, None: 0.4}, "volume": 0.5, "fan_in": 8}
    plan_df = plan_mix(docs_df, **settings).cache()

    totals_df = plan_df.groupBy("source", "target").agg(
        F.sum(col("size") * col("copies"))
    )
    assert [
        abs(sampled_size - target) <= 30
        for _, target, sampled_size in totals_df.collect()
    ] == [True] * 3
    sampling_rate = col("target") / col("source_size")
    assert plan_df.where(F.abs(col("copies") - sampling_rate) >= 1).count() == 0
    bias_df = (
        plan_df.where("source = 'hot'")
        .groupBy("size")
        .agg(avg(col("copies") - sampling_rate))
    )
    assert all(abs(bias) < 0.03 for _, bias in bias_df.collect())

    copies = collect_sorted_tuples(plan_df.select("doc_id", "copies"))
    assert (
        collect_sorted_tuples(
            plan_mix(docs_df.repartition(5), **settings).select("doc_id", "copies")
        )
        == copies
    )
    assert (
        collect_sorted_tuples(
            plan_mix(docs_df, **settings, seed=1).select("doc_id", "copies")
        )
        != copies
    )


def test_mix_replicates_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (n, text, "a") for n, text in enumerate([*EDGE_CASE_TEXTS, "long " * 100_000])
    ]
    rows += [
        (None, "no id", "b"),
        (20, "twice", "b"),
        (20, "twice", "b"),
        (20, "other text", "b"),
    ]
    rows += [(30, None, "wordless"), (31, "not wanted", "unweighted")]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows), "size", "copies", "unit", "row", "col"
    )
    plan_df = plan_mix(docs_df, {"a": 1, "b": 1, "wordless": 1}, volume=1.5)
    plan_rows = plan_df.collect()
    assert Counter((row.doc_id, row.size) for row in plan_rows) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    assert {row.copies for row in plan_rows if row.source == "b"} == {2}
    assert {
        row.copies for row in plan_rows if row.source in ("wordless", "unweighted")
    } == {0}

    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )


def test_empty_input_returns_empty_mix(spark):
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, [])
    assert apply_mix(docs_df, plan_mix(docs_df, (5, 2, 1))).count() == 0
