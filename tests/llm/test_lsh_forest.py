import random
from itertools import combinations

import numpy as np
import pytest

from cuvee.llm.components import connected_components
from cuvee.llm.lsh_forest import drop_near_duplicates, jaccard_join
from cuvee.llm.minhash import DIGIT_BITS, LSHForest
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df, collect_sorted_tuples


def find_similar_pairs(rows):
    def get_shingles(text):
        words = split_words(text)
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}

    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        [(doc_id, get_shingles(text)) for doc_id, text in rows], 2
    ):
        if 5 * min(len(left_shingles), len(right_shingles)) >= 4 * max(
            len(left_shingles), len(right_shingles)
        ):
            intersection_size = len(left_shingles & right_shingles)
            union_size = len(left_shingles) + len(right_shingles) - intersection_size
            if 5 * intersection_size >= 4 * union_size:
                yield left_id, right_id, intersection_size / union_size


def find_connected_components(ids, edges):
    components = {node: {node} for node in ids}
    for src, dst, *_ in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return [
        (node, min(components[node]), sum(node in edge[:2] for edge in edges))
        for node in ids
    ]


def perturb_text(text, rng, n_changes):
    words = text.split()
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = str(rng.random())
    return " ".join(words)


def test_classes_and_pairs_match_brute_force_when_large_cluster_is_split_into_blocks(
    spark,
):
    rng = random.Random(0)
    cluster_texts = [
        perturb_text(generate_text(0, 120), rng, rng.randint(0, 3)) for _ in range(150)
    ]
    chain_texts = [
        " ".join(generate_text(1, 400).split()[i : i + 100]) for i in range(0, 300, 8)
    ]
    paired_texts = [
        perturb_text(generate_text(n // 2, 60 + n // 2), rng, n % 2)
        for n in range(10, 90)
    ]
    shared_prefix_texts = [
        f"{generate_text(2, 60)} {generate_text(n, 25)}" for n in range(100, 160)
    ]
    threshold_texts = [generate_text(3, 44), generate_text(3, 54), generate_text(3, 67)]
    long_texts = [
        generate_text(4, 100_000),
        perturb_text(generate_text(4, 100_000), rng, 50),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        *cluster_texts,
        *chain_texts,
        *paired_texts,
        *shared_prefix_texts,
        *threshold_texts,
        *long_texts,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    expected_pairs = list(find_similar_pairs(rows))

    result = jaccard_join(
        create_documents_df(spark, rows), keep_pairs=True, block_texts=16
    )
    assert collect_sorted_tuples(result.classes()) == find_connected_components(
        dict(rows), expected_pairs
    )
    distinct_text_ids = {row.text_id for row in result.copies.collect()}
    assert collect_sorted_tuples(result.pairs()) == [
        pair for pair in expected_pairs if set(pair[:2]) <= distinct_text_ids
    ]


def test_prefixes_are_shortened_only_while_recall_is_below_target(spark):
    def run_join(n_words):
        texts = [generate_text(n // 2, n_words + 10 * (n % 2)) for n in range(200)]
        return jaccard_join(create_documents_df(spark, enumerate(texts)))

    high_similarity_result = run_join(1000)
    threshold_result = run_join(44)
    forest = LSHForest()
    assert (high_similarity_result.depth, threshold_result.depth) == (
        forest.depths[0],
        forest.depths[-1],
    )
    for result in (high_similarity_result, threshold_result):
        assert result.recall >= forest.target_recall
        assert result.classes().where("n_links = 1").count() == 200


def test_dense_cluster_does_not_stop_search_for_other_pairs(spark):
    forest = LSHForest()
    cluster_texts = [f"{generate_text(-1, 300)} {n}" for n in range(500)]
    threshold_texts = [
        generate_text(2 + n // 2, 44 + 10 * (n % 2)) for n in range(3000)
    ]
    labels = np.array([forest.signature(text.encode())[2] for text in threshold_texts])
    shortest_prefixes = labels >> DIGIT_BITS * forest.extra_levels
    n_full_matches, n_prefix_matches = (
        2 * (p[::2] == p[1::2]).any(axis=1).sum() for p in (labels, shortest_prefixes)
    )
    assert n_full_matches < n_prefix_matches

    classes_df = jaccard_join(
        create_documents_df(spark, enumerate(cluster_texts + threshold_texts))
    ).classes()
    n_docs_by_degree = dict(classes_df.groupBy("n_links").count().collect())
    assert (n_docs_by_degree[1], n_docs_by_degree[499]) == (n_prefix_matches, 500)


def test_prefix_collision_rate_matches_theoretical_probability():
    forest = LSHForest()
    pairs = [
        [generate_text(n, n_words).encode() for n_words in (44, 54)] for n in range(800)
    ]
    labels = np.array([[forest.signature(text)[2] for text in pair] for pair in pairs])
    for level, depth in enumerate(forest.depths):
        prefixes = labels >> DIGIT_BITS * level
        assert (prefixes[:, 0] == prefixes[:, 1]).mean() == pytest.approx(
            0.8**depth, abs=0.015
        )


def test_keeps_one_row_per_class_and_preserves_columns(spark):
    text = generate_text(0, 100)
    rows = [(3, text), (3, text), (5, text + " more"), (7, generate_text(1, 50))]
    rows += [(None, text), (8, None), (9, "")]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "class_id", "text_id", "row", "hash", "labels"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df.select("doc_id", "text")) == [
        rows[4],
        rows[0],
        rows[3],
        rows[5],
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(60)] + [(999, n) for n in range(100, 300)]
    edges += [(rng.randint(300, 500), rng.randint(300, 500)) for _ in range(130)] + [
        (7, 7)
    ]
    expected = [
        row[:2]
        for row in find_connected_components(range(1000), edges)
        if row[0] != row[1]
    ]
    assert (
        collect_sorted_tuples(
            connected_components(create_df(spark, "a bigint, b bigint", edges))
        )
        == expected
    )


def test_empty_input_returns_no_classes_and_infeasible_forest_config_raises(spark):
    assert jaccard_join(create_documents_df(spark, [])).classes().count() == 0
    with pytest.raises(ValueError):
        LSHForest(threshold=0.1, n_trees=2)
