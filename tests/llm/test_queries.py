"""Test the predefined queries and the corpus pipeline against the supplied tables."""

import re
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

import corpus_pipeline
from cuvee.llm import queries, queries_sql
from cuvee.llm.storage import hold
from tests.llm import test_line_dedup
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.llm.test_lsh_forest import find_connected_components, find_similar_pairs
from tests.llm.test_quality import BASE_METRIC_COLUMNS, compute_base_metrics
from tests.support import (
    assert_same_table,
    run_duckdb_query,
    create_df,
    collect_sorted_tuples,
)

SQL_BY_QUERY = {
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.nearest_vectors: queries_sql.NEAREST_VECTORS,
    queries.deduplicated_lines: queries_sql.DEDUPLICATED_LINES,
}
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def texts(small_dir):
    table = (
        pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    return dict(zip(table["doc_id"], table["text"]))


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, small_dir, query):
    expected = run_duckdb_query(SQL_BY_QUERY[query], small_dir)
    assert_same_table(query(spark, small_dir).toArrow(), expected)


def test_stored_token_ids_match_tokenizer_output(spark, small_dir, texts, encode):
    token_ids = [encode(text) + [0] for text in texts.values()]
    checksums = (zlib.crc32(np.array(ids, "<u4")) for ids in token_ids)
    expected = zip(
        texts,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert collect_sorted_tuples(queries.stored_token_ids(spark, small_dir)) == list(
        expected
    )


def test_batches_cover_all_tokens_with_low_padding_overhead(
    spark, small_dir, texts, encode
):
    plan_df = queries.bucketed_batches(spark, small_dir)
    token_counts = dict(plan_df.groupBy("doc_id").sum("n_tokens").collect())
    assert token_counts == {
        doc_id: len(encode(text)) + 1 for doc_id, text in texts.items()
    }
    assert plan_df.agg(F.sum("n_tokens") / F.sum("padded_length")).first()[0] > 0.85


def test_source_mix_meets_targets_within_half_the_largest_document(spark, small_dir):
    grouped_by_source = queries.source_mix(spark, small_dir).groupBy(
        "source", "source_size", "target"
    )
    source_stats = grouped_by_source.agg(
        F.sum("taken").alias("taken"), F.max("size").alias("largest")
    ).collect()
    n_words = sum(row.source_size for row in source_stats)
    assert sum(row.target for row in source_stats) == pytest.approx(1.5 * n_words)
    assert all(abs(row.taken - row.target) <= row.largest / 2 for row in source_stats)


def test_quality_verdicts_match_base_metrics_and_labels(spark, small_dir, texts):
    verdicts_df = queries.quality_verdicts(spark, small_dir)
    expected = [(doc_id, *compute_base_metrics(text)) for doc_id, text in texts.items()]
    assert (
        collect_sorted_tuples(verdicts_df.select("doc_id", *BASE_METRIC_COLUMNS))
        == expected
    )
    with_cutoff_df = verdicts_df.where("NOT base_failed AND cutoff IS NOT NULL")
    labeled_df = with_cutoff_df.join(
        queries.read_table(spark, small_dir, "labels"), "doc_id"
    )
    retention_by_label = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_by_label[1] > 0.99 and retention_by_label[0] < 0.1


def test_detects_license_notices_without_false_positives(spark, small_dir, texts):
    notice_pattern = re.compile("(?i)licensed under|released under|all rights reserved")
    matched_ids = {
        row.doc_id for row in queries.license_notices(spark, small_dir).collect()
    }
    assert matched_ids == {
        doc_id for doc_id, text in texts.items() if notice_pattern.search(text)
    }


def test_similarity_classes_match_brute_force(spark, small_dir, texts):
    expected = find_connected_components(texts, list(find_similar_pairs(texts.items())))
    assert (
        collect_sorted_tuples(queries.similarity_classes(spark, small_dir)) == expected
    )


def run_stages(spark, docs_df, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            hold(stage(spark, results[-1] if results else docs_df, data_dir))
        )
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])
    return results


def test_each_stage_consumes_previous_stage_output(spark, tiny_dir, encode):
    docs_df = queries.read_table(spark, tiny_dir, "documents")
    *stage_dfs, packed_df = run_stages(spark, docs_df, tiny_dir)
    filtered, line_deduped, doc_deduped, mixed = (
        collect_sorted_tuples(df.select("doc_id", "text")) for df in stage_dfs
    )
    verdicts = queries.quality_verdicts(spark, tiny_dir).collect()
    assert set(dict(filtered)) == {row.doc_id for row in verdicts if row.kept}
    assert (
        line_deduped
        == list(test_line_dedup.brute_force_line_dedup(filtered))
        != filtered
    )
    classes = find_connected_components(
        dict(line_deduped), list(find_similar_pairs(line_deduped))
    )
    assert (
        doc_deduped
        == [
            row
            for row, class_row in zip(line_deduped, classes)
            if class_row[0] == class_row[1]
        ]
        != line_deduped
    )
    assert set(mixed) <= set(doc_deduped) and set(Counter(mixed).values()) == {1, 2}
    assert packed_df.agg(F.sum("n_tokens")).first()[0] == sum(
        len(encode(text)) + 1 for _, text in mixed
    )
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, tiny_dir)
    ) == collect_sorted_tuples(packed_df)


def test_every_stage_handles_edge_case_rows_and_empty_input(spark, tiny_dir):
    rows = [(n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(20, generate_text(0, 50_000, 9), "en", "a", 1)] * 3 + [
        (None, generate_text(1, 50), "en", "b", None)
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows),
        "kept",
        "row",
        "size",
        "n_tokens",
        "hash",
    )
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs_df, tiny_dir).collect()
    assert run_stages(spark, docs_df.limit(0), tiny_dir)[-1].count() == 0
