import random

import numpy as np
from pyspark.sql.functions import expr, lit

from cuvee.llm.edit_counts import (
    EDITS_TYPE,
    LEAF_CHARS,
    SegmentTree,
    apply_edit_log,
    apply_edits,
    count_tokens,
)
from cuvee.llm.storage import hold
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_tuples

EDIT_LOG_SCHEMA = (
    "doc_id bigint, edit_no int, start bigint, length bigint, replacement string"
)
REPLACEMENTS = [
    "",
    " ",
    "  \n",
    "'",
    "s",
    "\u00a0",
    "🙂",
    "<|endoftext|>",
    "7",
    generate_text(9, 200),
]


def test_token_counts_track_random_edits_across_stored_revisions(spark, encode):
    rng = random.Random(0)
    initial_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, rng.randint(5, 80), 9) for seed in range(400)),
    ]
    texts = [text or "" for text in initial_texts]
    counts_df = count_tokens(
        with_conflicting_columns(
            create_documents_df(spark, enumerate(initial_texts)), "tree", "n_tokens"
        )
    )
    for _ in range(3):
        previous_texts, edit_log = list(texts), []
        for doc_id in range(len(texts)):
            for edit_no in range(rng.randint(0, 8)):
                text, replacement = texts[doc_id], rng.choice(REPLACEMENTS)
                start = rng.randint(0, len(text))
                length = rng.choice([0, 0, 1, 1, 2, 9, 150, 9999])
                texts[doc_id] = text[:start] + replacement + text[start + length :]
                edit_log.append((doc_id, edit_no, start, length, replacement))
        unmatched_edits = [(-1, 0, 0, 0, "x"), (None, 0, 0, 0, "x")]
        counts_df = hold(
            apply_edit_log(
                counts_df,
                create_df(
                    spark,
                    EDIT_LOG_SCHEMA,
                    edit_log[::-1] + edit_log[:9] + unmatched_edits,
                ),
            )
        )
        assert collect_sorted_tuples(
            counts_df.select("doc_id", "text", "n_tokens", "added_tokens")
        ) == [
            (
                doc_id,
                text,
                len(encode(text)),
                len(encode(text)) - len(encode(previous_texts[doc_id])),
            )
            for doc_id, text in enumerate(texts)
        ]


def test_edit_retokenizes_only_nearby_text(spark, encode):
    text = generate_text(1, 200_000, 12)
    edit_df = create_df(spark, EDIT_LOG_SCHEMA, [(1, 0, 500_000, 3, "new")])
    edited_row = apply_edit_log(
        count_tokens(create_documents_df(spark, [(1, text)])), edit_df
    ).first()
    assert edited_row.n_tokens == len(encode(text[:500_000] + "new" + text[500_003:]))
    assert edited_row.encoded_chars < 3 * LEAF_CHARS


def test_batched_edit_log_matches_single_pass(spark, encode):
    counts_df = hold(
        count_tokens(
            create_documents_df(
                spark, [(n, generate_text(0, 40)) for n in (1, 1, 2, 3, None)]
            )
        )
    )
    edit_log = [(1, n, 7 * n % 90, n % 3, f" word{n}") for n in range(250)] + [
        (2, 0, 0, 4, "")
    ]
    single_pass_df, batched_df = (
        apply_edit_log(counts_df, create_df(spark, EDIT_LOG_SCHEMA, edit_log), None, n)
        for n in (250, 100)
    )
    actual = collect_sorted_tuples(batched_df.drop("tree"))
    assert (
        actual == collect_sorted_tuples(single_pass_df.drop("tree"))
        and len(actual) == 5
    )
    assert all(n_tokens == len(encode(text)) for _, text, n_tokens, *_ in actual)


def test_handles_nulls_and_out_of_range_spans(spark):
    counts_df = count_tokens(
        create_documents_df(spark, [(None, "abc def"), (1, "abc"), (1, "abc")])
    )
    edits_sql = "array(null, (null, 1, 'x'), (-2, 3, null), (99, 5, '!'), (1, null, '-'), (0, -4, '>'))"
    assert collect_sorted_tuples(
        apply_edits(counts_df, expr(edits_sql)).select("doc_id", "text")
    ) == [
        (None, ">b-c def!"),
        (1, ">b-c!"),
        (1, ">b-c!"),
    ]
    unchanged_df = apply_edits(counts_df, lit(None).cast(EDITS_TYPE))
    assert (
        collect_sorted_tuples(unchanged_df.select("added_tokens", "encoded_chars"))
        == [(0, 0)] * 3
    )


def test_segment_tree_locates_offsets_and_maintains_sums():
    tree = SegmentTree.of(np.array([(4, 1), (6, 2), (5, 3)], np.int32))
    assert [tree.locate(offset)[1:] for offset in (0, 3, 4, 14)] == [
        (0, 4),
        (0, 4),
        (4, 10),
        (10, 15),
    ]
    slot = tree.locate(4)[0]
    tree.replace(slot, slot + 1, np.array([(1, 1)] * 20, np.int32))
    assert (tree.n_tokens, tree.locate(24)[1:]) == (24, (24, 29))


def test_empty_input_returns_no_rows(spark):
    assert (
        apply_edit_log(
            count_tokens(create_documents_df(spark, [])),
            create_df(spark, EDIT_LOG_SCHEMA, []),
        ).count()
        == 0
    )
