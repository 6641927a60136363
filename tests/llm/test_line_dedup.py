import random
import string
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, md5

from cuvee.llm.line_dedup import dedup_lines, build_keep_bitmaps
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

FOOTER = "a footer that many pages share"
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_line_dedup(rows):
    def normalize_line(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWERCASE_MAP)

    doc_ids_by_line = defaultdict(list)
    for doc_id, text in rows:
        for line_key in set(map(normalize_line, (text or "").split("\n"))):
            doc_ids_by_line[line_key].append(doc_id)
    canonical_doc_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = (
            line
            for line in lines
            if canonical_doc_ids.get(normalize_line(line), doc_id) == doc_id
        )
        yield doc_id, text and "\n".join(retained_lines)


def test_matches_brute_force_with_skewed_line_frequencies(spark):
    rng = random.Random(0)
    variants = [
        FOOTER,
        FOOTER.upper(),
        f"\t{FOOTER} \r",
        f"{FOOTER}\u00a0",
        "É" * 20,
        "é" * 20,
    ]
    line_pool = [
        *variants * 200,
        *["", "🙂" * 19, "🙂" * 20] * 50,
        *(generate_text(n, 6) for n in range(2000)),
    ]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 12))) for _ in range(1500)
    ]
    long_text = "\n".join(
        f"{FOOTER}\nline number {n} of a long text" for n in range(40_000)
    )
    rows = list(enumerate([*EDGE_CASE_TEXTS, long_text, *texts]))
    assert collect_sorted_tuples(dedup_lines(create_documents_df(spark, rows))) == list(
        brute_force_line_dedup(rows)
    )


def test_bitmaps_are_run_length_encoded_and_omit_unchanged_documents(spark):
    infrequent_line = "a line that only two documents have"
    rows = [
        (
            1,
            "\n".join(
                [
                    "own",
                    *[FOOTER] * 500,
                    "own",
                    FOOTER,
                    infrequent_line,
                    infrequent_line,
                ]
            ),
        ),
        (2, FOOTER),
        (3, f"{FOOTER}\n{FOOTER}\n{infrequent_line}"),
    ]
    bitmaps_df = build_keep_bitmaps(create_documents_df(spark, rows)).select(
        "document.doc_id", "flips"
    )
    assert collect_sorted_tuples(bitmaps_df) == [(1, [1, 501, 502, 503]), (2, [0, 1])]


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [
        (None, f"{FOOTER}\na"),
        (1, f"b\n{FOOTER}"),
        (1, f"{FOOTER}\nc"),
        *[(2, FOOTER)] * 2,
    ]
    docs_df = create_documents_df(spark, rows).withColumn("n_chars", lit(-1))
    docs_df = with_conflicting_columns(
        docs_df, "document", "flips", "row", "lines", "kept", "position"
    )
    result_df = dedup_lines(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(
        result_df.select("doc_id", "text", "n_chars", "flips")
    ) == [
        (None, "a", 1, "mine"),
        (1, "b", 1, "mine"),
        (1, "c", 1, "mine"),
        *[(2, FOOTER, -1, "mine")] * 2,
    ]


def test_null_id_documents_keep_separate_bitmaps_on_32_bit_hash_collision(spark):
    def create_hashed_texts_df(first_line):
        text = concat(lit(f"{first_line}\n"), md5(col("id").cast("string")))
        return spark.range(200_000).select(F.hash(text).alias("hash"), text)

    _, text_with_footer, clean_text = (
        create_hashed_texts_df(FOOTER)
        .join(create_hashed_texts_df("own"), "hash")
        .first()
    )
    rows = [(None, text_with_footer), (None, clean_text), (1, FOOTER), (2, FOOTER)]
    deduped_texts = {
        row.text for row in dedup_lines(create_documents_df(spark, rows)).collect()
    }
    assert deduped_texts == {
        text_with_footer.removeprefix(f"{FOOTER}\n"),
        clean_text,
        "",
        FOOTER,
    }


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(create_documents_df(spark, [])).count() == 0
