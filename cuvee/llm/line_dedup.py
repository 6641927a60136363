"""Deduplicate boilerplate lines across documents, such as menus, banners and footers.

Lines are shuffled only as 128-bit hashes. They are range-partitioned by hash, document and position
to avoid skew: a line found in a third of the corpus is spread over many tasks. In that sort order,
the first occurrence of a hash identifies the document that keeps the line. The result is a
run-length encoded bitmap per document. Only built-in Spark functions are used.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    desc_nulls_last,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from cuvee.llm.storage import hold
from cuvee.llm.text import let, lines, strip_whitespace, text_or_empty
from cuvee.operators.ordered import running_max, running_sum, with_running
from cuvee.session import Scratch


def _document_key() -> Column:
    """Build the join key between documents and bitmaps. It is a struct so null ids also match."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias(
        "document"
    )


def line_key(line: Column) -> Column:
    """Normalize a line by trimming whitespace and lowercasing ASCII letters."""
    is_ascii = length(line) == octet_length(line)
    # `lower` is much faster, but would also change non-ASCII letters.
    ascii_lowered = translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return strip_whitespace(when(is_ascii, lower(line)).otherwise(ascii_lowered))


def _line_occurrences(text: Column, min_chars: int) -> Column:
    """Return the hash and position of each normalized line with at least `min_chars` characters.

    The `opens` field flags the first occurrence of each hash within the text.
    """

    def hash_line(key: Column, position: Column) -> Column:
        hash_parts = xxhash64(key).alias("high"), xxhash64(lit(1), key).alias("low")
        return when(
            length(key) >= min_chars, struct(*hash_parts, position.alias("position"))
        )

    def flag_first_occurrences(occurrences: Column) -> Column:
        def add_flag(current: Column, i: Column) -> Column:
            previous = get(occurrences, i - 1)
            is_duplicate = previous["high"].eqNullSafe(current["high"]) & previous[
                "low"
            ].eqNullSafe(current["low"])
            return current.withField("opens", ~is_duplicate)

        return transform(occurrences, add_flag)

    keys = transform(lines(text), line_key)
    return let(
        sort_array(array_compact(transform(keys, hash_line))), flag_first_occurrences
    )


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Return the `document` key and keep bitmap for each document with lines to drop.

    Lines whose `line_key` has at least `min_chars` code points and appears in at least `min_docs`
    rows are dropped everywhere except in the largest `doc_id` containing that key. The bitmap is
    encoded as `flips`: the ascending, 0-based line numbers where it toggles between keep and drop,
    starting from keep.

    Duplicate rows count as separate documents and get the same bitmap. A null id is treated as the
    smallest.
    """
    occurrences = docs.select(
        _document_key(), inline(_line_occurrences(text_or_empty(), min_chars))
    )
    with Scratch(docs.sparkSession) as scratch:
        # Computing range boundaries takes an extra pass, so materialize to avoid rehashing.
        running_df = with_running(
            scratch.hold(
                occurrences.select("document.*", "high", "low", "position", "opens")
            ),
            ["high", "low"],
            [desc_nulls_last("doc_id"), "position"],
            keeper=running_max(col("doc_id")),
            n_docs=running_sum(col("opens").cast("long")),
        )
        is_boilerplate = col("n_docs_final") >= min_docs
        duplicates_df = running_df.where(
            is_boilerplate & ~col("doc_id").eqNullSafe(col("keeper"))
        )
        drop_positions_df = duplicates_df.groupBy("doc_id", "text_hash").agg(
            collect_set("position").alias("starts")
        )
        starts = col("starts")
        ends = transform(starts, lambda position: position + 1)
        flips = sort_array(
            concat(array_except(starts, ends), array_except(ends, starts))
        )
        doc_key = struct("doc_id", "text_hash").alias("document")
        return hold(drop_positions_df.select(doc_key, flips.alias("flips")))


def filter_lines(doc_lines: Column, flips: Column) -> Column:
    """Filter lines by a keep bitmap. A null bitmap keeps all lines."""

    def decode_run(end: Column, i: Column) -> Column:
        return array_repeat(i % 2 == 0, end - coalesce(get(flips, i - 1), lit(0)))

    def apply_mask(mask: Column) -> Column:
        return F.filter(doc_lines, lambda _, i: coalesce(get(mask, i), lit(True)))

    return let(flatten(transform(flips, decode_run)), apply_mask)


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply the keep bitmaps to each row of `docs`.

    Returns `row` (a struct of the original columns), `n_lines`, `n_dropped` and `kept_text`. Null
    or empty text counts as one empty line. `kept_text` is empty if all lines are dropped.
    """
    # Bitmaps grow with the corpus, so never broadcast them. A hash join avoids sorting the text.
    keyed_df = docs.select(struct("*").alias("row"), _document_key())
    joined_df = keyed_df.join(bitmaps.hint("shuffle_hash"), "document", "left")
    lines_df = joined_df.withColumn("lines", lines(coalesce("row.text", lit(""))))
    return lines_df.withColumn("kept", filter_lines(col("lines"), col("flips"))).select(
        "row",
        size("lines").cast("long").alias("n_lines"),
        (size("lines") - size("kept")).cast("long").alias("n_dropped"),
        concat_ws("\n", "kept").alias("kept_text"),
    )


def dedup_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Remove the duplicate lines identified by `build_keep_bitmaps` from `text`.

    All rows and columns are preserved. `n_chars`, if present, is updated where the text changes.
    Null texts stay null.
    """
    updated_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    deduped_df = apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars, min_docs))
    output_row = when(col("n_dropped") > 0, updated_row).otherwise(col("row"))
    return deduped_df.select(output_row.alias("row")).select("row.*")
