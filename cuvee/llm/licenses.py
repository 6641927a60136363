"""Detect license notices anywhere in a text using MinHash LSH over sliding windows.

Texts and templates are split into word shingles, ignoring case and punctuation. A template matches
when a window contains at least `min_containment` of its shingles.

Window widths are powers of two, with a stride of half the width. Each template uses the smallest
stride that fits it, so every occurrence is fully contained in some window. That window's Jaccard
similarity with the template has a known lower bound, which determines the number of bands needed
for a collision with high probability. Candidates are then verified by exact shingle comparison.

Only built-in Spark functions are used, and only verified matches are shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    broadcast,
    col,
    collect_list,
    concat,
    exists,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from cuvee.llm.license_texts import standard_templates
from cuvee.llm.text import let, ngrams, positions, text_or_empty
from cuvee.session import create_small_df

# Limit the template catalog's size because it is broadcast to every executor.
MAX_TEMPLATE_CHARS = 5_000_000

_ROWS_PER_BAND = 2
_TEMPLATE_COLUMNS = (
    "license string, shingles array<string>, needed int, stride int, n_bands int"
)


def bands_needed(similarity: float, miss_probability: float) -> int:
    """Return the minimum LSH band count that meets `miss_probability` at a Jaccard similarity."""
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(similarity**_ROWS_PER_BAND))
    )


def _shingles(text: Column, shingle_words: int) -> Column:
    normalized_words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)
    return let(normalized_words, lambda words: ngrams(words, shingle_words))


def _band_keys(shingles: Column, stride: Column, n_bands: Column) -> Column:
    def build_keys(hashes: Column) -> Column:
        def minhash(seed: Column) -> Column:
            return array_min(transform(hashes, lambda value: xxhash64(seed, value)))

        def hash_band(band: Column) -> Column:
            minhashes = (
                minhash(band * _ROWS_PER_BAND + row) for row in range(_ROWS_PER_BAND)
            )
            return xxhash64(stride, band, *minhashes)

        return transform(positions(n_bands), hash_band)

    return let(transform(shingles, lambda shingle: xxhash64(shingle)), build_keys)


def _build_template_catalog(
    spark: SparkSession,
    templates: Sequence[tuple[str, str]],
    shingle_words: int,
    min_containment: float,
    miss_probability: float,
) -> list[dict]:
    """Build `_TEMPLATE_COLUMNS` records. Templates with the same stride share a band count."""
    if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates must have from 1 to {MAX_TEMPLATE_CHARS} characters"
        )
    records = ({"license": name, "text": text} for name, text in templates)
    templates_df = create_small_df(spark, records, "license string, text string")
    shingles_df = templates_df.select(
        "license", array_distinct(_shingles(col("text"), shingle_words))
    )
    catalog, bands_by_stride = [], {}
    for name, shingles in shingles_df.collect():
        if not shingles:
            raise ValueError(
                f"A template of {name} has fewer than {shingle_words} words"
            )
        min_overlap = math.ceil(round(min_containment * len(shingles), 9))
        stride = 1 << (math.ceil(len(shingles) / min_containment) - 1).bit_length()
        min_similarity = min_overlap / (2 * stride + len(shingles) - min_overlap)
        bands_by_stride[stride] = max(
            bands_by_stride.get(stride, 0),
            bands_needed(min_similarity, miss_probability),
        )
        catalog.append(
            dict(license=name, shingles=shingles, needed=min_overlap, stride=stride)
        )
    return [{**entry, "n_bands": bands_by_stride[entry["stride"]]} for entry in catalog]


def _windows(shingles: Column, catalog: Sequence[dict]) -> Column:
    """Return candidate windows of all widths as structs of `stride`, `n_bands`, `start`, `window`.

    Windows with too few catalog shingles to match any template are pruned before MinHashing. So are
    windows with none in their first half, since the next window covers the second half.
    """
    vocabulary = sorted({shingle for entry in catalog for shingle in entry["shingles"]})
    hit_positions = transform(
        shingles, lambda shingle, i: when(shingle.isin(vocabulary), i)
    )

    def build_stride_windows(hits: Column, stride: int) -> Column:
        stride_templates = [entry for entry in catalog if entry["stride"] == stride]
        min_overlap = min(entry["needed"] for entry in stride_templates)

        def get_candidate_start(position: Column, rank: Column) -> Column:
            start = position - position % stride
            return when(get(hits, rank + min_overlap - 1) < start + 2 * stride, start)

        def build_window(start: Column) -> Column:
            last = least(start + 2 * stride, size(shingles)) - 1
            return struct(
                lit(stride).alias("stride"),
                lit(stride_templates[0]["n_bands"]).alias("n_bands"),
                start.alias("start"),
                transform(sequence(start, last), lambda i: shingles[i]).alias("window"),
            )

        starts = array_distinct(array_compact(transform(hits, get_candidate_start)))
        return transform(starts, build_window)

    strides = sorted({entry["stride"] for entry in catalog})
    return let(
        array_compact(hit_positions),
        lambda hits: concat(*(build_stride_windows(hits, s) for s in strides)),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    shingle_words: int = 3,
    min_containment: float = 0.8,
    miss_probability: float = 1e-5,
) -> DataFrame:
    """Detect license notices and return the best match per document and license.

    Returns `doc_id`, `license`, `containment`, `first_word` and `last_word`. Word offsets are
    0-based, where a word is a run of letters and digits.

    `templates` are (license, notice text) pairs. Each occurrence is missed with probability at most
    `miss_probability`. When matches for different licenses mostly overlap, as with two versions of
    a notice, only the highest-scoring ones are reported.

    Documents without a notice, including null and empty texts, produce no rows. Rows that share a
    `doc_id`, including null, are reported as one document. Other columns are ignored.
    """
    if not (0 < min_containment <= 1 and 0 < miss_probability < 1):
        raise ValueError(
            "Containment must lie in (0, 1] and the miss probability in (0, 1)"
        )
    spark = docs.sparkSession
    templates = standard_templates() if templates is None else templates
    catalog = _build_template_catalog(
        spark, templates, shingle_words, min_containment, miss_probability
    )

    def explode_bands(shingles_col: str) -> Column:
        keys = _band_keys(col(shingles_col), col("stride"), col("n_bands"))
        return explode(keys).alias("band")

    catalog_df = create_small_df(spark, catalog, _TEMPLATE_COLUMNS)
    catalog_df = catalog_df.withColumn("template", xxhash64("license", "shingles"))
    doc_windows = let(
        _shingles(text_or_empty(), shingle_words),
        lambda shingles: _windows(shingles, catalog),
    )
    candidates = (
        docs.select("doc_id", inline(doc_windows))
        .select("doc_id", "start", "window", explode_bands("window"))
        .join(
            broadcast(catalog_df.select("template", explode_bands("shingles"))), "band"
        )
        .join(
            broadcast(catalog_df.select("template", "license", "shingles", "needed")),
            "template",
        )
    )
    return _best_matches(_verify_candidates(candidates, shingle_words))


def _verify_candidates(candidates: DataFrame, shingle_words: int) -> DataFrame:
    overlap = array_intersect("window", "shingles")

    def get_word_offset(shingle: Column) -> Column:
        return col("start") + array_position("window", shingle) - 1

    return candidates.where(size(overlap) >= col("needed")).select(
        "doc_id",
        "license",
        (size(overlap) / size("shingles")).alias("containment"),
        get_word_offset(get(overlap, 0)).alias("first_word"),
        (get_word_offset(try_element_at(overlap, lit(-1))) + shingle_words - 1).alias(
            "last_word"
        ),
    )


def _best_matches(matches: DataFrame) -> DataFrame:
    """Keep the best match per document and license, unless a better match overlaps most of it."""
    first = col("first_word")
    last = col("last_word")
    score = struct("containment", (last - first + 1).alias("n_words")).alias("merit")
    match = struct(
        score, (-first).alias("earliness"), "license", "containment", first, last
    )
    best_per_license = matches.groupBy("doc_id", "license").agg(
        F.max(match).alias("match")
    )

    def is_suppressed(candidate: Column) -> Column:
        def suppresses(other: Column) -> Column:
            start = greatest(candidate["first_word"], other["first_word"])
            n_overlap = least(candidate["last_word"], other["last_word"]) - start + 1
            return (other["merit"] > candidate["merit"]) & (
                2 * n_overlap > candidate["merit"]["n_words"]
            )

        return exists("matches", suppresses)

    return (
        best_per_license.groupBy("doc_id")
        .agg(collect_list("match").alias("matches"))
        .select(
            "doc_id",
            inline(F.filter("matches", lambda candidate: ~is_suppressed(candidate))),
        )
        .drop("merit", "earliness")
    )
