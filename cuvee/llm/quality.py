"""Quality filters with per-stratum cutoffs calibrated to bound the false rejection rate.

Each rule is a ratio with a conventional limit. A document's `severity` is the maximum of
ratio / limit over all rules, so a cutoff of 2 allows every ratio to reach twice its limit. Each
stratum's cutoff is calibrated on labelled documents, following "Learn then Test" (Angelopoulos et
al., 2021):

- For each stratum and each cutoff in a fixed grid, an exact binomial test checks whether the
  fraction of good documents above the cutoff could exceed `max_false_rejection`.
- The significance level is split evenly across strata (Bonferroni correction). Tests along the grid
  are nested, so they form a fixed sequence and need no further correction.
- Among the cutoffs that pass, the one that misclassifies the fewest labelled documents is selected.

If the labelled documents are a random sample, then with probability `confidence` no stratum's false
rejection rate exceeds `max_false_rejection`. Uses only built-in Spark functions.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat_ws,
    desc,
    exp,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log1p,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from cuvee.functions.columns import column
from cuvee.llm.storage import hold
from cuvee.llm.text import (
    let,
    lines,
    ngram_hashes,
    positions,
    strip_whitespace,
    total,
    text_or_empty,
    words,
)
from cuvee.operators.ordered import first_per_group
from cuvee.session import broadcast_if_small

# Base rules: a document needs at least MIN_WORDS words, and at most MAX_REPEAT_PERCENT percent of
# them may be covered by duplicate n-grams of REPEAT_WINDOW words.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Calibrated rules: (numerator, denominator) -> conventional limit for the ratio.
RULES = {
    ("n_symbols", "n_words"): 0.1,
    ("word_chars", "n_words"): 10.0,
    ("n_non_letters", "word_chars"): 0.25,
    ("n_capitals", "word_chars"): 0.2,
    ("n_doubled_words", "n_words"): 0.2,
    ("n_repeat_words", "n_words"): 0.3,
    ("n_dup_lines", "n_lines"): 0.3,
}

# Candidate cutoffs range from 0.25 to 16 times the conventional limits.
CUTOFF_GRID = [2 ** (step / 4) for step in range(-8, 17)]

_TERMS_PER_BATCH = 4096


def quality_metrics(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules. Requires no shuffle."""

    def build_metrics(
        doc_words: Column, doc_lines: Column, other_chars: Column
    ) -> Column:
        def count_chars(char_class: str) -> Column:
            return length(other_chars) - length(
                regexp_replace(other_chars, f"[{char_class}]+", "")
            )

        doubled_words = F.filter(
            doc_words, lambda word, i: word == get(doc_words, i - 1)
        )
        fields = {
            "n_words": size(doc_words),
            "word_chars": length(concat_ws("", doc_words)),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": size(doc_lines) - size(array_distinct(doc_lines)),
            "n_repeat_words": let(
                ngram_hashes(doc_words, REPEAT_WINDOW), _count_words_in_repeats
            ),
            "n_lines": size(doc_lines),
            "n_non_letters": count_chars(r"^\p{L}\p{M}\s"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_doubled_words": size(doubled_words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    non_blank_lines = F.filter(lines(text), lambda line: strip_whitespace(line) != "")
    parts = struct(
        words(text).alias("words"),
        non_blank_lines.alias("lines"),
        regexp_replace(text, "[a-z ]+", "").alias("unusual"),
    )
    return let(
        parts, lambda doc: build_metrics(doc["words"], doc["lines"], doc["unusual"])
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by duplicate n-grams, given the n-gram hashes in `windows`."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_ngrams, i + step)["window"] for step in (-1, 1)
            )
            return (entry["window"] == prev_hash) | (entry["window"] == next_hash)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def get_span_length(start: Column, i: Column) -> Column:
            return least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))

        return total(transform(starts, get_span_length))

    indexed = transform(
        windows, lambda x, i: struct(x.alias("window"), i.alias("start"))
    )
    n_covered = let(
        let(sort_array(indexed), find_duplicate_starts), count_covered_words
    )
    return when(size(array_distinct(windows)) < size(windows), n_covered).otherwise(0)


def _with_quality_metrics(
    docs: DataFrame, stratum: str, rules: Mapping, *extra_cols: Column
) -> DataFrame:
    ratios = [try_divide(num, denom) / limit for (num, denom), limit in rules.items()]
    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    metrics = docs.select(
        "doc_id",
        # Wrap the stratum in a struct to make joins on it null-safe.
        struct(column(stratum).alias("name")).alias("stratum"),
        inline(array(quality_metrics(text_or_empty()))),
        *extra_cols,
    )
    return metrics.withColumns(
        {
            "base_failed": (n_words < MIN_WORDS) | too_repetitive,
            "severity": greatest(*ratios, lit(0.0)),
        }
    )


def binomial_log_cdf(k: Column, n: Column, p: float) -> Column:
    """Compute log P(X <= k) for X ~ Binomial(n, p) by summing the terms in log space."""

    def make_state(log_term: Column, log_sum: Column) -> Column:
        return struct(log_term.alias("term"), log_sum.alias("sum"))

    def add_term(acc: Column, i: Column) -> Column:
        log_term = acc["term"] + log((n - i) / (i + 1)) + math.log(p / (1 - p))
        high = greatest(log_term, acc["sum"])
        low = least(log_term, acc["sum"])
        return make_state(log_term, high + log1p(exp(low - high)))

    def add_batch(acc: Column, batch_index: Column) -> Column:
        first = batch_index * _TERMS_PER_BATCH
        last = least(first + _TERMS_PER_BATCH, k) - 1
        return aggregate(sequence(first, last), acc, add_term)

    log_p0 = n * math.log1p(-p)
    return aggregate(
        positions(ceil(k / _TERMS_PER_BATCH)), make_state(log_p0, log_p0), add_batch
    )["sum"]


def certified_cutoffs(
    holdout: DataFrame, max_false_rejection: float, confidence: float
) -> DataFrame:
    """Select a `cutoff` per stratum from labelled rows (`stratum`, `severity`, boolean `good`).

    Also returns the supporting counts and `p_value`. Ties in accuracy go to the highest cutoff.
    Strata where no cutoff passes the test are omitted.
    """
    if not (0 < max_false_rejection < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "The rejected share must lie in (0, 1) and the confidence in (0.5, 1)"
        )
    n_below = size(F.filter(lit(CUTOFF_GRID), lambda cutoff: cutoff < col("severity")))
    histogram = hold(
        holdout.groupBy("stratum", "good", n_below.alias("n_below")).count()
    )
    alpha = (1 - confidence) / max(histogram.select("stratum").distinct().count(), 1)

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_good = col("good")
    is_rejected = col("rung") < col("n_below")
    cutoff_stats = (
        histogram.select("*", posexplode(lit(CUTOFF_GRID)).alias("rung", "cutoff"))
        .groupBy("stratum", "cutoff")
        .agg(
            count_where(is_good).alias("n_good"),
            count_where(is_good & is_rejected).alias("n_good_rejected"),
            count_where(~is_good & ~is_rejected).alias("n_bad_kept"),
        )
    )
    k, n = col("n_good_rejected"), col("n_good")
    # Skip the CDF when k is at or above the mean, since the p-value is then at least 0.5.
    lower_tail = exp(binomial_log_cdf(k, n, max_false_rejection))
    p_value = when(k < n * max_false_rejection, lower_tail)
    certified = cutoff_stats.withColumn("p_value", p_value).where(
        col("p_value") <= alpha
    )
    return first_per_group(
        certified, ["stratum"], [k + col("n_bad_kept"), desc("cutoff")]
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Mapping[tuple[str, str], float] = RULES,
    with_rows: bool = False,
) -> DataFrame:
    """Return each row's `doc_id`, `quality_metrics`, `base_failed`, `severity`, `cutoff`, `kept`.

    A document is kept if it passes the base rules and its severity is at most its stratum's cutoff.
    Null and empty texts fail the base rules. The false rejection guarantee applies only to
    documents that pass them.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad); other values are ignored. Documents
    and labels are deduplicated for calibration, and a document is good if any of its labels is 1.
    Null is a valid stratum. If a stratum has too few labels to certify a cutoff, `cutoff` is null
    and only the base rules apply. If `with_rows` is set, a `row` struct holds all columns of
    `docs`.
    """
    extra_cols = [struct("*").alias("row")] if with_rows else []
    metrics = hold(_with_quality_metrics(docs, stratum, rules, *extra_cols))
    quality = col("quality")
    is_good = F.max(quality == 1).alias("good")
    doc_labels = labels.where(quality.isin(0, 1)).groupBy("doc_id").agg(is_good)
    holdout = (
        metrics.where(~col("base_failed"))
        .join(doc_labels, "doc_id")
        .groupBy("doc_id", "stratum", "good")
        .agg(F.max("severity").alias("severity"))
    )
    cutoffs = hold(certified_cutoffs(holdout, max_false_rejection, confidence))
    exceeds_cutoff = coalesce(col("severity") > col("cutoff"), lit(False))
    return (
        metrics.join(
            broadcast_if_small(cutoffs.select("stratum", "cutoff")), "stratum", "left"
        )
        .withColumn("kept", ~col("base_failed") & ~exceeds_cutoff)
        .drop("stratum")
    )


def filter_quality(docs: DataFrame, labels: DataFrame, **kwargs) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality` with `kwargs`, keeping all columns."""
    return (
        evaluate_quality(docs, labels, with_rows=True, **kwargs)
        .where("kept")
        .select("row.*")
    )
