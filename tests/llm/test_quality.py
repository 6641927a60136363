import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cuvee.llm.quality import (
    binomial_log_cdf,
    certified_cutoffs,
    filter_quality,
    evaluate_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df, collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int"
HOLDOUT_SCHEMA = "stratum int, severity double, good boolean"
BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_metrics(text):
    words = split_words(text)
    nonblank_lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(nonblank_lines) - len(set(nonblank_lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b\n", "\n", "#|\t", "🙂\r\n", " \n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 120))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        generate_text(1, 60_000, 3) + "\n" + generate_text(1, 20_000, 3),
    ]
    docs_df = create_df(
        spark, DOCUMENTS_SCHEMA, [(n, text, None) for n, text in enumerate(texts)]
    )
    evaluated_df = evaluate_quality(docs_df, create_df(spark, LABELS_SCHEMA, []))
    assert collect_sorted_tuples(
        evaluated_df.select("doc_id", *BASE_METRIC_COLUMNS)
    ) == [(n, *compute_base_metrics(text)) for n, text in enumerate(texts)]
    assert evaluated_df.where("kept = base_failed OR cutoff IS NOT NULL").count() == 0


@pytest.mark.parametrize(
    ("k", "n", "p"), [(0, 59, "1/20"), (7, 300, "1/20"), (4400, 9000, "1/2")]
)
def test_binomial_log_cdf_matches_exact_value(spark, k, n, p):
    numerator, denominator = Fraction(p).as_integer_ratio()
    cdf_numerator = sum(
        math.comb(n, i) * numerator**i * (denominator - numerator) ** (n - i)
        for i in range(k + 1)
    )
    log_cdf = (
        spark.range(1)
        .select(binomial_log_cdf(lit(k), lit(n), numerator / denominator))
        .first()[0]
    )
    assert math.exp(log_cdf) == pytest.approx(cdf_numerator / denominator**n, rel=1e-8)


def test_false_rejection_rate_is_bounded_in_every_stratum(spark):
    # The classes overlap heavily, so optimizing accuracy alone would reject a third of the good documents.
    rng = np.random.default_rng(0)
    rows = [
        (stratum, severity, is_good)
        for stratum in range(60)
        for is_good, scale in ((True, 1), (False, 1.5))
        for severity in rng.exponential(scale, 400)
    ]
    cutoffs = certified_cutoffs(
        create_df(spark, HOLDOUT_SCHEMA, rows), 0.1, 0.95
    ).collect()
    false_rejection_rates = [math.exp(-row.cutoff) for row in cutoffs]
    assert len(false_rejection_rates) == 60
    assert 0.01 < min(false_rejection_rates) and max(false_rejection_rates) <= 0.1


def test_more_strata_require_larger_samples(spark):
    def get_certified_strata(*n_good):
        rows = [
            (stratum, 0.1, True) for stratum, n in enumerate(n_good) for _ in range(n)
        ]
        return collect_sorted_tuples(
            certified_cutoffs(
                create_df(spark, HOLDOUT_SCHEMA, rows), 0.05, 0.95
            ).select("stratum")
        )

    assert (get_certified_strata(58), get_certified_strata(59)) == ([], [(0,)])
    assert get_certified_strata(59, 71, 80) == [(2,)]


def test_drops_low_quality_documents_in_certified_strata_and_keeps_clean_ones(spark):
    # Synthesize low-quality text by inserting symbols, uppercasing, or repeating every word.
    corruptions = [
        lambda text: text.replace(" ", " | "),
        str.upper,
        lambda text: " ".join(word for word in text.split() for _ in range(4)),
    ]
    rows, labels = [], []
    for lang, n_docs in (("en", 300), (None, 300), ("rare", 20)):
        for n in range(len(rows), len(rows) + n_docs):
            rows.append(
                (
                    n,
                    (
                        generate_text(n, 40)
                        if n % 5
                        else corruptions[n % 3](generate_text(n, 40))
                    ),
                    lang,
                )
            )
            labels += [(n, int(n % 5 > 0))] * 9 * (n % 2)
    labels += [(None, 1), (2, None), (4, 7), (9999, 0)]
    rows += [rows[1], (None, generate_text(0, 40), "en"), (700, None, "en")]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows),
        "kept",
        "n_words",
        "stratum",
        "row",
        "quality",
    )

    filtered_df = filter_quality(docs_df, create_df(spark, LABELS_SCHEMA, labels))
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        [1, None, *(n for n in range(620) if n % 5 or n >= 600)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(
            create_df(spark, DOCUMENTS_SCHEMA, []),
            create_df(spark, LABELS_SCHEMA, [(1, 1)]),
        ).count()
        == 0
    )
