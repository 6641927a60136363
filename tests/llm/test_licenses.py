import pytest

from cuvee.llm.license_texts import NOTICES, standard_templates
from cuvee.llm.licenses import bands_needed, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def test_each_template_matches_only_its_own_license(spark):
    templates = standard_templates()
    notices = enumerate(text.upper() for _, text in templates)
    texts = [
        f"{generate_text(n, n)}\n{notice} {generate_text(n, n % 3)}"
        for n, notice in notices
    ]
    matches_df = scan_licenses(create_documents_df(spark, enumerate(texts)))
    assert collect_sorted_tuples(
        matches_df.select("doc_id", "license", "containment", "first_word")
    ) == [(n, name, 1.0, n) for n, (name, _) in enumerate(templates)]


def test_modified_notices_match_down_to_containment_threshold_at_any_offset(spark):
    # Synthetic notice with 32 words, which yields 30 shingles.
    notice_words = generate_text(1000, 32).split()
    rows, expected = [], []
    for offset in range(140):
        n_changed = offset % 4
        modified_words = [
            "other" if i in (5, 12, 20)[:n_changed] else word
            for i, word in enumerate(notice_words)
        ]
        rows.append(
            (
                offset,
                " ".join(
                    [
                        generate_text(offset, offset),
                        *modified_words,
                        generate_text(500, 150),
                    ]
                ),
            )
        )
        if n_changed < 3:
            expected.append(
                (offset, "Own", (30 - 3 * n_changed) / 30, offset, offset + 31)
            )
    assert (
        collect_sorted_tuples(
            scan_licenses(
                create_documents_df(spark, rows), [("Own", " ".join(notice_words))]
            )
        )
        == expected
    )


def test_handles_edge_case_rows_and_multiple_licenses_in_long_text(spark):
    long_text = f"All rights reserved.\n{generate_text(0, 150_000, 10)}\n{NOTICES['GPL-3.0'][1]} CC BY-NC 4.0"
    mit_notice = "Released under the MIT License."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, long_text),
        (11, mit_notice),
        (11, mit_notice),
        (None, mit_notice),
        (12, mit_notice * 500),
    ]
    rows.append((13, "All rights are not reserved under the license of MIT."))
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows),
        "license",
        "window",
        "start",
        "band",
        "shingles",
    )
    assert collect_sorted_tuples(
        scan_licenses(docs_df).select("doc_id", "license")
    ) == [
        (None, "MIT"),
        (10, "CC-BY-NC-4.0"),
        (10, "GPL-3.0"),
        (10, "LicenseRef-All-Rights-Reserved"),
        (11, "MIT"),
        (12, "MIT"),
    ]


@pytest.mark.parametrize("similarity", [0.15, 0.25, 0.5])
def test_band_count_is_minimal_for_target_miss_probability(similarity):
    n_bands = bands_needed(similarity, 1e-5)
    band_miss_prob = 1 - similarity**2
    assert band_miss_prob**n_bands <= 1e-5 < band_miss_prob ** (n_bands - 1)


def test_empty_input_returns_no_notices_and_invalid_templates_raise(spark):
    assert scan_licenses(create_documents_df(spark, [])).count() == 0
    for templates in ([], [("Short", "two words")]):
        with pytest.raises(ValueError):
            scan_licenses(create_documents_df(spark, []), templates)
