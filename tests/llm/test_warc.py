import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from cuvee.llm.warc import find_reachable_offsets, read_warc, write_warc
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import create_df, collect_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(content: bytes, page_id: int = 666) -> bytes:
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nPage-ID: %d\r\nContent-Length: %d\r\n\r\n"
    )
    return header % (page_id, len(content)) + content + b"\r\n\r\n"


@pytest.mark.parametrize("compress", [False, True])
def test_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path, compress):
    # Synthetic pages: one mimics complete WARC records, the other a header with a huge Content-Length.
    warc_like_texts = [
        record(b"inner").decode() * 40,
        "WARC/1.1\r\nContent-Length: 99999999\r\n\r\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *warc_like_texts,
        generate_text(0, 5000),
        *["é" * 50, "e" * 99, generate_text(1, 30)] * 3,
    ]
    rows = [(50 - i, f"http://example.org/{i}", text) for i, text in enumerate(texts)]
    rows += [rows[-1], rows[-4], (None, "http://example.org/", generate_text(1, 30))]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, rows).coalesce(2),
        "payload",
        "digest",
        "refers_to",
    )
    write_warc(pages_df, str(tmp_path / "a b"), compress, file_bytes=20_000)

    def build_expected_row(page_id, url, html):
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, text in rows
            if text == html and other_id is not None
        )
        is_revisit = len(payload) >= 100 and canonical_id != page_id
        payload_metadata = f"sha256:{hashlib.sha256(payload).hexdigest()}", len(payload)
        record_fields = (
            ("revisit", canonical_id, None)
            if is_revisit
            else ("response", None, payload)
        )
        return page_id, url, *payload_metadata, *record_fields

    records_df = read_warc(spark, str(tmp_path / "a b"), range_bytes=700).select(
        "page_id",
        "url",
        "stated_digest",
        "stated_bytes",
        "record_type",
        "refers_to",
        "payload",
    )
    assert sorted(collect_sorted_tuples(records_df), key=repr) == sorted(
        (build_expected_row(*row) for row in rows), key=repr
    )


def test_urls_are_escaped_to_prevent_header_injection(spark, tmp_path):
    # Synthetic URL that attempts to inject a header field.
    rows = [(1, "http://example.org/a b\r\nPage-ID: 9", "x"), (2, None, "y")]
    write_warc(create_df(spark, PAGES_SCHEMA, rows), str(tmp_path))
    assert collect_sorted_tuples(
        read_warc(spark, str(tmp_path)).select("page_id", "url")
    ) == [
        (1, "http://example.org/a%20b%0D%0APage-ID:%209"),
        (2, "about:blank"),
    ]


@pytest.mark.parametrize("range_bytes", [37, 400])
def test_archives_nested_in_payloads_are_not_parsed_as_records(
    spark, tmp_path, range_bytes
):
    # Synthetic archives. One nested record shares the outer record's terminator, so it points to a real record.
    payloads = [
        record(b"a") * 20,
        record(b"b")[:-4],
        gzip.compress(record(b"c")) * 20,
        b"",
    ]
    records = [record(content, page_id) for page_id, content in enumerate(payloads)]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "stored.warc.gz").write_bytes(
        b"".join(gzip.compress(r, 0) for r in records)
    )
    (tmp_path / "one-member.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "empty.warc").touch()
    records_df = read_warc(spark, str(tmp_path), range_bytes).select(
        "page_id", "payload"
    )
    assert collect_sorted_tuples(records_df) == sorted(3 * list(enumerate(payloads)))


def test_long_payload_is_not_rescanned_for_each_magic_bytes_match(spark, tmp_path):
    # Synthetic payload. Scanning forward from every match of the WARC magic bytes would read a terabyte.
    payloads = [b"first", b"Field: WARC/1.1\r\n" * 400_000, b"last"]
    (tmp_path / "magic.warc").write_bytes(b"".join(map(record, payloads, range(3))))
    lengths_df = read_warc(spark, str(tmp_path)).selectExpr(
        "page_id", "length(payload)"
    )
    assert collect_sorted_tuples(lengths_df) == list(enumerate(map(len, payloads)))


def test_truncated_archive_raises_only_in_strict_mode(spark, tmp_path):
    # Synthetic archive whose second record is truncated.
    (tmp_path / "cut.warc").write_bytes(
        record(b"whole", 1) + record(record(b"x") * 9, 2)[:-30]
    )
    with pytest.raises(PythonException, match="break off"):
        read_warc(spark, str(tmp_path), 64).collect()
    assert collect_sorted_tuples(
        read_warc(spark, str(tmp_path), 64, strict=False).select("page_id")
    ) == [(1,)]


def test_pointer_jumping_returns_only_offsets_reachable_from_start(spark):
    reachable_pointers = [("f", offset, offset + 10) for offset in range(0, 80, 10)]
    unreachable_pointers = [("f", 5, 15), ("f", 15, 30), ("g", 10, 20)]
    pointers_df = create_df(
        spark,
        "file string, offset bigint, target bigint",
        reachable_pointers + unreachable_pointers,
    )
    starts_df = create_df(spark, "file string, offset bigint", [("f", 0), ("g", 0)])
    expected = [("f", offset) for offset in range(0, 90, 10)] + [("g", 0)]
    assert (
        collect_sorted_tuples(
            find_reachable_offsets(starts_df, pointers_df, len(reachable_pointers))
        )
        == expected
    )


def test_empty_input_round_trips(spark, tmp_path):
    write_warc(create_df(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).count() == 0
