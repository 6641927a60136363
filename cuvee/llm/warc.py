"""Read and write web pages as WARC archives (ISO 28500), plain or with one gzip member per record.

An archive has no index, and its magic bytes can also occur inside a payload, so a task that starts
mid-file cannot tell where a record begins. The reader therefore verifies record boundaries:

1. Scan each byte range of a file for the magic bytes. Each match that parses as a record is a
   candidate and points to the offset of its successor. Pointers are path-compressed locally until
   they point past the end of the range.
2. Use pointer jumping to find the candidates reachable from offset 0, which lie on the file's real
   record chain. The number of rounds is logarithmic in the number of ranges. No record on that
   chain points into a payload.
3. Read each range from its first reachable offset.
"""

import gzip
import itertools
import math
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cuvee.llm.storage import prepare_for_skew_join, hold, open_file, whole_file
from cuvee.session import broadcast_if_small, checkpoint
from cuvee.sources.folders import Folder

RECORD_COLUMNS = (
    "file string, offset bigint, record_type string, record_id string, page_id bigint, url string, "
    "refers_to bigint, stated_digest string, stated_bytes bigint, payload binary"
)

# The standard WARC profile for a revisit record whose payload is already archived.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_UNSAFE = re.compile(r"[\0- \x7f]")
_READ_BYTES = 2**14
_BYTES_PER_TASK = 128 * 2**20
_BYTES_PER_BATCH = 8 * 2**20


def write_warc(
    pages: DataFrame,
    path: str,
    compress: bool = True,
    min_revisit_bytes: int = 100,
    file_bytes: int = 10**9,
) -> None:
    """Write `pages` (`page_id`, `url`, `html`) to WARC files in a new folder, one record per row.

    Payloads of at least `min_revisit_bytes` are deduplicated: the smallest `page_id` gets a
    response record and the others get revisit records. Duplicate rows produce duplicate records.
    A null `html` becomes an empty payload and a null `url` becomes about:blank; spaces and control
    characters in a URL are percent-encoded. A page with a null id can be a revisit, but never the
    target of one. Other columns are ignored. The `_manifest` Parquet table lists the files and is
    committed last.
    """
    folder = Folder(pages.sparkSession, path)
    folder.create()
    uri = folder.uri
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_record(page, date)
            for batch in batches
            for page in batch.to_pylist()
        )
        if compress:
            records = (gzip.compress(record, 4, mtime=0) for record in records)
        for file_idx, first in enumerate(records):
            name = f"part-{TaskContext.get().partitionId():08d}-{file_idx:06d}.warc"
            name += ".gz" if compress else ""
            with whole_file(f"{uri}/{name}") as stream:
                for n_records, record in enumerate(
                    itertools.chain([first], records), 1
                ):
                    stream.write(record)
                    if stream.tell() >= file_bytes:
                        break
            yield pa.RecordBatch.from_pylist([{"file": name, "n_records": n_records}])

    # Sort deterministically so that a retried task writes the same files.
    sorted_df = _with_refers_to(pages, min_revisit_bytes).sortWithinPartitions(
        "page_id", "digest"
    )
    manifest = sorted_df.mapInArrow(write_partition, "file string, n_records bigint")
    manifest.write.parquet((folder / "_manifest").path)


def _with_refers_to(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `refers_to`. Only digests are grouped, so duplicate payloads cannot skew a task."""
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    ).withColumn("page", struct("page_id", "digest"))
    digests = hold(
        pages.where(F.length("payload") >= min_revisit_bytes).select(
            "page_id", "digest"
        )
    )
    originals = (
        digests.groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), count("*").alias("n_copies"))
        .where(col("n_copies") > 1)
    )
    revisits = hold(
        digests.join(prepare_for_skew_join(originals), "digest")
        .where(~col("page_id").eqNullSafe(col("refers_to")))
        .select(struct("page_id", "digest").alias("page"), "refers_to")
        .distinct()
    )
    return pages.join(broadcast_if_small(revisits), "page", "left").drop("page")


def _format_record(page: dict, date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date} {page_id} {digest}').urn}>"

    digest = page["digest"]
    payload = page["payload"]
    original_id = page["refers_to"]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    block = (
        block % len(payload) + _BLANK_LINE + (payload if original_id is None else b"")
    )
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE.sub(
            lambda match: quote(match[0]), page["url"] or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
    }
    if original_id is not None:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_record_id(original_id)
        fields["Refers-To-Page-ID"] = original_id
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = len(block)
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1", header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = 2 * 2**20, strict: bool = True
) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files under `path` into the `RECORD_COLUMNS` schema.

    `payload` is the record's content without HTTP headers, or null for a revisit. `stated_digest`
    and `stated_bytes` describe the full payload as declared in the headers. A record may span any
    number of ranges. A corrupt or truncated record fails the read; if not `strict`, that file's
    records up to that point are returned instead. Empty files and folders produce no rows.
    """
    listing = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True)
        .load(path)
        .select(col("_metadata.file_path").alias("file"), "length")
    )
    files = hold(listing.where(col("length") > 0))
    n_bytes, max_length = (
        n or 0 for n in files.agg(F.sum("length"), F.max("length")).first()
    )
    n_tasks = max(
        math.ceil(n_bytes / _BYTES_PER_TASK), 2 * spark.sparkContext.defaultParallelism
    )

    def map_ranges(
        starts: DataFrame, func: Callable[[_FileRange], Iterator], ddl: str
    ) -> DataFrame:
        schema = to_arrow_schema(StructType.fromDDL(ddl))

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for start in (start for batch in batches for start in batch.to_pylist()):
                with open_file(start["file"]) as file:
                    rows = func(
                        _FileRange(start["file"], file, start["offset"], range_bytes)
                    )
                    yield from _to_record_batches(rows, schema)

        return starts.repartition(n_tasks).mapInArrow(process_partition, ddl)

    offsets = sequence(lit(0), col("length") - 1, lit(range_bytes))
    ranges = files.select("file", explode(offsets).alias("offset"))
    pointers = hold(
        map_ranges(
            ranges, _FileRange.pointers, "file string, offset bigint, target bigint"
        )
    )
    first_records = files.select("file", lit(0).cast("long").alias("offset"))
    read_offsets = find_reachable_offsets(
        first_records, pointers, math.ceil(max_length / range_bytes) - 1
    )
    return map_ranges(
        read_offsets, lambda file_range: file_range.records(strict), RECORD_COLUMNS
    )


def find_reachable_offsets(
    starts: DataFrame, pointers: DataFrame, max_steps: int
) -> DataFrame:
    """Return each (`file`, `offset`) reachable from `starts` via `pointers` within `max_steps`.

    After round r, the first 2**r offsets of each chain are known and each pointer spans 2**r steps.
    """
    join_keys = ["file", "offset"]
    target = ["file", col("target").alias("offset")]
    # Prune candidates with no incoming pointer, as they are unreachable; about one per range remains.
    pointers = pointers.join(
        pointers.select(*target).union(starts).distinct(), join_keys, "left_semi"
    )
    reached = starts
    for _ in range(max(max_steps, 0).bit_length()):
        pointers = checkpoint(pointers)
        reached = checkpoint(
            reached.union(reached.join(pointers, join_keys).select(*target))
        )
        first_hop = pointers.select(*target, col("offset").alias("origin"))
        pointers = first_hop.join(pointers, join_keys).select(
            "file", col("origin").alias("offset"), "target"
        )
    return reached


class _Record(NamedTuple):
    """A record's header, its content block's offset and length, and the function that reads it."""

    header: bytes
    block_start: int
    block_bytes: int
    read: Callable[[int, int], bytes]

    @property
    def end(self) -> int:
        return self.block_start + self.block_bytes + len(_BLANK_LINE)

    @classmethod
    def parse(cls, read: Callable[[int, int], bytes], offset: int) -> "_Record | None":
        """Parse the record at `offset`, or return None if no well-formed record starts there."""
        n_bytes = 1024
        while (
            _BLANK_LINE not in (head := read(offset, n_bytes)) and len(head) == n_bytes
        ):
            n_bytes *= 4
        header, sep, _ = head.partition(_BLANK_LINE)
        length = re.search(
            rb"(?i)\r\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*(?:\r\n|$)", header
        )
        if not (header.startswith(_PLAIN_MAGIC) and sep and length):
            return None
        record = cls(header, offset + len(header) + len(sep), int(length[1]), read)
        return record if read(record.end - len(sep), len(sep)) == _BLANK_LINE else None

    def columns(self) -> dict:
        fields = _parse_header_fields(self.header)
        payload = self.read(self.block_start, self.block_bytes)
        content_length = fields["content-length"]
        if fields.get("content-type", "").startswith("application/http"):
            http_header, _, payload = payload.partition(_BLANK_LINE)
            content_length = _parse_header_fields(http_header).get("content-length")
        return {
            "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id"),
            "page_id": _parse_int(fields.get("page-id")),
            "url": fields.get("warc-target-uri"),
            "refers_to": _parse_int(fields.get("refers-to-page-id")),
            "stated_digest": fields.get("warc-payload-digest"),
            "stated_bytes": _parse_int(content_length),
            "payload": None if fields.get("warc-type") == "revisit" else payload,
        }


def _parse_header_fields(header: bytes) -> dict[str, str]:
    pairs = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _parse_int(text: str | None) -> int | None:
    valid = (
        text and re.fullmatch("-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    )
    return int(text) if valid else None


class _FileRange:
    """A byte range from `start` to the next multiple of `range_bytes`. Records may end past it."""

    def __init__(self, uri: str, file: pa.NativeFile, start: int, range_bytes: int):
        self._uri = uri
        self._file = file
        self._size = file.size()
        self._start = start
        self._end = min((start // range_bytes + 1) * range_bytes, self._size)
        self._data = file.read_at(self._end - start + _READ_BYTES, start)
        self._magic = _GZIP_MAGIC if uri.endswith(".gz") else _PLAIN_MAGIC

    def pointers(self) -> Iterator[dict]:
        """Yield a pointer from each candidate to its chain's first offset in a later range, if any."""
        targets = {}
        for offset in reversed(self._hits()):
            if offset < self._end and (parsed := self._unit_at(offset)):
                successor = parsed[1]
                target = successor if successor >= self._end else targets.get(successor)
                if target is not None and target < self._size:
                    targets[offset] = target
                    yield {"file": self._uri, "offset": offset, "target": target}

    def records(self, strict: bool) -> Iterator[dict]:
        """Yield the records that begin in this range, which must start at a record boundary."""
        offset = self._start
        while offset < self._end and (parsed := self._unit_at(offset)):
            for record in parsed[0]:
                yield {"file": self._uri, "offset": offset, **record.columns()}
            offset = parsed[1]
        if strict and offset < self._end:
            raise ValueError(f"The records of {self._uri} break off at offset {offset}")

    def _hits(self) -> list[int]:
        """Return the offsets where the magic bytes could mark the start of a record.

        A plain record follows the blank line that ends the previous record. A header is read up to
        the next blank line, so even a payload full of magic bytes is read only once.
        """
        offsets = (
            match.start() for match in re.finditer(re.escape(self._magic), self._data)
        )
        sep = _BLANK_LINE if self._magic == _PLAIN_MAGIC else b""
        candidates = (
            pos for pos in offsets if pos < len(sep) or self._data.endswith(sep, 0, pos)
        )
        return [self._start + pos for pos in candidates]

    def _read(self, offset: int, n_bytes: int) -> bytes:
        pos = offset - self._start
        if pos + n_bytes <= len(self._data):
            return self._data[pos : pos + n_bytes]
        n_bytes = min(n_bytes, self._size - offset)
        return self._file.read_at(n_bytes, offset) if n_bytes > 0 else b""

    def _unit_at(self, offset: int) -> tuple[list[_Record], int] | None:
        """Parse the plain record or gzip member at `offset`; return (records, end offset) or None."""
        if self._magic == _PLAIN_MAGIC:
            record = _Record.parse(self._read, offset)
            return record and ([record], record.end)
        decompressor = zlib.decompressobj(wbits=31)
        parts = []
        try:
            while not decompressor.eof and (chunk := self._read(offset, _READ_BYTES)):
                parts.append(decompressor.decompress(chunk))
                offset += len(chunk)
        except zlib.error:
            return None
        content = b"".join(parts)
        records = []
        consumed = 0
        while consumed < len(content):
            record = _Record.parse(
                lambda pos, n_bytes: content[pos : pos + n_bytes], consumed
            )
            if not record:
                return None
            records.append(record)
            consumed = record.end
        return (
            (records, offset - len(decompressor.unused_data))
            if decompressor.eof
            else None
        )


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, n_bytes = [], 0
    for row in rows:
        batch.append(row)
        n_bytes += len(row.get("payload") or b"")
        if n_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, n_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)
