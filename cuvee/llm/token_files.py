"""Store a corpus as one array of token ids, sharded into files with Elias-Fano document boundaries.

File layout (all values little-endian):

1. the token ids of its documents, 2 bytes each if the vocabulary allows it and 4 otherwise;
2. the start offset of each document and the end offset of the last, Elias-Fano encoded;
3. the ascending `doc_id`s, also Elias-Fano encoded;
4. a trailer with the byte lengths of these three sections, the token id width and a magic number.

Concatenating the files' token ids in file name order gives the full array. The `_manifest` Parquet
table in the same folder lists each file with its document and token counts, and is committed last.
"""

import itertools
import math
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from cuvee.llm.elias_fano import EliasFano
from cuvee.llm.storage import open_file, whole_file
from cuvee.llm.tokenizing import Encoder, SharedEncoder
from cuvee.operators.ordered import running_sum, with_running
from cuvee.sources.folders import Folder

MANIFEST = "_manifest"

_MANIFEST_COLUMNS = "file string, n_docs bigint, n_tokens bigint"
_MAGIC = b"TOKENEF1"
_TRAILER = "<QIIB8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER)
_DOCS_PER_BATCH = 4096
_IDS_PER_BATCH = 2**20
_IDS_PER_TASK = 2**26

# A batch of documents: (doc ids, lengths, concatenated token ids).
TokenBatch = tuple[pa.Array, np.ndarray, np.ndarray]


class TokenFile:
    """Random access to the documents of an open token file, for readers and training loops."""

    def __init__(self, file: pa.NativeFile):
        trailer = file.read_at(_TRAILER_BYTES, max(file.size() - _TRAILER_BYTES, 0))
        if not trailer.endswith(_MAGIC):
            raise ValueError("This is not a complete token file")
        token_bytes, boundary_bytes, doc_id_bytes, self._width, _ = struct.unpack(
            _TRAILER, trailer
        )
        index = file.read_at(boundary_bytes + doc_id_bytes, token_bytes)
        self._file = file
        self._names = EliasFano.from_bytes(index[boundary_bytes:])
        self.boundaries = EliasFano.from_bytes(index[:boundary_bytes])

    def __len__(self) -> int:
        return self.boundaries.size - 1

    def __getitem__(self, place: int) -> np.ndarray:
        """Return the token ids of the document at the zero-based index `place`."""
        return self.ids(*self.boundaries.select([place, place + 1]))

    def ids(self, start: int, end: int) -> np.ndarray:
        data = self._file.read_at((end - start) * self._width, start * self._width)
        return np.frombuffer(data, f"<u{self._width}")

    def doc_ids(self, indices: np.ndarray) -> pa.Array:
        """Return the `doc_id`s at ascending `indices`. Null ids are stored last in a file."""
        ids = self._names.select(indices[indices < self._names.size])
        return pa.concat_arrays(
            [pa.array(ids), pa.nulls(len(indices) - len(ids), pa.int64())]
        )


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: str | None = None,
    end_id: int = 0,
    ids_per_file: int = 2**28,
) -> None:
    """Tokenize each text, append `end_id` and write the ids to a new folder, sorted by `doc_id`.

    A null or empty text is stored as just `end_id`. Texts are never truncated or split across
    files. Rows with duplicate `doc_id`s are all kept, ordered by text; null ids sort last.
    Other columns are ignored. An empty input produces an empty manifest.
    """
    folder = Folder(docs.sparkSession, path)
    folder.create()
    uri = folder.uri
    shared_encoder = SharedEncoder(docs.sparkSession, tokenizer)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder.get()
        width = 2 if max(encoder.largest_id, end_id) < 2**16 else 4
        encoded = _encode_batches(batches, encoder, end_id)
        for file_idx, first in enumerate(encoded):
            name = f"part-{TaskContext.get().partitionId():08d}-{file_idx:06d}.tokens"
            with whole_file(f"{uri}/{name}") as stream:
                counts = _write_token_file(
                    stream, itertools.chain([first], encoded), width, ids_per_file
                )
            yield pa.RecordBatch.from_pylist([{"file": name, **counts}])

    sort_key = asc_nulls_last("doc_id")
    sorted_df = (
        docs.select(col("doc_id").cast("long"), "text")
        .repartitionByRange(sort_key)
        .sortWithinPartitions(sort_key, "text")
    )
    sorted_df.mapInArrow(write_partition, _MANIFEST_COLUMNS).write.parquet(
        (folder / MANIFEST).path
    )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[TokenBatch]:
    for batch in batches:
        offset = 0
        for ids in encoder.encode(batch["text"]):
            ends = ids.value_lengths().to_numpy().cumsum()
            terminated = np.insert(ids.flatten().to_numpy(), ends, end_id)
            yield batch["doc_id"].slice(offset, len(ids)), np.diff(
                ends, prepend=0
            ) + 1, terminated
            offset += len(ids)


def _write_token_file(
    stream: pa.NativeFile, batches: Iterator[TokenBatch], width: int, ids_per_file: int
) -> dict[str, int]:
    """Write batches until the file reaches `ids_per_file`, then append the index and trailer."""
    doc_ids, lengths, n_tokens = [], [], 0
    for batch_doc_ids, batch_lengths, token_ids in batches:
        stream.write(token_ids.astype(f"<u{width}").tobytes())
        doc_ids.append(np.array(batch_doc_ids.drop_null()))
        lengths.append(batch_lengths)
        n_tokens += len(token_ids)
        if n_tokens >= ids_per_file:
            break
    offsets = np.concatenate([[0], *lengths]).cumsum()
    boundaries = EliasFano.of(offsets).to_bytes()
    id_index = EliasFano.of(np.concatenate(doc_ids)).to_bytes()
    trailer = struct.pack(
        _TRAILER, n_tokens * width, len(boundaries), len(id_index), width, _MAGIC
    )
    stream.write(boundaries + id_index + trailer)
    return {"n_docs": len(offsets) - 1, "n_tokens": n_tokens}


def read_tokens(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read the stored documents as `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is an array of integers or, if `packed`, a binary value of little-endian 32-bit integers.
    """
    folder = Folder(spark, path)
    uri = folder.uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                with open_file(f"{uri}/{entry['file']}") as file:
                    yield from _read_documents(
                        TokenFile(file), entry["end"] - entry["n_tokens"], packed
                    )

    manifest = spark.read.schema(_MANIFEST_COLUMNS).parquet((folder / MANIFEST).path)
    files = with_running(manifest, [], ["file"], end=running_sum(col("n_tokens")))
    n_tasks = math.ceil(
        (manifest.agg(F.sum("n_tokens")).first()[0] or 0) / _IDS_PER_TASK
    )
    ids_type = "binary" if packed else "array<int>"
    return files.repartition(
        max(n_tasks, 2 * spark.sparkContext.defaultParallelism)
    ).mapInArrow(
        read_partition, f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    )


def _read_documents(
    file: TokenFile, file_start: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    start = 0
    while start < len(file):
        bounds = file.boundaries.select(
            np.arange(start, min(start + _DOCS_PER_BATCH, len(file)) + 1)
        )
        bounds = bounds[: bounds.searchsorted(bounds[0] + _IDS_PER_BATCH) + 1]
        n_docs = len(bounds) - 1
        offsets = (bounds - bounds[0]).astype(np.int32)
        values = file.ids(bounds[0], bounds[-1]).astype("<i4")
        if packed:
            buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(values)]
            ids = pa.Array.from_buffers(pa.binary(), n_docs, buffers)
        else:
            ids = pa.ListArray.from_arrays(offsets, values)
        yield pa.record_batch(
            {
                "doc_id": file.doc_ids(np.arange(start, start + n_docs)),
                "start": file_start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": ids,
            }
        )
        start += n_docs
