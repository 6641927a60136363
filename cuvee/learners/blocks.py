"""Pack training rows into binary blocks, stored as one block per DataFrame row."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cuvee.learners.bins import to_bins
from cuvee.models.trees import feature_matrix
from cuvee.session import cached

ROWS_PER_PARTITION = 1_000_000

_PIECE_ROWS = 2500


def packed_row_dtype(n_features: int, **extra_fields: str) -> np.dtype:
    """Return the dtype of a packed row: `bins`, `label` and any learner-specific fields."""
    return np.dtype(
        [("bins", "u1", (n_features,)), ("label", "i1"), *extra_fields.items()]
    )


def pack(
    rows: pa.RecordBatch | pa.Table, edges: np.ndarray, dtype: np.dtype
) -> np.ndarray:
    """Bin the packed `features` and copy the columns whose names match a field of `dtype`."""
    packed = np.zeros(len(rows), dtype)
    packed["bins"] = to_bins(feature_matrix(rows["features"], len(edges)), edges)
    for name in set(dtype.names) & set(rows.column_names):
        packed[name] = rows[name].to_numpy()
    return packed


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


@contextmanager
def packed_blocks(
    rows: DataFrame, n_rows: int, edges: np.ndarray, dtype: np.dtype
) -> Iterator[DataFrame]:
    """Pack rows into evenly sized blocks, one per partition, cached until the context exits."""

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            chunks = np.array_split(
                pack(batch, edges, dtype), math.ceil(len(batch) / _PIECE_ROWS)
            )
            yield pa.record_batch({"block": [chunk.tobytes() for chunk in chunks]})

    def concat_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if block := b"".join(chunk["block"] for chunk in iter_records(batches)):
            yield pa.record_batch({"block": [block]})

    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    min_partitions = min(math.ceil(n_rows / _PIECE_ROWS), parallelism)
    n_partitions = max(math.ceil(n_rows / ROWS_PER_PARTITION), min_partitions)
    chunks_df = rows.mapInArrow(pack_chunks, "block binary").repartition(n_partitions)
    with cached(chunks_df.mapInArrow(concat_chunks, "block binary")) as blocks_df:
        yield blocks_df
