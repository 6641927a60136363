"""Out-of-core tree ensembles, which grow with the training data and may not fit in one process.

A model is stored as a table of subtrees. A subtree is a regular tree that holds the leaves of one
part of a large tree and predicts 0 elsewhere, so the subtrees sharing a `tree_no` sum to that tree.
Spark moves them between tables, and scoring tasks read them in small batches from shared storage.
There they are packed into flat arrays so that each task does not have to decode every node.
"""

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, length, size

from cuvee.llm.storage import open_file
from cuvee.models.signature import Signature
from cuvee.models.trees import (
    FOREST,
    Tree,
    TreeEnsemble,
    check_size,
    feature_matrix,
    predict_leaf_values,
    nodes_column,
    pick,
    read_trees,
    sigmoid,
)
from cuvee.session import Scratch
from cuvee.sources.tables import NODES_TYPE

SUBTREE_SCHEMA = f"tree_no int, nodes {NODES_TYPE}"
PACKED_SUBTREE_SCHEMA = "tree_no int, arrays binary"

# Target file size in nodes, because Spark decodes all of a file's subtrees at once.
NODES_PER_FILE = 250_000

# Number of rows a task buffers before each scan of the model files.
ROWS_PER_MODEL_SCAN = 500_000

_RECORDS_PER_BATCH = 8

_NODE_ARRAY_DTYPES = {
    "threshold": np.dtype("<f8"),
    "value": np.dtype("<f8"),
    "feature": np.dtype("<i4"),
    "left": np.dtype("<i4"),
    "right": np.dtype("<i4"),
    "missing_left": np.dtype(bool),
}
_NODE_BYTES = sum(dtype.itemsize for dtype in _NODE_ARRAY_DTYPES.values())


@dataclass(frozen=True)
class StoredEnsemble:
    """A tree ensemble whose subtrees are stored in Parquet `files`, ordered by `tree_no`."""

    learner: str
    signature: Signature
    n_trees: int
    files: tuple[str, ...]

    @classmethod
    def write(
        cls, learner: str, signature: Signature, n_trees: int, subtrees: DataFrame
    ) -> "StoredEnsemble":
        """Pack and write subtrees to shared storage. Expects `partition_by_tree` order."""
        return cls.write_packed(
            learner, signature, n_trees, _pack_subtrees(subtrees, signature)
        )

    @classmethod
    def write_packed(
        cls, learner: str, signature: Signature, n_trees: int, packed: DataFrame
    ) -> "StoredEnsemble":
        """Write packed subtrees to shared storage. Expects `partition_by_tree` order."""
        files = Scratch(packed.sparkSession).hold(packed).inputFiles()
        return cls(
            learner, signature, n_trees, tuple(sorted(files, key=lambda f: (len(f), f)))
        )

    def pieces(self, spark: SparkSession) -> DataFrame:
        """Read the subtrees as a `SUBTREE_SCHEMA` DataFrame in `partition_by_tree` order."""

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tree_no, subtree in _unpack_subtrees(batches):
                nodes = nodes_column([subtree], self.signature.names)
                yield pa.record_batch(
                    {"tree_no": pa.array([tree_no], pa.int32()), "nodes": nodes}
                )

        packed = spark.read.schema(PACKED_SUBTREE_SCHEMA).parquet(
            *map(unquote, self.files)
        )
        return partition_by_tree(packed, length("arrays") / _NODE_BYTES).mapInArrow(
            unpack, SUBTREE_SCHEMA
        )

    @property
    def trees(self) -> tuple[Tree, ...]:
        """Load all subtrees into memory, raising if they exceed the model size limit."""
        subtrees, n_nodes = [], 0
        for _, subtree in self._each_piece():
            check_size(n_nodes := n_nodes + len(subtree.value))
            subtrees.append(subtree)
        return tuple(subtrees)

    def probabilities(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's probability of label 1. Columns must be in signature order."""
        sums = np.zeros(len(matrix))
        columns = np.ascontiguousarray(matrix.T)
        for _, subtrees in itertools.groupby(self._each_piece(), itemgetter(0)):
            rows_by_path = {(): np.arange(len(matrix))}
            for _, subtree in subtrees:
                if subtree.value.any():
                    node, rows = _find_entry_node(subtree, columns, rows_by_path)
                    sums[rows] += predict_leaf_values(subtree, node, pick(matrix, rows))
        return sums / self.n_trees if self.learner == FOREST else sigmoid(sums)

    def prediction(self) -> Column:
        """Return a column expression for the probability of label 1."""

        @arrow_udf("double")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matrices = (
                feature_matrix(batch, len(self.signature.names)) for batch in batches
            )
            for matrix in _coalesce_matrices(matrices):
                yield pa.array(self.probabilities(matrix))

        return predict(self.signature.pack())

    def _each_piece(self) -> Iterator[tuple[int, Tree]]:
        return _unpack_subtrees(read_batches(self.files, ["tree_no", "arrays"]))


Ensemble = TreeEnsemble | StoredEnsemble


def pack_subtree(tree_no: int, subtree: Tree) -> pa.RecordBatch:
    """Serialize a subtree to one row of `PACKED_SUBTREE_SCHEMA`."""
    arrays = b"".join(
        getattr(subtree, name).astype(dtype).tobytes()
        for name, dtype in _NODE_ARRAY_DTYPES.items()
    )
    return pa.record_batch(
        {"tree_no": pa.array([tree_no], pa.int32()), "arrays": [arrays]}
    )


def _pack_subtrees(subtrees: DataFrame, signature: Signature) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, tree_no in enumerate(batch["tree_no"].to_pylist()):
                (subtree,) = read_trees(batch["nodes"][i : i + 1], signature.names)
                yield pack_subtree(tree_no, subtree)

    return subtrees.select("tree_no", "nodes").mapInArrow(pack, PACKED_SUBTREE_SCHEMA)


def _unpack_subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Tree]]:
    for batch in batches:
        for tree_no, arrays in zip(
            batch["tree_no"].to_pylist(), batch["arrays"].to_pylist()
        ):
            fields, offset = {}, 0
            for name, dtype in _NODE_ARRAY_DTYPES.items():
                values = np.frombuffer(
                    arrays, dtype, len(arrays) // _NODE_BYTES, offset
                )
                fields[name] = values.astype(np.intp) if dtype.kind == "i" else values
                offset += values.nbytes
            yield tree_no, Tree(**fields)


def partition_by_tree(
    df: DataFrame, n_nodes: Column | None = None, total_nodes: int | None = None
) -> DataFrame:
    """Range-partition and sort tree fragments of `n_nodes` each into file-sized partitions.

    Sorting by tree fixes the summation order of leaf values, so predictions are bitwise
    reproducible. Passing `total_nodes` avoids an extra scan of `df`.
    """
    n_nodes = size("nodes") if n_nodes is None else n_nodes
    n_files = math.ceil(
        (total_nodes or df.agg(F.sum(n_nodes)).first()[0] or 1) / NODES_PER_FILE
    )
    return df.repartitionByRange(n_files, "tree_no", n_nodes).sortWithinPartitions(
        "tree_no"
    )


def read_batches(
    files: Iterable[str], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Read Parquet files in small record batches from within a task."""
    for uri in files:
        with open_file(uri) as source:
            reader = pq.ParquetFile(source, buffer_size=2**20)
            yield from reader.iter_batches(
                _RECORDS_PER_BATCH, columns=columns, use_threads=False
            )


def _coalesce_matrices(matrices: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, n_rows = [], 0
    for matrix in matrices:
        buffer.append(matrix)
        if (n_rows := n_rows + len(matrix)) >= ROWS_PER_MODEL_SCAN:
            matrix = np.concatenate(buffer)
            buffer = []
            n_rows = 0
            yield matrix
    if buffer:
        yield np.concatenate(buffer)


def _find_entry_node(
    subtree: Tree, columns: np.ndarray, rows_by_path: dict[tuple, np.ndarray]
) -> tuple[int, np.ndarray]:
    """Descend past splits with a zero-valued leaf child; return the node and its row indices.

    `rows_by_path` caches the row indices on each side of a split for reuse across a tree's subtrees.
    """
    is_leaf = subtree.is_leaf()
    is_zero_leaf = is_leaf & (subtree.value == 0)
    node, path = 0, ()
    while not is_leaf[node] and (
        is_zero_leaf[subtree.left[node]] or is_zero_leaf[subtree.right[node]]
    ):
        split = (
            path,
            subtree.feature[node],
            subtree.threshold[node],
            subtree.missing_left[node],
        )
        if (split, True) not in rows_by_path:
            rows = rows_by_path[path]
            goes_left = subtree.goes_left(
                node, pick(columns[subtree.feature[node]], rows)
            )
            rows_by_path[split, True] = pick(rows, np.flatnonzero(goes_left))
            rows_by_path[split, False] = pick(rows, np.flatnonzero(~goes_left))
        take_left = bool(is_zero_leaf[subtree.right[node]])
        node = subtree.left[node] if take_left else subtree.right[node]
        path = (split, take_left)
    return node, rows_by_path[path]
