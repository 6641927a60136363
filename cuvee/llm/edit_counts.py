"""Incremental token counts for edited documents, without re-encoding the full text.

Each document stores a segment tree. Its leaves are consecutive runs of whole pre-tokens, and every
node stores the character and token counts of its subtree, so the root has the document total. An
edit locates the affected leaves by character offset, re-encodes them, and updates their ancestors.

A leaf boundary depends only on the two adjacent characters, so it is enough to re-encode the leaves
that cover the edit plus one character on either side.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    sort_array,
    struct,
)

from cuvee.llm.storage import hold
from cuvee.llm.text import text_or_empty
from cuvee.llm.tokenizing import SPACES, Encoder, SharedEncoder
from cuvee.operators.ordered import running_count, with_running

COUNTED_COLUMNS = (
    "doc_id bigint, text string, tree binary, n_tokens bigint, added_tokens bigint, "
    "encoded_chars bigint"
)
EDITS_TYPE = "array<struct<start: bigint, length: bigint, replacement: string>>"

LEAF_CHARS = 64

_LEAF = re.compile(rf".{{{LEAF_CHARS}}}.*?(?<=\S)(?=[{SPACES}])|.+", re.DOTALL)
_DOCS_PER_BATCH = 1024
_STATE_COLUMNS = ("doc_id", "text", "tree", "n_tokens")
_COUNTER_COLUMNS = ("added_tokens", "encoded_chars")


def _split_into_leaves(text: str, encoder: Encoder) -> list[str]:
    return _LEAF.findall(text) if encoder.may_cut else [text]


class SegmentTree:
    """Array-backed tree of (character, token) counts. The root is 1; n has children 2n, 2n + 1."""

    def __init__(self, sums: np.ndarray):
        self._sums = sums

    @classmethod
    def of(cls, leaves: np.ndarray) -> "SegmentTree":
        """Build a tree, spreading empty slots among the leaves to leave room for insertions."""
        n_slots = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * n_slots, 2), "<i4"))
        tree._fill(0, n_slots, leaves)
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> "SegmentTree":
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        return self._sums.tobytes()

    @property
    def n_tokens(self) -> int:
        return self._sums.item(1, 1)

    @property
    def _n_slots(self) -> int:
        return len(self._sums) // 2

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the slot containing character `position`, with its start and end offsets."""
        node, start, n_slots = 1, 0, self._n_slots
        while node < n_slots:
            node *= 2
            left_chars = self._sums.item(node, 0)
            if position >= start + left_chars:
                node, start = node + 1, start + left_chars
        return node - n_slots, start, start + self._sums.item(node, 0)

    def replace(self, start: int, end: int, leaves: np.ndarray) -> None:
        """Replace slots [start, end) with `leaves`, rebuilding the tree if there are too many."""
        if len(leaves) <= 4 * (end - start):
            self._fill(start, end, leaves)
        else:
            slots = self._sums[self._n_slots :]
            leaves = np.concatenate([slots[:start], leaves, slots[end:]])
            self._sums = self.of(leaves[leaves[:, 0] > 0])._sums

    def _fill(self, start: int, end: int, leaves: np.ndarray) -> None:
        sums = self._sums
        start = start + self._n_slots
        end = end + self._n_slots
        sums[start:end] = 0
        slots = start + np.arange(len(leaves)) * (end - start) // max(len(leaves), 1)
        np.add.at(sums, slots, leaves)
        while start > 1:
            start, end = start // 2, (end + 1) // 2
            sums[start:end] = (
                sums[2 * start : 2 * end : 2] + sums[2 * start + 1 : 2 * end : 2]
            )


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize each document and build its segment tree. Store the result to apply edits later.

    Returns `COUNTED_COLUMNS`, one row per input row regardless of `doc_id`. Null text is treated
    as empty and has no tokens. Other columns are dropped.
    """
    shared_encoder = SharedEncoder(docs.sparkSession, tokenizer)

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder.get()
        for batch in _split_batches(batches):
            texts = batch["text"].to_pylist()
            leaves_per_doc = [_split_into_leaves(text, encoder) for text in texts]
            all_leaves = [leaf for leaves in leaves_per_doc for leaf in leaves]
            n_chars = np.fromiter(map(len, all_leaves), np.int32)
            sizes = np.column_stack(
                [n_chars, encoder.count(pa.array(all_leaves, pa.large_string()))]
            )
            doc_ends = np.cumsum(list(map(len, leaves_per_doc)))
            sizes_per_doc = np.split(sizes.astype(np.int32), doc_ends[:-1])
            trees = [SegmentTree.of(leaves) for leaves in sizes_per_doc]
            yield _build_counted_batch(batch, texts, trees, list(map(len, texts)))

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return _with_zero_columns(texts, "n_tokens", *_COUNTER_COLUMNS).mapInArrow(
        build_trees, COUNTED_COLUMNS
    )


def apply_edits(
    counted_df: DataFrame, edits: Column, tokenizer: str | None = None
) -> DataFrame:
    """Apply edits to counted documents and update their token counts. Returns `COUNTED_COLUMNS`.

    `tokenizer` must be the one that produced the original counts.

    `edits` has type `EDITS_TYPE`. Each edit replaces `length` code points from `start`, a 0-based
    offset into the text after all preceding edits. Spans are clipped to the text. A null `length`
    is 0 and a null `replacement` is empty; a null array, edit or `start` is a no-op.
    `added_tokens` is the change in `n_tokens`, and `encoded_chars` counts re-encoded characters.
    """
    shared_encoder = SharedEncoder(counted_df.sparkSession, tokenizer)
    return _apply_edits_column(
        _with_zero_columns(
            counted_df.select(*_STATE_COLUMNS, edits.alias("edits")), *_COUNTER_COLUMNS
        ),
        shared_encoder,
    )


def apply_edit_log(
    counted_df: DataFrame,
    edit_log: DataFrame,
    tokenizer: str | None = None,
    edits_per_batch: int = 10_000,
) -> DataFrame:
    """Apply a table of edits (`doc_id`, `edit_no`, `start`, `length`, `replacement`).

    Each document's edits are sorted by these columns and applied in order. Duplicate edits are
    applied once, and edits with an unknown `doc_id` are ignored. Edits are applied in batches of at
    most `edits_per_batch` per document, so a document's full history never has to fit in memory.
    """
    shared_encoder = SharedEncoder(counted_df.sparkSession, tokenizer)
    edit_batches = hold(_batch_edits(edit_log, edits_per_batch))

    def join_edits(docs: DataFrame, batch_index: int) -> DataFrame:
        return docs.join(
            edit_batches.where(col("turn") == batch_index).drop("turn"),
            "doc_id",
            "left",
        )

    edits, completed_dfs = col("edits"), []
    edited_df = _apply_edits_column(
        join_edits(
            _with_zero_columns(counted_df.select(*_STATE_COLUMNS), *_COUNTER_COLUMNS), 0
        ),
        shared_encoder,
    )
    for batch_index in range(1, (edit_batches.agg(F.max("turn")).first()[0] or 0) + 1):
        joined_df = hold(join_edits(edited_df, batch_index))
        completed_dfs.append(joined_df.where(edits.isNull()).drop("edits"))
        edited_df = _apply_edits_column(
            joined_df.where(edits.isNotNull()), shared_encoder
        )
    return reduce(DataFrame.union, completed_dfs, edited_df)


def _batch_edits(edit_log: DataFrame, edits_per_batch: int) -> DataFrame:
    """Return one row of ordered `edits` per `doc_id` and `turn` (the 0-based batch index)."""
    edit_cols = ("start", "length", "replacement")
    entries = (
        edit_log.select("doc_id", "edit_no", *edit_cols)
        .dropna(subset="doc_id")
        .distinct()
    )
    numbered_df = with_running(
        entries, ["doc_id"], ["edit_no", *edit_cols], place=running_count()
    )
    batch_index = floor((col("place") - 1) / edits_per_batch).alias("turn")
    sorted_edits = sort_array(
        collect_list(struct("place", struct(*edit_cols).alias("edit")))
    )
    return numbered_df.groupBy("doc_id", batch_index).agg(
        sorted_edits["edit"].alias("edits")
    )


def _with_zero_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns(dict.fromkeys(names, lit(0)))


def _apply_edits_column(
    counted_df: DataFrame, shared_encoder: SharedEncoder
) -> DataFrame:
    """Apply the `edits` column and accumulate the changes in the counter columns."""

    def update_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder.get()
        for batch in _split_batches(batches):
            results = [
                _edit_document(
                    doc["text"],
                    SegmentTree.from_bytes(doc["tree"]),
                    doc["edits"],
                    encoder,
                )
                for doc in batch.to_pylist()
            ]
            yield _build_counted_batch(batch, *zip(*results))

    valid_edits = F.filter(
        col("edits").cast(EDITS_TYPE), lambda edit: edit["start"].isNotNull()
    )
    input_df = counted_df.select(
        *_STATE_COLUMNS,
        *_COUNTER_COLUMNS,
        coalesce(valid_edits, array()).alias("edits"),
    )
    return input_df.mapInArrow(update_documents, COUNTED_COLUMNS)


def _edit_document(
    text: str, tree: SegmentTree, edits: Sequence[dict], encoder: Encoder
) -> tuple[str, SegmentTree, int]:
    encoded_chars = 0
    for edit in edits:
        start = min(max(edit["start"], 0), len(text))
        end = min(max(edit["start"] + (edit["length"] or 0), start), len(text))
        first_slot, region_start, _ = tree.locate(max(start - 1, 0))
        last_slot, _, region_end = tree.locate(max(min(end, len(text) - 1), 0))
        region = (
            text[region_start:start]
            + (edit["replacement"] or "")
            + text[end:region_end]
        )
        sizes = [
            (len(leaf), len(encoder.encode_one(leaf)))
            for leaf in _split_into_leaves(region, encoder)
        ]
        tree.replace(
            first_slot, last_slot + 1, np.array(sizes, np.int32).reshape(-1, 2)
        )
        text = text[:region_start] + region + text[region_end:]
        encoded_chars += len(region)
    return text, tree, encoded_chars


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _DOCS_PER_BATCH):
            yield batch.slice(start, _DOCS_PER_BATCH)


def _build_counted_batch(
    input_batch: pa.RecordBatch,
    texts: Sequence[str],
    trees: Sequence[SegmentTree],
    encoded_chars: Sequence[int],
) -> pa.RecordBatch:
    n_tokens = np.array([tree.n_tokens for tree in trees], np.int64)
    initial_n_tokens = (
        input_batch["n_tokens"].to_numpy() - input_batch["added_tokens"].to_numpy()
    )
    return pa.record_batch(
        {
            "doc_id": input_batch["doc_id"],
            "text": pa.array(texts, pa.string()),
            "tree": pa.array([tree.to_bytes() for tree in trees], pa.binary()),
            "n_tokens": n_tokens,
            "added_tokens": n_tokens - initial_n_tokens,
            "encoded_chars": input_batch["encoded_chars"].to_numpy()
            + np.array(encoded_chars, np.int64),
        }
    )
