"""Exact top-k search by inner product, using the threshold algorithm of Fagin et al. (2001).

Vectors are hash-partitioned into blocks of bounded size, and each block sorts its rows once per
dimension. Queries scan these sorted lists together, from both ends inwards, scoring each row they
reach. The values at the list heads give an upper bound on the score of any unscanned row, so a
query terminates early once that bound cannot beat its k-th result.

Blocks are searched in rounds of increasing size, and each query uses its current k-th result as the
threshold for the next round. Later rounds thus stop sooner and emit only rows that improve on it.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from cuvee.functions.columns import is_finite
from cuvee.llm.storage import hold
from cuvee.operators.ordered import top_per_group

# Scan steps score an increasing number of rows, for a bounded batch of queries at a time.
_FIRST_STEP, _LONGEST_STEP = 16, 512
_QUERIES_PER_BATCH = 1024

# Each round multiplies the total number of searched blocks by this factor.
_ROUND_GROWTH_FACTOR = 8

_HIT_COLUMNS = ("query_id", "vec_id", "score")


def quantize(vector: str | Column, scale: int = 1024) -> Column:
    """Map each component x to floor(scale * x), or to null if it is missing or infinite."""
    return transform(
        vector, lambda x: when(is_finite(x), floor(x.cast("double") * scale))
    )


class TopKBuffer:
    """The running top `k` rows for each query in a batch, ordered best first.

    A row is accepted only if it beats the query's threshold, with a higher score or with an equal
    score and a smaller id. Unfilled slots hold the threshold.
    """

    def __init__(self, k: int, threshold_scores: np.ndarray, threshold_ids: np.ndarray):
        self._floor = threshold_scores[:, None], threshold_ids[:, None]
        self.scores, self.ids = (np.repeat(values, k, axis=1) for values in self._floor)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge each candidate row into the top k of its query, identified by `query_idx`."""
        k = self.ids.shape[1]
        accepted = _ranks_higher(
            scores, ids, self.scores[query_idx, -1], self.ids[query_idx, -1]
        )
        changed = np.unique(query_idx[accepted])
        query_idx = np.concatenate([changed.repeat(k), query_idx[accepted]])
        ids = np.concatenate([self.ids[changed].ravel(), ids[accepted]])
        scores = np.concatenate([self.scores[changed].ravel(), scores[accepted]])
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[query_idx[order].searchsorted(changed)[:, None] + np.arange(k)]
        self.ids[changed], self.scores[changed] = ids[top_idx], scores[top_idx]

    def hits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, row id and score of every filled slot."""
        filled = _ranks_higher(self.scores, self.ids, *self._floor)
        return (
            filled.nonzero()[0],
            self.ids[filled],
            self.scores[filled].astype(np.int64),
        )


def _ranks_higher(scores, ids, other_scores, other_ids) -> np.ndarray:
    return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))


class SortedLists:
    """The rows of one block, in the order that a scan of its sorted lists visits them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        ranks = vectors.argsort(axis=0).argsort(axis=0)
        depths = np.minimum(ranks, len(ids) - 1 - ranks)
        order = depths.min(axis=1, initial=len(ids)).argsort()
        self._ids = ids[order]
        self._vectors = vectors[order]
        # Row i holds the per-dimension max and min of the rows left after scanning the first i.
        self._highs = np.maximum.accumulate(self._vectors[::-1])[::-1]
        self._lows = np.minimum.accumulate(self._vectors[::-1])[::-1]

    def search(
        self,
        queries: np.ndarray,
        buffer: TopKBuffer,
        excluded_ids: np.ndarray | None = None,
    ) -> int:
        """Offer all top-k candidates to `buffer` and return the number of scores computed."""
        positive = np.maximum(queries, 0)
        negative = np.minimum(queries, 0)
        active = np.arange(len(queries))
        start = 0
        n_scored = 0
        while len(active) and start < len(self._ids):
            upper_bounds = positive @ self._highs[start] + negative @ self._lows[start]
            # A row that ties the k-th score can still win the tie-break with a smaller id.
            active = np.flatnonzero(upper_bounds >= buffer.scores[:, -1])
            chunk = slice(start, start + min(max(start, _FIRST_STEP), _LONGEST_STEP))
            scores = queries[active] @ self._vectors[chunk].T
            candidates = np.flatnonzero(scores >= buffer.scores[active, -1:])
            query_idx, row_idx = np.divmod(candidates, scores.shape[1])
            query_idx = active[query_idx]
            ids = self._ids[chunk][row_idx]
            allowed = (
                slice(None) if excluded_ids is None else ids != excluded_ids[query_idx]
            )
            buffer.offer(
                query_idx[allowed], ids[allowed], scores.take(candidates[allowed])
            )
            start = chunk.stop
            n_scored = n_scored + scores.size
        return n_scored


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    skip_own: bool = True,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top `k` inner products: `query_id`, 1-based `rank`, `vec_id`, `score`.

    Both inputs need a `vec_id` and a `vector` of integers; other columns are ignored. Ties are
    broken by the smaller `vec_id`, and `skip_own` excludes the row with the query's own id.
    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded.
    Rows are deduplicated by id, keeping the smallest vector. If there are fewer than `k` rows, all
    are returned. Scores are exact; a score that overflows 64 bits raises an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    query_blocks = range(max(math.ceil(queries.count() / block_rows), 1))
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = range(math.ceil(parallelism / len(query_blocks)))
    n_row_blocks = max(math.ceil(vectors.count() / block_rows), len(blocks))
    query_df = _assign_blocks(queries, "query_block", len(query_blocks))
    vector_df = _assign_blocks(vectors, "row_block", n_row_blocks)

    def search(with_thresholds: DataFrame, row_blocks: range) -> DataFrame:
        round_vectors = vector_df.where(
            col("row_block").between(row_blocks[0], row_blocks[-1])
        )
        tiles = _group_by_block_pair(with_thresholds, "row_block", row_blocks).cogroup(
            _group_by_block_pair(round_vectors, "query_block", query_blocks)
        )
        ddl = ", ".join(f"{name} bigint" for name in _HIT_COLUMNS)
        return tiles.applyInArrow(
            lambda left, right: _search_tile(left, right, k, skip_own), ddl
        )

    def rank(hits: DataFrame) -> DataFrame:
        return top_per_group(
            hits, ["query_id"], [desc("score"), "vec_id"], k, into="rank"
        )

    null = lit(None).cast("long")
    top_hits = rank(
        search(query_df.withColumns({"floor_id": null, "floor_score": null}), blocks)
    )
    while blocks := range(
        blocks.stop, min(blocks.stop * _ROUND_GROWTH_FACTOR, n_row_blocks)
    ):
        top_hits = hold(top_hits)
        kth_hit = top_hits.where(col("rank") == k).select(*_HIT_COLUMNS)
        with_thresholds = query_df.join(
            kth_hit.toDF("id", "floor_id", "floor_score"), "id", "left"
        )
        top_hits = rank(
            search(with_thresholds, blocks).union(top_hits.select(*_HIT_COLUMNS))
        )
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<bigint>"))
    return df.where(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _assign_blocks(df: DataFrame, block_col: str, n_blocks: int) -> DataFrame:
    """Hash each `id` to a block, deduplicating first so that repeated ids cannot cause skew."""
    deduped = df.groupBy(col("vec_id").alias("id")).agg(
        F.min("vector").alias("components")
    )
    return deduped.withColumn(
        block_col, pmod(xxhash64("id"), lit(n_blocks)).cast("int")
    )


def _group_by_block_pair(df: DataFrame, block_col: str, blocks: range) -> GroupedData:
    """Replicate each row across the given `blocks` of the other table and group by block pair."""
    block_id = explode(sequence(lit(blocks[0]), lit(blocks[-1])))
    return df.withColumn(block_col, block_id).groupBy("query_block", "row_block")


def _search_tile(
    query_block: pa.Table, row_block: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    """Return, for each query, up to `k` rows of `row_block` that beat its current k-th result."""
    hits = [np.zeros((3, 0), np.int64)]
    if query_block.num_rows and row_block.num_rows:
        queries, vectors = _to_matrices([query_block, row_block])
        sorted_lists = SortedLists(row_block["id"].to_numpy(), vectors)
        query_ids = query_block["id"].to_numpy()
        kth_ids = query_block["floor_id"].fill_null(0).to_numpy()
        kth_scores = (
            query_block["floor_score"].fill_null(0).to_numpy().astype(queries.dtype)
        )
        kth_scores[query_block["floor_score"].is_null().to_numpy()] = -np.inf
        for batch in _query_slices(len(queries)):
            buffer = TopKBuffer(min(k, len(vectors)), kth_scores[batch], kth_ids[batch])
            sorted_lists.search(
                queries[batch], buffer, query_ids[batch] if skip_own else None
            )
            query_idx, ids, scores = buffer.hits()
            hits.append(np.stack([query_ids[batch][query_idx], ids, scores]))
    return pa.table(dict(zip(_HIT_COLUMNS, np.concatenate(hits, axis=1))))


def _query_slices(n_queries: int) -> Iterator[slice]:
    return (
        slice(i, i + _QUERIES_PER_BATCH)
        for i in range(0, n_queries, _QUERIES_PER_BATCH)
    )


def _to_matrices(tables: Sequence[pa.Table]) -> list[np.ndarray]:
    """Convert each table to a zero-padded matrix, in the fastest dtype that keeps scores exact."""
    columns = [table["components"].combine_chunks() for table in tables]
    n_dims = max(int(column.value_lengths().to_numpy().max()) for column in columns)
    matrices, score_bound = [], n_dims
    for column in columns:
        values = column.flatten().to_numpy()
        matrix = np.zeros((len(column), n_dims), np.int64)
        matrix[np.arange(n_dims) < column.value_lengths().to_numpy()[:, None]] = values
        matrices.append(matrix)
        score_bound *= max(int(values.max(initial=1)), -int(values.min(initial=0)))
    dtype = (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**53 else object
    )
    return [matrix.astype(dtype) for matrix in matrices]
