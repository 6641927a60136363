"""Length-bucketed batching that minimizes padding for a given number of buckets.

Every sequence is padded to the upper edge of its bucket. The edges are chosen by dynamic
programming over the length histogram, which has at most `max_length` rows regardless of corpus
size. Within a bucket, sequences are shuffled and split into batches that fill a token budget.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    raise_error,
    size,
    sort_array,
    struct,
    xxhash64,
)

from cuvee.llm.storage import hold
from cuvee.llm.text import positions
from cuvee.operators.ordered import running_count, with_running


def optimal_edges(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return at most `n_buckets` ascending upper edges that minimize padding for `histogram`."""
    lengths = np.array(sorted(histogram), np.int64)
    if len(lengths) <= n_buckets:
        return lengths.tolist()
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths)])

    # cost[j] is the minimum padded size of the j shortest lengths with the current bucket count.
    cost = cum_counts * np.concatenate([[0], lengths])
    backpointers = []
    for _ in range(n_buckets - 1):
        cost, starts = _add_bucket(cost, lengths, cum_counts)
        backpointers.append(starts)
    ends = [len(lengths)]
    for starts in reversed(backpointers):
        ends.append(starts[ends[-1]])
    return sorted({int(lengths[end - 1]) for end in ends if end})


def _add_bucket(
    cost: np.ndarray, lengths: np.ndarray, cum_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the costs with one more bucket, and the last bucket's start index for each end index.

    The optimal start is non-decreasing in the end index, which allows a divide-and-conquer search.
    """
    new_cost = np.zeros_like(cost)
    starts = np.zeros_like(cost)
    stack = [(1, len(lengths), 0, len(lengths) - 1)]
    while stack:
        min_end, max_end, min_start, max_start = stack.pop()
        if min_end > max_end:
            continue
        end = (min_end + max_end) // 2
        candidates = slice(min_start, min(max_start, end - 1) + 1)
        totals = (
            cost[candidates]
            + (cum_counts[end] - cum_counts[candidates]) * lengths[end - 1]
        )
        best = int(totals.argmin())
        new_cost[end], starts[end] = totals[best], min_start + best
        stack.append((min_end, end - 1, min_start, min_start + best))
        stack.append((end + 1, max_end, min_start + best, max_start))
    return new_cost, starts


def plan_batches(
    docs: DataFrame,
    n_buckets: int = 16,
    max_length: int = 8192,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Split `docs` (`doc_id`, `n_tokens`) into sequences and assign each one to a batch.

    Sequences have at most `max_length` tokens. Returns one row per sequence: `doc_id`, its `start`
    offset in the document, `n_tokens`, `bucket`, `padded_length`, `batch_id` and its `slot` in the
    batch. All indices are 0-based. A batch contains as many padded sequences as fit in
    `token_budget`; only the last batch of a bucket may be partial.

    Duplicate rows produce separate sequences, and `doc_id` may be null. Rows with a zero or null
    token count are dropped. Other columns are ignored.
    """
    if n_buckets < 1 or not 0 < max_length <= token_budget:
        raise ValueError(
            "There must be a bucket, and the longest sequence must fit the budget"
        )
    n_tokens = col("n_tokens")
    token_counts = hold(docs.select("doc_id", n_tokens.cast("long")))
    start = col("piece") * max_length
    length = least(n_tokens - start, lit(max_length))
    chunks = token_counts.withColumn(
        "piece", explode(positions(ceil(n_tokens / max_length)))
    )
    sequences = chunks.select("doc_id", start.alias("start"), length.alias("n_tokens"))
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    edges = optimal_edges(histogram, n_buckets) or [max_length]

    batch_sizes = token_budget // np.array(edges)
    n_sequences = np.zeros(len(edges), np.int64)
    for length, count in histogram.items():
        n_sequences[np.searchsorted(edges, length)] += count
    n_batches = -(-n_sequences // batch_sizes)
    batch_offsets = n_batches.cumsum() - n_batches

    def lookup_by_bucket(values):
        return lit([int(value) for value in values]).cast("array<bigint>")[
            col("bucket")
        ]

    # `row_no` only breaks ties between identical rows, so the result stays deterministic.
    bucketed_df = sequences.withColumns(
        {
            "bucket": size(F.filter(lit(edges), lambda edge: edge < n_tokens)),
            "lot": xxhash64(lit(seed), "doc_id", "start"),
            "row_no": monotonically_increasing_id(),
        }
    )
    sort_cols = ["lot", "doc_id", "start", "n_tokens", "row_no"]
    row_index = col("n_upto") - 1
    return with_running(
        bucketed_df, ["bucket"], sort_cols, n_upto=running_count()
    ).select(
        *sequences.columns,
        "bucket",
        lookup_by_bucket(edges).alias("padded_length"),
        (
            lookup_by_bucket(batch_offsets)
            + floor(row_index / lookup_by_bucket(batch_sizes))
        ).alias("batch_id"),
        (row_index % lookup_by_bucket(batch_sizes)).cast("int").alias("slot"),
    )


def fill_batches(plan: DataFrame, tokens: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per batch: `batch_id`, the padded `input_ids` matrix and unpadded `lengths`.

    `tokens` has one row per `doc_id`, with its `ids`. A document in `plan` that is missing from
    `tokens` raises an error.
    """
    n_tokens = col("n_tokens").cast("int")
    ids = coalesce(
        "ids", raise_error("The plan names a document that has no token ids")
    )
    padded_ids = concat(
        F.slice(ids, col("start").cast("int") + 1, n_tokens),
        array_repeat(lit(pad_id), col("padded_length").cast("int") - n_tokens),
    )
    row = struct("slot", n_tokens.alias("length"), padded_ids.alias("ids"))
    return (
        plan.join(tokens.select("doc_id", "ids"), "doc_id", "left")
        .groupBy("batch_id")
        .agg(sort_array(collect_list(row)).alias("rows"))
        .selectExpr("batch_id", "rows.ids AS input_ids", "rows.length AS lengths")
    )
