"""Jaccard similarity self-join on word shingles, using an LSH forest.

Implements the LSH forest of Bawa, Condie and Ganesan (2005). Each tree assigns a text a label built
from MinHash values, and texts whose labels share a prefix are candidate pairs. The search starts
with full-length labels. After each level, recall is estimated from the matches found so far, and
the prefixes are shortened while it remains below the target. Every candidate pair is verified
against its full shingle sets.

Three optimizations limit the cost:

- Texts with identical shingle sets are deduplicated and indexed once, with a duplicate count.
- The smallest `text_id` under a tree node is that node's leader. A text is shuffled once per leader
  rather than once per tree, and a pair is verified only for the first tree in which it collides.
- Large leader groups are split into blocks, and each pair of blocks (a tile) is one unit of work.
  Tasks return match counts and a spanning forest, so a large cluster of near duplicates does not
  produce a row per pair.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    raise_error,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cuvee.llm.components import connected_components
from cuvee.llm.minhash import DIGIT_BITS, MATCH_COLUMNS, LSHForest, verify_tile
from cuvee.llm.storage import prepare_for_skew_join, hold
from cuvee.llm.text import positions, text_or_empty
from cuvee.session import Scratch, broadcast_if_small, get_shuffle_partitions

_TILE_KEY_COLUMNS = ("leader", "low_block", "high_block")
_ROWS_PER_BATCH = 1024
_MAX_BROADCAST_IDS = 2_000_000

# Soft limits on the number of texts and shingles per block.
BLOCK_TEXTS = 1024
BLOCK_SHINGLES = 1_000_000


@dataclass(frozen=True)
class JaccardJoinResult:
    """The result of `jaccard_join`.

    `copies` maps each `doc_id` to its `text_id` (the smallest `doc_id` with the same shingle set)
    and `n_copies` (the number of documents with that set). `depth` is the shortest prefix length
    searched, and `recall` is a conservative estimate of the fraction of matches found.
    """

    copies: DataFrame
    findings: DataFrame
    depth: int
    recall: float

    def classes(self) -> DataFrame:
        """Return each `doc_id` with `class_id`, the smallest ID in its connected component, and
        `n_links`, the number of other documents it matches, including exact duplicates.
        """
        components = connected_components(self.findings.select("text_id", "root"))
        match_counts = self.findings.groupBy("text_id").agg(
            F.sum("n_links").alias("n_links")
        )
        return (
            self.copies.join(match_counts, "text_id", "left")
            .join(components.toDF("text_id", "parent"), "text_id", "left")
            .select(
                "doc_id",
                coalesce("parent", "text_id").alias("class_id"),
                (col("n_copies") - 1 + coalesce("n_links", lit(0))).alias("n_links"),
            )
        )

    def pairs(self) -> DataFrame:
        """Return `text_id`, `other_id` and `similarity` for each matching pair of distinct texts.

        Each pair appears once, with `text_id < other_id`. Requires a join run with `keep_pairs`.
        """
        partners = coalesce(
            "partners", raise_error("The join was run without keep_pairs")
        )
        id_cols = ("text_id", "other_id")
        return self.findings.select("text_id", inline(partners)).select(
            least(*id_cols).alias("text_id"),
            greatest(*id_cols).alias("other_id"),
            "similarity",
        )


def jaccard_join(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    keep_pairs: bool = False,
    block_texts: int = BLOCK_TEXTS,
) -> JaccardJoinResult:
    """Match documents whose shingle sets have a Jaccard similarity of at least the threshold.

    A text shorter than the shingle size is treated as a single shingle, so null, empty and blank
    texts are duplicates of each other. Rows with a null `doc_id` are skipped. Rows with the same
    `doc_id` are deduplicated, keeping the text with the smallest hash. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).dropna()
    docs = docs.withColumn("text_hash", xxhash64("text"))
    with Scratch(spark) as signatures_tmp, Scratch(spark) as texts_tmp, Scratch(
        spark
    ) as candidates_tmp:
        signatures = signatures_tmp.hold(_compute_signatures(docs, forest))
        texts = texts_tmp.hold(_deduplicate_texts(signatures))
        duplicates = texts.select("fingerprint", "text_id", "n_copies").where(
            "n_copies > 1"
        )
        copies = signatures.join(duplicates, "fingerprint", "left").select(
            "doc_id",
            coalesce("text_id", "doc_id").alias("text_id"),
            coalesce("n_copies", lit(1)).alias("n_copies"),
        )
        routes = hold(_build_routes(texts, forest, block_texts))
        candidates = candidates_tmp.hold(_get_candidate_texts(docs, texts, routes))

        matches_by_level = []
        for level, depth in enumerate(forest.depths):
            level_routes = routes.where(col("depth") == depth)
            routed = candidates.join(level_routes.hint("shuffle_hash"), "text_id")
            matches_by_level.append(
                hold(_verify_candidates(routed, forest, depth, keep_pairs))
            )
            matches = reduce(DataFrame.union, matches_by_level)
            recall = _estimate_recall(matches, forest, level)
            if recall >= forest.target_recall:
                break
        return JaccardJoinResult(hold(copies), matches, depth, recall)


def drop_near_duplicates(docs: DataFrame, forest: LSHForest = LSHForest()) -> DataFrame:
    """Keep one row per `jaccard_join` cluster, choosing the smallest `doc_id`.

    All columns are preserved. Rows with a null `doc_id` are not clustered and are always kept.
    """
    clusters = jaccard_join(docs, forest).classes()
    canonical_ids = clusters.where("doc_id = class_id").select("doc_id")
    rows = docs.select(
        "doc_id", struct("*").alias("row"), xxhash64(text_or_empty()).alias("hash")
    )
    grouped = rows.join(canonical_ids, "doc_id", "left_semi").groupBy("doc_id")
    deduplicated = grouped.agg(min_by("row", "hash").alias("row")).select("row.*")
    return deduplicated.union(docs.where(isnull("doc_id")))


def _estimate_recall(matches: DataFrame, forest: LSHForest, level: int) -> float:
    """Estimate recall after `level` from the observed and expected match counts.

    Observed matches are capped at one per text. Otherwise, the quadratic number of matches in a
    large near-duplicate cluster would mask false negatives elsewhere.
    """
    aggs = F.sum("n_found"), F.sum(col("n_expected")[level]), count_distinct("text_id")
    n_found, n_expected, n_texts = (n or 0 for n in matches.agg(*aggs).first())
    n_capped = min(n_found, n_texts)
    n_missing = n_expected - n_found
    # Smooth with one pseudo-match at the threshold so that a few high-similarity matches cannot
    # stop the search early.
    pseudocount = 1 / forest.recall(forest.threshold, forest.depths[level])
    return (n_capped + 1) / (n_capped + n_missing + pseudocount)


def _compute_signatures(docs: DataFrame, forest: LSHForest) -> DataFrame:
    """Return one row per `doc_id` with its shingle set's `fingerprint`, `size` and `labels`."""
    ddl = "doc_id bigint, text_hash bigint, fingerprint binary, size bigint, labels array<bigint>"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            signatures = zip(
                *(forest.signature(text.as_py()) for text in batch["text"])
            )
            columns = [batch["doc_id"], batch["text_hash"], *map(list, signatures)]
            yield pa.record_batch(columns, schema)

    hashed = docs.withColumn("text", col("text").cast("binary")).mapInArrow(
        hash_batches, ddl
    )
    return _min_row_per_key(hashed, "doc_id", "text_hash").drop("n_rows")


def _deduplicate_texts(signatures: DataFrame) -> DataFrame:
    texts = _min_row_per_key(signatures, "fingerprint", "doc_id")
    return texts.withColumnsRenamed({"doc_id": "text_id", "n_rows": "n_copies"})


def _min_row_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Return the row with the smallest `order_col` for each `key`, with the group's row count."""
    values = struct(*(name for name in df.columns if name != key))
    min_row = min_by(values, order_col).alias("row")
    aggregated = df.groupBy(key).agg(min_row, count("*").alias("n_rows"))
    return aggregated.select(key, "row.*", "n_rows")


def _build_tries(texts: DataFrame, forest: LSHForest) -> DataFrame:
    """Return the labels whose shortest prefix is not unique, sorted within partitions."""
    prefix = shiftright("label", DIGIT_BITS * forest.extra_levels)
    leaves = texts.select(
        "text_id", "size", posexplode("labels").alias("tree", "label")
    )
    shared = prepare_for_skew_join(
        leaves.groupBy(prefix.alias("trunk")).count().where("count > 1")
    )
    return leaves.join(
        shared, prefix == shared["trunk"], "left_semi"
    ).sortWithinPartitions("label")


def _build_routes(texts: DataFrame, forest: LSHForest, block_texts: int) -> DataFrame:
    """Assign texts to `leader` groups at each `depth`, with a `trees` bitmask and the group's block
    count `n_blocks`. Only branching nodes are used, since no others produce new candidate pairs.
    """

    def build_path_node(level: int, depth: int) -> Column:
        child = (
            shiftright("label", DIGIT_BITS * (level - 1)) if level else col("text_id")
        )
        prefix = shiftright("label", DIGIT_BITS * level)
        return struct(
            lit(depth).alias("depth"), prefix.alias("prefix"), child.alias("child")
        )

    path_nodes = inline(
        array(*itertools.starmap(build_path_node, enumerate(forest.depths)))
    )
    paths = hold(_build_tries(texts, forest)).select(
        "text_id", "size", "tree", path_nodes
    )
    node_keys = ["tree", "depth", "prefix"]
    branching_nodes = (
        paths.groupBy(*node_keys)
        .agg(
            F.min("text_id").alias("leader"),
            (F.min("child") < F.max("child")).alias("branches"),
        )
        .where("branches")
    )
    routes = hold(
        paths.join(prepare_for_skew_join(branching_nodes), node_keys)
        .groupBy("depth", "leader", "text_id", "size")
        .agg(bit_or(expr("shiftleft(1L, tree)")).alias("trees"))
    )
    load_factor = greatest(count("*") / block_texts, F.sum("size") / BLOCK_SHINGLES)
    n_blocks = least(ceil(load_factor), count("*")).cast("int").alias("n_blocks")
    hot_keys = prepare_for_skew_join(
        routes.groupBy("depth", "leader").agg(n_blocks).where("n_blocks > 1")
    )
    return (
        routes.join(hot_keys, ["depth", "leader"], "left")
        .fillna({"n_blocks": 1})
        .drop("size")
    )


def _get_candidate_texts(
    docs: DataFrame, texts: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return the texts in any candidate pair, with their content. Usually a small subset."""
    candidate_ids = broadcast_if_small(
        hold(routes.select("text_id").distinct()), _MAX_BROADCAST_IDS
    )
    contents, signatures = (
        df.join(candidate_ids, "text_id", "left_semi")
        for df in (docs.withColumnRenamed("doc_id", "text_id"), texts)
    )
    join_keys = ["text_id", "text_hash"]
    candidates = contents.dropDuplicates(join_keys).join(
        signatures.hint("merge"), join_keys
    )
    return candidates.select(
        "text_id", "n_copies", "labels", col("text").cast("binary")
    )


def _verify_candidates(
    routed: DataFrame, forest: LSHForest, depth: int, keep_pairs: bool
) -> DataFrame:
    """Verify the pairs whose longest common prefix across all trees has length `depth`."""
    schema = to_arrow_schema(StructType.fromDDL(MATCH_COLUMNS))

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
            for row in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
        )
        matches = (
            match
            for _, members in itertools.groupby(rows, itemgetter(*_TILE_KEY_COLUMNS))
            for match in verify_tile(list(members), forest, depth, keep_pairs)
        )
        for chunk in itertools.batched(matches, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), schema)

    block = pmod(xxhash64("text_id"), "n_blocks")
    other_block = col("other_block")
    tiles = routed.withColumn(
        "other_block", explode(positions(col("n_blocks")))
    ).select(
        "leader",
        least(block, other_block).alias("low_block"),
        greatest(block, other_block).alias("high_block"),
        (block <= other_block).alias("is_left"),
        (block >= other_block).alias("is_right"),
        *("text_id", "n_copies", "trees", "labels", "text"),
    )
    partitioned = tiles.repartition(
        get_shuffle_partitions(routed.sparkSession), *_TILE_KEY_COLUMNS
    )
    return partitioned.sortWithinPartitions(*_TILE_KEY_COLUMNS, "text_id").mapInArrow(
        verify_partition, MATCH_COLUMNS
    )
