"""Train and score one forest per group, handling heavily skewed group sizes.

Each group gets the same forest that `fit_forest` would train on its rows alone, but all groups
share a few Spark jobs. The trunks of large groups are grown together from histograms keyed by
group, tree and node. Each tree of a small group is grown as a single branch from the root and is
never collected to the driver. Inputs must have the columns produced by `exact_split_per_group`.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64

from cuvee.functions.columns import column, quoted
from cuvee.learners.bins import bin_ranges, edge_table, matrix_edges
from cuvee.learners.blocks import pack
from cuvee.learners.forest import ForestParams, forest_inputs, forest_rows
from cuvee.learners.growth import NODE
from cuvee.learners.spread import BRANCH_ROWS, TreeKey, Trunk
from cuvee.models.signature import Signature
from cuvee.models.trees import FOREST, TreeEnsemble, feature_matrix, nodes_column
from cuvee.session import Scratch, cached, checkpoint, get_shuffle_partitions
from cuvee.sources.tables import NODES_TYPE

# Trunks are held in memory during training, so groups are fitted in batches. The large groups in
# each batch total roughly this many task-sized chunks.
PARTS_PER_BATCH = 10_000


def _group_key(group_col: str) -> Column:
    return column(group_col).cast("string").alias("owner")


def _cogroup_in_chunks(
    df: DataFrame,
    group_col: str,
    input_cols: Sequence,
    shared_df: DataFrame,
    rows_per_task: int,
):
    """Cogroup each chunk of at most `rows_per_task` rows with its group's rows in `shared_df`."""
    chunk_id = floor((col("position") - 1) / rows_per_task).alias("part")
    chunk_keys_df = df.where((col("position") - 1) % rows_per_task == 0).select(
        _group_key(group_col), chunk_id
    )
    replicated_df = shared_df.join(chunk_keys_df, "owner")
    chunked_df = df.select(*input_cols, _group_key(group_col), chunk_id)
    return chunked_df.groupBy("owner", "part").cogroup(
        replicated_df.groupBy("owner", "part")
    )


def _edges_per_group(
    train_df: DataFrame, group_col: str, features: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Compute bin `edges` per group, using distributed quantiles only if it exceeds one task."""

    def to_edges_row(table: pa.Table, edges: np.ndarray) -> pa.Table:
        return table.select(["owner"])[:1].append_column("edges", [[edges.tobytes()]])

    def edges_from_rows(table: pa.Table) -> pa.Table:
        return to_edges_row(
            table, matrix_edges(feature_matrix(table["features"], len(features)))
        )

    def edges_from_ranges(table: pa.Table) -> pa.Table:
        return to_edges_row(table, edge_table(table, features))

    is_small = col("group_size") <= rows_per_task
    schema = "owner string, edges binary"
    packed_features = Signature.of(train_df, features).pack().alias("features")
    small_groups = (
        train_df.where(is_small)
        .select(_group_key(group_col), packed_features)
        .groupBy("owner")
    )
    large_groups_df = train_df.where(~is_small).select(
        _group_key(group_col), *map(quoted, features)
    )
    grouped_ranges = bin_ranges(large_groups_df, features, ["owner"]).groupBy("owner")
    return small_groups.applyInArrow(edges_from_rows, schema).union(
        grouped_ranges.applyInArrow(edges_from_ranges, schema)
    )


def _unpack_edges(group_edges: pa.Table, n_features: int) -> np.ndarray:
    """Deserialize a row of `_edges_per_group`. A group with no finite values may have no row."""
    if not len(group_edges):
        return matrix_edges(np.empty((0, n_features)))
    return np.frombuffer(group_edges["edges"][0].as_py()).reshape(n_features, -1)


def fit_forest_per_group(
    df: DataFrame,
    group_col: str,
    key_col: str,
    features: Sequence[str],
    params: ForestParams,
    rows_per_task: int = BRANCH_ROWS,
) -> DataFrame:
    """Fit a forest on each group's train split; return a row of `nodes` per group and `tree_no`."""
    train_df = df.where(col("split") == "train")
    edges_df = checkpoint(
        _edges_per_group(train_df, group_col, features, rows_per_task)
    )

    def pack_block(chunk: pa.Table, group_edges: pa.Table) -> pa.Table:
        packed = pack(
            chunk, _unpack_edges(group_edges, len(features)), forest_rows(len(features))
        )
        return chunk.select(["owner", "part"])[:1].append_column(
            "block", [[packed.tobytes()]]
        )

    input_cols = forest_inputs(Signature.of(train_df, features), key_col)
    chunks = _cogroup_in_chunks(
        train_df, group_col, input_cols, edges_df, rows_per_task
    )
    scratch = Scratch(df.sparkSession)
    with cached(
        chunks.applyInArrow(pack_block, "owner string, part bigint, block binary")
    ) as blocks_df:
        n_batches = max(
            math.ceil(blocks_df.where("part > 0").count() / PARTS_PER_BATCH), 1
        )
        for batch_no in range(n_batches):
            in_batch = pmod(xxhash64("owner"), lit(n_batches)) == batch_no
            batch_blocks_df, batch_edges_df = blocks_df.where(in_batch), edges_df.where(
                in_batch
            )
            trees_df = _fit_batch(
                batch_blocks_df, batch_edges_df, features, params, rows_per_task
            )
            trees_df.write.mode("append").parquet(scratch.path)
    forests_df = df.sparkSession.read.schema(trees_df.schema).parquet(scratch.path)
    group_value = col("owner").cast(df.schema[group_col].dataType).alias(group_col)
    return forests_df.select(group_value, "tree_no", "nodes")


def _fit_batch(
    blocks_df: DataFrame,
    edges_df: DataFrame,
    features: Sequence[str],
    params: ForestParams,
    rows_per_task: int,
) -> DataFrame:
    tree_numbers = range(params.n_estimators)
    large_groups = [
        row.owner for row in blocks_df.where("part = 1").select("owner").collect()
    ]
    trunks = {
        (group, tree_no): params.trunk(tree_no)
        for group in large_groups
        for tree_no in tree_numbers
    }
    grower = params.grower(len(features))
    grower.grow_trunks(
        blocks_df.where(col("owner").isin(large_groups)), trunks, rows_per_task
    )

    def create_root_trunk(key: TreeKey) -> Trunk:
        return params.trunk(key[1], is_crowded=False)

    def assemble_forest(
        group_key: tuple, branch_table: pa.Table, group_edges: pa.Table
    ) -> pa.Table:
        tree_keys = [(group_key[0].as_py(), tree_no) for tree_no in tree_numbers]
        edges = _unpack_edges(group_edges, len(features))
        branches = defaultdict(dict)
        for record in branch_table.to_pylist():
            branches[record["tree_no"]][record["node"]] = np.frombuffer(
                record["content"], NODE
            )
        trunk_trees = [
            (trunks.get(key) or create_root_trunk(key)).tree for key in tree_keys
        ]
        trees = [
            tree.with_branches(branches[tree_no]).to_tree(edges)
            for tree_no, tree in enumerate(trunk_trees)
        ]
        return pa.table(
            {
                "owner": pa.repeat(group_key[0], len(trees)),
                "tree_no": pa.array(tree_numbers, pa.int32()),
                "nodes": nodes_column(trees, features),
            }
        )

    branches_df = grower.grow_branches(
        blocks_df,
        trunks,
        get_shuffle_partitions(blocks_df.sparkSession),
        create_root_trunk,
    )
    return (
        branches_df.groupBy("owner")
        .cogroup(edges_df.groupBy("owner"))
        .applyInArrow(assemble_forest, f"owner string, tree_no int, nodes {NODES_TYPE}")
    )


def score_per_group(
    df: DataFrame,
    forests_df: DataFrame,
    group_col: str,
    signature: Signature,
    keep_cols: Sequence[str],
    rows_per_task: int = BRANCH_ROWS,
) -> DataFrame:
    """Return `keep_cols` and each row's `prediction` from its group's forest, or null if none.

    The number of forests grows with the data, so they are shuffled rather than broadcast.
    Large groups are scored in chunks, with the forest replicated to each chunk.
    """

    def predict(chunk: pa.Table, trees: pa.Table) -> pa.Table:
        predictions = pa.nulls(len(chunk), pa.float64())
        if len(trees):
            model = TreeEnsemble.from_nodes(
                FOREST, signature, trees.sort_by("tree_no")["nodes"]
            )
            matrix = feature_matrix(chunk["features"], len(signature.names))
            predictions = pa.array(model.probabilities(matrix))
        return chunk.select(list(keep_cols)).append_column("prediction", predictions)

    input_cols = [*keep_cols, signature.pack().alias("features")]
    trees_df = forests_df.select(_group_key(group_col), "tree_no", "nodes")
    return _cogroup_in_chunks(
        df, group_col, input_cols, trees_df, rows_per_task
    ).applyInArrow(predict, df.select(*keep_cols).schema.add("prediction", "double"))
