"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step aggregates a minimum per node and joins it back to the edges, so a node's neighbours never
have to fit in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from cuvee.llm.storage import prepare_for_skew_join
from cuvee.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Given an edge list of two id columns, return each `node` with the minimum id of its
    component as `parent`. The minimum node of each component gets no row of its own."""
    id_columns = edges.columns
    oriented_edges = edges.select(
        greatest(*id_columns).alias("node"), least(*id_columns).alias("parent")
    )
    edges = checkpoint(oriented_edges.where("node > parent").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))).distinct())
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("parent", "node")).toDF("node", "neighbour")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = edges_by_node.agg(
        F.min("neighbour").alias("least"), count("*").alias("degree")
    )
    return degrees.where("least < node AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("least")
    )
    joined = edges.join(prepare_for_skew_join(min_neighbours), "parent", "left")
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("parent").alias("least"))
    source_node = when(col("parent") == col("least"), col("node")).otherwise(
        col("parent")
    )
    joined = edges.join(prepare_for_skew_join(min_neighbours), "node")
    return joined.select(source_node.alias("node"), col("least").alias("parent"))
