"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. Each step is an
aggregation and a join, so no task has to hold the adjacency list of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.llm.workspace import Workspace
from sojourn.operators.joins import skew_aware_left_join


def find_connected_components(pairs_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; the root is its component's smallest node."""
    endpoint_cols = pairs_df.columns
    edges_df = pairs_df.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges_df = workspace.store(edges_df.filter("node != root").distinct())
    while not _is_star_forest(edges_df):
        edges_df = workspace.store(_small_star(_large_star(edges_df)))
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    degrees_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("root").alias("smallest"))
    )
    return degrees_df.filter("smallest < node AND degree > 1").count() == 0


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges_df = edges_df.select(
        F.col("root").alias("node"), F.col("node").alias("larger")
    )
    return skew_aware_left_join(
        reversed_edges_df, _get_min_neighbours(edges_df), ["node"]
    ).select(
        F.col("larger").alias("node"), F.coalesce("smallest", "node").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        skew_aware_left_join(edges_df, _get_min_neighbours(edges_df), ["node"])
        .select(child_node.alias("node"), F.col("smallest").alias("root"))
        .distinct()
    )


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("smallest"))


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.union(edges_df.select("root", "node"))
