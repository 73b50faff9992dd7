"""Find connected components in many independent graphs, a few of which may be very large."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandtable.operators.hints import join_skewed
from sandtable.sources.scratch import materialize

MAX_LOCAL_EDGES = 500_000

_EDGES_PER_BUCKET = 100_000
_NODE_KEY = ["graph", "node"]
_RESULT_SCHEMA = "graph string, node {0}, component {0}, size bigint, degree bigint"


def find_connected_components(
    edges: DataFrame, local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return each node's ``component`` (its minimum node ID), component ``size`` and ``degree``.

    ``edges`` has a string ``graph`` column and string, binary or numeric endpoints with
    ``lower < node``. Graphs with up to ``local_edges`` edges are solved in a single task. Larger
    ones are contracted with joins and aggregations, in a logarithmic number of iterations.
    """
    edges = materialize(edges.distinct())
    edge_counts_df = edges.groupBy("graph").count()
    total_edges, max_edges = edge_counts_df.selectExpr(
        "nvl(sum(count), 0)", "nvl(max(count), 0)"
    ).first()
    num_buckets = total_edges // _EDGES_PER_BUCKET + 1
    if max_edges <= local_edges:
        return _solve_by_bucket(edges, num_buckets)
    large_graphs_df = edge_counts_df.filter(F.col("count") > local_edges)
    local_result_df = _solve_by_bucket(
        join_skewed(edges, large_graphs_df, "graph", "left_anti"), num_buckets
    )
    return local_result_df.unionByName(
        _contract_edges(join_skewed(edges, large_graphs_df, "graph", "left_semi"))
    )


def _solve_by_bucket(edges: DataFrame, num_buckets: int) -> DataFrame:
    bucket = F.pmod(F.xxhash64("graph"), F.lit(num_buckets)).alias("bucket")
    schema = _RESULT_SCHEMA.format(dict(edges.dtypes)["node"])
    return edges.groupBy(bucket).applyInArrow(_solve_bucket, schema)


def _solve_bucket(edges: pa.Table) -> pa.Table:
    """Solve all graphs in a bucket using vectorized union-find with path compression."""
    endpoints = pa.concat_tables(
        edges.select(["graph", endpoint_col]).rename_columns(_NODE_KEY)
        for endpoint_col in ("node", "lower")
    )
    rank = pc.rank(endpoints["graph"], tiebreaker="dense").to_numpy() * np.uint64(
        len(endpoints) + 1
    )
    rank += pc.rank(endpoints["node"], tiebreaker="dense").to_numpy()
    _, first_indices, node_indices, degree = np.unique(
        rank, return_index=True, return_inverse=True, return_counts=True
    )
    pairs = node_indices.reshape(2, -1)
    root = np.arange(len(first_indices))
    while (root[pairs[0]] != root[pairs[1]]).any():
        np.minimum.at(root, root[pairs].max(axis=0), root[pairs].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    nodes = endpoints.take(first_indices)
    return pa.table(
        {
            "graph": nodes["graph"],
            "node": nodes["node"],
            "component": nodes["node"].take(root),
            "size": np.bincount(root)[root],
            "degree": degree,
        }
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Alternate the large-star and small-star steps of Kiveris et al. (2014)."""
    stars_df = edges
    while not _is_forest_of_stars(stars_df):
        stars_df = materialize(_small_star(_large_star(stars_df)))
    sizes_df = stars_df.groupBy("graph", "lower").agg((F.count("*") + 1).alias("size"))
    roots_df = sizes_df.withColumn("node", F.col("lower"))
    members_df = join_skewed(stars_df, sizes_df, ["graph", "lower"]).unionByName(
        roots_df
    )
    degrees_df = (
        _explode_endpoints(edges).groupBy(*_NODE_KEY).agg(F.count("*").alias("degree"))
    )
    return members_df.withColumnRenamed("lower", "component").join(
        degrees_df, _NODE_KEY
    )


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select(
        "graph", F.posexplode(F.array("node", "lower")).alias("is_lower", "node")
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(*_NODE_KEY).agg(F.min("lower").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours_df = _find_min_neighbours(edges).withColumnRenamed("node", "lower")
    joined_df = join_skewed(edges, min_neighbours_df, ["graph", "lower"], "left")
    return joined_df.select(*_NODE_KEY, F.coalesce("least", "lower").alias("lower"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to its minimum neighbour."""
    relinked_node = F.when(F.col("lower") == F.col("least"), F.col("node")).otherwise(
        F.col("lower")
    )
    joined_df = join_skewed(edges, _find_min_neighbours(edges), _NODE_KEY)
    return joined_df.select(
        "graph", relinked_node.alias("node"), F.col("least").alias("lower")
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has no other neighbour."""
    per_node_df = (
        _explode_endpoints(edges)
        .groupBy(*_NODE_KEY)
        .agg(F.count("*").alias("n"), F.min("is_lower").alias("m"))
    )
    return per_node_df.filter("n > 1 AND m = 0").isEmpty()
