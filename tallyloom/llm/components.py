"""Connected components, computed locally within each task and then merged across tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import lookup_join
from tallyloom.sources.workspace import materialize


class EdgeAccumulator:
    """Accumulates one task's edges as a degree and union-find root per row, without storing pairs.

    ``members`` has the columns ``key``, ``node`` and ``copies`` (each row's multiplicity).
    """

    def __init__(self, members: pa.Table):
        self._members = members.select(["key", "node"])
        self._copies = members["copies"].to_numpy()
        self._n_links = np.zeros(len(members), np.int64)
        self._roots = np.arange(len(members))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add edges between rows ``left[i]`` and ``right[i]``. Pass each edge only once."""
        np.add.at(self._n_links, left, self._copies[right])
        np.add.at(self._n_links, right, self._copies[left])
        roots = self._roots
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != roots[roots]).any():
                roots[:] = roots[roots]

    def table(self) -> pa.Table:
        """Return ``key``, ``node``, ``n_links`` and ``root`` for rows with at least one edge.

        ``root`` is the smallest reachable node.
        """
        nodes = self._members["node"].to_numpy()
        min_nodes = nodes.copy()
        np.minimum.at(min_nodes, self._roots, nodes)
        degrees = self._members.append_column("n_links", pa.array(self._n_links))
        return degrees.append_column("root", pa.array(min_nodes[self._roots])).filter(
            self._n_links > 0
        )


def merge_partial_components(
    members: DataFrame, partial_components: DataFrame
) -> DataFrame:
    """Add ``component_id`` and ``n_links`` to each member, counting edges to its own duplicates."""
    partial_components = materialize(partial_components)
    degrees = partial_components.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(partial_components.select("node", "root"))
    return (
        members.join(degrees, "key", "left")
        .join(components, "node", "left")
        .withColumn("n_links", F.zeroifnull("n_links") + F.col("copies") - 1)
        .withColumn("component_id", F.coalesce("root", "node"))
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to ``root``, its component's minimum.

    Alternates large-star and small-star steps until the graph is a star forest, which takes at
    most a polylogarithmic number of rounds. Each step uses a partial aggregation and a salted
    join, so no single task collects all neighbours of a high-degree node.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = materialize(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = lookup_join(edges, min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    new_edges = lookup_join(edges, min_neighbours, "node").select(
        F.explode(F.array("node", "root")), "least"
    )
    return (
        new_edges.toDF("node", "root").filter(F.col("node") != F.col("root")).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_upper") == 1) & (F.col("n") > 1)).count() == 0
