"""Connected components by star contraction.

The large-star and small-star steps follow Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). Each step is an aggregation and a join, so adjacency lists are never
collected, and a chain converges in about log(length) iterations. Between iterations, each task
also contracts its local edges, like a map-side combiner. If the edge count fits in a single
combiner chunk, no iterations are needed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    octet_length,
    posexplode,
    when,
)

from deckspark.plans.joins import attach
from deckspark.plans.staging import (
    combine_in_chunks,
    materialize,
    materialize_with_metrics,
    materialize_lookup,
    release,
)

COMBINER_EDGES = 1_000_000


def _contract_edge_chunks(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Contract each chunk of edges into stars rooted at the smallest node of each component."""

    def contract_chunk(chunk: pa.Table) -> pa.Table:
        endpoints = pa.concat_arrays(chunk["node"].chunks + chunk["root"].chunks)
        node_ids = pc.unique(endpoints).sort()
        left, right = pc.index_in(endpoints, node_ids).to_numpy().reshape(2, -1)
        node_indices = np.arange(len(node_ids))
        root = node_indices.copy()
        while (left != right).any():
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
            left, right = root[left], root[right]
        leaves = node_indices[root != node_indices]
        return pa.table(
            {"node": node_ids.take(leaves), "root": node_ids.take(root[leaves])}
        )

    return combine_in_chunks(edges, contract_chunk, edges.schema, edges_per_chunk)


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    min_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    joined = attach(edges, min_roots, ["root"])
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    relinked_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    joined = attach(edges, _get_min_roots(edges), ["node"])
    return joined.select(relinked_node.alias("node"), col("smallest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "name"))
    degrees = endpoints.groupBy("name").agg(
        count("*").alias("edges"), F.min("end").alias("end")
    )
    return degrees.filter((col("end") == 0) & (col("edges") > 1)).isEmpty()


def connected_components(
    input_edges: DataFrame, combiner_edges: int = COMBINER_EDGES
) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` must have two non-null columns of the same type. Roots get no row of their own.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = edges.filter(col("node") != col("root"))
    prev_edges, metrics = materialize_with_metrics(edges, edges=count("*"))
    if metrics["edges"] <= combiner_edges:
        row_bytes = 32 + 2 * octet_length(col("node").cast("string"))
        edges = materialize_lookup(
            _contract_edge_chunks(prev_edges.coalesce(1), combiner_edges), row_bytes
        )
    else:
        edges = materialize(
            _contract_edge_chunks(prev_edges.distinct(), combiner_edges)
        )
        while not _is_star_forest(edges):
            release(prev_edges)
            prev_edges = edges
            contracted = _small_star(_large_star(prev_edges)).distinct()
            edges = materialize(_contract_edge_chunks(contracted, combiner_edges))
    release(prev_edges)
    return edges


def components_by_shared_key(
    rows: DataFrame, node_col: str, keys: list[str]
) -> DataFrame:
    """Find the ``connected_components`` of nodes that share a key, as ``node_col`` and ``root``.

    Each node links only to its key's smallest node, so even a hot key yields one edge per row.
    """
    hubs = rows.groupBy(*keys).agg(
        F.min(node_col).alias("_hub"), count("*").alias("_members")
    )
    shared_hubs = hubs.filter(col("_members") > 1)
    edges = attach(rows, shared_hubs, keys, "inner").select(node_col, "_hub")
    return connected_components(edges).withColumnRenamed("node", node_col)
