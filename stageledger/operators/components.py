"""Connected components of a graph.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014). The number of edges never grows, and long chains collapse in a logarithmic number of iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.operators.joins import salted_lookup, adaptive_skew_join
from stageledger.workspace import scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the minimum node id in its component.

    `edges` must have two columns of non-null node ids. Roots are omitted, including nodes with only self-loops.
    """
    current_edges = edges.toDF("node", "root")
    while True:
        current_edges = scratch_table(_contract_edges_per_batch(current_edges), "links")
        if _has_converged(current_edges):
            return current_edges
        current_edges = _small_star(_large_star(current_edges))


def _min_root_by_node(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum node that its smaller endpoint points to, if any."""
    with_min_root = salted_lookup(
        edges, _min_root_by_node(edges, "root"), ["root"], spread_by="node", how="left"
    )
    return with_min_root.selectExpr("node", "coalesce(least, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum root, and connect its other roots to that minimum.

    Only `root` can be a hot key: after `_contract_edges_per_batch`, a node has at most one outgoing edge per batch.
    """
    with_min_root = adaptive_skew_join(
        edges, _min_root_by_node(edges, "node"), ["node"]
    )
    return with_min_root.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    node_status = endpoints.groupBy("id").agg(
        F.expr("any(points) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()


def _contract_edges_per_batch(edges: DataFrame) -> DataFrame:
    """Contract the edges in each Arrow batch into stars, which saves shuffles when adjacent edges are co-located."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pc.unique(pa.concat_arrays(batch.columns)).sort()
            src, dst = (pc.index_in(column, ids).to_numpy() for column in batch.columns)
            root = np.arange(len(ids))
            while (root[src] != root[dst]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[src], root[dst]),
                    np.minimum(root[src], root[dst]),
                )
                while (root != root[root]).any():
                    root = root[root]
            non_roots = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.record_batch(
                {"node": ids.take(non_roots), "root": ids.take(root[non_roots])}
            )

    return edges.mapInArrow(
        contract_batches,
        ", ".join(f"{name} {data_type}" for name, data_type in edges.dtypes),
    )
