"""Connected components and chain resolution in a logarithmic number of iterations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoopflow.functions.sql import summarize
from scoopflow.workspace import materialize_with_metrics, save_iteration

# Maximum number of edges (two 64-bit ids each) to process in memory in a single task.
SINGLE_TASK_EDGES = 250_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for undirected edges between bigint nodes ``a`` and ``b``.

    Each component is identified by one of its node ids. While the graph is large, every node is
    contracted into its lowest-hash neighbor, which removes a constant fraction of the nodes in
    expectation regardless of topology (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). A high-degree node's neighbors are aggregated to a minimum, never collected.
    """
    edges_df, metrics = materialize_with_metrics(
        edges_df.where("a <> b").select("a", "b"), n_edges="count(*)"
    )
    n_edges, mappings = metrics["n_edges"], []
    while n_edges > SINGLE_TASK_EDGES:
        min_hash_endpoint = (
            f"IF(xxhash64({len(mappings)}, a) < xxhash64({len(mappings)}, b), a, b)"
        )
        candidates_df = edges_df.selectExpr(
            "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS offer"
        )
        representative_expr = f"min_by(offer, xxhash64({len(mappings)}, offer))"
        mapping_df, _ = save_iteration(
            summarize(candidates_df.groupBy("node"), component=representative_expr)
        )
        mappings.append(mapping_df)
        edges_df, n_edges = save_iteration(
            edges_df.join(mapping_df.toDF("a", "new_a"), "a")
            .join(mapping_df.toDF("b", "new_b"), "b")
            .where("new_a <> new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct()
        )
    labels_df = edges_df.coalesce(1).mapInArrow(
        _label_components_locally, "node BIGINT, component BIGINT"
    )
    for mapping_df in reversed(mappings):
        labels_df, _ = save_iteration(
            mapping_df.join(
                labels_df.toDF("component", "root"), "component", "left"
            ).selectExpr("node", "coalesce(root, component) AS component")
        )
    return labels_df


def resolve_chains(links_df: DataFrame) -> DataFrame:
    """Follow ``source`` to ``target`` links (one per source) to each chain's terminal node.

    Returns ``source``, ``target`` and ``hops``; the last two are null if the chain enters a cycle.
    Pointer jumping doubles the distance covered in each iteration, so once an iteration resolves
    no new chain, all remaining chains must lead into cycles.
    """
    initial_paths_df, n_unresolved = save_iteration(
        links_df.selectExpr("source", "target", "1L AS hops")
    )
    paths_df = initial_paths_df.selectExpr("*", "false AS ended")
    while n_unresolved:
        next_paths_df = paths_df.toDF(
            "target", "next_target", "next_hops", "next_ended"
        )
        extended_df = (
            paths_df.where("NOT ended")
            .join(next_paths_df, "target", "left")
            .selectExpr(
                "source",
                "coalesce(next_target, target) AS target",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_ended, true) AS ended",
            )
        )
        paths_df, n_remaining = save_iteration(
            extended_df.union(paths_df.where("ended")), "NOT ended"
        )
        if n_remaining == n_unresolved:
            break
        n_unresolved = n_remaining
    return paths_df.selectExpr(
        "source", "IF(ended, target, NULL) AS target", "IF(ended, hops, NULL) AS hops"
    )


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label the components of at most ``SINGLE_TASK_EDGES`` edges with vectorized union-find."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays, axis=1), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})
