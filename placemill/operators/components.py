"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct

from placemill.operators.joins import lookup
from placemill.operators.sizing import input_bytes
from placemill.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of Arrow batches of edges a task merges at a time, which bounds its memory usage.
_BATCHES_PER_MERGE = 100

# Target bytes of materialized edges per task. Larger partitions need fewer iterations.
_TASK_BYTES = 16 * 1024**2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and its ``component`` label for each node in the ``a``-``b`` edge list.

    The label is an arbitrary node of the component. Each iteration orders the nodes by a new hash
    and contracts every node into its minimum neighbour, shrinking the graph by a constant factor
    regardless of topology. Input bytes per task are bounded regardless of component size.
    """
    contractions = []
    while True:
        edges = materialize(edges.select("a", "b"), "edges")
        edges = edges.coalesce(input_bytes(edges) // _TASK_BYTES + 1)
        stars = materialize(
            _contract_local_components(edges, seed=len(contractions)), "stars"
        )
        # Converged: once the star graphs are disjoint, each one is a component.
        if stars.groupBy("node").count().where("count > 1").isEmpty():
            break
        leaders = stars.groupBy("node").agg(
            F.min(struct("rank", "hub"))["hub"].alias("leader")
        )
        contractions.append(leaders)
        star_edges = lookup(
            stars.where("node != hub"), leaders.toDF("hub", "a"), "hub", salt_by="node"
        )
        star_edges = star_edges.join(leaders.toDF("node", "b"), "node")
        edges = (
            star_edges.where("a != b")
            .selectExpr("least(a, b) a", "greatest(a, b) b")
            .distinct()
        )

    labels = stars.selectExpr("node", "hub AS component")
    for leaders in reversed(contractions):
        joined = lookup(
            leaders, labels.toDF("leader", "component"), "leader", salt_by="node"
        )
        component = coalesce("component", "leader").alias("component")
        labels = materialize(joined.select("node", component), "components")
    return labels


def connected_components_by_min_node(edges: DataFrame) -> DataFrame:
    """Run ``connected_components`` and label each component with its minimum node."""
    labels = connected_components(edges)
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return lookup(labels, min_nodes, "component").selectExpr(
        "node", "smallest AS component"
    )


def local_component_labels(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``n_nodes - 1`` with the minimum node of their component, in memory."""
    parents = np.arange(n_nodes)
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(parents, edges.max(axis=1), edges.min(axis=1))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        edges = parents[edges]
    return parents


def _contract_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Replace each task-local component with a star graph rooted at its minimum-rank node."""

    def build_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := list(islice(batches, _BATCHES_PER_MERGE)):
            endpoints, nodes = pd.factorize(pd.concat(chunk).to_numpy().ravel())
            ranks = pd.util.hash_array(
                pd.util.hash_array(nodes) + np.uint64(seed)
            ).view(np.int64)
            order = np.argsort(ranks, kind="stable")
            roots = local_component_labels(
                len(nodes), np.argsort(order)[endpoints].reshape(-1, 2)
            )
            nodes, ranks = nodes[order], ranks[order]
            yield pd.DataFrame(
                {"node": nodes, "hub": nodes[roots], "rank": ranks[roots]}
            )

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.mapInPandas(
        build_stars, f"node {node_type}, hub {node_type}, rank bigint"
    )
