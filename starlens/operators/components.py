"""Connected components of a graph partitioned into known disjoint regions, some very large."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.frames import gather_if_small
from starlens.operators.joins import lookup_join
from starlens.session import get_shuffle_partitions
from starlens.sources.folders import materialize

# Lets executors run the labelling helper without having this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_TASK_EDGES = 250_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES, seed: int = 0
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by a representative node's id.

    ``edges`` has the bigint columns ``region``, ``a`` and ``b``; all edges of a node must be in
    one region. A region with at most ``max_task_edges`` edges is labelled in a single task. Larger
    regions are first contracted by merging each node into its lowest-hash neighbour, which removes
    a constant fraction of the nodes per iteration, even on a long path (Boegeholz, Brand and
    Todor, 2020).
    """
    edges = materialize(edges)
    region_sizes = gather_if_small(edges).groupBy("region").count()
    num_edges, max_size = region_sizes.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    num_buckets = max(
        4 * num_edges // max_task_edges, get_shuffle_partitions(edges.sparkSession)
    )
    if max_size <= max_task_edges:
        return _label_in_tasks(edges, num_buckets)

    large_regions = materialize(
        region_sizes.filter(f"count > {max_task_edges}").select("region")
    )
    small_region_labels = _label_in_tasks(
        lookup_join(edges, large_regions, ["region"], "left_anti"), num_buckets
    )
    edges = lookup_join(edges, large_regions, ["region"], "left_semi")
    leaders = materialize(_select_leaders(edges, seed))
    leader_labels = connected_components(
        _contract_edges(edges, leaders), max_task_edges, seed + 1
    )
    large_region_labels = lookup_join(
        leaders, leader_labels.withColumnRenamed("node", "leader"), ["leader"]
    )
    return materialize(
        small_region_labels.union(
            large_region_labels.selectExpr("node", "coalesce(component, leader)")
        )
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = (
        f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS lower_end"
    )
    by_node = edges.selectExpr(
        "explode(array(a, b)) AS node", min_hash_endpoint
    ).groupBy("node")
    return by_node.agg(
        F.expr(f"min_by(lower_end, xxhash64({seed}, lower_end)) AS leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = lookup_join(
            edges, leaders.toDF(endpoint, f"leader_{endpoint}"), [endpoint], "inner"
        )
    cross_edges = edges.filter("leader_a <> leader_b")
    endpoints = ("least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b")
    return cross_edges.selectExpr("region", *endpoints).distinct()


def _label_in_tasks(edges: DataFrame, num_buckets: int) -> DataFrame:
    """Label components per hash bucket of regions, to amortise the Python UDF call overhead."""
    bucketed_df = edges.selectExpr(
        f"pmod(xxhash64(region), {num_buckets}) AS bundle", "a", "b"
    )
    return bucketed_df.groupBy("bundle").applyInArrow(
        _label_components, "node bigint, component bigint"
    )


def _label_components(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.stack([edges["a"], edges["b"]]), return_inverse=True
    )
    roots = find_component_roots(endpoints.reshape(2, -1), len(nodes))
    return pa.table({"node": nodes, "component": nodes[roots]})


def find_component_roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the lowest node index in each node's component, using vectorised union-find.

    ``endpoints`` holds zero-based node indices, one edge per column. Each iteration links every
    edge's higher root to its lower root and compresses paths, until both endpoints share a root.
    """
    parent = np.arange(num_nodes)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return parent
