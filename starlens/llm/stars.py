"""Connected components of a graph whose subgraphs were already reduced to stars within tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.components import connected_components
from starlens.operators.joins import lookup_join
from starlens.sources.folders import Materializer


def merge_stars(star_edges: DataFrame, store: Materializer) -> DataFrame:
    """Return the ``component`` of each ``set_key``, given its edges to each star's ``root``.

    Every root must have a self-loop. Connected components are computed only over roots that share
    a member, so the members of a very large component are never shuffled to a single task.
    """
    min_roots = store(star_edges.groupBy("set_key").agg(F.min("root").alias("leader")))
    root_edges = lookup_join(star_edges, min_roots, ["set_key"]).filter(
        "root <> leader"
    )
    root_edges = root_edges.selectExpr(
        "0 AS region", "root AS a", "leader AS b"
    ).distinct()
    root_components = store(
        connected_components(root_edges).toDF("leader", "component")
    )
    members = lookup_join(min_roots, root_components, ["leader"])
    return members.selectExpr("set_key", "coalesce(component, leader) AS component")
