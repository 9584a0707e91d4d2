"""Connected components of a graph of any size and shape."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count

from hearthline.llm.frames import materialized_step_conf
from hearthline.operators.joins import hint_shuffle_join
from hearthline.scratch import materialize


def connected_components(
    edge_list: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Label each `node` with its `component`, the smallest node id reachable from it.

    `edge_list` has two long columns. The smallest node of each component gets no output row.

    In each iteration, every task first contracts about `edges_per_task` edges into stars. Then each
    node takes its smallest neighbor as its parent, moves its other edges to that parent, and
    shortcuts to its grandparent (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for
    Connected Components"). This halves path lengths, and no task has to collect a whole component
    or all neighbors of a node.
    """
    with materialized_step_conf(edge_list.sparkSession):
        edges = materialize(edge_list.toDF("node", "target"))
        while True:
            coalesced = edges.coalesce(
                max(1, math.ceil(edges.count() / edges_per_task))
            )
            stars = materialize(
                coalesced.mapInArrow(_contract_edges, "node long, target long")
            )
            if _are_stars_disjoint(stars):
                return stars.toDF("node", "component")
            edges = materialize(_rewire_edges(stars).distinct())


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars rooted at each local component's smallest node."""
    endpoints = np.hstack(
        [np.empty((2, 0), np.int64), *(np.array(batch.columns) for batch in batches)]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    node_indices = node_indices.reshape(endpoints.shape)
    roots = np.arange(len(nodes))
    while np.not_equal(*(edge_roots := roots[node_indices])).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    yield pa.record_batch({"node": nodes, "target": nodes[roots]}).filter(
        nodes != nodes[roots]
    )


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Return True if no node has multiple targets or is both a source and a target."""
    endpoints = stars.selectExpr(
        "stack(2, node, true, target, false) AS (id, has_target)"
    )
    nodes = endpoints.groupBy("id").agg(
        (bool_or("has_target") & (count("*") > 1)).alias("shared")
    )
    return not nodes.where("shared").count()


def _rewire_edges(edges: DataFrame) -> DataFrame:
    parents = materialize(edges.groupBy("node").agg(F.min("target").alias("parent")))
    joined = edges.join(hint_shuffle_join(parents), "node").join(
        hint_shuffle_join(parents.toDF("target", "next_target")), "target", "left"
    )
    return joined.selectExpr(
        "IF(target = parent, node, parent) AS node",
        "coalesce(next_target, target) AS target",
    )
