"""Deterministic k-means that gives the same clusters on every run and with any partitioning.

MLlib's `KMeans` initializes from random points sampled per partition and doesn't accept initial
centers. This implementation starts from equal-sized groups ordered by vector sum, and iterations
can only improve on that assignment.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    count_if,
    expr,
    from_json,
    lit,
    map_entries,
    map_from_entries,
    sqrt,
    struct,
    transform,
)

from hearthline.functions.numeric import squared_distance
from hearthline.operators.groups import GROUP_SIZE
from hearthline.operators.ranks import RANK, with_global_rank
from hearthline.scratch import materialize

Centers = Mapping[int, Sequence[float]]

_CONVERGENCE_SHARE = 0.98
# Centers are rounded so that floating-point summation order across tasks doesn't affect results.
_ROUND_DIGITS = 12


def kmeans(
    points: DataFrame, dimensions: int, num_clusters: int
) -> tuple[DataFrame, Centers]:
    """Add a 1-based `cluster_id` and the `distance` from each `vector` to its cluster center.

    Also returns the centers. Iteration stops once nearly every point is assigned to its nearest
    center. This is guaranteed, as each earlier iteration lowers the sum of squared distances.
    """
    points = materialize(points)
    vector_sum = expr(" + ".join(f"vector[{axis}]" for axis in range(dimensions)))
    ranked = with_global_rank(points, vector_sum)
    initial_cluster = expr(f"int(1 + {num_clusters} * ({RANK} - 1) DIV {GROUP_SIZE})")
    assigned = materialize(
        ranked.select(*points.columns, initial_cluster.alias("cluster_id"))
    )
    centers, _, _ = _summarize_clusters(assigned, col("cluster_id"), dimensions)

    while centers:
        reseeded = _reseed_empty_cluster(assigned, centers, num_clusters)
        nearest = _nearest_cluster({**centers, **reseeded})
        next_centers, num_unchanged, num_points = _summarize_clusters(
            assigned, nearest, dimensions
        )
        if not reseeded and num_unchanged >= _CONVERGENCE_SHARE * num_points:
            break
        assigned = points.withColumn("cluster_id", nearest)
        centers = next_centers
    return (
        assigned.withColumn("distance", _distance_to_assigned_center(centers)),
        centers,
    )


def _summarize_clusters(
    assigned: DataFrame, new_cluster: Column, dimensions: int
) -> tuple[Centers, int, int]:
    """Return the centers, unchanged point count and total point count for a new assignment."""
    mean = expr(
        f"array({', '.join(f'avg(vector[{axis}])' for axis in range(dimensions))})"
    )
    stats = (
        assigned.withColumn("next_id", new_cluster)
        .groupBy("next_id")
        .agg(
            mean.alias("mean"),
            count_if(col("next_id") == col("cluster_id")).alias("settled"),
            count("*").alias("points"),
        )
        .collect()
    )
    centers = {
        row.next_id: [round(value, _ROUND_DIGITS) for value in row.mean]
        for row in stats
    }
    return centers, sum(row.settled for row in stats), sum(row.points for row in stats)


def _reseed_empty_cluster(
    assigned: DataFrame, centers: Centers, num_clusters: int
) -> Centers:
    """If a cluster is empty, reseed it at the point farthest from its assigned center."""
    empty_ids = sorted(set(range(1, num_clusters + 1)) - set(centers))
    if not empty_ids:
        return {}
    distance, vector = assigned.agg(
        F.max(struct(_distance_to_assigned_center(centers), "vector"))
    ).first()[0]
    return {empty_ids[0]: vector} if distance > 10.0 ** (1 - _ROUND_DIGITS) else {}


def _nearest_cluster(centers: Centers) -> Column:
    def score_center(center: Column) -> Column:
        distance = squared_distance(col("vector"), center["value"])
        return struct(distance, center["key"].alias("cluster_id"))

    return array_min(transform(map_entries(_centers_literal(centers)), score_center))[
        "cluster_id"
    ]


def _distance_to_assigned_center(centers: Centers) -> Column:
    return sqrt(
        squared_distance(col("vector"), _centers_literal(centers)[col("cluster_id")])
    )


def _centers_literal(centers: Centers) -> Column:
    """Encode the centers as one map literal, so every iteration reuses the same generated code."""
    entries = json.dumps(
        [{"id": cluster_id, "center": center} for cluster_id, center in centers.items()]
    )
    return map_from_entries(
        from_json(lit(entries), "array<struct<id: int, center: array<double>>>")
    )
