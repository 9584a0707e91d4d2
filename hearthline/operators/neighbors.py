"""Approximate nearest neighbor search for low-dimensional vectors, at a constant cost per point.

Several random projection trees partition the space into buckets of bounded size, identified by the
`box` column, and each bucket is searched exactly. A neighbor is missed only if every tree puts it
in a different bucket from the query point.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    inline,
    least,
    lit,
    pmod,
    rint,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from hearthline.functions.numeric import squared_distance
from hearthline.operators.joins import LookupTable
from hearthline.operators.ranks import top_per_group
from hearthline.scratch import materialize

# Maximum tree depth added per pass. Buckets that are still too large get another pass.
_HALVINGS_PER_PASS = 10
_SAMPLES_PER_BUCKET = 128
# Target a bucket size below the limit, so that sampling error rarely forces another pass.
_FILL_FACTOR = 0.7
_BATCH_SIZE = 64

_ROUNDING_TOLERANCE = 1e-13
_BUCKETED_SCHEMA = "box long, id long, vector array<double>"
_SPLITS_SCHEMA = "box long, shards long, normals array<double>, levels array<double>"
_NEIGHBORS_SCHEMA = "id long, neighbor array<long>, distance array<double>"


def find_nearest_neighbors(
    points: DataFrame, k: int, num_trees: int = 10, box_points: int = 5000
) -> DataFrame:
    """Find `k` approximate nearest neighbors for each row with a unique long `id` and a `vector`.

    Returns `id`, `neighbor`, the Euclidean `distance` and the rank `place`; ties go to the smaller
    id. Vectors that differ only by rounding error count as tied. The result is deterministic for
    the given points and arguments.
    """
    rounded = transform(
        "vector", lambda value: rint(value / _ROUNDING_TOLERANCE).cast("long")
    )
    points = materialize(points.select("id", "vector", rounded.alias("rounded")))
    # Only the first k + 1 duplicates of a vector can be any point's neighbor, so only those are
    # searched. They also serve as the neighbors of all remaining duplicates.
    search_points = materialize(top_per_group(points, ["rounded"], ["id"], k + 1))
    representatives = collect_list(
        struct(col("id").alias("neighbor"), col("vector").alias("other"))
    )
    vector_groups = search_points.groupBy("rounded").agg(
        representatives.alias("first"), F.max("id").alias("last_id")
    )
    duplicate_pairs = (
        LookupTable(materialize(vector_groups.where(size("first") > k)))
        .join(points, ["rounded"])
        .where(col("id") > col("last_id"))
        .select("id", "vector", inline("first"))
        .select("id", "neighbor", sqrt(squared_distance(col("vector"), col("other"))))
    )
    pairs = _search_neighbors(
        search_points.select("id", "vector"), k, num_trees, box_points
    )
    return top_per_group(
        pairs.union(duplicate_pairs), ["id"], ["distance", "neighbor"], k
    )


def partition_into_buckets(bucketed: DataFrame, box_points: int) -> DataFrame:
    """Split each bucket (`box`) of `id` and `vector` rows until none has more than `box_points`."""
    while True:
        oversized = materialize(
            bucketed.groupBy("box").count().where(col("count") > box_points)
        )
        if oversized.isEmpty():
            return bucketed
        num_buckets = ceil(col("count") / (_FILL_FACTOR * box_points)).alias("pieces")
        sizes = LookupTable(oversized.select("box", "count", num_buckets))
        within_limit = sizes.join(bucketed, ["box"], "left_anti")
        bucketed = within_limit.unionByName(
            materialize(_split_buckets(sizes.join(bucketed, ["box"])))
        )


def _search_neighbors(
    points: DataFrame, k: int, num_trees: int, box_points: int
) -> DataFrame:
    num_points = points.count()
    # Points that fit in one bucket are never split, so extra trees would only repeat the search.
    root_ids = sequence(lit(1), lit(num_trees if num_points > box_points else 1))
    bucketed = partition_into_buckets(
        points.withColumn("box", explode(root_ids.cast("array<long>"))), box_points
    )
    # The search is compute-heavy for its input size, so Spark must not coalesce small partitions.
    by_bucket = bucketed.repartition(1 + num_points // box_points * 4, "box").groupBy(
        "box"
    )
    neighbors = by_bucket.applyInArrow(
        lambda bucket: _find_nearest_in_bucket(bucket, k), _NEIGHBORS_SCHEMA
    )
    candidates = flatten(collect_list(arrays_zip("distance", "neighbor")))
    top_k = F.slice(sort_array(array_distinct(candidates)), 1, k).alias("best")
    return (
        neighbors.groupBy("id")
        .agg(top_k)
        .select("id", inline("best"))
        .select(neighbors.columns)
    )


def _split_buckets(rows: DataFrame) -> DataFrame:
    """Choose each bucket's splits from a sample, then apply them to all its rows, in shards."""
    sample_size = _SAMPLES_PER_BUCKET * least("pieces", lit(1 << _HALVINGS_PER_PASS))
    sample = rows.where(pmod(xxhash64("box", "id"), "count") < sample_size)
    splits = materialize(
        sample.groupBy("box").applyInArrow(_choose_splits, _SPLITS_SCHEMA)
    )
    replicated_splits = splits.withColumn(
        "shard", explode(sequence(lit(0), col("shards") - 1))
    )
    sharded = rows.select(
        "box", pmod(xxhash64("id"), "pieces").alias("shard"), "id", "vector"
    )
    cogrouped = sharded.groupBy("box", "shard").cogroup(
        replicated_splits.groupBy("box", "shard")
    )
    return cogrouped.applyInArrow(_apply_splits, _BUCKETED_SCHEMA)


def _choose_splits(sample: pa.Table) -> pa.Table:
    """Build a tree of median splits from the sample.

    Each node splits along the axis of a random orthonormal basis with the widest interquartile range.
    """
    bucket_id = sample["box"][0].as_py()
    num_buckets = sample["pieces"][0].as_py()
    vectors = _to_vector_matrix(sample.sort_by("id"))
    rng = np.random.default_rng(abs(bucket_id))
    basis = np.linalg.qr(rng.normal(size=(vectors.shape[1],) * 2))[0]
    num_leaves = 1 << min(math.ceil(math.log2(num_buckets)), _HALVINGS_PER_PASS)
    axes = np.zeros(num_leaves, int)
    thresholds = np.zeros(num_leaves)
    node_points = {1: vectors @ basis.T}
    for node in range(1, num_leaves):
        points = node_points.pop(node)
        if len(points):
            q1, median, q3 = np.sort(points, axis=0)[np.arange(1, 4) * len(points) // 4]
            axes[node] = np.argmax(q3 - q1)
            thresholds[node] = median[axes[node]]
        is_right = points[:, axes[node]] >= thresholds[node]
        node_points[2 * node], node_points[2 * node + 1] = (
            points[~is_right],
            points[is_right],
        )
    splits = {
        "box": bucket_id,
        "shards": num_buckets,
        "normals": basis[axes].ravel(),
        "levels": thresholds,
    }
    return pa.Table.from_pylist([splits])


def _apply_splits(rows: pa.Table, cuts: pa.Table) -> pa.Table:
    if not len(rows):
        return rows.drop_columns("shard")
    vectors, (thresholds,) = _to_vector_matrix(rows), cuts["levels"].to_numpy()
    normals = cuts["normals"].to_numpy()[0].reshape(len(thresholds), -1)
    node = np.ones(len(rows), int)
    while node[0] < len(thresholds):
        node = 2 * node + ((vectors * normals[node]).sum(axis=1) >= thresholds[node])
    bucket_ids = np.random.default_rng(abs(rows["box"][0].as_py())).integers(
        2**63, size=len(thresholds)
    )
    return pa.table(
        {
            "box": bucket_ids[node - len(thresholds)],
            "id": rows["id"],
            "vector": rows["vector"],
        }
    )


def _find_nearest_in_bucket(bucket: pa.Table, k: int) -> pa.Table:
    """Find each point's `k` nearest neighbors within the bucket.

    A matrix product selects candidates, which are then ranked by exact distance.
    """
    ids = bucket["id"].to_numpy()
    vectors = _to_vector_matrix(bucket)
    centered = vectors - np.median(vectors, axis=0)
    sq_norms = (centered**2).sum(axis=1)
    left = np.c_[centered, np.ones(len(bucket))]
    right = np.c_[-2 * centered, sq_norms].T
    chunk_starts = np.unique(np.linspace(0, len(bucket) - 1, 8 * (k + 1)).astype(int))
    results = []
    for start in range(0, len(bucket), _BATCH_SIZE):
        scores = left[start : start + _BATCH_SIZE] @ right
        bounds = np.sort(np.minimum.reduceat(scores, chunk_starts, axis=1))[:, : k + 1][
            :, -1:
        ]
        query, candidate = np.divmod(
            np.flatnonzero(scores <= bounds + 1e-13 * sq_norms.max()), len(bucket)
        )
        not_self = start + query != candidate
        query = start + query[not_self]
        candidate = candidate[not_self]
        distance = np.linalg.norm(vectors[query] - vectors[candidate], axis=1)
        order = np.lexsort((ids[candidate], distance, query))
        top_k = order[np.arange(len(query)) - np.searchsorted(query, query) < k]
        results.append((ids[candidate[top_k]], distance[top_k]))
    offsets = np.arange(len(bucket) + 1) * min(k, len(bucket) - 1)
    list_arrays = (
        pa.ListArray.from_arrays(offsets, np.concatenate(parts))
        for parts in zip(*results)
    )
    return pa.table([bucket["id"], *list_arrays], ["id", "neighbor", "distance"])


def _to_vector_matrix(rows: pa.Table) -> np.ndarray:
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), -1)
