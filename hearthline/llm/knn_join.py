"""Exact top-k inner product search using a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

Vectors are mapped onto a unit sphere, where a higher inner product means a shorter distance, and
each belongs to the cell of its nearest pivot. A cell's query radius and the data nearest its pivot
bound its search radius. Neighboring cells form query groups, each group receives only the data
within those bounds, and tasks multiply matrix blocks of bounded size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    col,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sqrt,
    xxhash64,
)

from hearthline.llm.arrays import changes, sizes_to_offsets, concat_ranges, splitmix64
from hearthline.llm.frames import explode_range, create_broadcast_df
from hearthline.scratch import materialize

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
# Well above the floating-point error of a distance on the unit sphere.
_TOLERANCE = 1e-6
_BATCH_ROWS = 256


def top_k_join(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    pivots: int = 256,
    group_queries: int = 16_384,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's `k` highest inner products as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have a `vec_id` and an integer `vector`. Ties go to the smaller `vec_id`, and data
    with the query's own id is excluded. Rows with a null id, vector or vector element are skipped.
    Shorter vectors are zero-padded. Rows that share an id are deduplicated, keeping the best score.
    Raises ValueError if a score might overflow a long.
    Other columns are ignored, and the result is empty if either input is empty.

    Each task multiplies about `group_queries` queries by about `block_rows` data rows.
    """
    queries = materialize(_filter_valid_vectors(queries))
    data = _filter_valid_vectors(data)
    space = _Space.fit(queries, data, pivots)
    if space is None:
        return data.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    assigned_queries = materialize(space.assign(queries))
    groups = _Groups.plan(
        space, assigned_queries, space.reach(data, k + 1), group_queries
    )

    replicas = materialize(groups.of_data(space, data))
    replicas = replicas.select("vec_id", "vector", explode("groups").alias("group"))
    block_counts = (
        replicas.groupBy("group").agg(ceil(F.count("*") / block_rows)).collect()
    )
    block_counts_df = create_broadcast_df(
        data.sparkSession, block_counts, "group long, blocks long"
    )

    def group_by_tile(rows: DataFrame, block: Column) -> GroupedData:
        columns = (col(name).alias(name) for name in ("group", "vec_id", "vector"))
        rows = rows.join(block_counts_df, "group").select(
            *columns, block.alias("block")
        )
        return rows.groupBy("group", "block")

    query_tiles = group_by_tile(
        groups.of_queries(assigned_queries), explode_range(col("blocks"))
    )
    tiles = query_tiles.cogroup(
        group_by_tile(replicas, pmod(xxhash64("vec_id", "vector"), "blocks"))
    )
    candidates = tiles.applyInArrow(
        lambda query_tile, data_tile: space.best_matches(query_tile, data_tile, k),
        "query_id long, vec_id long, score long",
    )
    best_scores = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score"))
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = best_scores.toDF(*candidates.columns).withColumn(
        "rank", row_number().over(rank_window)
    )
    return ranked.where(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed.where(col("vec_id").isNotNull() & forall("vector", isnotnull))


@dataclass(frozen=True)
class _Space:
    """The unit-sphere embedding and its pivots. Data is scaled by its maximum norm, `data_norm`."""

    width: int
    data_norm: float
    score_type: type
    pivots: np.ndarray

    @classmethod
    def fit(cls, queries: DataFrame, data: DataFrame, pivots: int) -> "_Space | None":
        """Compute vector bounds and sample query pivots. Return None if either input is empty."""
        query_bounds, data_bounds = map(_get_vector_bounds, (queries, data))
        if query_bounds.width is None or data_bounds.width is None:
            return None
        max_score = query_bounds.norm * data_bounds.norm
        if max_score >= 2**62:
            raise ValueError(
                "inner products of these vectors may overflow; scale them down"
            )
        width = max(query_bounds.width, data_bounds.width)
        sample = queries.orderBy(xxhash64("vec_id", "vector")).limit(pivots).toArrow()
        points = np.unique(
            _augment_queries(_to_matrix(sample["vector"], width)), axis=0
        )
        # Doubles multiply far faster than longs, and are just as exact below 2 ** 53.
        return cls(
            width,
            data_bounds.norm or 1.0,
            np.float64 if max_score < 2**52 else np.int64,
            points,
        )

    def assign(self, queries: DataFrame) -> DataFrame:
        """Add each query's `cell` and its `distance` to that cell's pivot."""

        @arrow_udf("cell long, distance double")
        def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
            distances = _pairwise_distances(
                _augment_queries(_to_matrix(vectors, self.width)), self.pivots
            )
            nearest = [distances.argmin(axis=1), distances.min(axis=1)]
            return pa.StructArray.from_arrays(nearest, ["cell", "distance"])

        assigned_queries = queries.withColumn("place", find_nearest_pivot("vector"))
        return assigned_queries.select("vec_id", "vector", "place.*")

    def pivot_distances(self, data: pa.RecordBatch) -> np.ndarray:
        """Return the distance from each data row to each pivot."""
        scaled = _to_matrix(data["vector"], self.width) / self.data_norm
        extra_dim = np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))
        return _pairwise_distances(np.column_stack([scaled, extra_dim]), self.pivots)

    def reach(self, data: DataFrame, count: int) -> np.ndarray:
        """Return a radius per pivot that covers `count` distinct ids; infinite if too few exist."""

        def find_local_neighbors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cells = np.empty(0, np.int64)
            ids = np.empty(0, np.int64)
            distances = np.empty(0)
            for batch in batches:
                candidates = _smallest_k_per_row(
                    self.pivot_distances(batch).T, batch["vec_id"].to_numpy(), count
                )
                cells, ids, distances = map(
                    np.concatenate, zip((cells, ids, distances), candidates)
                )
                top_indices = _top_k_indices_per_group(cells, [ids, distances], count)
                cells = cells[top_indices]
                ids = ids[top_indices]
                distances = distances[top_indices]
            yield pa.record_batch({"cell": cells, "vec_id": ids, "distance": distances})

        neighbors = data.mapInArrow(
            find_local_neighbors, "cell long, vec_id long, distance double"
        )
        neighbors = (
            neighbors.repartition("cell")
            .groupBy("cell", "vec_id")
            .agg(F.min("distance").alias("at"))
        )
        rank = row_number().over(Window.partitionBy("cell").orderBy("at"))
        knn_radii = np.full(len(self.pivots), np.inf)
        for row in (
            neighbors.withColumn("place", rank).where(col("place") == count).collect()
        ):
            knn_radii[row.cell] = row.at
        return knn_radii

    def best_matches(self, queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
        """Return each query's top-`k` candidates from one data block."""
        query_matrix, data_matrix = (
            _to_matrix(table["vector"], self.width).astype(self.score_type)
            for table in (queries, data)
        )
        query_ids = queries["vec_id"].to_numpy()
        data_ids = data["vec_id"].to_numpy()
        results = []
        for start in range(0, len(query_matrix), _BATCH_ROWS):
            neg_scores = -query_matrix[start : start + _BATCH_ROWS] @ data_matrix.T
            rows, ids, neg_scores = _smallest_k_per_row(neg_scores, data_ids, k + 1)
            match_query_ids = query_ids[start + rows]
            matches = {
                "query_id": match_query_ids,
                "vec_id": ids,
                "score": -neg_scores.astype(np.int64),
            }
            results.append(pa.table(matches).filter(match_query_ids != ids))
        return pa.concat_tables(results)


@dataclass(frozen=True)
class _Groups:
    """Each cell's search radius around its pivot and the range of groups its queries use."""

    bounds: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    @classmethod
    def plan(
        cls,
        space: _Space,
        assigned_queries: DataFrame,
        knn_radii: np.ndarray,
        capacity: int,
    ) -> "_Groups":
        """Pack neighboring cells into groups, splitting oversized cells across dedicated groups."""
        cell_stats = (
            assigned_queries.groupBy("cell")
            .agg(F.count("*"), F.max("distance"))
            .collect()
        )
        pending = {cell: (size, radius) for cell, size, radius in sorted(cell_stats)}
        distances = _pairwise_distances(space.pivots, space.pivots)
        bounds = np.full(len(distances), -np.inf)
        first_groups, group_counts = np.zeros((2, len(distances)), np.int64)
        cell, num_groups, free_slots = 0, 0, 0
        while pending:
            cell = min(pending, key=distances[cell].__getitem__)
            size, radius = pending.pop(cell)
            group_counts[cell] = math.ceil(size / capacity)
            if size > free_slots:
                num_groups = num_groups + group_counts[cell]
                free_slots = capacity
            first_groups[cell], free_slots = (
                num_groups - group_counts[cell],
                free_slots - size,
            )
            # Triangle inequality: a query has enough neighbors within `radius + knn_radii[cell]`,
            # and is itself within `radius` of the pivot.
            bounds[cell] = 2 * radius + knn_radii[cell] + _TOLERANCE
        return cls(bounds, first_groups, group_counts)

    def of_queries(self, assigned_queries: DataFrame) -> DataFrame:
        """Assign each query to a `group`."""

        @arrow_udf("long")
        def assign_group(cells: pa.Array, ids: pa.Array) -> pa.Array:
            salt = splitmix64(ids.to_numpy().view(np.uint64)).view(np.int64)
            return pa.array(self.firsts[cells] + salt % self.counts[cells])

        return assigned_queries.select(
            "vec_id", "vector", assign_group("cell", "vec_id").alias("group")
        )

    def of_data(self, space: _Space, data: DataFrame) -> DataFrame:
        """Return the data rows needed by at least one group, with the list of those `groups`."""
        sorted_cells = np.argsort(self.firsts, kind="stable")
        sorted_cells = sorted_cells[self.counts[sorted_cells] > 0]
        run_starts = np.flatnonzero(changes(self.firsts[sorted_cells]))
        first_groups = self.firsts[sorted_cells[run_starts]]
        group_counts = self.counts[sorted_cells[run_starts]]

        def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                in_bounds = space.pivot_distances(batch) <= self.bounds
                is_needed = np.logical_or.reduceat(
                    in_bounds[:, sorted_cells], run_starts, axis=1
                )
                _, run_indices = np.nonzero(is_needed)
                groups = concat_ranges(
                    first_groups[run_indices], group_counts[run_indices]
                )
                group_lists = pa.ListArray.from_arrays(
                    sizes_to_offsets(is_needed @ group_counts), groups
                )
                yield batch.append_column("groups", group_lists).filter(
                    is_needed.any(axis=1)
                )

        return data.mapInArrow(
            replicate, "vec_id long, vector array<long>, groups array<long>"
        )


def _get_vector_bounds(rows: DataFrame) -> Row:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    width = F.max(F.size("vector"))
    norm = sqrt(F.max(squared_norm))
    return rows.agg(width.alias("width"), norm.alias("norm")).first()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _augment_queries(vectors: np.ndarray) -> np.ndarray:
    norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    return np.column_stack([vectors / norms, np.zeros(len(vectors))])


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_norm_sums = np.square(left).sum(axis=1)[:, None] + np.square(right).sum(
        axis=1
    )
    return np.sqrt(np.maximum(0, squared_norm_sums - 2 * left @ right.T))


def _smallest_k_per_row(
    values: np.ndarray, ids: np.ndarray, count: int
) -> tuple[np.ndarray, ...]:
    """Return (row, id, value) arrays for each row's `count` lowest-valued distinct column ids."""
    order = np.argsort(ids)
    id_starts = np.flatnonzero(changes(ids[order]))
    if len(id_starts) < len(ids):
        values = np.minimum.reduceat(values[:, order], id_starts, axis=1)
        ids = ids[order[id_starts]]
    kth = min(count, len(ids)) - 1
    rows, columns = np.nonzero(
        values <= np.partition(values, kth, axis=1)[:, kth, None]
    )
    candidates = rows, ids[columns], values[rows, columns]
    top_indices = _top_k_indices_per_group(rows, candidates[1:], count)
    return tuple(column[top_indices] for column in candidates)


def _top_k_indices_per_group(
    groups: np.ndarray, keys: Sequence[np.ndarray], count: int
) -> np.ndarray:
    """Return the indices of each group's first `count` entries by `keys` (primary key last)."""
    order = np.lexsort([*keys, groups])
    return order[
        np.arange(len(order)) - np.searchsorted(groups[order], groups[order]) < count
    ]
