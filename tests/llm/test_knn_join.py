import duckdb
import numpy as np
import pytest

from hearthline.cross_checks import get_cross_check_sql
from hearthline.llm import knn_join, queries
from hearthline.llm.knn_join import top_k_join
from hearthline.scratch import materialize
from tests.llm import brute_force
from tests.llm.support import make_df, sorted_tuples, with_clashing_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def run_top_k_join(spark, query_rows, data, k, **options):
    dfs = (
        with_clashing_columns(make_df(spark, rows, VECTORS_SCHEMA))
        for rows in (query_rows, data)
    )
    return sorted_tuples(top_k_join(*dfs, k, **options).collect())


def run_reference_sql(path):
    connection = duckdb.connect()
    connection.read_parquet(path).create_view("embeddings")
    return sorted_tuples(
        connection.sql(get_cross_check_sql(queries.nearest_embeddings)).fetchall()
    )


def test_sample_embeddings_match_sql(spark, sample_dir):
    actual = queries.nearest_embeddings(spark, sample_dir).collect()
    assert sorted_tuples(actual) == run_reference_sql(
        f"{sample_dir}/embeddings.parquet"
    )


def test_excludes_null_and_non_finite_embeddings(spark, tmp_path):
    invalid_embeddings = [None, [None, 1.0], [float("nan"), 1.0], [float("-inf"), 1.0]]
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        *zip((50, 100, 150, 200), invalid_embeddings),
    ]
    make_df(spark, rows, "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert queries.nearest_embeddings(spark, str(tmp_path)).collect() == [
        (0, 1, 1, 127 * 256)
    ]


def test_clustered_data_gives_exact_results_with_low_replication(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centers = 1000 * np.vstack([np.eye(6), -np.eye(6)]).astype(int)
    points = centers[rng.integers(12, size=3000)] + rng.integers(-9, 10, (3000, 6))
    data = list(enumerate(points.tolist()))
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(knn_join, "materialize", materialize_spy)
    actual = run_top_k_join(
        spark, data[::10], data, 4, pivots=60, group_queries=25, block_rows=100
    )
    assert actual == sorted_tuples(brute_force.top_k(data[::10], data, 4))
    assert materialized_dfs[-1].selectExpr("avg(size(groups))").first()[0] < 4


def test_handles_ties_varying_norms_and_skewed_cell(spark):
    rng = np.random.default_rng(2)
    points = rng.integers(-3, 4, (400, 3)) * rng.integers(0, 30, (400, 1))
    data = list(enumerate(points.tolist() + [[90, 90, 90]] * 200))
    actual = run_top_k_join(
        spark, data[::3], data, 5, pivots=16, group_queries=20, block_rows=150
    )
    assert actual == sorted_tuples(brute_force.top_k(data[::3], data, 5))


def test_edge_case_rows(spark):
    data = [
        (1, [2**30, 1]),
        (2, [2**30, 2]),
        (3, [5]),
        (4, []),
        (5, None),
        (6, [None]),
        (None, [9]),
    ]
    actual = run_top_k_join(spark, [data[0]] * 2, data + [data[1], (3, [1])], 9)
    assert actual == [(1, 1, 2, 2**60 + 2), (1, 2, 3, 5 * 2**30), (1, 3, 4, 0)]


def test_empty_tables_and_overflow(spark):
    assert (
        run_top_k_join(spark, [], [(1, [1])], 5)
        == run_top_k_join(spark, [(1, [1])], [], 5)
        == []
    )
    with pytest.raises(ValueError, match="overflow"):
        run_top_k_join(spark, [(1, [2**40])], [(2, [2**40])], 5)
