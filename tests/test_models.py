"""Validate the models against brute-force reference results and held-out data."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from hearthline.models import (
    backfill,
    decline_risk,
    forecast,
    profiles,
    regimes,
    state_trends,
)
from hearthline.models.linear import LinearModel
from hearthline.operators.kmeans import kmeans
from hearthline.operators.neighbors import (
    partition_into_buckets,
    find_nearest_neighbors,
)
from hearthline.plans.long_tables import MARKET_MEASURES
from hearthline.plans.staging import build_staged_panel
from hearthline.settings import DEFAULTS
from hearthline.sources.store import Store
from tests.support import (
    force_large_data_paths,
    make_df,
    market_table,
    month,
    collect_sorted,
    session_conf,
    zip_row,
    zip_table,
)

POINTS_SCHEMA = "id long, vector array<double>"


def read_staged_matrix(input_dir: str) -> pd.DataFrame:
    """Return the staged values with one row per zip code and one column per month."""
    wide_pdf = pd.read_parquet(f"{input_dir}/zip_values.parquet")
    values = wide_pdf.set_index(wide_pdf.region_name.astype(str).str.zfill(5)).filter(
        regex="^m2"
    )
    return values.where(np.isfinite(values) & (values > 10_000))


def compute_july_profiles(input_dir: str) -> pd.DataFrame:
    july_values = read_staged_matrix(input_dir)[
        [f"m{year}_07_31" for year in range(2016, 2027)]
    ].dropna()
    return july_values.pct_change(axis=1).iloc[:, 1:].clip(-0.6, 0.6)


def smallest_distances(vectors: np.ndarray, k: int) -> np.ndarray:
    distances = (np.linalg.norm(vectors - vector, axis=1) for vector in vectors)
    return np.array([np.sort(row)[1 : k + 1] for row in distances])


def perturb_future_months(path: str, cutoff_column: str) -> pa.Table:
    table = pq.read_table(path)
    for index, name in enumerate(table.column_names):
        if name.startswith("m2") and name > cutoff_column:
            table = table.set_column(index, name, pa.array([77_777.0] * len(table)))
    return table


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_similar_zips_match_brute_force_neighbors(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    rates = compute_july_profiles(input_dir).sort_index()
    result = (
        profiles.similar_zips(spark, input_dir)
        .toPandas()
        .sort_values(["zip_code", "place"])
    )
    assert (result.zip_code != result.similar_zip).all()
    assert not result.duplicated(["zip_code", "similar_zip"]).any()
    diffs = (
        rates.loc[result.zip_code].to_numpy() - rates.loc[result.similar_zip].to_numpy()
    )
    np.testing.assert_allclose(
        result.distance, np.linalg.norm(diffs, axis=1), atol=1e-12
    )
    np.testing.assert_allclose(
        result.distance, smallest_distances(rates.to_numpy(), 5).ravel(), atol=1e-12
    )


def test_neighbors_handle_duplicate_points_and_an_outlier(spark):
    vectors = np.random.default_rng(4).normal(size=(4500, 4))
    vectors[:1500], vectors[1500:2000, 0], vectors[-1] = vectors[0], 0.0, 50.0
    result = find_nearest_neighbors(
        make_df(spark, enumerate(vectors.tolist()), POINTS_SCHEMA), 5
    ).toPandas()
    result = result.sort_values(["id", "place"])
    np.testing.assert_allclose(
        result.distance, smallest_distances(vectors, 5).ravel(), atol=1e-12
    )
    assert result.neighbor[result.id == 2].tolist() == [0, 1, 3, 4, 5]
    assert result.neighbor[result.id == 900].tolist() == [0, 1, 2, 3, 4]


def test_neighbors_have_high_recall_across_many_buckets(spark):
    vectors = np.random.default_rng(5).normal(size=(6000, 10))
    points_df = make_df(spark, enumerate(vectors.tolist()), POINTS_SCHEMA)
    result = (
        find_nearest_neighbors(points_df, 5, box_points=300)
        .toPandas()
        .sort_values(["id", "place"])
    )
    assert not result.duplicated(["id", "neighbor"]).any()
    fifth_nearest = smallest_distances(vectors, 5)[:, -1:]
    assert (
        result.distance.to_numpy().reshape(6000, 5) <= fifth_nearest + 1e-12
    ).mean() > 0.95


def test_buckets_are_split_until_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr("hearthline.operators.neighbors._HALVINGS_PER_PASS", 2)
    vectors = np.random.default_rng(7).lognormal(size=(3000, 3))
    points_df = make_df(spark, enumerate(vectors.tolist()), POINTS_SCHEMA).selectExpr(
        "1L AS box", "*"
    )
    sizes = (
        partition_into_buckets(points_df, 100)
        .groupBy("box")
        .count()
        .toPandas()["count"]
    )
    assert sizes.sum() == 3000 and sizes.between(10, 100).all()


def test_neighbors_handle_near_duplicate_points(spark):
    rng = np.random.default_rng(9)
    noise_scales = np.repeat([1e-16, 1e-10, 0.1], 1500)[:, None]
    vectors = 0.05 + noise_scales * rng.normal(size=(4500, 10))
    result = find_nearest_neighbors(
        make_df(spark, enumerate(vectors.tolist()), POINTS_SCHEMA), 5
    ).toPandas()
    distances = result.sort_values(["id", "place"]).distance
    np.testing.assert_allclose(
        distances, smallest_distances(vectors, 5).ravel(), atol=1e-14
    )


def test_neighbors_include_all_other_points_when_fewer_than_k(spark):
    result = find_nearest_neighbors(
        make_df(spark, [(1, [0.0]), (2, [3.0])], POINTS_SCHEMA), 5
    )
    assert collect_sorted(result, "id", "neighbor", "distance") == [
        (1, 2, 3),
        (2, 1, 3),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_growth_clusters_converge_and_beat_quantile_baseline(
    spark, request, output_dir, tables
):
    input_dir = request.getfixturevalue(tables)
    result = profiles.zip_growth_clusters(spark, input_dir, output_dir).toPandas()
    rates = compute_july_profiles(input_dir)
    assert sorted(result.zip_code) == sorted(rates.index)
    vectors = rates.loc[result.zip_code].to_numpy()
    labels = result.cluster_id.to_numpy() - 1

    centroids = np.array([vectors[labels == label].mean(axis=0) for label in range(6)])
    stored_rows = collect_sorted(Store(spark, output_dir).table("market_types").read())
    np.testing.assert_allclose(
        [centroid for _, centroid in stored_rows], centroids, atol=1e-11
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        result.distance, distances[range(len(labels)), labels], atol=1e-11
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    quantile_groups = np.array_split(vectors[np.argsort(vectors.sum(axis=1))], 6)
    baseline_inertia = sum(
        len(group) * group.var(axis=0).sum() for group in quantile_groups
    )
    assert (result.distance**2).sum() <= baseline_inertia


@pytest.mark.parametrize(("distinct", "used"), [(6, 6), (3, 3)])
def test_kmeans_avoids_empty_clusters_when_most_points_are_duplicates(
    spark, distinct, used
):
    vectors = [[0.1, 0.1]] * 50 + [[step, -step] for step in np.arange(1.0, distinct)]
    clustered_df, _ = kmeans(make_df(spark, enumerate(vectors), POINTS_SCHEMA), 2, 6)
    assert len(set(collect_sorted(clustered_df, "cluster_id"))) == used


def test_kmeans_is_independent_of_partitioning_and_ansi_mode(spark):
    points_df = make_df(
        spark,
        enumerate(np.random.default_rng(6).normal(size=(60, 2)).tolist()),
        POINTS_SCHEMA,
    )
    expected = collect_sorted(kmeans(points_df.repartition(1), 2, 3)[0])
    with session_conf(spark, {"spark.sql.ansi.enabled": "false"}):
        assert collect_sorted(kmeans(points_df.repartition(7), 2, 3)[0]) == expected


@pytest.mark.parametrize("group_rows", [20, 50_000])
def test_constant_mix_index_matches_full_least_squares_solution(
    spark, inputs, group_rows
):
    rng = np.random.default_rng(8)
    values = np.where(
        rng.random((15, 9)) < 0.7, rng.lognormal(12, 0.4, (15, 9)), np.nan
    )
    zips, months = np.nonzero(~np.isnan(values))
    design_matrix = np.c_[np.eye(15)[zips], np.eye(9)[months]]
    effects = np.linalg.lstsq(design_matrix, np.log(values[zips, months]))[0][15:]

    input_dir = inputs(
        zip_values=zip_table([zip_row(n, row) for n, row in enumerate(values)])
    )
    with force_large_data_paths(spark, group_rows):
        index_df = state_trends.constant_mix_index(spark, input_dir)
    rows = collect_sorted(index_df, "month", "zips", "index_100")
    assert [row[1] for row in rows] == np.bincount(months).tolist()
    assert [row[2] for row in rows] == pytest.approx(
        100 * np.exp(effects - effects[0]), rel=1e-9
    )


def test_constant_mix_index_uses_separate_bases_for_disconnected_months(spark, inputs):
    rows = [
        zip_row(1, [1e5, None, 2e5]),
        zip_row(2, [None, None, 3e5, 500.0, 6e5]),
        zip_row(3, [None, 1e5, None, None, None, 1.5e5]),
        zip_row(4, [], "BC"),
        zip_row(5, [1e5], None),
    ]
    result = collect_sorted(
        state_trends.constant_mix_index(spark, inputs(zip_values=zip_table(rows)))
    )
    bases = {0: 0, 1: 1, 2: 0, 4: 0, 5: 1}
    assert [(row[1], row[3]) for row in result] == [
        (month(a), month(b)) for a, b in bases.items()
    ]
    assert [row[4] for row in result] == pytest.approx([100, 100, 200, 400, 150])


def test_forecast_beats_naive_baseline_without_data_leakage(
    spark, sample_dir, inputs, output_dir
):
    forecast_df = forecast.zip_growth_forecast(spark, sample_dir, output_dir)
    result = forecast_df.toPandas()
    assert set(result.zip_code) == set(
        read_staged_matrix(sample_dir).m2025_07_31.dropna().index
    )
    model_error = (result.forecast_value / result.actual_value - 1).abs().median()
    baseline_error = (result.last_value / result.actual_value - 1).abs().median()
    assert model_error <= 0.7 * baseline_error

    store = Store(spark, output_dir)
    metrics = dict(
        collect_sorted(store.table("forecast_errors").read(), "method", "median_error")
    )
    assert metrics == pytest.approx({"model": model_error, "no_change": baseline_error})
    assert LinearModel.load(store.table("forecast_model")).weights["pace_1m"] > 0

    perturbed_table = perturb_future_months(
        f"{sample_dir}/zip_values.parquet", "m2025_07_31"
    )
    perturbed_forecast_df = forecast.zip_growth_forecast(
        spark, inputs(zip_values=perturbed_table)
    )
    columns = ("zip_code", "forecast_value")
    assert collect_sorted(perturbed_forecast_df, *columns) == collect_sorted(
        forecast_df, *columns
    )


def test_forecast_model_trains_on_every_month_of_history(spark):
    values = 2e5 * np.exp(
        np.random.default_rng(3).normal(0.004, 0.01, (5, 40)).cumsum(axis=1)
    )

    def fit_weights(masked_month: int) -> tuple:
        rows = np.where(np.arange(40) == masked_month, np.nan, values)
        wide_df = spark.createDataFrame(
            zip_table([zip_row(*indexed_row) for indexed_row in enumerate(rows)])
        )
        return tuple(
            forecast.fit_growth_model(
                build_staged_panel(wide_df, DEFAULTS)
            ).weights.values()
        )

    assert len({fit_weights(masked_month) for masked_month in (-1, 18, 19, 20)}) == 4


def test_forecast_is_robust_to_invalid_values(spark, awkward_dir):
    result = (
        forecast.zip_growth_forecast(spark, awkward_dir)
        .toPandas()
        .set_index("zip_code")
    )
    staged_pdf = read_staged_matrix(awkward_dir).dropna(subset="m2025_07_31")
    assert sorted(result.index) == sorted(staged_pdf.index)
    np.testing.assert_array_equal(
        result.actual_value, staged_pdf.m2026_07_31[result.index]
    )
    assert (result.forecast_value / result.last_value).between(0.5, 2).all()


def test_forecast_falls_back_to_last_value_without_history(spark, inputs):
    input_dir = inputs(zip_values=zip_table([zip_row(1, [2e5])]))
    settings = replace(DEFAULTS, forecast_origin=month(0))
    forecast_df = forecast.zip_growth_forecast(spark, input_dir, settings=settings)
    assert collect_sorted(forecast_df) == [("00001", 2e5, 2e5, None)]


def test_risk_meets_auc_threshold_without_data_leakage(
    spark, sample_dir, inputs, output_dir
):
    risk_df = decline_risk.metro_decline_risk(spark, sample_dir, output_dir)
    result = risk_df.toPandas()
    assert result.risk.between(0, 1).all() and "Whole Nation" not in set(result.metro)
    positives, negatives = (
        result.risk[result.declined.eq(label)].to_numpy() for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc >= 0.75
    score_df = Store(spark, output_dir).table("decline_risk_score").read()
    assert collect_sorted(score_df) == [
        (len(positives), len(negatives), pytest.approx(auc))
    ]

    perturbed_tables = {
        name: perturb_future_months(f"{sample_dir}/{name}.parquet", "m2025_06_30")
        for name in MARKET_MEASURES
    }
    perturbed_risk_df = decline_risk.metro_decline_risk(
        spark, inputs(**perturbed_tables)
    )
    assert collect_sorted(perturbed_risk_df, "metro", "risk") == collect_sorted(
        risk_df, "metro", "risk"
    )


def test_risk_learns_from_price_cuts_despite_invalid_values(spark, inputs):
    rng = np.random.default_rng(10)
    cuts = np.clip(0.2 + rng.normal(0, 0.02, (120, 48)).cumsum(axis=1), 0, 1)
    sales = 3e5 * np.exp(
        (0.05 * (0.2 - cuts) + rng.normal(0, 0.005, cuts.shape)).cumsum(axis=1)
    )
    tables = {}
    for name, values in zip(MARKET_MEASURES, (sales, sales * 1.02, cuts)):
        invalid_values = rng.choice([np.nan, np.inf, 0.0, -1.0], values.shape)
        dirty_values = np.where(rng.random(values.shape) < 0.03, invalid_values, values)
        tables[name] = market_table(
            {f"Metro {n}, KV": row for n, row in enumerate(dirty_values)}
        )
    settings = replace(DEFAULTS, risk_origin=month(35))
    risk_df = decline_risk.metro_decline_risk(
        spark, inputs(**tables), settings=settings
    )
    assert all(0 <= risk <= 1 for (risk,) in collect_sorted(risk_df, "risk"))
    assert decline_risk.roc_area(risk_df, "risk", "declined").first().roc_area > 0.85


def test_risk_scores_metro_missing_from_other_tables(spark, inputs):
    tables = {name: market_table({name: [1.0]}) for name in MARKET_MEASURES}
    settings = replace(DEFAULTS, risk_origin=month(0))
    risk_df = decline_risk.metro_decline_risk(
        spark, inputs(**tables), settings=settings
    )
    assert collect_sorted(risk_df) == [("metro_sale_prices", 0.5, None)]


def test_backfill_recovers_held_out_years(spark, sample_dir, inputs):
    expected = read_staged_matrix(sample_dir)
    wide_pdf = pd.read_parquet(f"{sample_dir}/zip_values.parquet")
    masked_columns = [*expected.columns[:60], *expected.columns[200:224]]
    wide_pdf.loc[::5, masked_columns] = np.nan
    filled = backfill.backfill_missing_history(
        spark, inputs(zip_values=pa.table(wide_pdf))
    ).toPandas()

    panel = filled.pivot(index="zip_code", columns="month", values="home_value")
    panel.columns = expected.columns
    assert panel.notna().all(axis=None)
    error = (panel / expected[::5] - 1)[masked_columns].abs().stack().median()
    bfill_baseline = (
        expected[::5]
        .drop(columns=masked_columns)
        .reindex(columns=expected.columns)
        .bfill(axis=1)
    )
    assert (
        error
        < 0.03
        < 0.5
        * (bfill_baseline / expected[::5] - 1)[masked_columns].abs().stack().median()
    )


def test_backfill_uses_peer_growth_interpolates_gaps_and_flags_estimates(spark, inputs):
    rows = [
        zip_row(1, [1e5 * 1.05**step for step in range(5)]),
        zip_row(2, [None, 2.1e5, 0.0, 2.1e5, math.nan], None, None, None),
        zip_row(3, []),
    ]
    filled = collect_sorted(
        backfill.backfill_missing_history(spark, inputs(zip_values=zip_table(rows)))
    )
    assert [row[2] for row in filled[5:]] == pytest.approx(
        [2e5, 2.1e5, 2.1e5, 2.1e5, 2.205e5]
    )
    assert [row[3:] for row in filled[5:]] == [
        (True, "before_start", 1),
        (False, "observed", 0),
        (True, "gap", 1),
        (False, "observed", 0),
        (True, "after_end", 1),
    ]


def test_backfill_limits_zips_per_partition(spark, inputs):
    input_dir = inputs(
        zip_values=zip_table([zip_row(code, [1e5, None]) for code in range(1000)])
    )
    with force_large_data_paths(spark, group_rows=200):
        filled = backfill.backfill_missing_history(spark, input_dir)
        filled = filled.withColumn("task", spark_partition_id()).toPandas()
    assert filled.home_value.tolist() == pytest.approx([1e5] * 2000)
    assert filled.groupby("task").zip_code.nunique().max() <= 40


def test_regimes_match_known_market_cycle(spark, inputs):
    levels = [100, 105, 110, 103, 96, 97, 95, 100, 106, 112, 118, 116, 114, 115]
    rows = [
        zip_row(1, [1e3 * level for level in levels]),
        zip_row(2, [2e5, 1.9e5, 1.9e6, 1.81e5, 1.85e5], metro="Falls first, KV"),
    ]
    periods = regimes.market_regime_periods(spark, inputs(zip_values=zip_table(rows)))
    assert collect_sorted(periods, "metro", "start_month", "end_month", "regime") == [
        ("Falls first, KV", month(0), month(3), "correction"),
        ("Falls first, KV", month(4), month(4), "recovery"),
        (rows[0]["metro"], month(0), month(2), "boom"),
        (rows[0]["metro"], month(3), month(6), "crash"),
        (rows[0]["metro"], month(7), month(8), "recovery"),
        (rows[0]["metro"], month(9), month(10), "boom"),
        (rows[0]["metro"], month(11), month(13), "correction"),
    ]


def test_boom_requires_growth_and_recovery_lasts_until_all_time_high(spark, inputs):
    metros = {
        "Drifts": [100 - 0.15 * step for step in range(12)],
        "Level": [100] * 3,
        "Never back": [100, 92, 85, 78, 72, 75, 72, 76, 78, 80],
    }
    rows = [
        zip_row(code, [1e3 * level for level in metros[name]], metro=name)
        for code, name in enumerate(metros)
    ]
    periods = regimes.market_regime_periods(spark, inputs(zip_values=zip_table(rows)))
    assert collect_sorted(periods, "metro", "start_month", "regime") == [
        ("Drifts", month(0), "correction"),
        ("Level", month(0), "flat"),
        ("Never back", month(0), "crash"),
        ("Never back", month(5), "recovery"),
        ("Never back", month(6), "correction"),
        ("Never back", month(7), "recovery"),
    ]


def test_single_month_metro_wide_drop_is_classified_as_crash_and_backfilled(
    spark, inputs
):
    rows = [zip_row(code, [2e5, 2e5, 1.7e5, 1.7e5]) for code in range(1, 21)]
    rows += [
        zip_row(0, [None, None, None, 8.5e4]),
        zip_row(21, [2e5, 2e6, 1.7e6, 1.7e6]),
    ]
    input_dir = inputs(zip_values=zip_table(rows))
    periods = regimes.market_regime_periods(spark, input_dir)
    assert collect_sorted(periods, "regime", "change") == [
        ("crash", pytest.approx(-0.15))
    ]
    filled = collect_sorted(backfill.backfill_missing_history(spark, input_dir))
    assert [row[2] for row in filled[:4]] == pytest.approx([1e5, 1e5, 8.5e4, 8.5e4])


def test_regime_periods_do_not_overlap_and_labels_match_change_direction(
    spark, sample_dir
):
    periods = regimes.market_regime_periods(spark, sample_dir).toPandas()
    periods = periods.sort_values(["metro", "start_month"])
    same_metro = periods.metro == periods.metro.shift()
    assert (
        periods.start_month[same_metro] > periods.end_month.shift()[same_metro]
    ).all()
    assert set(periods.regime[periods.change != 0]) == {
        "boom",
        "crash",
        "recovery",
        "correction",
    }
    assert (periods.change[periods.regime.isin(["boom", "recovery"])] > 0).all()
    assert (periods.change[periods.regime.isin(["crash", "correction"])] < 0).all()


@pytest.mark.parametrize(
    "job",
    [
        profiles.similar_zips,
        profiles.zip_growth_clusters,
        forecast.zip_growth_forecast,
        decline_risk.metro_decline_risk,
    ],
)
def test_models_accept_empty_tables(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
