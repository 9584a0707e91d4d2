"""Tests that the approximate jobs stay within their documented error bounds."""

import numpy as np
import pytest

from hearthline.cross_checks import get_cross_check_sql
from hearthline.plans import estimates, staging
from tests.support import (
    force_large_data_paths,
    assert_same_table,
    run_sql,
    count_shuffled_rows,
    zip_row,
    zip_table,
)


def assert_valid_percentiles(percentiles, values) -> None:
    sorted_values = np.sort(values)
    rows = percentiles.sort_values("pct")
    count = len(sorted_values)
    boundaries = rows.boundary.to_numpy()
    assert rows.pct.tolist() == list(range(101)) and set(rows.zips) == {count}
    assert (boundaries[0], boundaries[-1]) == (sorted_values[0], sorted_values[-1])
    assert np.isin(boundaries, sorted_values).all() and (np.diff(boundaries) >= 0).all()
    ranks = np.arange(101) * count / 100
    tolerance = 0.002 * count + 1
    assert (
        np.searchsorted(sorted_values, boundaries, "left") + 1 <= ranks + tolerance
    ).all()
    assert (
        np.searchsorted(sorted_values, boundaries, "right") >= ranks - tolerance
    ).all()


def test_percentiles_are_within_tolerance_for_every_month(spark, awkward_dir):
    staged = run_sql(
        get_cross_check_sql(staging.staged_values), awkward_dir
    ).to_pandas()
    percentiles = estimates.approx_value_percentiles(spark, awkward_dir).toPandas()
    assert set(percentiles.month) == set(staged.month)
    for month, rows in percentiles.groupby("month"):
        assert_valid_percentiles(rows, staged.home_value[staged.month == month])


def test_percentiles_are_within_tolerance_when_input_exceeds_sketch_size(spark, inputs):
    values = np.random.default_rng(2).lognormal(13, 0.5, 60_000).round(-2)
    input_dir = inputs(
        zip_values=zip_table([zip_row(n, [value]) for n, value in enumerate(values)])
    )
    assert_valid_percentiles(
        estimates.approx_value_percentiles(spark, input_dir).toPandas(), values
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_metro_medians_are_within_one_percent_regardless_of_group_limit(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    exact = run_sql(
        f"""
        SELECT metro, month, count(*) AS zips, quantile_disc(home_value, 0.5) AS median_value
        FROM ({get_cross_check_sql(staging.staged_values)})
        WHERE metro IS NOT NULL
        GROUP BY ALL
        """,
        input_dir,
    ).to_pandas()
    medians_df = estimates.approx_metro_medians(spark, input_dir)
    with force_large_data_paths(spark):
        assert_same_table(
            estimates.approx_metro_medians(spark, input_dir).toArrow(),
            medians_df.toArrow(),
        )
    estimated = medians_df.toPandas()
    joined = estimated.merge(
        exact, on=["metro", "month", "zips"], suffixes=("", "_exact")
    )
    assert len(joined) == len(exact) == len(estimated)
    np.testing.assert_allclose(
        joined.median_value, joined.median_value_exact, rtol=0.008
    )


def test_small_metros_shuffle_no_more_rows_than_they_output(spark, inputs):
    rows = [
        zip_row(code, [1e5 * 1.01**code] * 24, metro=f"M{code % 10}")
        for code in range(200)
    ]
    medians_df = estimates.approx_metro_medians(
        spark, inputs(zip_values=zip_table(rows))
    )
    assert 0 < count_shuffled_rows(medians_df) <= medians_df.count() == 240


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_distinct_zip_counts_are_within_tolerance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    exact = run_sql(
        """
        SELECT if(s IS NULL, 'nation', 'state') AS geo_level, coalesce(s, 'ALL') AS state,
               coalesce(r, 'ALL') AS release, count(*) AS deliveries, count(DISTINCT z) AS zips
        FROM (SELECT state AS s, strftime(published_at, '%Y-%m') AS r, region_name AS z
              FROM value_feed
              WHERE state IS NOT NULL)
        GROUP BY CUBE (s, r)
        """,
        input_dir,
    ).to_pandas()
    estimated = estimates.approx_zip_coverage(spark, input_dir).toPandas()
    joined = exact.merge(estimated)
    assert len(joined) == len(exact) == len(estimated)
    assert (
        (joined.approx_zips - joined.zips).abs() <= np.maximum(2, 0.05 * joined.zips)
    ).all()
