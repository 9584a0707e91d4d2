"""Tests for staging, marts and dashboard metrics on inputs small enough to verify by hand."""

from dataclasses import replace

from hearthline.plans import anomalies, boom, coverage, marts, staging, zips
from hearthline.settings import DEFAULTS
from tests.support import month, collect_sorted, zip_row, zip_table

RISING_VALUES = [100_000.0 + 1_000 * step for step in range(14)]


def make_yoy_series(growth_rate: float) -> list[float]:
    return [100_000.0] * 12 + [100_000.0 * (1 + growth_rate)]


def test_value_floor_is_exclusive_and_audit_reports_share_of_all_values(spark, inputs):
    input_dir = inputs(
        zip_values=zip_table([zip_row(1, [9_999.0, 10_000.0, 10_000.01, 5e4, None])])
    )
    assert collect_sorted(staging.floor_audit(spark, input_dir)) == [(4, 2, 0.5)]
    staging.staged_values(spark, input_dir)
    assert collect_sorted(spark.sql("SELECT home_value FROM staged_values")) == [
        (10_000.01,),
        (5e4,),
    ]


def test_zip_growth_computes_expected_metrics(spark, inputs):
    growth_df = marts.zip_growth(
        spark, inputs(zip_values=zip_table([zip_row(1, RISING_VALUES)]))
    )
    rows = collect_sorted(growth_df, "month", "value_prior_year", *marts.GROWTH_METRICS)
    assert rows[0] == (month(0), None, None, 100_000, 1)
    assert rows[12] == (month(12), 100_000, 0.12, 106_500, 1.12)


def test_prior_year_value_lags_twelve_rows_even_across_a_gap(spark, inputs):
    input_dir = inputs(
        zip_values=zip_table(
            [zip_row(1, [*RISING_VALUES[:4], 500.0, *RISING_VALUES[5:]])]
        )
    )
    prior_values = collect_sorted(
        marts.zip_growth(spark, input_dir), "month", "value_prior_year"
    )
    assert prior_values[-2:] == [(month(12), None), (month(13), 100_000)]
    assert collect_sorted(coverage.coverage_gaps(spark, input_dir)) == [
        ("00001", month(4), month(4), 1, 1, 103_000, 105_000)
    ]
    assert collect_sorted(coverage.row_lag_audit(spark, input_dir)) == [
        ("00001", month(13), month(0), 13, 0.13, 12 / 101)
    ]


def test_benchmark_ranks_among_peers_and_emits_a_row_per_focus_peer(spark, inputs):
    rows = [
        zip_row(1, make_yoy_series(0.25), "BC", "Alder, BC"),
        zip_row(2, make_yoy_series(0.25), "BC", "Kelvarra Falls, BC"),
        zip_row(3, make_yoy_series(0.125)),
        zip_row(4, [None] * 13 + [2e5], "BC", None),
    ]
    benchmark = collect_sorted(
        marts.metro_benchmark(spark, inputs(zip_values=zip_table(rows)))
    )
    assert benchmark[11:] == [
        (month(11), 100_000, 100_000, 100_000, None, None),
        (month(12), 112_500, 112_500, 125_000, 0.125, 3),
        (month(12), 112_500, 112_500, 125_000, 0.25, 1),
        (month(13), None, None, 200_000, None, None),
    ]


def test_middle_band_bounds_are_inclusive(spark, inputs):
    bases_and_factors = [(1e5, 4), (1.5e5, 3), (3e5, 2), (4e5, 2)]
    rows = [
        zip_row(n, [base, base * factor])
        for n, (base, factor) in enumerate(bases_and_factors)
    ]
    settings = replace(DEFAULTS, boom_base_month=month(0))
    summary_df = boom.boom_summary(spark, inputs(zip_values=zip_table(rows)), settings)
    assert collect_sorted(summary_df) == [
        ("high", 1, 2, 0, 0),
        ("low", 1, 4, 1, 1),
        ("middle", 2, 2.5, 1, 0),
    ]


def test_swings_are_classified_by_subsequent_values(spark, inputs):
    values = [1e5, 1e6, 1e5, 1e5, 3e5, 3e5, 3e5, 3e5, 9e5]
    input_dir = inputs(zip_values=zip_table([zip_row(1, values)]))
    assert collect_sorted(
        anomalies.swing_causes(spark, input_dir), "month", "cause"
    ) == [
        (month(1), "slip"),
        (month(2), "rebound"),
        (month(4), "jump"),
        (month(8), "unconfirmed"),
    ]
    assert collect_sorted(anomalies.frozen_value_runs(spark, input_dir)) == [
        ("00001", month(4), month(7), 4, 3e5)
    ]
