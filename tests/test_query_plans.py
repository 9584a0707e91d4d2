"""Check the physical plan properties that determine how the jobs scale."""

import re

import pytest

from hearthline.plans import boom, coverage, feed, marts, national, staging, zips
from hearthline.plans.long_tables import MARKET_MEASURES
from hearthline.settings import DEFAULTS
from hearthline.sources import wide
from hearthline.sources.inputs import read_downloads
from tests.support import get_physical_plan


def get_plan_operators(df) -> list[str]:
    return re.findall(
        r"^\(\d+\) (Exchange|Generate|Window)", get_physical_plan(df), re.MULTILINE
    )


@pytest.fixture(autouse=True)
def scan_as_if_large(monkeypatch):
    monkeypatch.setattr(wide, "tasks_for_small_scan", lambda *_: None)


@pytest.fixture
def growth_mart(spark, sample_dir):
    return marts.build_growth_mart(
        staging.read_staged_panel(spark, sample_dir, DEFAULTS)
    )


def test_growth_mart_needs_no_shuffle_or_sort(growth_mart):
    plan = get_physical_plan(growth_mart)
    assert not re.search("Exchange|Sort|Window|Python", plan)
    assert plan.count("arrays_zip") == 1


@pytest.mark.parametrize(
    "job",
    [
        staging.staged_values,
        coverage.coverage_gaps,
        coverage.row_lag_audit,
        zips.zip_drawdowns,
    ],
)
def test_per_zip_jobs_need_no_shuffle(spark, sample_dir, job):
    assert "Exchange" not in get_physical_plan(job(spark, sample_dir))


def test_metro_filter_is_pushed_down_through_outer_joins_to_all_scans(
    spark, sample_dir
):
    spread_df = marts.build_focus_spread_mart(
        read_downloads(spark, sample_dir, *MARKET_MEASURES), DEFAULTS
    )
    assert get_physical_plan(spread_df).count("PushedFilters: [In(region_name") == 3


def test_boom_summary_prunes_scan_to_two_month_columns(spark, sample_dir):
    (schema,) = re.findall(
        "ReadSchema: (.*)", get_physical_plan(boom.boom_summary(spark, sample_dir))
    )
    assert re.findall(r"m\d{4}_\d\d", schema) == ["m2012_01", "m2026_07"]


def test_top_movers_are_limited_before_the_shuffle(spark, sample_dir):
    plan = get_physical_plan(zips.metro_top_movers(spark, sample_dir))
    assert re.search("row_number.*5, Partial", plan)


@pytest.mark.parametrize("job", [feed.medians_as_known])
def test_panels_are_not_broadcast_regardless_of_size_estimate(spark, sample_dir, job):
    assert "Broadcast" not in get_physical_plan(job(spark, sample_dir))


def test_decline_breadth_shuffles_only_aggregated_counts(spark, sample_dir):
    operators = get_plan_operators(national.decline_breadth(spark, sample_dir))
    assert operators == ["Generate", "Generate", "Exchange"]
