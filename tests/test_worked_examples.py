"""Test jobs on small synthetic inputs against hand-calculated expected results."""

import math
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pytest import approx

from hearthline.jobs import JOBS
from hearthline.settings import DEFAULTS
from hearthline.sources.store import Store
from hearthline.sources.wide import LayoutError
from tests.support import (
    FOCUS_METRO,
    read_csv_records,
    feed_table,
    lines_table,
    market_table,
    month,
    collect_sorted,
    update,
    zip_row,
    zip_table,
)

HEADER = "RegionName,2020-01-31,2020-06-30"


@pytest.fixture
def run(spark, inputs):
    """Provide a helper that runs a named job on the given inputs and returns its sorted rows."""

    def run_job(name, zips=None, options=None, **tables):
        input_dir = inputs(
            **tables, **({"zip_values": zip_table(zips)} if zips else {})
        )
        return collect_sorted(JOBS[name](spark, input_dir, **options or {}))

    return run_job


@pytest.mark.parametrize(
    ("name", "download"),
    [
        ("sale_price_long", "metro_sale_prices"),
        ("list_price_long", "metro_list_prices"),
        ("price_cut_long", "metro_price_cuts"),
    ],
)
def test_market_long_tables_keep_zeros_and_drop_non_finite_values(run, name, download):
    table = market_table({"Alder, BC": [0.0, math.nan, None, 2.5], "Empty": [math.inf]})
    assert run(name, **{download: table}) == [
        ("Alder, BC", "msa", None, month(0), 0.0),
        ("Alder, BC", "msa", None, month(3), 2.5),
    ]


def test_boom_regression_slope_is_minus_one_when_final_values_are_equal(run):
    zips = [zip_row(code, [code * 1e5, 8e5]) for code in (1, 2, 4)]
    options = {"settings": replace(DEFAULTS, boom_base_month=month(0))}
    fits = run(
        "boom_regression", [*zips, zip_row(9, [1e5, 2e5], metro="Too small")], options
    )
    assert fits == [(FOCUS_METRO, 3, approx(-1), approx(math.log(8e5)), approx(1))]


def test_header_validation_reports_each_error_type(run):
    files = {
        "a": [HEADER, "1,2,3", "2,3,4"],
        "b": ['"RegionName'],
        "c": ["RegionName,2020-01-31,2020-01-31"],
        "d": ["State,2020-01-31"],
        "e": ["RegionName,Notes"],
        "f": ["RegionName,State"],
    }
    assert run("check_download_headers", download_lines=lines_table(files)) == [
        ("a", "ok", 2, month(0), month(5), 2),
        ("b", "no_header", 0, None, None, 0),
        ("c", "repeated_name", 1, month(0), month(0), 0),
        ("d", "no_region", 1, month(0), month(0), 0),
        ("e", "stray_column", 0, None, None, 0),
        ("f", "no_months", 0, None, None, 0),
    ]


def test_quarantine_reports_each_error_type_and_spot_checks_ignore_other_months(run):
    # These lines are deliberately malformed.
    lines = ["1,5,20000", "", "2,5", ",5,30000", "3,1e5,70000", "4,5,10000"]
    table = lines_table({"a": [HEADER, *lines], "b": ["Notes", "1"]})
    assert run(
        "quarantine_bad_lines", download_lines=pa.concat_tables([table, table])
    ) == [
        ("a", 3, "empty", ""),
        ("a", 4, "shape", "2,5"),
        ("a", 5, "no_region", ",5,30000"),
        ("a", 6, "number", "3,1e5,70000"),
        ("b", 2, "header", "1"),
    ]
    assert run("spot_month_scan") == [(date(2026, 5, 16), month(5), 3, 30_000)]


def test_latest_line_overwrites_entire_region_history(spark, run, output_dir):
    files = {
        "zips_1": [HEADER, "1,10,11", "2,20,21"],
        "zips_2": [HEADER, "00001,,12", "2,broken,0"],
        "zips_cuts": [HEADER, "1,0.5,"],
        "zips_refused": ["Notes"],
        "other": [HEADER, "3,30,31"],
    }
    tables_by_prefix = {"zips_cuts": "price_cut_long", "zips_": "zip_values_long"}
    options = {"output_dir": output_dir, "tables_by_prefix": tables_by_prefix}
    rows = run(
        "consolidate_downloads", options=options, download_lines=lines_table(files)
    )
    assert [row[:4] for row in rows] == [
        ("price_cut_long", "1", month(0), 0.5),
        ("zip_values_long", "00001", month(5), 12),
        ("zip_values_long", "00002", month(0), 20),
        ("zip_values_long", "00002", month(5), 21),
    ]
    skipped = collect_sorted(
        Store(spark, output_dir).table("skipped_files").read(), "file_name", "status"
    )
    assert skipped == [("other", "unmapped"), ("zips_refused", "no_region")]


def test_coverage_counts_zips_entering_and_leaving(run):
    zips = [
        zip_row(1, [1e5, None, 1e5]),
        zip_row(2, [None, 500.0, 1e5]),
        zip_row(3, []),
    ]
    assert run("monthly_coverage", zips) == [
        ("KV", month(0), 3, 1, 0, 1, 0),
        ("KV", month(1), 3, 1, 1, 1, 1),
        ("KV", month(2), 3, 2, 0, 1, 0),
    ]


def test_place_name_variants_map_to_most_frequent_spelling(run):
    zips = [
        zip_row(n, [1e5], county=name)
        for n, name in enumerate(["Ash", "Ash", " ash", "Ásh"])
    ]
    assert run("place_name_variants", zips) == [("county", " ash", 1, "Ash", 2)]


def test_frozen_runs_end_when_value_changes(run):
    a, b = [1e5], [2e5]
    zips = [zip_row(1, 2 * a + 2 * b + 2 * a), zip_row(2, 4 * a + 2 * b + 4 * a)]
    assert run("frozen_value_runs", [*zips, zip_row(3, 2 * a + [None] + 2 * a)]) == [
        ("00002", month(0), month(3), 4, 1e5),
        ("00002", month(6), month(9), 4, 1e5),
    ]


def test_swings_are_classified_relative_to_last_stable_value(run):
    causes = {
        (100, 100, 50, 100, 100): ["rebound"],
        (100, 100, 63, 102, 102): ["rebound"],
        (100, 1000, 100, 1000, 100): ["slip", "rebound", "slip", "rebound"],
        (100, 300, 300, 100, 100): ["jump", "jump"],
        (100, 2000, 250, 250, 900): ["slip", "jump", "unconfirmed"],
    }
    zips = [
        zip_row(code, [1e3 * value for value in values])
        for code, values in enumerate(causes)
    ]
    rows = run("swing_causes", zips)
    assert [[row[-1] for row in rows if int(row[0]) == n] for n in range(5)] == [
        *causes.values()
    ]


def test_detects_changes_between_downloads(run):
    prior = zip_table([zip_row(1, [1e5, 2e5]), zip_row(2, [3e5]), zip_row(3, [])])
    zips = [
        zip_row(1, [1e5, 2.5e5, 4e5]),
        zip_row(2, [], county="Far"),
        zip_row(4, [3e5]),
    ]
    assert run("download_revisions", zips, zip_values_prior=prior) == [
        ("00001", month(1), "revised", 2e5, 2.5e5, 0.25),
        ("00001", month(2), "added", None, 4e5, None),
        ("00002", month(0), "withdrawn", 3e5, None, None),
        ("00004", month(0), "added", None, 3e5, None),
    ]
    assert run("revision_impact") == [
        (month(0), 2e5, 2e5, 0, "PASS", 0, None),
        (month(1), 2e5, 2.5e5, 0.25, "FAIL", 1, 0.25),
    ]
    assert [(*row[:2], *row[-2:]) for row in run("geography_changes")] == [
        ("00002", "moved", "Dunmarrow County", "Far"),
        ("00003", "dropped", "Dunmarrow County", None),
        ("00004", "added", None, "Dunmarrow County"),
    ]
    assert run("replace_on_redownload") == [
        (month(0), 2, 4e5, 2, 4e5),
        (month(1), 1, 2e5, 1, 2.5e5),
        (month(2), 0, None, 1, 4e5),
    ]


@pytest.mark.parametrize(
    "name", ["zip_growth", "replace_on_redownload", "export_wide_snapshot"]
)
def test_download_with_duplicate_region_is_rejected(run, output_dir, name):
    zips = [zip_row(501, [1e5]), zip_row(501, [2e5]), zip_row(7, [1e5])]
    with pytest.raises(
        LayoutError, match="zip_values has the region_name '00501' in 2 rows"
    ):
        run(
            name, zips, {"output_dir": output_dir}, zip_values_prior=zip_table(zips[1:])
        )
    assert not Path(output_dir).exists()


def test_tied_metros_share_rank_and_medians_cover_all_geography_levels(run):
    final_values = {"A": 2e5, "B": 2e5, "C": 1e5}
    zips = [
        zip_row(ord(name), [1e5] * 12 + [value], "KV", name, name)
        for name, value in final_values.items()
    ]
    assert run("top_metro_rankings", [*zips, zip_row(1, [5e5] * 13, None, None)]) == [
        ("A", month(12), 1, 2e5, 1, 1),
        ("B", month(12), 1, 2e5, 1, 1),
        ("C", month(12), 1, 1e5, 0, 3),
    ]
    assert [
        (*row[:3], *row[4:]) for row in run("geography_medians") if row[3] == month(12)
    ] == [
        ("county", "KV", "A", 1, 2e5, 1),
        ("county", "KV", "B", 1, 2e5, 1),
        ("county", "KV", "C", 1, 1e5, 0),
        ("nation", "ALL", "ALL", 4, 2e5, 1),
        ("state", "KV", "ALL", 3, 2e5, 1),
    ]


def test_findings_report_month_of_last_status_change(run):
    cuts = market_table(
        {"Kelvarra, KV": [0.5, None, 0.5, 0.25, 0.0], "Whole Nation": [0.25] * 5}
    )
    zips = [
        zip_row(1, [1e5, 3e5]),
        zip_row(2, [4e5, 4e5], county="Far"),
        zip_row(3, [], "BC"),
    ]
    options = {"settings": replace(DEFAULTS, boom_base_month=month(0))}
    rows = run("recheck_dashboard_findings", zips, options, metro_price_cuts=cuts)
    assert [row for row in rows if row[0] in ("cheap_won", "seller_pressure")] == [
        ("cheap_won", month(1), 2, True, month(1)),
        ("seller_pressure", month(0), 25, True, month(0)),
        ("seller_pressure", month(2), 25, True, month(0)),
        ("seller_pressure", month(3), 0, False, month(3)),
        ("seller_pressure", month(4), -25, False, month(3)),
    ]


def test_snapshot_merges_feed_updates_and_exports_plain_csv(spark, run, output_dir):
    timestamp = datetime(2026, 9, 1)
    metro = ' A, "é"\n'
    updates = [
        update(1, 1, month(1), None, timestamp),
        update(2, 1, month(3), 12_345_678.9, timestamp, metro=metro, county_name=""),
        update(3, 2, month(0), None, timestamp),
        update(4, 3, month(0), 1e-4, timestamp, state=None),
    ]
    zips = [zip_row(1, [1.0, 2.0]), zip_row(2, [3.0])]
    rows = run(
        "export_wide_snapshot",
        zips,
        {"output_dir": output_dir},
        value_feed=feed_table(updates),
    )
    assert [row[:6] for row in rows] == [
        ("00001", "KV", metro, None, 2, 2),
        ("00003", None, FOCUS_METRO, "Dunmarrow County", 2, 1),
    ]
    header, records = read_csv_records(
        Store(spark, output_dir).extract("wide_snapshot")
    )
    assert header == [
        "RegionName",
        "State",
        "Metro",
        "CountyName",
        "2020-01-31",
        "2020-04-30",
    ]
    assert [record[4:] for record in sorted(records)] == [
        ["1.0", "12345678.9"],
        ["0.0001", ""],
    ]
