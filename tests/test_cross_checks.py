"""Compare each job that has an equivalent SQL query against DuckDB, row by row."""

import pytest

from hearthline.cross_checks import get_cross_check_sql
from hearthline.jobs import JOBS
from tests.support import force_large_data_paths, assert_matches_sql, session_conf

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_cross_check_sql(job)]

GROUP_SPLITTING_JOBS = [
    "all_county_offpeak",
    "all_metro_benchmark",
    "clipped_swing_limits",
    "matched_zip_index",
    "medians_as_known",
    "metro_benchmark",
    "price_tier_growth",
    "value_version_history",
    "zip_vs_metro",
]
LOOKUP_JOBS = ["copied_zip_series", "ingest_downloads", "stream_yoy_growth"]
EMPTY_INPUT_SENSITIVE_JOBS = [
    "consolidate_downloads",
    "export_wide_snapshot",
    "full_refresh",
    "incremental_zip_growth",
    "ingest_downloads",
    "null_cell_profile",
    "stream_feed_intake",
    "stream_metro_monthly",
    "stream_staged_values",
    "stream_swing_alerts",
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(JOBS[name], JOBS[name](spark, sample_dir), sample_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables_in_non_utc_time_zone(spark, awkward_dir, name):
    with session_conf(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_matches_sql(JOBS[name], JOBS[name](spark, awkward_dir), awkward_dir)


@pytest.mark.parametrize("name", LOOKUP_JOBS)
def test_matches_sql_when_lookups_are_too_large_to_broadcast(spark, awkward_dir, name):
    with force_large_data_paths(spark, broadcast=False):
        assert_matches_sql(JOBS[name], JOBS[name](spark, awkward_dir), awkward_dir)
