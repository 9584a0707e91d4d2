"""Registry of all jobs, keyed by CLI name."""

from hearthline.models import (
    backfill,
    decline_risk,
    forecast,
    profiles,
    regimes,
    state_trends,
)
from hearthline.plans import (
    anomalies,
    archive,
    boom,
    consolidation,
    coverage,
    dashboard,
    estimates,
    extracts,
    feed,
    findings,
    long_tables,
    markets,
    marts,
    national,
    refresh,
    release,
    revisions,
    snapshot,
    staging,
    validation,
    zips,
)
from hearthline.streaming import intake, views

_JOBS = (
    refresh.full_refresh,
    long_tables.zip_values_long,
    long_tables.sale_price_long,
    long_tables.list_price_long,
    long_tables.price_cut_long,
    long_tables.null_cell_profile,
    staging.staged_values,
    staging.floor_audit,
    marts.zip_growth,
    marts.metro_benchmark,
    marts.market_spread,
    extracts.state_growth_extract,
    extracts.benchmark_extract,
    extracts.spread_extract,
    extracts.swing_outliers,
    extracts.enrich_counties,
    extracts.all_state_extracts,
    validation.validate_extracts,
    validation.reconcile_medians,
    validation.reconcile_row_counts,
    dashboard.publish_dashboard_data,
    release.roll_dashboard_release,
    dashboard.snapshot_kpis,
    dashboard.map_extract,
    dashboard.zip_yoy_map,
    dashboard.county_yoy,
    dashboard.county_offpeak,
    dashboard.zip_boom,
    dashboard.spread_gap,
    dashboard.benchmark_long,
    dashboard.indexed_trend,
    dashboard.county_selection,
    dashboard.core_vs_outer_growth,
    findings.recheck_dashboard_findings,
    boom.boom_summary,
    boom.price_tier_growth,
    boom.boom_regression,
    archive.check_download_headers,
    archive.quarantine_bad_lines,
    archive.ingest_downloads,
    consolidation.consolidate_downloads,
    archive.spot_month_scan,
    coverage.monthly_coverage,
    coverage.coverage_gaps,
    coverage.row_lag_audit,
    anomalies.swing_causes,
    anomalies.frozen_value_runs,
    anomalies.copied_zip_series,
    anomalies.place_name_variants,
    revisions.replace_on_redownload,
    revisions.download_revisions,
    revisions.revision_impact,
    revisions.geography_changes,
    feed.upsert_value_feed,
    feed.incremental_zip_growth,
    feed.value_version_history,
    feed.medians_as_known,
    snapshot.export_wide_snapshot,
    national.top_metro_rankings,
    national.all_metro_benchmark,
    national.geography_medians,
    national.all_county_offpeak,
    national.matched_zip_index,
    national.decline_breadth,
    zips.zip_vs_metro,
    zips.metro_top_movers,
    zips.zip_drawdowns,
    markets.metro_name_crosswalk,
    markets.value_vs_market_prices,
    markets.all_metro_spread,
    markets.sellers_market_spells,
    markets.price_cut_lead_correlation,
    markets.seasonal_list_prices,
    estimates.approx_value_percentiles,
    estimates.approx_metro_medians,
    estimates.approx_zip_coverage,
    intake.stream_staged_values,
    intake.stream_feed_intake,
    intake.stream_yoy_growth,
    views.stream_current_values,
    views.stream_metro_monthly,
    views.stream_swing_alerts,
    views.stream_release_monitor,
    profiles.similar_zips,
    profiles.zip_growth_clusters,
    state_trends.clipped_swing_limits,
    state_trends.constant_mix_index,
    forecast.zip_growth_forecast,
    decline_risk.metro_decline_risk,
    backfill.backfill_missing_history,
    regimes.market_regime_periods,
)

JOBS = {job.__name__: job for job in _JOBS}
