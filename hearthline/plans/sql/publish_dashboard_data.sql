SELECT 'map_extract' AS dataset, count(*) AS row_count FROM state_rows
UNION ALL SELECT 'county_offpeak', count(*) FROM county_peaks
UNION ALL SELECT 'zip_boom', count(*) FROM focus_boom
UNION ALL SELECT 'spread_gap', count(DISTINCT month) FROM focus_spread
          WHERE price_cut_share IS NOT NULL
UNION ALL SELECT 'benchmark_long', count(*) FROM geography_trend
UNION ALL SELECT 'metro_benchmark', count(*) FROM benchmark_mart
