SELECT month, focus_median, focus_yoy, focus_yoy_rank, nation_median,
       (SELECT off_peak FROM county_peaks WHERE county = 'Dunmarrow County') AS county_off_peak
FROM benchmark_mart
ORDER BY month DESC, focus_yoy_rank NULLS LAST
LIMIT 1
