SELECT *,
       (median_value - lag(median_value, 12) OVER w) / lag(median_value, 12) OVER w AS yoy_growth,
       median_value / max(median_value) OVER w - 1 AS off_peak
FROM (SELECT if(is_core_county, 'core', 'outer') AS ring, month, count(*) AS zips,
             median(home_value) AS median_value
      FROM state_rows
      WHERE is_focus_metro
      GROUP BY ALL)
WINDOW w AS (PARTITION BY ring ORDER BY month)
