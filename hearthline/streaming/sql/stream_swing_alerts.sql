SELECT zip_code, month, home_value, lag(month) OVER w AS previous_month,
       lag(home_value) OVER w AS previous_value,
       abs(home_value / lag(home_value) OVER w - 1) AS mom_change
FROM merged_cells
WHERE home_value > 10000
WINDOW w AS (PARTITION BY zip_code ORDER BY month)
QUALIFY mom_change > 0.6::DOUBLE AND (from_feed OR lag(from_feed) OVER w)
