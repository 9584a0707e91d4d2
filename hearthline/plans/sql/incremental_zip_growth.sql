SELECT zip_code, month, home_value,
       (home_value - lag(home_value, 12) OVER w) / lag(home_value, 12) OVER w AS yoy_growth,
       avg(home_value) OVER (w ROWS 11 PRECEDING) AS value_12mo_avg,
       home_value / first_value(home_value) OVER w AS index_vs_start
FROM merged_cells
WHERE home_value > 10000
WINDOW w AS (PARTITION BY zip_code ORDER BY month)
