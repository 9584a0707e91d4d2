WITH lagged AS (
    SELECT *, lag(month, 12) OVER (PARTITION BY zip_code ORDER BY month) AS lag_month FROM growth
)
SELECT g.zip_code, g.month, lag_month, date_diff('month', lag_month, g.month) AS months_back,
       yoy_growth AS row_growth, (g.home_value - y.home_value) / y.home_value AS calendar_growth
FROM lagged g
LEFT JOIN staged y ON y.zip_code = g.zip_code AND y.month = last_day(g.month - INTERVAL 12 MONTH)
WHERE months_back > 12
