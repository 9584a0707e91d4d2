WITH highs AS (
    SELECT *, max(home_value) OVER (PARTITION BY zip_code ORDER BY month) AS high FROM staged
),
troughs AS (
    SELECT zip_code, month AS trough_month, high, home_value / high - 1 AS max_drawdown
    FROM highs
    WHERE max_drawdown < 0
    QUALIFY row_number() OVER (PARTITION BY zip_code ORDER BY max_drawdown, month) = 1
)
SELECT zip_code, min(month) FILTER (home_value = high) AS peak_month, trough_month, max_drawdown,
       min(month) FILTER (month > trough_month AND home_value >= high) AS recovery_month,
       date_diff('month', trough_month, recovery_month) AS months_to_recover
FROM troughs JOIN staged USING (zip_code)
GROUP BY zip_code, trough_month, max_drawdown
