WITH medians AS (
    SELECT state, county, month, median(home_value) AS median_value
    FROM staged
    WHERE state IS NOT NULL AND county IS NOT NULL
    GROUP BY ALL
),
peaks AS (
    SELECT state, county, first(month ORDER BY median_value DESC, month) AS peak_month,
           max(median_value) AS peak_value, max(month) AS current_month,
           arg_max(median_value, month) AS current_value
    FROM medians
    GROUP BY state, county
)
SELECT *, current_value / peak_value - 1 AS off_peak,
       rank() OVER (PARTITION BY state ORDER BY peak_month) AS peak_order
FROM peaks
