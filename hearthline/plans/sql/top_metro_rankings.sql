WITH grown AS (
    SELECT metro, month, p.zips, median_value,
           (median_value - lag(median_value, 12) OVER w) / lag(median_value, 12) OVER w
               AS yoy_growth
    FROM metro_medians JOIN peers p USING (metro)
    WINDOW w AS (PARTITION BY metro ORDER BY month)
)
SELECT *, rank() OVER (PARTITION BY month ORDER BY yoy_growth DESC) AS yoy_rank
FROM grown
WHERE yoy_growth IS NOT NULL
