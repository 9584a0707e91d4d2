WITH steps AS (
    SELECT n.metro, n.month, count(p.home_value) AS matched_zips,
           coalesce(median(n.home_value / p.home_value), 1) AS monthly_ratio
    FROM staged n
    LEFT JOIN staged p ON p.zip_code = n.zip_code AND last_day(p.month + 1) = n.month
    WHERE n.metro IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * product(monthly_ratio) OVER (PARTITION BY metro ORDER BY month) AS index_100
FROM steps
