SELECT state, count(*) AS row_count, count(DISTINCT zip_code) AS zips,
       min(month) AS first_month, max(month) AS last_month, count(yoy_growth) AS growth_rows,
       count(*) FILTER (mom_change > 0.6::DOUBLE) AS swings,
       if(swings = 0, 'PASS', 'FLAG') AS status
FROM growth
WHERE state IS NOT NULL
GROUP BY state
