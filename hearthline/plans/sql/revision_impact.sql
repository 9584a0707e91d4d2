WITH pairs AS (
    SELECT month, max(home_value) FILTER (side = 'old') AS was,
           max(home_value) FILTER (side = 'new') AS now
    FROM all_zip_cells
    WHERE home_value > 10000
    GROUP BY month, zip_code
)
SELECT month, median(was) AS old_median, median(now) AS new_median,
       abs(new_median - old_median) / old_median AS delta,
       if(delta <= 0.01, 'PASS', 'FAIL') AS status,
       count(*) FILTER (was <> now) AS revised_zips,
       avg(abs(now - was) / was) FILTER (was <> now) AS mean_revision
FROM pairs
GROUP BY month
HAVING count(was) > 0 AND count(now) > 0
