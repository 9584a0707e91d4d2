WITH marked AS (
    SELECT *, (last_day(lag(month) OVER w + 1), lag(home_value) OVER w)
                  IS DISTINCT FROM (month, home_value) AS starts
    FROM staged
    WINDOW w AS (PARTITION BY zip_code ORDER BY month)
)
SELECT zip_code, min(month) AS start_month, max(month) AS end_month, count(*) AS months, home_value
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY zip_code ORDER BY month) AS run FROM marked)
GROUP BY zip_code, run, home_value
HAVING count(*) >= 4
