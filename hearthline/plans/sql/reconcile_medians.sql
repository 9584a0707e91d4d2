SELECT month, count(home_value) AS zips, median(home_value) AS exact_median,
       quantile_disc(home_value, 0.5) AS mart_median,
       abs(exact_median - mart_median) / mart_median AS delta,
       if(delta <= 0.01, 'PASS', 'FAIL') AS status
FROM zip_months LEFT JOIN staged USING (month)
GROUP BY month
