SELECT metro, month, count(*) AS zips, count(value_prior_year) AS comparable,
       count(*) FILTER (home_value < value_prior_year) AS falling,
       falling / nullif(comparable, 0) AS falling_share,
       count(*) FILTER (home_value < peak) AS below_peak
FROM (SELECT *, max(home_value) OVER (PARTITION BY zip_code ORDER BY month) AS peak FROM growth)
WHERE metro IS NOT NULL
GROUP BY metro, month
