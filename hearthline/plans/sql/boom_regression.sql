SELECT metro, count(*) AS zips, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN count(DISTINCT y) > 1 THEN regr_r2(y, x) END AS r_squared
FROM (SELECT *, ln(base_value) AS x, ln(multiple) AS y FROM multiples WHERE metro IS NOT NULL)
GROUP BY metro
HAVING count(*) >= 3 AND count(DISTINCT base_value) >= 2
