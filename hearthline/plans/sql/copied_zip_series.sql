SELECT zip_code, min(zip_code) OVER w AS first_zip, count(*) OVER w AS copies, len(series) AS months
FROM (SELECT zip_code, list((month, home_value) ORDER BY month) AS series
      FROM staged
      GROUP BY zip_code)
WINDOW w AS (PARTITION BY series)
QUALIFY copies > 1
