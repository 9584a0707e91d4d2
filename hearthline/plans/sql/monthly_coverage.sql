WITH grid AS (
    SELECT z.state, m.month, c.home_value,
           c.home_value IS NOT NULL AS present,
           lag(c.home_value) OVER (PARTITION BY z.region_name ORDER BY m.month) NOT NULL AS before
    FROM (SELECT region_name, state, unnest((SELECT list(month) FROM zip_months)) AS month
          FROM zip_values
          WHERE state IS NOT NULL) z
    JOIN zip_months m USING (month)
    LEFT JOIN zip_cells c USING (region_name, month)
)
SELECT state, month, count(*) AS zips, count(home_value) AS observed,
       count(*) FILTER (home_value <= 10000) AS below_floor,
       count(*) FILTER (present AND NOT before) AS entered,
       count(*) FILTER (before AND NOT present) AS departed
FROM grid
GROUP BY ALL
