SELECT month,
       count(*) FILTER (side = 'old') AS rows_before,
       sum(home_value) FILTER (side = 'old') AS total_before,
       count(*) FILTER (side = 'new') AS rows_after,
       sum(home_value) FILTER (side = 'new') AS total_after
FROM all_zip_cells
GROUP BY month
