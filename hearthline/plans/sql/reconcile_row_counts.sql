SELECT state, year(month)::INT AS year,
       count(*) FILTER (side = 'old') AS extract_rows, count(*) FILTER (side = 'new') AS mart_rows,
       if(extract_rows = mart_rows, 'PASS', 'FAIL') AS status
FROM all_zip_cells
WHERE home_value > 10000 AND state IS NOT NULL
GROUP BY 1, 2
