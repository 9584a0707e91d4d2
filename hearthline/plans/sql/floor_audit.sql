SELECT count(*) AS total_rows, count(*) FILTER (home_value <= 10000) AS dropped_rows,
       dropped_rows / nullif(total_rows, 0) AS drop_share
FROM zip_cells
