SELECT zip_code, month,
       CASE WHEN o.home_value IS NULL THEN 'added' WHEN n.home_value IS NULL THEN 'withdrawn'
            ELSE 'revised' END AS change_type,
       o.home_value AS old_value, n.home_value AS new_value,
       (n.home_value - o.home_value) / nullif(o.home_value, 0) AS relative_change
FROM prior_cells o FULL JOIN zip_cells n USING (zip_code, month)
WHERE o.home_value IS DISTINCT FROM n.home_value
