SELECT CASE WHEN base_value < 150000 THEN 'low' WHEN base_value > 300000 THEN 'high'
            ELSE 'middle' END AS band,
       count(*) AS zips, avg(multiple) AS avg_multiple,
       count(*) FILTER (multiple >= 3) AS tripled, count(*) FILTER (multiple >= 4) AS quadrupled
FROM focus_boom
GROUP BY band
