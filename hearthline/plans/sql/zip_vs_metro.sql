SELECT zip_code, metro, month, home_value, m.zips AS metro_zips, median_value AS metro_median,
       home_value / median_value AS ratio_to_metro,
       rank() OVER (PARTITION BY metro, month ORDER BY home_value DESC) AS value_rank
FROM staged JOIN metro_medians m USING (metro, month)
