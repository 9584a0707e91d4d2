SELECT county, county_label, month, median_value, (median_value - prior) / prior AS yoy_growth
FROM (SELECT *, lag(median_value, 12) OVER (PARTITION BY county ORDER BY month) AS prior
      FROM county_medians)
JOIN latest USING (month)
