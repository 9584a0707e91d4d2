SELECT zip_code,
       nullif(last(state ORDER BY month), '') AS state,
       nullif(last(metro ORDER BY month), '') AS metro,
       nullif(last(county ORDER BY month), '') AS county,
       (SELECT count(DISTINCT month) FROM merged_cells) AS months,
       count(*) AS observations, min(month) AS first_month, max(month) AS last_month,
       last(home_value ORDER BY month) AS last_value, sum(home_value ORDER BY month) AS value_total
FROM merged_cells
GROUP BY zip_code
