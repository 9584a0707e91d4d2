SELECT update_id, u.zip_code,
       coalesce(c.county_label, replace(u.county, ' County', '')) AS county_label,
       u.month, u.home_value, s.home_value AS value_prior_year,
       (u.home_value - s.home_value) / s.home_value AS yoy_growth
FROM updates u
LEFT JOIN staged s ON s.zip_code = u.zip_code AND s.month = last_day(u.month - INTERVAL 12 MONTH)
LEFT JOIN core_counties c ON c.county_name = if(u.state = 'KV', u.county, NULL)
WHERE isfinite(u.home_value) AND u.home_value > 10000
