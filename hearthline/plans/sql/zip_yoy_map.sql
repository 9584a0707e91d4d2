SELECT zip_code, county_label, month, home_value, yoy_growth
FROM state_rows JOIN latest USING (month)
WHERE is_focus_metro
