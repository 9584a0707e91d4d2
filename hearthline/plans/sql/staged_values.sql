SELECT * EXCLUDE (region_name) FROM staged
