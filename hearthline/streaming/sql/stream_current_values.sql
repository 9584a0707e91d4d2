SELECT zip_code, month, home_value, update_id, state, metro, county
FROM valid_winners
QUALIFY month = max(month) OVER (PARTITION BY zip_code)
