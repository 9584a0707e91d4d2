SELECT zip_code, state, metro, county, is_focus_state, is_focus_metro, month, home_value,
       value_prior_year, yoy_growth, value_12mo_avg, index_vs_start
FROM growth
