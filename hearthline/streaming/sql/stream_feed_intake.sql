SELECT update_id, zip_code, month, if(isfinite(u.home_value), u.home_value, NULL) AS home_value,
       CASE WHEN u.home_value IS NULL THEN 'withdrawn'
            WHEN NOT isfinite(u.home_value) THEN 'invalid'
            WHEN u.home_value <= 10000 THEN 'below_floor'
            ELSE 'accepted' END AS outcome
FROM updates u
