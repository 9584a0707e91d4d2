WITH publications AS (
    SELECT zip_code, month, published_at, if(isfinite(home_value), home_value, NULL) AS home_value
    FROM updates
    QUALIFY update_id = max(update_id) OVER (PARTITION BY zip_code, month, published_at)
),
starts AS (
    SELECT * FROM publications
    WINDOW w AS (PARTITION BY zip_code, month ORDER BY published_at)
    QUALIFY row_number() OVER w = 1 OR home_value IS DISTINCT FROM lag(home_value) OVER w
)
SELECT zip_code, month, row_number() OVER v AS version_no, home_value,
       published_at AS valid_from, lead(published_at) OVER v AS valid_to
FROM starts
WINDOW v AS (PARTITION BY zip_code, month ORDER BY published_at)
