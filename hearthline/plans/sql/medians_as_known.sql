WITH versions AS (
    SELECT zip_code, month, home_value, published_at, update_id, received_at FROM updates
    UNION ALL BY NAME
    SELECT zip_code, month, home_value FROM zip_cells
),
known AS (
    SELECT *
    FROM (SELECT *,
                 unnest(['2026-10-01', '2027-01-01', '2027-04-01', '2027-07-01']::DATE[]) AS as_of
          FROM versions)
    WHERE received_at IS NULL OR received_at < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, zip_code, month
                               ORDER BY published_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT as_of, month, count(*) AS zips, median(home_value) AS nation_median
FROM known
WHERE isfinite(home_value) AND home_value > 10000
GROUP BY ALL
