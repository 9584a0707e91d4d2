WITH members (geo_level, state, county, month, home_value) AS (
    SELECT 'nation', 'ALL', 'ALL', month, home_value FROM staged
    UNION ALL
    SELECT 'state', state, 'ALL', month, home_value FROM staged WHERE state IS NOT NULL
    UNION ALL
    SELECT 'county', state, county, month, home_value
    FROM staged
    WHERE state IS NOT NULL AND county IS NOT NULL
)
SELECT *, (median_value - lag(median_value, 12) OVER w) / lag(median_value, 12) OVER w AS yoy_growth
FROM (SELECT geo_level, state, county, month, count(*) AS zips, median(home_value) AS median_value
      FROM members
      GROUP BY ALL)
WINDOW w AS (PARTITION BY geo_level, state, county ORDER BY month)
