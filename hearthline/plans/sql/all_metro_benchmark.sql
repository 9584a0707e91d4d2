WITH homes AS (
    SELECT metro, first(state ORDER BY n DESC, state) AS home_state
    FROM (SELECT metro, state, count(DISTINCT zip_code) AS n
          FROM staged
          WHERE state IS NOT NULL
          GROUP BY ALL)
    GROUP BY metro
),
states AS (
    SELECT state AS home_state, month, median(home_value) AS state_median FROM staged GROUP BY ALL
),
whole AS (SELECT month, median(home_value) AS nation_median FROM staged GROUP BY month)
SELECT metro, month, home_state, median_value AS metro_median, state_median, nation_median,
       median_value / state_median AS vs_state, median_value / nation_median AS vs_nation
FROM metro_medians
LEFT JOIN homes USING (metro)
LEFT JOIN states USING (home_state, month)
JOIN whole USING (month)
