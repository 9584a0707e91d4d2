WITH focus AS (SELECT * FROM staged WHERE is_focus_state AND is_focus_metro),
counties AS (
    SELECT month, county IN (SELECT county_name FROM core_counties) AS core,
           m / lag(m, 12) OVER w - 1 AS growth, 1 - m / max(m) OVER w AS below_peak
    FROM (SELECT county, month, median(home_value) AS m
          FROM focus WHERE county IS NOT NULL GROUP BY ALL)
    WINDOW w AS (PARTITION BY county ORDER BY month)
),
margins(finding, month, margin) AS (
    SELECT 'core_falling', month, -max(growth) FROM counties WHERE core GROUP BY month
    UNION ALL
    SELECT 'outer_growing', month, max(growth) FROM counties WHERE NOT core GROUP BY month
    UNION ALL
    SELECT 'core_off_peak', month, min(below_peak) FROM counties WHERE core GROUP BY month
    UNION ALL
    SELECT 'above_nation', month,
           median(home_value) FILTER (is_focus_metro) / median(home_value) - 1
    FROM staged GROUP BY month
    UNION ALL
    SELECT 'cheap_won', month, avg(home_value / base) FILTER (base < 150000)
                               - avg(home_value / base) FILTER (base > 300000)
    FROM focus JOIN (SELECT zip_code, home_value AS base FROM focus WHERE month = '2012-01-31')
               USING (zip_code)
    WHERE month > '2012-01-31' GROUP BY month
    UNION ALL
    SELECT 'seller_pressure', month, (max(amount) FILTER (metro = 'Kelvarra, KV')
                                      - max(amount) FILTER (metro = 'Whole Nation')) * 100
    FROM cut_cells GROUP BY month
),
runs AS (
    SELECT *, margin > 0 AS holds,
           row_number() OVER (PARTITION BY finding ORDER BY month)
           - row_number() OVER (PARTITION BY finding, margin > 0 ORDER BY month) AS run
    FROM margins
    WHERE margin IS NOT NULL
)
SELECT finding, month, margin, holds,
       min(month) OVER (PARTITION BY finding, holds, run) AS since_month
FROM runs
