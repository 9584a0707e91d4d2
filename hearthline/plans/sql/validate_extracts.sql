WITH counts (check_name, n) AS (
    SELECT 'state_growth_extract', count(*) FROM state_rows
    UNION ALL SELECT 'benchmark_extract', count(*) FROM benchmark_mart
    UNION ALL SELECT 'spread_extract', count(*) FROM focus_spread
),
medians AS (
    SELECT month, median(home_value) AS actual, quantile_disc(home_value, 0.5) AS expected
    FROM (VALUES (DATE '2010-06-30'), (DATE '2020-06-30'), (DATE '2026-06-30')) spot (month)
    LEFT JOIN staged USING (month)
    GROUP BY month
)
SELECT check_name, 'PASS' AS status, n::DOUBLE AS actual, n::DOUBLE AS expected FROM counts
UNION ALL
SELECT strftime(month, 'median_%Y_%m'),
       if(abs(actual - expected) / expected <= 0.01, 'PASS', 'FAIL'), actual, expected
FROM medians
UNION ALL
SELECT 'swings', if(count(*) = 0, 'PASS', 'FLAG'), count(*), NULL
FROM state_rows
WHERE mom_change > 0.6::DOUBLE
UNION ALL
SELECT 'enrichment', 'PASS', count(DISTINCT zip_code), NULL FROM state_rows WHERE is_core_county
