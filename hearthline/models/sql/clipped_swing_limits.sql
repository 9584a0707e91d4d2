WITH RECURSIVE changes AS MATERIALIZED (
    SELECT n.state, ln(n.home_value / p.home_value) AS x
    FROM staged n JOIN staged p ON p.zip_code = n.zip_code AND last_day(p.month + 1) = n.month
    WHERE n.state IS NOT NULL
),
passes (state, changes, kept, rounds, low, high, mean, deviation) AS (
    SELECT state, count(*), count(*), 0::BIGINT, min(x), max(x), avg(x), stddev_pop(x)
    FROM changes
    GROUP BY state
    UNION ALL
    SELECT state, p.changes, count(*), rounds + 1, min(x), max(x), avg(x), stddev_pop(x)
    FROM passes p JOIN changes USING (state)
    WHERE x BETWEEN low AND high AND abs(x - mean) <= 4 * deviation
    GROUP BY state, p.changes, kept, rounds
    HAVING count(*) < kept
)
SELECT state, changes, kept, rounds,
       mean - 4 * deviation AS lower_limit, mean + 4 * deviation AS upper_limit
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY state)
