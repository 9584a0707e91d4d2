WITH steps AS (
    SELECT *, lag(month) OVER w AS previous_month, lag(home_value) OVER w AS previous_value,
           lead(home_value) OVER w AS next_value
    FROM growth
    WINDOW w AS (PARTITION BY zip_code ORDER BY month)
),
levels AS (
    SELECT s.zip_code, s.month,
           list_reduce(list([e.home_value, e.next_value] ORDER BY e.month),
                       lambda settled, step: if(abs(ln(step[2] / settled[1]))
                                                < abs(ln(step[2] / step[1])), settled, step)
           )[1] AS level
    FROM steps s JOIN steps e ON e.zip_code = s.zip_code AND e.month < s.month
    WHERE s.mom_change > 0.6::DOUBLE
    GROUP BY ALL
)
SELECT zip_code, state, month, home_value, previous_month, previous_value, next_value,
       CASE WHEN abs(ln(home_value / level)) < least(abs(ln(home_value / previous_value)), ln(1.6))
                THEN 'rebound'
            WHEN next_value IS NULL THEN 'unconfirmed'
            WHEN abs(ln(next_value / level)) < abs(ln(next_value / home_value)) THEN 'slip'
            ELSE 'jump' END AS cause
FROM steps JOIN levels USING (zip_code, month)
