WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY zip_code ORDER BY month) AS finite_cells
    FROM zip_cells
)
SELECT zip_code,
       last_day(lag(month) OVER w + 1) AS gap_start,
       last_day(month - INTERVAL 1 MONTH) AS gap_end,
       date_diff('month', lag(month) OVER w, month) - 1 AS gap_months,
       finite_cells - lag(finite_cells) OVER w - 1 AS floored_months,
       lag(home_value) OVER w AS value_before,
       home_value AS value_after
FROM numbered
WHERE home_value > 10000
WINDOW w AS (PARTITION BY zip_code ORDER BY month)
QUALIFY gap_months > 0
