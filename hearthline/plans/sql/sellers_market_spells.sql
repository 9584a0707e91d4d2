WITH above AS (
    SELECT metro, month, sale_to_list_ratio AS ratio,
           last_day(lag(month) OVER (PARTITION BY metro ORDER BY month) + 1)
               IS DISTINCT FROM month AS starts
    FROM spread
    WHERE median_sale_price > 0 AND median_list_price > 0 AND sale_to_list_ratio > 1
)
SELECT metro, min(month) AS start_month, max(month) AS end_month, count(*) AS months,
       max(ratio) AS peak_ratio, avg(ratio) AS avg_ratio
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY metro ORDER BY month) AS spell FROM above)
GROUP BY metro, spell
