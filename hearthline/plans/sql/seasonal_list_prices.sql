WITH trended AS (
    SELECT metro, month, amount AS median_list_price,
           CASE WHEN count(*) OVER w = 13
                THEN (sum(amount) OVER w - (first(amount) OVER w + last(amount) OVER w) / 2) / 12
           END AS trend
    FROM list_cells
    WHERE amount > 0
    WINDOW w AS (PARTITION BY metro ORDER BY year(month) * 12 + month(month)
                 RANGE BETWEEN 6 PRECEDING AND 6 FOLLOWING)
),
factors AS (
    SELECT metro, season,
           if(count(raw) OVER m = 12, raw / avg(raw) OVER m, 1) AS seasonal_factor
    FROM (SELECT metro, month(month) AS season, avg(median_list_price / trend) AS raw
          FROM trended
          GROUP BY ALL)
    WINDOW m AS (PARTITION BY metro)
)
SELECT t.*, seasonal_factor, median_list_price / seasonal_factor AS adjusted_price
FROM trended t JOIN factors f ON f.metro = t.metro AND f.season = month(t.month)
