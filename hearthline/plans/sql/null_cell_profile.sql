WITH shapes (dataset, regions, months) AS (
    SELECT 'zip_values', count(*), (SELECT count(*) FROM zip_months) FROM zip_values
    UNION ALL
    SELECT 'metro_sale_prices', count(*), (SELECT count(*) - 5 FROM (DESCRIBE metro_sale_prices))
    FROM metro_sale_prices
    UNION ALL
    SELECT 'metro_list_prices', count(*), (SELECT count(*) - 5 FROM (DESCRIBE metro_list_prices))
    FROM metro_list_prices
    UNION ALL
    SELECT 'metro_price_cuts', count(*), (SELECT count(*) - 5 FROM (DESCRIBE metro_price_cuts))
    FROM metro_price_cuts
),
filled AS (
    SELECT dataset, count(*) AS n FROM market_cells GROUP BY dataset
    UNION ALL
    SELECT 'zip_values', count(*) FROM zip_cells
)
SELECT dataset, regions, months, regions * months AS cells, coalesce(n, 0) AS observations,
       (cells - observations) / nullif(cells, 0) AS null_share
FROM shapes LEFT JOIN filled USING (dataset)
