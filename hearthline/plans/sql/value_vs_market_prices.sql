WITH names AS (
    SELECT metro AS name FROM zip_values UNION SELECT region_name FROM metro_sale_prices
),
keyed AS (
    SELECT name,
           translate(trim(regexp_extract(name, '^[^,-]*'), ' ') || ','
                     || trim(regexp_extract(regexp_extract(name, '[^,]*$'), '^[^-]*'), ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS match_key
    FROM names
    WHERE contains(name, ',')
),
links AS (
    SELECT k.name AS metro, min(c.name) AS short_name
    FROM keyed k JOIN keyed c USING (match_key)
    WHERE c.name IN (SELECT region_name FROM metro_sale_prices)
    GROUP BY k.name
)
SELECT m.metro, short_name, m.month, median_value, amount AS median_sale_price,
       amount / median_value AS sale_to_value
FROM metro_medians m
JOIN links USING (metro)
JOIN sale_cells s ON s.metro = short_name AND s.month = m.month
