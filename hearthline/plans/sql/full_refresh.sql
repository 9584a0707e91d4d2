WITH datasets (names, months) AS (
    SELECT ['zip_values_long'], list(month) FROM zip_cells
    UNION ALL SELECT ['sale_price_long'], list(month) FROM sale_cells
    UNION ALL SELECT ['list_price_long'], list(month) FROM list_cells
    UNION ALL SELECT ['price_cut_long'], list(month) FROM cut_cells
    UNION ALL SELECT ['staged_values', 'zip_growth'], list(month) FROM staged
    UNION ALL SELECT ['state_growth_extract', 'enrich_counties'], list(month) FROM state_rows
    UNION ALL SELECT ['swing_outliers'], list(month) FROM state_rows WHERE mom_change > 0.6::DOUBLE
    UNION ALL SELECT ['market_spread', 'spread_extract'], list(month) FROM focus_spread
    UNION ALL SELECT ['metro_benchmark', 'benchmark_extract'], list(month) FROM benchmark_mart
)
SELECT unnest(names) AS dataset, coalesce(len(months), 0) AS row_count,
       list_min(months) AS first_month, list_max(months) AS last_month
FROM datasets
