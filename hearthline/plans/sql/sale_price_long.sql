SELECT * RENAME (amount AS median_sale_price) FROM sale_cells
