SELECT * RENAME (amount AS median_list_price) FROM list_cells
